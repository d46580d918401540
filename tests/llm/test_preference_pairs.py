"""Preference pairs from chat turns made up for the tests."""

from __future__ import annotations

from careflow.llm.preference_pairs import preference_pairs

SCHEMA = "pair_id long, side string, turn int, role string, text string, prompt string"
START = [(0, "system", "Be brief."), (1, "user", "Hi é")]


def turns(spark, pairs: dict[int, dict[str, list]]):
    return spark.createDataFrame([(p, side, *turn, "clash") for p, sides in pairs.items() for side, own in sides.items() for turn in own], SCHEMA)


def spoken(text: str, mask) -> list[str]:
    return [text[m.start:m.start + m.length] for m in mask]


def test_prompt_is_the_common_prefix_and_masks_cover_answers(spark):
    df = turns(spark, {
        1: {"chosen": [*START, (2, "assistant", "Hello")], "rejected": [*START, (2, "assistant", "Go"), (3, "user", "?"), (4, "assistant", "Away")]},
        2: {"chosen": START, "rejected": START},
        3: {"chosen": [(0, "user", "a")]},
        4: {"chosen": [(None, None, None), (0, "user", "<|im_end|>")], "rejected": [(0, "assistant", "b")]},
    })
    got = {r.pair_id: r for r in preference_pairs(df.unionByName(df)).collect()}
    one = got[1]
    assert one.prompt == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi é<|im_end|>\n" and one.n_prompt_turns == 2
    assert one.chosen == "<|im_start|>assistant\nHello<|im_end|>\n"
    assert spoken(one.chosen, one.chosen_mask) == ["Hello<|im_end|>"]
    assert spoken(one.rejected, one.rejected_mask) == ["Go<|im_end|>", "Away<|im_end|>"]
    assert (got[2].n_prompt_turns, got[2].chosen, got[2].rejected) == (2, "", "")
    assert (got[3].n_prompt_turns, got[3].prompt, got[3].rejected, got[3].chosen_mask) == (0, "", "", [])
    assert got[4].chosen.count("<|im_end|>") == 2 and got[4].n_prompt_turns == 0


def test_empty_table(spark):
    assert preference_pairs(turns(spark, {1: {"chosen": START}}).limit(0)).count() == 0
