"""Document quality learned from preferences: a Bradley-Terry model over pairs of documents.

In a Bradley-Terry model the chance that one document is preferred to another is the logistic
function of the difference of their scores.  Scores are linear in a document's features, so the
model is fitted by logistic loss on feature differences between documents marked good and bad.
Features are shares of symbols, repeats and the like, and how much a text's words, word pairs and
letters are like those of good texts.  A cutoff is then taken from the quantiles of the scores: as
large a share of all labelled documents falls below it as was marked bad.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.text_features import counted_documents, text_counts
from careflow.llm.text_likeness import LIKENESS, Likeness, learn_likeness
from careflow.session import reliable_checkpointer

#: The model is fitted on at most about so many labelled documents, chosen by a hash of their ids.
MAX_LABELLED = 20_000
#: So many labels, of a few bytes each, can be sent to every task.
MAX_BROADCAST = 1_000_000
PAIRS_PER_DOCUMENT = 8
#: The score, from 0 to 1, that stands for the cutoff between bad and good.
CUTOFF_SCORE = 0.7
_RIDGE = 1e-3
_STEPS = 25

#: Features as (count, of which count); all lie between 0 and a small number.
SHARES = (
    ("n_symbols", "n_words"), ("n_exclaims", "n_words"), ("n_marks", "n_words"), ("n_digits", "word_chars"),
    ("n_upper", "word_chars"), ("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"), ("n_distinct", "n_words"),
    ("n_short", "n_words"),
)


def features() -> list[Column]:
    """Numbers that describe a text; its id, language and source play no part."""
    shares = [F.coalesce(F.try_divide(a, b), F.lit(0.0)) for a, b in SHARES]
    length = F.coalesce(F.try_divide("word_chars", "n_words"), F.lit(0.0))
    return [*shares, *(F.sqrt(s) for s in shares), F.log1p("n_words"), length, F.log1p(F.coalesce(F.try_divide("n_words", "n_lines"), F.lit(0.0))),
            *map(F.col, LIKENESS)]


@dataclass(frozen=True)
class PreferenceModel:
    """Score of a document: logistic(bias + weights . features); at ``CUTOFF_SCORE`` and above it counts as good."""

    weights: tuple[float, ...]
    likeness: Likeness
    bias: float = 0.0

    def margin(self) -> Column:
        return reduce(lambda total, part: total + F.lit(part[0]) * part[1], zip(self.weights, features(), strict=True), F.lit(self.bias))

    def score(self) -> Column:
        return 1 / (1 + F.exp(-self.margin()))


def fit_preferences(x: np.ndarray, good: np.ndarray, seed: int = 7) -> tuple[float, ...]:
    """Weights of the features ``x``, given which rows are good; all 0 unless there are both good and bad rows."""
    best, worst = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(best) or not len(worst):
        return (0.0,) * x.shape[1]
    scale = np.maximum(x.std(axis=0), 1e-6)
    z = (x - x.mean(axis=0)) / scale
    draw = np.random.default_rng(seed)
    n = PAIRS_PER_DOCUMENT * max(len(best), len(worst))
    differences = z[best[np.arange(n) % len(best)]] - z[worst[draw.permutation(n) % len(worst)]]
    w = np.zeros(x.shape[1])
    for _ in range(_STEPS):  # Newton's method on the mean logistic loss of the pairs
        p = 1 / (1 + np.exp(-np.clip(differences @ w, -30, 30)))
        slope = differences.T @ (p - 1) / n + _RIDGE * w
        bend = (differences * (p * (1 - p))[:, None]).T @ differences / n + _RIDGE * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return tuple((w / scale).tolist())


def known_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """(id, good) of the labelled ids that may be learned from; an id with several labels takes the lowest."""
    return labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & ~_held_out(F.col(id_col))).groupBy(
        F.col(id_col).alias("id")).agg((F.min(label_col) == 1).alias("good"))


def labelled_sample(known: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """About ``most`` rows of ``known`` at most, chosen by their ids."""
    share = min(1.0, most / max(1, known.count()))
    return known.filter(F.pmod(F.xxhash64("id", F.lit("labelled")), F.lit(1 << 30)) < int(share * (1 << 30)))


def _held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _cutoff(margins: DataFrame) -> float | None:
    """The middle of the step in the margins below which as many rows lie as are bad; ``margins`` has (good, margin)."""
    rows, bad = margins.agg(F.count(F.lit(1)), F.count_if(~F.col("good"))).first()
    if not 0 < bad < rows:
        return None
    low = margins.agg(F.percentile_approx("margin", (bad - 0.5) / rows, 1_000_000)).first()[0]
    above = margins.filter(F.col("margin") > low).agg(F.min("margin")).first()[0]
    return low if above is None else (low + above) / 2


def learn_preferences(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality") -> PreferenceModel:
    """Fit on the texts of documents that ``labels`` marks 1 for good or 0 for bad, without those held out.

    The weights come from a bounded sample of the labelled documents, the cutoff from all of them.
    Without both good and bad documents every score is just above the cutoff.
    """
    keep = reliable_checkpointer(docs.sparkSession)
    known = keep(known_labels(labels, id_col, label_col))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # The sample has a fixed number of rows at most.  Copies of a text share a half.
    sample = keep(texts.join(F.broadcast(labelled_sample(known)), "id").withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2))))
    *halves, whole = learn_likeness(sample)
    # Each half is measured by what the other one taught, as unseen texts will be.
    counted = [text_counts(sample.filter(F.col("half") == h), F.col("text"), halves[1 - h], good=F.col("good"), id=F.col("id")) for h in (0, 1)]
    rows = counted[0].unionByName(counted[1]).select(F.array(*features()).alias("x"), "good", "id").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(features()))
    order = np.lexsort((*x.T, rows["id"]))
    model = PreferenceModel(fit_preferences(x[order], rows["good"].to_numpy(bool)[order]), whole)

    # With more labels than can be broadcast, all texts are scored before the join, so that none is shuffled.
    labelled = texts.join(F.broadcast(known), "id", "left_semi") if known.count() <= MAX_BROADCAST else texts
    margins = text_counts(labelled, F.col("text"), whole, id=F.col("id")).select("id", model.margin().alias("margin"))
    edge = _cutoff(keep(margins.join(known, "id").select("good", "margin")))
    at = float(np.log(CUTOFF_SCORE / (1 - CUTOFF_SCORE)))
    return replace(model, bias=at + 1e-9 if edge is None else at - edge)


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Per document: the id, ``held_out``, ``score`` and ``predicted``.

    The model can be judged on the quarter of the ids that is held out.  Whole texts are scored; null
    and empty ones have features of 0 and a score like all others.  Rows with a null id are scored but
    never learned from.
    """
    model = learn_preferences(docs, labels, id_col, text_col, label_col)
    scored = text_counts(docs, F.col(text_col), model.likeness, id=F.col(id_col)).select(
        F.col("id").alias(id_col), _held_out(F.col("id")).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUTOFF_SCORE).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score reaches the cutoff."""
    model = learn_preferences(docs, labels, id_col, text_col)
    return counted_documents(docs, text_col, model.likeness).filter(model.score() >= CUTOFF_SCORE).select("doc.*")


def document_quality_scores(spark: SparkSession, tables_path: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from its ``labels``."""
    return quality_scores(spark.read.parquet(f"{tables_path}/documents.parquet"),
                          spark.read.parquet(f"{tables_path}/labels.parquet"))
