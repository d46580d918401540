"""Proofs against a tree built one node at a time."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from careflow.llm import merkle_manifest
from careflow.llm.merkle_manifest import document_manifest, leaf_hash, merkle_proofs, path_hash
from tests.llm.texts import documents


def hashed(*values: str) -> str:
    return sha256("".join(values).encode()).hexdigest()


def leaf_of(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return hashed(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root above ``nodes``, and for each node the (left, right) siblings of every level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, held = [], []
        for k in range(0, len(nodes), 16):
            run = nodes[k:k + 16]
            for j in range(len(run)):
                for i in under[k + j]:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1:])))
            upper.append(hashed(*run))
            held.append([i for u in under[k:k + 16] for i in u])
        nodes, under = upper, held
    return nodes[0], paths


def manifest(rows: list[tuple]) -> dict[tuple, tuple]:
    """(doc_id, leaf) to (subroot, root, steps) for rows of (doc_id, text, lang, source, n_chars)."""
    trees: dict[bytes, list[tuple]] = {}
    for doc, text, lang, source, n in rows:
        trees.setdefault(b"" if source is None else b"=" + source.encode(), []).append((doc, leaf_of(doc, source, lang, n, text)))
    built = {s: (sorted(t, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))) for s, t in sorted(trees.items())}
    tops = {s: climb([leaf for _, leaf in t]) for s, t in built.items()}
    root, over = climb([top for top, _ in tops.values()])
    return {(doc, leaf): (tops[s][0], root, path + over[k])
            for k, (s, t) in enumerate(built.items()) for (doc, leaf), path in zip(t, tops[s][1], strict=True)}


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_equals_a_tree_built_node_by_node(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK_BITS", 4 * levels)
    sizes = {None: 17, "": 1, "a": 16, "b": 273, "é": 2, **{f"s{k}": 1 for k in range(20)}}
    rows = [(7 * i + k, f"Text {i} é" if i % 5 else None, "en", s, i) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "no id", None, "a", None), (7, "same id", "en", "b", 1), (7, "other text", "en", "b", 1)]
    docs = documents(spark, {}).unionByName(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"), allowMissingColumns=True)
    leaf = leaf_hash(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    got = {(r.doc_id, r.leaf): (r.subroot, r.root, [tuple(s) for s in r.path], r.length)
           for r in merkle_proofs(docs, leaf, length=F.length("text")).collect()}
    want = manifest(rows)
    assert {k: v[:3] for k, v in got.items()} == want
    assert got[(None, leaf_of(None, "a", None, None, "no id"))][3] == 5


def test_equal_rows_and_empty_tables(spark):
    docs = documents(spark, {1: "same"})
    got = merkle_proofs(docs.unionByName(docs), leaf_hash(F.col("text"))).select("leaf", "root", path_hash(F.col("path")).alias("proof")).collect()
    leaf = leaf_of("same")
    assert [tuple(r) for r in got] == [(leaf, hashed(leaf, leaf), hashed(leaf))] * 2
    assert merkle_proofs(docs.limit(0), leaf_hash(F.col("text"))).count() == 0


def test_whole_table_exposes_altered_texts(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars").collect()]
    want = manifest(rows)
    text = {r[0]: r[1] for r in rows}
    got = document_manifest(spark, sf0001).collect()
    assert len(got) == len(rows)
    for r in got:
        subroot, root, steps = want[(r.doc_id, r.leaf)]
        assert (r.subroot, r.root, r.proof_sha256) == (subroot, root, hashed(*(s for step in steps for s in step)))
        altered = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in text[r.doc_id] or "")
        assert r.verified == (not altered) == (r.folded_root == r.root)
