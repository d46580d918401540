"""A manifest of a dataset as one Merkle tree, with a proof for every row.

Rows become leaves, leaves of one source a tree, and the sources' trees one tree above them.  Every
16 nodes in a row make one node of the next level.

A leaf's rank in its source, written in digits of base 16, is its address.  The last digits are
grouped away one after the other: each grouping nests the nodes below as structs in their parent, and
needs no new shuffle, since all rows of a *block* are together.  A block has three levels, so it holds 4,096 leaves at most,
however large a source is.  The roots of blocks are the leaves of the next tier of blocks, and so on up to the
root.  On the way back, a transform writes each node's siblings beside it and an explode turns
a block into its nodes; what lies above a block comes to it by one more grouping.  No proof needs a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.session import reliable_checkpointer

WIDTH_BITS = 4
BLOCK_LEVELS = 3
BLOCK_BITS = WIDTH_BITS * BLOCK_LEVELS
_STEP = "struct<before:string,after:string>"


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or as ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 of all siblings on a ``path``, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their position ``pos`` in their ``tree``, from 0, and the tree's size ``n``.

    Rows are sorted over all tasks at once, so that a large tree is no burden; positions follow from the
    few places where a tree goes on in another task.
    """
    ordered = reliable_checkpointer(rows.sparkSession)(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id()))
    parts = ordered.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = parts.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("size")).select(
        "tree", "part", (before - F.col("start")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return parts.join(places, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, pos, n, hash, below) nodes to one row per block: (tree, block, n, top), where top nests all of the block's nodes."""
    digits = [F.shiftright("pos", WIDTH_BITS * k).bitwiseAND(2**WIDTH_BITS - 1).cast("int") for k in range(BLOCK_LEVELS)]
    level = nodes.select("tree", "n", F.shiftright("pos", BLOCK_BITS).alias("block"), *(d.alias(f"d{k}") for k, d in enumerate(digits)),
                         "hash", "below").repartition("tree", "n", "block")
    for k in range(BLOCK_LEVELS):
        run = F.array_sort(F.collect_list(F.struct(F.col(f"d{k}").alias("digit"), "hash", "below")))
        level = level.groupBy("tree", "n", "block", *(f"d{j}" for j in range(k + 1, BLOCK_LEVELS))).agg(run.alias("below"))
        joined = F.sha2(F.array_join(F.transform("below", lambda node: node.hash), ""), 256)
        # A node that is alone on its level is the root.
        level = level.withColumn("hash", F.when(F.col("n") > 2 ** (WIDTH_BITS * k), joined).otherwise(F.col("below")[0].hash))
    return level.select("tree", "block", "n", F.struct("hash", "below").alias("top"))


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of leaves, blocks of their roots, and so on until each tree is one block."""
    keep = reliable_checkpointer(leaves.sparkSession)
    tiers = [keep(_blocks(leaves))]
    while not tiers[-1].filter("block > 0").isEmpty():
        tiers.append(keep(_blocks(tiers[-1].select(
            "tree", F.col("block").alias("pos"), F.shiftright(F.col("n") + (2**BLOCK_BITS - 1), BLOCK_BITS).alias("n"), "top.hash",
            F.col("block").alias("below")))))
    return tiers


def _siblings(run: Column, place: Column) -> Column:
    def hashes(nodes: Column) -> Column:
        return F.array_join(F.transform(nodes, lambda node: node.hash), "")
    return F.array(F.struct(hashes(F.slice(run, F.lit(1), place)).alias("before"),
                            hashes(F.slice(run, place + 2, F.lit(2**WIDTH_BITS))).alias("after")))


def _next_level(parents: Column, hashed: Column) -> Column:
    """The nodes below ``parents``, each with its path; ``hashed`` tells whether their run was hashed or passed up as it was."""
    return F.flatten(F.transform(parents, lambda parent: F.transform(parent.below, lambda node, place: F.struct(
        node.below.alias("below"),
        F.when(hashed, F.concat(_siblings(parent.below, place), parent.path)).otherwise(parent.path).alias("path")))))


def _opened(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, below, path, roots) for each node of the blocks, whose own path and roots are in ``above``."""
    both = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block").agg(
        *(F.first(c, ignorenulls=True).alias(c) for c in ("n", "top", "path", "roots")))
    nodes = F.array(F.struct(F.col("top.below").alias("below"), "path"))
    for k in reversed(range(BLOCK_LEVELS)):
        nodes = _next_level(nodes, F.col("n") > 2 ** (WIDTH_BITS * k))
    return both.select("tree", "roots", F.explode(nodes).alias("node")).select("tree", "node.below", "node.path", "roots")


def _proved(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, below, path, roots) for each leaf; ``above`` has what lies over each tree."""
    tops = tiers[-1].select("tree", "block", F.array("top.hash").alias("own"))
    above = above.select("tree", F.lit(0).cast("long").alias("block"), "path", "roots").unionByName(tops, allowMissingColumns=True).groupBy(
        "tree", "block").agg(F.first("path", ignorenulls=True).alias("path"),
                             F.concat(F.first("own", ignorenulls=True), F.first("roots", ignorenulls=True)).alias("roots"))
    for blocks in reversed(tiers[1:]):
        above = _opened(blocks, above).withColumnRenamed("below", "block")
    return _opened(tiers[0], above)


def merkle_proofs(docs: DataFrame, leaf: Column, id_col: str = "doc_id", source_col: str = "source", **extra: Column) -> DataFrame:
    """Per row: the id, its ``leaf``, the ``path`` of siblings up to the root, ``subroot``, ``root``, and the columns in ``extra``.

    Leaves ascend by id in each source, and sources by their bytes; a null id or source comes first.  Rows with
    equal ids are ordered by their leaf, so the root does not depend on how rows are stored.  A step of
    a path has the hashes ``before`` and ``after`` the node, laid end to end.  A lone leaf is its
    source's subroot.  An empty table has no root and gives an empty result.
    """
    spark = docs.sparkSession
    # Null sources become the smallest text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf.alias("hash"),
                       F.struct(F.lit(True).alias("_"), *(c.alias(name) for name, c in extra.items())).alias("extra"))
    tiers = _tiers(_ranked(rows, ["id", "hash"]).select("tree", "pos", "n", "hash", F.struct("id", "hash", "extra").alias("below")))
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("below"), "top.hash")
    sources = _tiers(_ranked(subroots, ["below"]))
    nothing = spark.range(1).select(F.lit("").alias("tree"), F.array().cast(f"array<{_STEP}>").alias("path"), F.array().cast("array<string>").alias("roots"))
    over = _proved(sources, nothing).select(F.col("below").alias("tree"), "path", "roots")
    found = _proved(tiers, over)
    return found.filter("below is not null").select(
        F.col("below.id").alias(id_col), F.col("below.hash").alias("leaf"), "path", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"),
        *(F.col(f"below.extra.{name}").alias(name) for name in extra))


def document_manifest(spark: SparkSession, tables_path: str) -> DataFrame:
    """Proofs for every document, and whether they expose a text whose capitals were lost.

    A fifth of the documents, chosen by a checksum of their id, is checked with a text in lower case.
    """
    docs = spark.read.parquet(f"{tables_path}/documents.parquet")

    def leaf(text: Column) -> Column:
        return leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf(lowered))
    proofs = merkle_proofs(docs, leaf(F.col("text")), altered=altered)
    folded = fold(F.coalesce("altered", "leaf"), F.col("path"))
    return proofs.select("doc_id", "leaf", "subroot", "root", path_hash(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
