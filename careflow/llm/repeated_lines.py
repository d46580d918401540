"""Lines that many documents share, found batch by batch against sorted runs of the lines seen before.

Documents come in batches, those with the largest ids first.  A *run* is a table of line digests,
bucketed and sorted by digest, each with the document that holds the line.  A new batch is
merge-anti-joined with all runs: lines that no run has are new, and become a run of their own.  Every
other holder of a line is written down as a *repeat*.  When a level has gathered :data:`FANOUT` runs, they are
compacted into one run of the next level, so that a batch meets few runs however many came before it.
The runs are bucketed, so they are never shuffled again.

A line whose repeats lie in two documents or more has at least three holders and goes from all of
them but the first.  No join is on the digest alone, so that a line in every document burdens no task.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.session import run_dir

#: Shorter lines stay, however common they are.
MIN_CHARS = 20
BATCHES = 6
FANOUT = 4
BLANKS = " \t\n\x0b\x0c\r"
_LOWEST = -(2**63)


def _key(line: Column) -> Column:
    """A line as it is compared: without blanks at its ends and without regard to the case of A-Z."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _digest(key: Column) -> Column:
    return F.unhex(F.md5(key))


class LineRuns:
    """The lines of all batches so far, as levels of sorted runs in the shared work folder."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT):
        self.spark = spark
        self.fanout = fanout
        self.levels: list[list[str]] = [[]]
        self._folder = run_dir(spark, "line_runs")
        self._name = f"careflow_lines_{uuid.uuid4().hex}"
        self._made = 0

    def add(self, holders: DataFrame) -> DataFrame:
        """Take in the (line, doc) rows of a batch; return those that repeat a line of an earlier batch or larger doc."""
        self._compact()
        new = holders.groupBy("line").agg(F.max("doc").alias("doc"))
        for run in (run for level in self.levels for run in level):
            new = new.join(self.spark.table(run).select("line"), "line", "left_anti")
        self.levels[0].append(self._write(new))
        return holders.join(self.spark.table(self.levels[0][-1]), ["line", "doc"], "left_anti")

    def close(self) -> None:
        """Forget the runs' table names; their files stay until the work folder is cleared."""
        for run in (run for level in self.levels for run in level):
            self.spark.sql(f"DROP TABLE {run}")
        self.levels = [[]]

    def _write(self, lines: DataFrame) -> str:
        self._made += 1
        name = f"{self._name}_{self._made}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (lines.repartition(buckets, "line").write.bucketBy(buckets, "line").sortBy("line")
         .option("path", f"{self._folder}/{self._made}").saveAsTable(name))
        return name

    def _compact(self) -> None:
        """Merge each full level into one run of the next; runs share no line, so nothing has to be counted again."""
        for number, level in enumerate(self.levels):
            if len(level) < self.fanout:
                break
            merged = self.spark.table(level[0])
            for run in level[1:]:
                merged = merged.unionByName(self.spark.table(run))
            if number + 1 == len(self.levels):
                self.levels.append([])
            self.levels[number + 1].append(self._write(merged))
            for run in level:
                self.spark.sql(f"DROP TABLE {run}")
            self.levels[number] = []


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                   batches: int = BATCHES) -> DataFrame:
    """(doc, line digest) for every line that its document has to give up; a null id is the lowest one."""
    spark = docs.sparkSession
    folder = run_dir(spark, "repeated_lines")
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(_LOWEST))
    ids = docs.select(doc.alias("doc"))
    # Where batches are cut changes how the work is dealt out, not the result.
    cuts = sorted(set(ids.approxQuantile("doc", [k / batches for k in range(1, batches)], 0.01))) if batches > 1 else []
    batch = sum(((F.col("doc") <= int(cut)).cast("int") for cut in cuts), F.lit(0))
    keys = docs.select(doc.alias("doc"), F.explode(F.split(text_col, "\n", -1)).alias("line")).withColumn("line", _key(F.col("line")))
    lines = keys.filter(F.char_length("line") >= min_chars).select(_digest(F.col("line")).alias("line"), "doc", batch.alias("batch"))
    lines.write.partitionBy("batch").parquet(f"{folder}/lines")

    runs = LineRuns(spark)
    holders = spark.read.schema("line binary, doc long, batch int").parquet(f"{folder}/lines")
    for number in range(len(cuts) + 1):
        runs.add(holders.filter(F.col("batch") == number).select("line", "doc")).write.parquet(f"{folder}/repeats/{number}")
    runs.close()
    repeats = spark.read.schema("line binary, doc long").parquet(*(f"{folder}/repeats/{k}" for k in range(len(cuts) + 1)))
    # A line with one repeat has two holders only, and stays in both.
    pairs = repeats.groupBy("line").agg(F.min("doc").alias("doc"), F.max("doc").alias("_last")).filter("doc = _last").drop("_last")
    return repeats.join(pairs, ["line", "doc"], "left_anti")


def _cut(docs: DataFrame, id_col: str, text_col: str, min_chars: int, batches: int) -> DataFrame:
    """(row, text, n_lines, n_dropped): each row as it came, its remaining text, and its lines."""
    drops = repeated_lines(docs, id_col, text_col, min_chars, batches).groupBy("doc").agg(F.collect_set("line").alias("drops"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(_LOWEST)).alias("doc"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = F.split("text", "\n", -1)
    stays = F.filter(lines, lambda line: (F.char_length(_key(line)) < min_chars) | ~F.array_contains("drops", _digest(_key(line))))
    found = rows.join(drops, "doc", "left").withColumn("stays", F.when(F.col("drops").isNotNull(), stays))
    n_lines = F.size(lines).cast("long")
    return found.select("row", F.when(F.col("stays").isNull(), F.col("text")).otherwise(F.array_join("stays", "\n")).alias("text"),
                        n_lines.alias("n_lines"), F.coalesce(n_lines - F.size("stays"), F.lit(0)).cast("long").alias("n_dropped"))


def cut_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
              batches: int = BATCHES) -> DataFrame:
    """Per row of ``docs``: the id, the remaining ``text``, ``n_lines`` before the cut and ``n_dropped``.

    Lines of at least ``min_chars`` characters that three documents or more hold go from all but the
    one with the largest id, where all copies stay.  Null and empty texts are one empty line, which
    stays.  Rows with equal ids count as one document, and so do all rows without an id, which rank
    below all others.  An empty table gives an empty result.
    """
    return _cut(docs, id_col, text_col, min_chars, batches).select(F.col(f"row.{id_col}").alias(id_col), "text", "n_lines", "n_dropped")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with all their columns, without the lines that :func:`cut_lines` drops; null texts stay null."""
    cut = _cut(docs, id_col, text_col, MIN_CHARS, BATCHES)
    text = F.when(F.col(f"row.{text_col}").isNotNull(), F.col("text"))
    return cut.select(*(text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def document_lines(spark: SparkSession, tables_path: str) -> DataFrame:
    """What is left of every text of ``documents``, as a digest."""
    return cut_lines(spark.read.parquet(f"{tables_path}/documents.parquet")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
