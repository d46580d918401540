"""Quality rules whose cutoffs adapt to the language and source of a document.

Each document gets rates such as symbols per word.  A mergeable quantile sketch of every rate
is kept per language and source: how many documents fall into each of a row of cells that grow by
:data:`CELL_GROWTH`.  Sketches merge by adding counts, so every run gives the same ones.  Their quartiles give the range in which the rate is usual there,
and a document outside of that range fails.  Small sources are judged by their own ranges too, so that
the habits of large ones don't decide about them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careflow.llm.text_features import text_counts
from careflow.session import reliable_checkpointer

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: How many interquartile ranges beyond a quartile are still usual.
REACH = 4.0
#: Quartiles are this close to the exact ones, as a factor.
CELL_GROWTH = 1.02
#: Rates as (count, of which count), and how far beyond a quartile each may lie however narrow the range is.
RATES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.15),
    "chars_per_word": ("word_chars", "n_words", 5.0),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.5),
    "repeated_words": ("n_repeat_words", "n_words", 0.15),
    "capitals": ("n_upper", "word_chars", 0.15),
    "exclaims_per_word": ("n_exclaims", "n_words", 0.10),
}


def _rate(name: str) -> Column:
    count, whole, _ = RATES[name]
    return F.try_divide(count, whole)


def usual_ranges(rated: DataFrame) -> DataFrame:
    """Per (lang, source): ``low_<rate>`` and ``high_<rate>`` for every rate."""
    group = ["lang", "source", "name"]
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("name"), F.col(r).alias("rate")) for r in RATES))).alias("one")
    # The lowest cell is for zero.
    cell = F.when(F.col("one.rate") > 0, F.ceil(F.log("one.rate") / math.log(CELL_GROWTH))).otherwise(F.lit(-(10**6)))
    cells = rated.select("lang", "source", each).filter("one.rate is not null").groupBy(
        "lang", "source", "one.name", cell.cast("int").alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy(*group).orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("n").over(upto) / F.sum("n").over(Window.partitionBy(*group))
    value = F.when(F.col("cell") == -(10**6), F.lit(0.0)).otherwise(F.pow(F.lit(CELL_GROWTH), F.col("cell")))
    quartiles = cells.select(*group, value.alias("value"), share.alias("share")).groupBy(*group).agg(
        *(F.min(F.when(F.col("share") >= q, F.col("value"))).alias(edge) for edge, q in (("low", 0.25), ("high", 0.75))))
    ranges: list[Column] = []
    for rate, (_, _, slack) in RATES.items():
        spread = F.greatest(REACH * (F.col("high") - F.col("low")), F.lit(slack))
        own = F.col("name") == rate
        ranges += [F.max(F.when(own, F.col("low") - spread)).alias(f"low_{rate}"), F.max(F.when(own, F.col("high") + spread)).alias(f"high_{rate}")]
    return reliable_checkpointer(rated.sparkSession)(quartiles.groupBy("lang", "source").agg(*ranges))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per document: the id, its counts, ``base_failed`` and ``kept``.

    A document fails at once with under 10 words, or with over a fifth of its words in repeated
    passages.  All others are kept if every rate lies in the usual range of their language and
    source; only they form the ranges.  Null languages and sources are groups of their own.  Null
    and empty texts have no words and fail.  Repeated rows count as often as they occur.
    """
    spark: SparkSession = docs.sparkSession
    counted = text_counts(docs, F.col(text_col), id=F.col(id_col), lang=F.col(lang_col), source=F.col(source_col))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = reliable_checkpointer(spark)(counted.withColumn("base_failed", failed))
    passed = counted.filter(~F.col("base_failed")).select("lang", "source", *(_rate(r).alias(r) for r in RATES))
    ranges = usual_ranges(passed).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = counted.join(ranges, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for rate in RATES:
        usual &= _rate(rate).between(F.col(f"low_{rate}"), F.col(f"high_{rate}"))
    return joined.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), F.lit(False)).otherwise(F.coalesce(usual, F.lit(False))).alias("kept"))


def document_quality_rules(spark: SparkSession, tables_path: str) -> DataFrame:
    """The rules over the whole ``documents`` table."""
    return quality_rules(spark.read.parquet(f"{tables_path}/documents.parquet"))
