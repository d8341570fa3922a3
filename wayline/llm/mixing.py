"""Mix document sources to target weights by repeating documents.

Words are summed per source, each source gets a target share of the mix, and
the ratio of target to size is the source's repetition rate. A document is
taken ``floor(rate)`` times, plus once more when a number in [0, 1) hashed
from its id falls below the fraction of the rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.llm.common import WORD, documents, same, written

#: Weights given to the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the whole mix as a share of all words.
MIX_SHARE = 1.5
#: Most times that a source (and so a document) may be taken.
MAX_RATE = 2
SEED = 20_240_304


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, max_rate: int = MAX_RATE) -> DataFrame:
    """One row per source: ``source, source_size, target`` in words.

    A target above ``max_rate`` times its source's size is cut to that limit
    and the excess goes to the other sources by weight. With sources ordered
    by limit over weight, the ones at their limit come first, so one running
    sum finds the common level ``target / weight`` of the rest. The windows
    run over one short row per source, never over documents.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.array(*map(F.lit, weights))[(place - 1) % len(weights)].cast("double")
    limits = sizes.select("*", weight.alias("weight"), (F.col("source_size") * F.lit(float(max_rate))).alias("limit"))
    full_at = F.col("limit") / F.col("weight")
    order = Window.orderBy(full_at, F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - spent) / open_weight
    leveled = limits.withColumn("level", F.when(level <= full_at, level))
    target = F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight"))
    return leveled.select("source", "source_size", target.alias("target"))


def with_copies(docs: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """``doc`` (the whole row), ``size``, ``source_size``, ``target`` and
    ``copies``, the number of times the mix takes the document.

    A null text has size 0; a null source is a source of its own, last in
    order. Repeated rows are decided alike. The table of sources is written
    first, so it is broadcast when small and joined by shuffle otherwise.
    """
    targets = written(source_targets(docs, **shares), "source-targets").withColumnRenamed("source", "target_source")
    rows = docs.select(F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc.doc_id"), F.col("size")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")
    joined = rows.join(targets, same(F.col("doc.source"), F.col("target_source")), "left")
    return joined.select("doc", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """The mix: rows of ``docs`` with their columns, repeated as often as taken."""
    taken = with_copies(docs, seed, **shares).filter("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's size and target, and the words taken."""
    docs = documents(spark, folder).select("doc_id", "text", "source")
    return with_copies(docs).select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
