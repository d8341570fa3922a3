"""An exact histogram of document lengths in tokens.

Documents are encoded once and counted per length. Running sums over that
histogram then answer, for every context limit, how many documents fit, how
many tokens there are, and how many are left when documents are cut at the
limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.llm.common import documents
from wayline.llm.tokens import WordTokenizer, tokenizer_path
from wayline.llm.words import slices


def lengths(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``length, documents``: how many documents have each number of tokens.

    A null text counts as an empty one, of length 0. Each batch is counted
    before it leaves Python, so a task sends one row per length at most.
    """
    path = tokenizer or tokenizer_path()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(path)
        for rows in slices(batches):
            _, offsets = encoder.encode(rows.column("text"))
            length, number = np.unique(np.diff(offsets), return_counts=True)
            yield pa.RecordBatch.from_pydict({"length": length, "documents": number})

    counted = docs.select("text").mapInArrow(count, "length long, documents long")
    return counted.groupBy("length").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """Per length in the histogram, taken as a context limit: documents of
    that length, documents and share of all up to it (the quantile), documents
    and tokens beyond it, all tokens, and tokens left after cutting at it.

    The windows run over one row per length, which the longest document
    bounds, however many documents there are.
    """
    tokens = F.col("length") * F.col("documents")
    up_to = Window.orderBy("length")
    beyond = up_to.rowsBetween(1, Window.unboundedFollowing)
    everything = Window.partitionBy()
    longer = F.coalesce(F.sum("documents").over(beyond), F.lit(0))
    return histogram.select(
        "length",
        "documents",
        F.sum("documents").over(up_to).alias("documents_up_to"),
        (F.sum("documents").over(up_to) / F.sum("documents").over(everything)).alias("quantile"),
        longer.alias("documents_beyond"),
        F.coalesce(F.sum(tokens).over(beyond), F.lit(0)).alias("tokens_beyond"),
        F.sum(tokens).over(everything).alias("total_tokens"),
        (F.sum(tokens).over(up_to) + F.col("length") * longer).alias("truncated_tokens"),
    )


def tokens_under(limits: DataFrame, limit: int) -> DataFrame:
    """Total tokens when documents are cut at ``limit``, which need not be a
    length in the histogram; 0 for an empty one."""
    below = F.coalesce(F.sum(F.when(F.col("length") <= limit, F.col("length") * F.col("documents"))), F.lit(0))
    above = F.coalesce(F.sum(F.when(F.col("length") > limit, F.col("documents"))), F.lit(0))
    return limits.agg((below + above * limit).alias("tokens"))


def token_lengths_job(spark: SparkSession, folder: str) -> DataFrame:
    """The histogram with its answers for every context limit."""
    return context_limits(lengths(documents(spark, folder)))
