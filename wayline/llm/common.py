"""Shared pieces: reading documents, written intermediate tables, SQL helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.session import scratch_path
from wayline.sources.tables import read_table

#: Characters that separate words: space, tab, newline, vertical tab, form
#: feed and carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return read_table(spark, folder, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Cuts the lineage: a lost executor costs only the tasks that read its
    output, and the planner learns the table's real size, so a small table is
    broadcast and a large one is shuffled.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def same(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right)
