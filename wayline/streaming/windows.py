"""Windowed answers kept by a stream, emitted when complete and corrected later.

Each micro-batch reduces its new records to partial counts or sums per window
and adds those to a table; the records themselves are not stored. Partial
results add up, so a record that comes late still counts.

After each micro-batch the answers of some windows are emitted: of those that
the watermark has just passed, and of passed ones that late records changed.
The newest answer of a window counts. Every batch writes a folder of its own
and writes the same again when it is repeated after a failure.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.sources.tables import ARRIVAL_COLUMN, RECORD_KEYS
from wayline.streaming.runtime import drain, use_rocksdb_state

#: Seconds by which the watermark stays behind the latest event time.
ALLOWANCE_SECONDS = 60

Step = Callable[[DataFrame], DataFrame]


def first_seen(records: DataFrame, name: str) -> DataFrame:
    """A stream of the ``records`` of table ``name`` that marks copies.

    State remembers when a key first came. In each micro-batch, keys that are
    new have ``is_new``; of copies in one batch the first to arrive counts.
    Keys never expire, so a copy is known however late it is sent again.
    """
    use_rocksdb_state(records.sparkSession)
    key = RECORD_KEYS[name]
    rest = [c for c in records.columns if c not in key]
    timed = records.withColumn("now", F.current_timestamp())  # the same for all rows of a micro-batch
    seen = timed.groupBy(*key).agg(F.min_by(F.struct(*rest), ARRIVAL_COLUMN).alias("r"), F.min("now").alias("first"), F.max("now").alias("last"))
    return seen.select(*key, "r.*", (F.col("first") == F.col("last")).alias("is_new")).select(*records.columns, "is_new")


def run_new_records(records: DataFrame, name: str, step: Step, out: str, trigger_seconds: float | None = None) -> StreamingQuery:
    """Append ``step`` of the new records of each micro-batch to the table ``out``."""

    def add(batch: DataFrame, number: int) -> None:
        step(batch.filter("is_new").drop("is_new")).write.mode("overwrite").parquet(f"{out}/table/batch={number}")

    return drain(first_seen(records, name).writeStream.outputMode("update").foreachBatch(add), f"{out}/_checkpoint", trigger_seconds)


def appended(spark: SparkSession, out: str, part: str = "table") -> DataFrame:
    """All rows that micro-batches have added under ``out``."""
    return spark.read.parquet(f"{out}/{part}").drop("batch")


@dataclass(frozen=True)
class Windowed:
    """An answer per window, from partial results per pane.

    A pane is the time between two starts of windows, and a window ends with
    its last one of ``panes``. ``partial`` turns records into rows with
    ``pane_end``, ``latest`` (event time) and values that add up; ``answer``
    turns such rows into rows with ``window_end``.
    """

    partial: Step
    answer: Step
    panes: int = 1
    pane_seconds: int = 0

    def window_ends(self) -> Column:
        """Ends of the windows that a pane belongs to."""
        return F.transform(F.sequence(F.lit(0), F.lit(self.panes - 1)), lambda k: F.timestamp_micros(F.unix_micros("pane_end") + k * self.pane_seconds * 1_000_000))


def run_windows(records: DataFrame, name: str, job: Windowed, out: str, trigger_seconds: float | None = None) -> StreamingQuery:
    """Keep the windowed answers of ``job`` over a stream of table ``name``."""
    spark = records.sparkSession

    def add(batch: DataFrame, number: int) -> None:
        job.partial(batch.filter("is_new")).write.mode("overwrite").parquet(f"{out}/partial/batch={number}")
        rows = spark.read.parquet(f"{out}/partial").filter(F.col("batch") <= number)
        allowance = F.expr(f"INTERVAL {ALLOWANCE_SECONDS} SECONDS")
        before, now = rows.agg(F.max(F.when(F.col("batch") < number, F.col("latest"))) - allowance, F.max("latest") - allowance).first()
        if now is None:
            return
        ends = rows.select("batch", F.explode(job.window_ends()).alias("window_end")).filter(F.col("window_end") <= F.lit(now))
        due = F.col("batch") == number
        if before is not None:
            due |= F.col("window_end") > F.lit(before)
        ends = ends.filter(due).select("window_end").distinct()
        job.answer(rows).join(ends, "window_end", "left_semi").write.mode("overwrite").parquet(f"{out}/answers/batch={number}")

    return drain(first_seen(records, name).writeStream.outputMode("update").foreachBatch(add), f"{out}/_checkpoint", trigger_seconds)


def complete_answers(spark: SparkSession, out: str) -> DataFrame:
    """The newest answer of each window that the watermark has passed."""
    rows = spark.read.parquet(f"{out}/answers")
    newest = rows.groupBy("window_end").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["window_end", "batch"], "left_semi").drop("batch")


def answers_so_far(spark: SparkSession, job: Windowed, out: str) -> DataFrame:
    """The answer of every window, complete or not, by all records read."""
    return job.answer(spark.read.parquet(f"{out}/partial"))
