"""Streams whose answers depend on the order of records, such as running
sums, last versions or waiting items.

Records carry ``at``, their place in the order (event time in microseconds, or
a sequence number), and ``side``, the source that they come from. A job is one
step: given the rows at hand and the watermark, it answers the rows up to the
watermark and says which rows later answers still need. Those rows, a small
table per micro-batch, are the state. The step is a DataFrame plan, so the
records of one busy key spread over many tasks.

A record at or behind the watermark is late. The answers of its key can no
longer stand, so when the result is read they are taken anew from the log of
that key's records; all other answers are read as they were written.

Every micro-batch writes folders of its own and writes the same again when it
is repeated after a failure, so stops and restarts change nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.streaming.runtime import drain

#: A watermark that no record reaches.
FOREVER = 2**62

#: ``(rows, watermark) -> (answers, rows still needed)``
Step = Callable[[DataFrame, int], tuple[DataFrame, DataFrame]]


def behind_watermark(rows: DataFrame, latest: int | None, allowance: int) -> DataFrame:
    """Mark rows at or behind the watermark that earlier batches have set."""
    return rows.withColumn("late", F.lit(False) if latest is None else F.col("at") <= latest - allowance)


@dataclass(frozen=True)
class InOrder:
    """A job over ordered records.

    ``key`` names the columns whose rows belong together; rows without a key
    belong to all keys. The watermark stays ``allowance`` behind the latest
    record of the slowest of the first ``sides`` sources; others, such as a
    stream of requests, don't hold it up. ``mark_late`` adds the column ``late``.
    """

    step: Step
    key: list[str] = field(default_factory=list)
    allowance: int = 0
    sides: int = 1
    mark_late: Callable[[DataFrame, int | None, int], DataFrame] = behind_watermark


def _latest(spark: SparkSession, out: str, number: int) -> dict[int, int]:
    """The greatest ``at`` of each side in batches up to ``number``."""
    return {r.side: r.at for r in spark.read.parquet(f"{out}/latest/batch={number}").collect()} if number >= 0 else {}


def _slowest(latest: dict[int, int], job: InOrder) -> int | None:
    return min(latest[side] for side in range(job.sides)) if latest.keys() >= set(range(job.sides)) else None


def _watermark(latest: dict[int, int], job: InOrder) -> int:
    slowest = _slowest(latest, job)
    return -FOREVER if slowest is None else slowest - job.allowance


def run_in_order(records: DataFrame, job: InOrder, out: str, trigger_seconds: float | None = None) -> StreamingQuery:
    """Answer the stream ``records`` under ``out``."""
    spark = records.sparkSession

    def add(batch: DataFrame, number: int) -> None:
        def write(rows: DataFrame, part: str) -> None:
            rows.write.mode("overwrite").parquet(f"{out}/{part}/batch={number}")

        before = _latest(spark, out, number - 1)
        slowest = _slowest(before, job)
        job.mark_late(batch, slowest, job.allowance).write.mode("overwrite").partitionBy("late").parquet(f"{out}/log/batch={number}")
        logged = _log(spark, out).filter(F.col("batch") == number)
        now = before | {r.side: max(r.at, before.get(r.side, r.at)) for r in logged.groupBy("side").agg(F.max("at").alias("at")).collect()}
        watermark = _watermark(now, job)
        rows = logged.filter("NOT late").drop("late", "batch")
        if number:
            rows = rows.unionByName(spark.read.parquet(f"{out}/state/batch={number - 1}"), allowMissingColumns=True)
        answers, needed = job.step(rows, watermark)
        write(answers, "answers")
        write(needed, "state")
        marks = F.array(*[F.struct(F.lit(side).alias("side"), F.lit(at).cast("long").alias("at")) for side, at in now.items()])
        write(spark.range(1).select(F.inline(marks)) if now else logged.select("side", "at").limit(0), "latest")

    return drain(records.writeStream.foreachBatch(add).outputMode("update"), f"{out}/_checkpoint", trigger_seconds)


def _log(spark: SparkSession, out: str) -> DataFrame:
    """All records read, from folders for late ones and others."""
    return spark.read.parquet(f"{out}/log").withColumn("late", F.col("late") == "true")


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    """Records that came at or behind the watermark."""
    return _log(spark, out).filter("late").drop("late", "batch")


def ordered_answers(spark: SparkSession, job: InOrder, out: str, complete: bool = True) -> DataFrame:
    """The answers by all records read so far. ``complete`` also answers rows
    that still wait for the watermark, as if no more records came."""
    answers = spark.read.parquet(f"{out}/answers")
    newest = spark.read.parquet(f"{out}/latest").agg(F.max("batch")).first()[0]
    found = answers.drop("batch")
    waiting = spark.read.parquet(f"{out}/state/batch={newest}")
    late = late_rows(spark, out)
    if job.key and not late.isEmpty():
        watermark = FOREVER if complete else _watermark(_latest(spark, out, newest), job)
        log = _log(spark, out).drop("late", "batch")
        for_all = F.concat(*[F.col(c).cast("string") for c in job.key]).isNull()
        keys = late.filter(~for_all).select(job.key).distinct()
        again = job.step(log.join(keys, job.key, "left_semi").unionByName(log.filter(for_all)), watermark)[0]
        found = found.join(keys, job.key, "left_anti").unionByName(again)
        waiting = waiting.join(keys, job.key, "left_anti")
        if not late.filter(for_all).isEmpty():
            others = log.filter(~for_all).join(keys, job.key, "left_anti")
            found = found.unionByName(job.step(others.unionByName(late.filter(for_all)), watermark)[0])
    if complete:
        found = found.unionByName(job.step(waiting, FOREVER)[0])
    return found.select(answers.drop("batch").columns)
