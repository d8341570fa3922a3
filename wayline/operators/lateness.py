"""Arrival-order watermarks for tables replayed as streams.

A log table records when each row arrived. Replaying it, the watermark seen
by a row is the largest event time among rows that arrived strictly before
it, minus the allowed delay. The running maximum is a bucketed scan over
arrival time, so no single task sees the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.scan import running_max, time_bucket

#: Width of the arrival-time buckets the running maximum is split into.
DEFAULT_BUCKET_SECONDS = 1


def with_arrival_watermark(
    df: DataFrame,
    delay_seconds: float,
    ts: str = "ts",
    arrival: str = "arrival_ts",
    tiebreak: str = "id",
    name: str = "watermark",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``name`` = max ``ts`` over rows that arrived strictly before this
    one, in ``(arrival, tiebreak)`` order, minus ``delay_seconds``; null for
    the first row."""
    out = running_max(
        df, [], [arrival, tiebreak], time_bucket(arrival, bucket_seconds), F.col(ts), "__max_before", inclusive=False
    )
    delay_us = int(round(delay_seconds * 1_000_000))
    return out.withColumn(
        name, F.timestamp_micros(F.unix_micros("__max_before") - F.lit(delay_us))
    ).drop("__max_before")


def is_late(ts: str = "ts", watermark: str = "watermark") -> F.Column:
    """A row is late when its time is at or behind its watermark."""
    return F.coalesce(F.col(ts) <= F.col(watermark), F.lit(False))
