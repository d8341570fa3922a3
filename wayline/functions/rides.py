"""Per-row expressions over ride events.

A ride is two rows, START and END, sharing ``ride_id``. A START's own time
is ``start_time`` and its place the pick-up; an END's are ``end_time`` and
the drop-off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RIDE_COLUMNS = [
    "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat",
    "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id",
]

FARE_COLUMNS = [
    "ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare",
]

#: The fixed schemas of ride events and fares as they arrive.
RIDE_SCHEMA = (
    "ride_id BIGINT, is_start BOOLEAN, start_time TIMESTAMP, end_time TIMESTAMP, start_lon FLOAT, start_lat FLOAT, "
    "end_lon FLOAT, end_lat FLOAT, passenger_cnt SMALLINT, taxi_id BIGINT, driver_id BIGINT, arrival_ts TIMESTAMP"
)
FARE_SCHEMA = (
    "ride_id BIGINT, taxi_id BIGINT, driver_id BIGINT, start_time TIMESTAMP, payment_type STRING, "
    "tip FLOAT, tolls FLOAT, total_fare FLOAT, arrival_ts TIMESTAMP"
)


def event_time() -> Column:
    return F.when(F.col("is_start"), F.col("start_time")).otherwise(F.col("end_time"))


def event_lon() -> Column:
    return F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon"))


def event_lat() -> Column:
    return F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat"))


def micros_between(start: str = "start_time", end: str = "end_time") -> Column:
    """Signed ``end - start`` in microseconds."""
    return F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))


def duration_ms(start: str = "start_time", end: str = "end_time") -> Column:
    """Signed ``end - start`` in whole milliseconds (BIGINT), truncated toward zero."""
    return (micros_between(start, end) / F.lit(1000)).cast("bigint")


def duration_s(start: str = "start_time", end: str = "end_time") -> Column:
    """Signed ``end - start`` in whole seconds (BIGINT), truncated toward zero."""
    return (micros_between(start, end) / F.lit(1000000)).cast("bigint")
