"""How late rows arrive, to choose how long stream jobs wait for stragglers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.rides import event_time
from wayline.sources.tables import read_table

#: Columns that give the event time of each table sent as a log of timed rows.
TIME_COLUMNS = {
    "ride_events": ["is_start", "start_time", "end_time"],
    "ride_fares": ["start_time"],
    "car_readings": ["ts"],
    "trades": ["ts"],
    "customer_versions": ["ts"],
}
#: Percentiles are off by at most one in so many rows.
ACCURACY = 10_000


def arrival_delays(rows: DataFrame, source: str, time: Column) -> DataFrame:
    """``source, delay`` in seconds of each row, negative where a row arrives
    before its event time."""
    return rows.select(F.lit(source).alias("source"), ((F.unix_micros("arrival_ts") - F.unix_micros(time)) / 1e6).alias("delay"))


def arrival_delay_report(delays: DataFrame) -> DataFrame:
    """Rows, median, 99th percentile and greatest delay per source. Tasks send
    sketches of bounded size, never rows."""
    return delays.groupBy("source").agg(
        F.count("*").alias("n"),
        F.percentile_approx("delay", 0.5, ACCURACY).alias("p50_s"),
        F.percentile_approx("delay", 0.99, ACCURACY).alias("p99_s"),
        F.max("delay").alias("max_s"),
    )


def arrival_delay_report_job(spark: SparkSession, folder: str) -> DataFrame:
    parts = [
        arrival_delays(
            read_table(spark, folder, name, [*columns, "arrival_ts"]), name,
            event_time() if "is_start" in columns else F.col(columns[0]))
        for name, columns in TIME_COLUMNS.items()
    ]
    return arrival_delay_report(reduce(DataFrame.unionByName, parts))
