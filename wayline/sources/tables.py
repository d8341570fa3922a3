"""Loading the project's Parquet tables by name.

Each table lives at ``<folder>/<name>.parquet``. Readers select only the
columns a job needs so Parquet column pruning and filter pushdown reach the
scan, and copies of a record (rows re-sent by the producers) are removed on
each table's natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Natural key of each table: rows equal on it are copies of one record.
#: ``None`` means the whole row is the key.
RECORD_KEYS: dict[str, list[str] | None] = {
    "ride_events": ["ride_id", "is_start"],
    "ride_fares": ["ride_id"],
    "taxi_requests": ["query_id"],
    "car_readings": ["id"],
    "bike_trips": ["trip_id"],
    "bike_stations": ["station_id"],
    "posts": ["id"],
    "languages": None,
    "trades": None,
    "customer_versions": None,
    "shape_items": ["seq"],
    "shape_rules": ["rule_id"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


#: Column holding when a row reached the system, for tables sent as a log.
ARRIVAL_COLUMN = "arrival_ts"


def distinct_records(df: DataFrame, name: str) -> DataFrame:
    """Drop copies of a record of table ``name`` (one row per natural key).

    For tables sent as a log the earliest-arriving copy wins, so a re-send
    whose content differs (a producer fault) never changes the result from
    run to run. Each column is taken with ``min_by(column, arrival_ts)``:
    fixed-width columns keep a hash aggregate with map-side combine, and the
    shuffle is on the key only.
    """
    key = RECORD_KEYS[name]
    if not key:
        return df.dropDuplicates()
    if ARRIVAL_COLUMN not in df.columns:
        return df.dropDuplicates(key)
    rest = [c for c in df.columns if c not in key]
    picked = [
        (F.min(c) if c == ARRIVAL_COLUMN else F.min_by(c, ARRIVAL_COLUMN)).alias(c) for c in rest
    ]
    return df.groupBy(*key).agg(*picked).select(*df.columns)


def read_records(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` with copies removed.

    ``columns`` must include the natural key; it is added when missing.
    """
    key = RECORD_KEYS[name]
    if columns is None or not key:
        return distinct_records(read_table(spark, folder, name, columns), name)
    wanted = list(dict.fromkeys(list(key) + list(columns)))
    extra = [ARRIVAL_COLUMN] if ARRIVAL_COLUMN not in wanted and _has_arrival(name) else []
    records = distinct_records(read_table(spark, folder, name, wanted + extra), name)
    return records.select(*wanted)


def _has_arrival(name: str) -> bool:
    return name in ARRIVAL_TABLES


#: Tables that carry an arrival time.
ARRIVAL_TABLES = {"ride_events", "ride_fares", "taxi_requests", "car_readings", "trades", "customer_versions"}
