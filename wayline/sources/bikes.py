"""Bike-share trip and station exports.

Trips come as CSV with a header and eleven fields; dates use ``M/d/yyyy H:m``
without zero padding and are read as UTC instants. Rows whose fields do not
parse are set aside in a quarantine frame instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

#: Trip export layout (header names are ignored; fields are positional).
TRIP_CSV_SCHEMA = StructType([
    StructField("trip_id", StringType()),
    StructField("duration", StringType()),
    StructField("start_date", StringType()),
    StructField("start_station", StringType()),
    StructField("start_terminal", StringType()),
    StructField("end_date", StringType()),
    StructField("end_station", StringType()),
    StructField("end_terminal", StringType()),
    StructField("bike_id", StringType()),
    StructField("subscription_type", StringType()),
    StructField("zip_code", StringType()),
])

#: Station list layout.
STATION_CSV_SCHEMA = StructType([
    StructField("station_id", LongType()),
    StructField("name", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("dock_count", IntegerType()),
    StructField("landmark", StringType()),
    StructField("installation", StringType()),
])

TRIP_DATE_PATTERN = "M/d/yyyy H:m"

TRIP_COLUMNS = [
    "trip_id", "duration", "start_time", "start_station", "start_terminal", "end_time",
    "end_station", "end_terminal", "bike_id", "subscription_type", "zip_code",
]


def parse_trip_date(c: str) -> F.Column:
    """Parse an export date as a UTC instant, null when it does not match."""
    return F.try_to_timestamp(F.col(c), F.lit(TRIP_DATE_PATTERN))


def _csv_reader(spark: SparkSession, schema: StructType):
    # Empty fields stay empty strings: only an unquoted absent value is null.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("emptyValue", "")
        .option("nullValue", "\u0000")
    )


def type_trips(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type raw string trip fields. Returns ``(trips, quarantine)``.

    A row goes to the quarantine when a number or a date does not parse.
    """
    typed = raw.select(
        F.col("trip_id").try_cast("bigint").alias("trip_id"),
        F.col("duration").try_cast("int").alias("duration"),
        parse_trip_date("start_date").alias("start_time"),
        F.col("start_station"),
        F.col("start_terminal").try_cast("bigint").alias("start_terminal"),
        parse_trip_date("end_date").alias("end_time"),
        F.col("end_station"),
        F.col("end_terminal").try_cast("bigint").alias("end_terminal"),
        F.col("bike_id").try_cast("bigint").alias("bike_id"),
        F.col("subscription_type"),
        F.col("zip_code"),
        F.struct(*[F.col(c) for c in raw.columns]).alias("_raw"),
    )
    ok = F.lit(True)
    for c in ["trip_id", "duration", "start_time", "start_terminal", "end_time", "end_terminal", "bike_id"]:
        ok = ok & F.col(c).isNotNull()
    typed = typed.withColumn("_ok", ok)
    trips = typed.where("_ok").select(*TRIP_COLUMNS).dropDuplicates(["trip_id"])
    quarantine = typed.where(~F.col("_ok")).select("_raw.*")
    return trips, quarantine


def ingest_bike_trips(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read trip CSV exports at ``path`` into typed trips plus a quarantine.

    Header lines are dropped; copies of a trip (same ``trip_id``) count once.
    """
    # The CSV reader gives null for a field with nothing in it, quoted or not.
    raw = _csv_reader(spark, TRIP_CSV_SCHEMA).csv(path).na.fill("")
    # A repeated header inside a file reads as a row whose first field is the
    # header text: it is not a trip.
    raw = raw.where(F.col("trip_id") != F.lit("trip_id"))
    return type_trips(raw)


def ingest_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read the station CSV list; ``notes`` is always null."""
    df = _csv_reader(spark, STATION_CSV_SCHEMA).csv(path)
    return df.withColumn("notes", F.lit(None).cast("string"))


def ingest_languages(spark: SparkSession, path: str) -> DataFrame:
    """Read the language CSV list (header ``name``) and lower-case every name."""
    df = spark.read.option("header", True).option("emptyValue", "").schema("name STRING").csv(path)
    return df.select(F.lower("name").alias("name"))
