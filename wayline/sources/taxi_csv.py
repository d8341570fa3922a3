"""Raw taxi exports: gzip CSV ride and fare lines, and one-line-per-trip files.

Lines are read as text and split by Spark expressions, so a bad line is kept
apart in a quarantine frame (with the reason) instead of failing the job.
Gzip files are not splittable: ``convert_to_parquet`` writes the parsed rows
once as Parquet so later jobs read them in parallel splits.

Ride lines: ``ride_id,START|END,event time,other time,start lon,start lat,
end lon,end lat,passengers,taxi,driver``. Fare lines: ``ride_id,taxi,driver,
start time,payment type,tip,tolls,total``. Times are ``yyyy-MM-dd HH:mm:ss``
in UTC; an empty field is a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.operators.broadcast import bounded_broadcast
from wayline.operators.scan import row_sequence, time_bucket
from wayline.session import scratch_path

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
RIDE_FIELD_COUNT, FARE_FIELD_COUNT, TRIP_FIELD_COUNT = 11, 8, 9
#: Seconds per bucket of the event numbering scan (bounds the largest task).
SEQUENCE_BUCKET_SECONDS = 1
#: Row bound for broadcasting the per-block line offsets.
BLOCK_BROADCAST_ROWS = 1_000_000


def _fields(lines: DataFrame) -> Column:
    return F.split(F.col("value"), ",", -1)


def _number(text: Column, kind: str, empty_as_zero: bool = False) -> tuple[Column, Column]:
    """``(value, ok)``: the parsed number; ok is false when a non-empty field
    does not parse, or when an empty field is not allowed."""
    value = F.when(text == "", F.lit(0).cast(kind) if empty_as_zero else F.lit(None).cast(kind)).otherwise(
        text.try_cast(kind)
    )
    ok = value.isNotNull() if empty_as_zero or kind != "float" else ((text == "") | value.isNotNull())
    return value, ok


def _time(text: Column) -> tuple[Column, Column]:
    value = F.try_to_timestamp(text, F.lit(TIME_FORMAT))
    return value, value.isNotNull()


def _split_good_bad(parsed: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    good = parsed.where("__ok").select(*columns)
    bad = parsed.where(~F.col("__ok")).select(F.col("value").alias("line"), F.col("__reason").alias("reason"))
    return good, bad


def parse_ride_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rides, quarantine)`` from text ``value`` ride lines. Empty
    coordinates read as 0; other empty numbers and times are errors."""
    f = _fields(lines)
    kind = f[1]
    own, own_ok = _time(f[2])
    other, other_ok = _time(f[3])
    ride_id, id_ok = _number(f[0], "bigint")
    coords = [_number(f[i], "float", empty_as_zero=True) for i in (4, 5, 6, 7)]
    passengers, p_ok = _number(f[8], "smallint")
    taxi, taxi_ok = _number(f[9], "bigint")
    driver, driver_ok = _number(f[10], "bigint")
    start = kind == "START"
    count_ok = F.size(f) == RIDE_FIELD_COUNT
    kind_ok = kind.isin("START", "END")
    fields_ok = id_ok & own_ok & other_ok & p_ok & taxi_ok & driver_ok
    for _, ok in coords:
        fields_ok = fields_ok & ok
    reason = (
        F.when(~count_ok, F.lit("field count")).when(~kind_ok, F.lit("kind")).when(~fields_ok, F.lit("field value"))
    )
    parsed = lines.select(
        "value",
        ride_id.alias("ride_id"),
        start.alias("is_start"),
        F.when(start, own).otherwise(other).alias("start_time"),
        F.when(start, other).otherwise(own).alias("end_time"),
        *[c.alias(n) for (c, _), n in zip(coords, ["start_lon", "start_lat", "end_lon", "end_lat"])],
        passengers.alias("passenger_cnt"),
        taxi.alias("taxi_id"),
        driver.alias("driver_id"),
        F.coalesce(count_ok & kind_ok & fields_ok, F.lit(False)).alias("__ok"),
        reason.alias("__reason"),
    )
    return _split_good_bad(parsed, RIDE_COLUMNS)


RIDE_COLUMNS = [
    "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat",
    "passenger_cnt", "taxi_id", "driver_id",
]
FARE_COLUMNS = ["ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare"]


def _fare_fields(f: Column, first: int, ride_id: Column, id_ok: Column) -> tuple[list[Column], Column]:
    """Fare columns from fields ``first..first+6`` (taxi .. total)."""
    taxi, taxi_ok = _number(f[first], "bigint")
    driver, driver_ok = _number(f[first + 1], "bigint")
    at, at_ok = _time(f[first + 2])
    amounts = [_number(f[first + i], "float", empty_as_zero=True) for i in (4, 5, 6)]
    ok = id_ok & taxi_ok & driver_ok & at_ok
    for _, a_ok in amounts:
        ok = ok & a_ok
    cols = [
        ride_id.alias("ride_id"), taxi.alias("taxi_id"), driver.alias("driver_id"), at.alias("start_time"),
        f[first + 3].alias("payment_type"),
        *[c.alias(n) for (c, _), n in zip(amounts, ["tip", "tolls", "total_fare"])],
    ]
    return cols, ok


def parse_fare_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(fares, quarantine)`` from text fare lines; empty amounts read as 0
    and an empty payment type as the empty string."""
    f = _fields(lines)
    ride_id, id_ok = _number(f[0], "bigint")
    count_ok = F.size(f) == FARE_FIELD_COUNT
    cols, ok = _fare_fields(f, 1, ride_id, id_ok)
    reason = F.when(~count_ok, F.lit("field count")).when(~ok, F.lit("field value"))
    parsed = lines.select("value", *cols, F.coalesce(count_ok & ok, F.lit(False)).alias("__ok"), reason.alias("__reason"))
    return _split_good_bad(parsed, FARE_COLUMNS)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of the files at ``path`` (gzip is read transparently)."""
    return spark.read.text(path)


def ingest_taxi_rides(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return parse_ride_lines(read_lines(spark, path))


def ingest_taxi_fares(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return parse_fare_lines(read_lines(spark, path))


def convert_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write parsed rows once as Parquet and read them back splittable."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- one-line-per-trip files, numbered by line ---------------------------------

def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of ``path`` with ``line`` = 1-based number across the files
    in name order.

    The text is read once and written with each line's place in its task. A
    block of a file is read in one piece, so a small table of the blocks' first
    places and line counts turns places into numbers without a sort."""
    lines = convert_to_parquet(spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__pos"),
    ), scratch_path(spark, "lines"))
    blocks = lines.groupBy("__file", "__block").agg(F.count("*").alias("__c"), F.min("__pos").alias("__first"))
    before = Window.orderBy("__file", "__block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("__c").over(before), F.lit(0)) - F.col("__first") + 1
    offsets = convert_to_parquet(blocks.select("__file", "__block", offset.alias("__o")), scratch_path(spark, "line-offsets"))
    joined = lines.join(bounded_broadcast(offsets, BLOCK_BROADCAST_ROWS), ["__file", "__block"])
    return joined.select((F.col("__o") + F.col("__pos")).alias("line"), "value")


def _wrong_field_count(lines: DataFrame, fields: int) -> DataFrame:
    """Numbered lines that do not have this many fields, with the reason."""
    count = F.size(F.split(F.col("value"), ",", -1))
    return lines.where(count != fields).select("line", "value", F.lit("field count").alias("reason"))


def trips_to_events(trips: DataFrame, bucket_seconds: int = SEQUENCE_BUCKET_SECONDS) -> tuple[DataFrame, DataFrame]:
    """``(events, quarantine)`` from numbered trip lines ``taxi,driver,pick-up,
    drop-off,passengers,start lon,start lat,end lon,end lat``.

    Each trip gives a START and an END event, numbered by event time, then
    ride, then START first. Lines with another number of fields are set aside."""
    f = F.split(F.col("value"), ",", -1)
    trip = trips.where(F.size(f) == TRIP_FIELD_COUNT).select(
        F.col("line").alias("ride_id"),
        f[0].try_cast("bigint").alias("taxi_id"),
        f[1].try_cast("bigint").alias("driver_id"),
        F.try_to_timestamp(f[2], F.lit(TIME_FORMAT)).alias("pickup"),
        F.try_to_timestamp(f[3], F.lit(TIME_FORMAT)).alias("dropoff"),
        f[4].try_cast("smallint").alias("passenger_cnt"),
        *[f[i].try_cast("float").alias(n) for i, n in zip((5, 6, 7, 8), ["start_lon", "start_lat", "end_lon", "end_lat"])],
    )
    events = trip.withColumn("is_start", F.explode(F.array(F.lit(True), F.lit(False)))).select(
        "ride_id", "is_start",
        F.col("pickup").alias("start_time"),
        F.when(F.col("is_start"), F.to_timestamp(F.lit("1970-01-01 00:00:00"))).otherwise(F.col("dropoff")).alias("end_time"),
        "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id",
        F.when(F.col("is_start"), F.col("pickup")).otherwise(F.col("dropoff")).alias("__t"),
    )
    order = [F.col("__t"), F.col("ride_id"), F.col("is_start").desc()]
    numbered = row_sequence(events, [], order, time_bucket("__t", bucket_seconds), "seq")
    return numbered.select("seq", *RIDE_COLUMNS), _wrong_field_count(trips, TRIP_FIELD_COUNT)


def fare_lines_to_fares(lines: DataFrame, empty_payment_is_null: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(fares, quarantine)`` from numbered fare lines ``taxi,driver,time,
    payment,tip,tolls,total``, with ``ride_id`` = line number.

    Empty lines are skipped; others with another number of fields are set aside."""
    f = F.split(F.col("value"), ",", -1)
    cols, ok = _fare_fields(f, 0, F.col("line"), F.lit(True))
    fares = lines.where((F.col("value") != "") & (F.size(f) == FARE_FIELD_COUNT - 1)).select(*cols)
    if empty_payment_is_null:
        fares = fares.withColumn("payment_type", F.when(F.col("payment_type") != "", F.col("payment_type")))
    return fares, _wrong_field_count(lines.where("value != ''"), FARE_FIELD_COUNT - 1)
