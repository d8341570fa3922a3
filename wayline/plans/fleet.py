"""Reports on the taxi fleet as a whole: audit of its records and hourly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.scan import KEYED_BUCKET_SECONDS, running_sum, time_bucket
from wayline.plans.taxi import exact_tip_sum, load_rides
from wayline.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def ride_reconciliation(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Rides and revenue per day and combination of records that a ride has.

    ``events`` and ``fares`` may hold copies: the first to arrive counts. Both
    are read as one log and folded to a row per ride, so the only shuffle of
    records is by ``ride_id``, after partial aggregation.
    """
    kind = F.when(F.col("is_start"), "start").otherwise("end")
    log = events.select("ride_id", kind.alias("kind"), "start_time", F.lit(None).cast("float").alias("total_fare"), "arrival_ts")
    log = log.unionByName(fares.select("ride_id", F.lit("fare").alias("kind"), "start_time", "total_fare", "arrival_ts"))

    def first(column: str, kind: str):
        return F.min_by(column, F.when(F.col("kind") == kind, F.col("arrival_ts")))

    rides = log.groupBy("ride_id").agg(
        *[first("start_time", k).alias(k) for k in ("start", "end", "fare")], first("total_fare", "fare").alias("total_fare"))
    has = [F.col(k).isNotNull().alias(f"has_{k}") for k in ("start", "end", "fare")]
    rides = rides.select(F.to_date(F.coalesce("start", "end", "fare")).alias("day"), *has, "total_fare")
    return rides.groupBy("day", "has_start", "has_end", "has_fare").agg(
        F.count("*").alias("rides"), exact_tip_sum("total_fare").alias("revenue")
    ).withColumn("revenue", F.when(F.col("has_fare"), F.col("revenue")))


def rides_in_progress(ended: DataFrame, bucket_seconds: int = KEYED_BUCKET_SECONDS) -> DataFrame:
    """Most rides under way at one instant of each hour, and the hours ridden.

    ``ended`` has one END event per ride. A ride is cut at full hours, so an
    hour's count begins at 0 and needs no other hour. Changes are summed per
    instant before they are counted up, which lets a ride that ends make room
    for one that starts at the same instant.
    """
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    hours = F.sequence(F.floor(start / HOUR_MICROS), F.floor((end - 1) / HOUR_MICROS))
    pieces = ended.where("start_time < end_time").select(start.alias("start"), end.alias("end"), F.explode(hours).alias("hour"))
    pieces = pieces.select(
        "hour",
        F.greatest("start", F.col("hour") * HOUR_MICROS).alias("begins"),
        F.least("end", (F.col("hour") + 1) * HOUR_MICROS).alias("ends"),
    )
    changes = pieces.selectExpr("hour", "stack(2, begins, 1L, ends - begins, ends, -1L, 0L) AS (at, change, ridden)")
    changes = changes.groupBy("hour", F.timestamp_micros("at").alias("at")).agg(F.sum("change").alias("change"), F.sum("ridden").alias("ridden"))
    counted = running_sum(changes, ["hour"], ["at"], time_bucket("at", bucket_seconds), {"under_way": F.col("change")})
    return counted.groupBy(F.timestamp_seconds(F.col("hour") * 3600).alias("hour")).agg(
        F.max("under_way").alias("peak"), (F.sum("ridden") / HOUR_MICROS).alias("ride_hours"))


def ride_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    events = read_table(spark, folder, "ride_events", ["ride_id", "is_start", "start_time", "arrival_ts"])
    fares = read_table(spark, folder, "ride_fares", ["ride_id", "start_time", "total_fare", "arrival_ts"])
    return ride_reconciliation(events, fares)


def rides_in_progress_job(spark: SparkSession, folder: str) -> DataFrame:
    rides = load_rides(spark, folder, ["ride_id", "is_start", "start_time", "end_time"])
    return rides_in_progress(rides.where(~F.col("is_start")))
