"""Connected-car telemetry: ordering, lateness, windows, sessions and runs.

Readings are keyed by ``id`` (copies count once). Arrival order is
``(arrival_ts, id)``. Per-car ordered work uses bucketed scans because a few
cars carry most readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.lateness import is_late, with_arrival_watermark
from wayline.operators.scan import GLOBAL_BUCKET_SECONDS, KEYED_BUCKET_SECONDS, row_sequence, running_last, time_bucket
from wayline.sources.tables import read_records

#: Watermark delays: per-car sorting and lateness, and the whole-stream sort.
CAR_DELAY_SECONDS = 30
SORT_DELAY_SECONDS = 1
#: Silence that ends a driving session (a gap of exactly this keeps it).
SESSION_GAP = "15 seconds"
#: Erraticness labels: below CALM is calm, below BUSY is busy, else crazy.
CALM_BELOW, BUSY_BELOW = 2.5, 5.0

SUMMARY_COLUMNS = ["start_time", "length", "max_speed", "erraticness", "label"]


def load_readings(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_records(spark, folder, "car_readings", columns)


def erraticness_label(c: Column) -> Column:
    r = F.round(c, 9)
    return F.when(r < CALM_BELOW, "calm").when(r < BUSY_BELOW, "busy").when(r.isNotNull(), "crazy")


def summary_aggs() -> list[Column]:
    """Start, count, top speed (truncated to INT) and throttle std dev."""
    return [
        F.min("ts").alias("start_time"),
        F.count("*").alias("length"),
        F.max("speed").cast("int").alias("max_speed"),
        F.stddev_pop("throttle").alias("erraticness"),
    ]


def _labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", erraticness_label(F.col("erraticness")))


# --- lateness ------------------------------------------------------------------------

def late_events(readings: DataFrame, delay_seconds: int = CAR_DELAY_SECONDS) -> DataFrame:
    wm = with_arrival_watermark(readings, delay_seconds)
    return wm.where(is_late()).select("id", "car_id", "ts", "arrival_ts", "watermark")


def late_event_counts(readings: DataFrame, size: str = "1 second") -> DataFrame:
    late = late_events(readings)
    return late.groupBy(F.window("arrival_ts", size).alias("w")).agg(F.count("*").alias("n")).select(
        F.col("w.start").alias("window_start"), "n"
    )


def car_window_counts(readings: DataFrame, delay_seconds: int = CAR_DELAY_SECONDS) -> DataFrame:
    """Readings per car and one-second window, leaving out readings whose
    window had closed (last instant at or behind the watermark) on arrival."""
    wm = with_arrival_watermark(readings, delay_seconds)
    start = F.timestamp_seconds(F.floor(F.unix_micros("ts") / F.lit(1_000_000)))
    last_instant = F.timestamp_micros(F.unix_micros(start) + F.lit(999_999))
    kept = wm.where(~F.coalesce(last_instant <= F.col("watermark"), F.lit(False)))
    return kept.groupBy(start.alias("window_start"), "car_id").agg(F.count("*").alias("n"))


def car_events_sorted(readings: DataFrame, delay_seconds: int = CAR_DELAY_SECONDS, bucket_seconds: int = KEYED_BUCKET_SECONDS) -> DataFrame:
    kept = with_arrival_watermark(readings, delay_seconds).where(~is_late())
    seq = row_sequence(kept, ["car_id"], ["ts", "id"], time_bucket("ts", bucket_seconds))
    return seq.select("car_id", "seq", "id", "ts", "speed", "throttle")


def events_sorted(readings: DataFrame, delay_seconds: int = SORT_DELAY_SECONDS, bucket_seconds: int = GLOBAL_BUCKET_SECONDS) -> DataFrame:
    """Whole-stream event-time order: each time bucket is numbered in its own
    task and offset by the counts of earlier buckets."""
    kept = with_arrival_watermark(readings, delay_seconds).where(~is_late())
    seq = row_sequence(kept, [], ["ts", "id"], time_bucket("ts", bucket_seconds))
    return seq.select("seq", "id", "car_id", "ts")


# --- summaries ---------------------------------------------------------------------------

def segment_summary(readings: DataFrame) -> DataFrame:
    per_hour = readings.groupBy("car_id", F.window("ts", "1 hour").alias("w")).agg(*summary_aggs())
    return _labelled(per_hour.select("car_id", F.col("w.start").alias("hour"), *SUMMARY_COLUMNS[:-1]))


def driving_sessions(readings: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions per car split by silences longer than ``gap``."""
    s = readings.groupBy("car_id", F.session_window("ts", gap).alias("s")).agg(*summary_aggs())
    return _labelled(s.select("car_id", *SUMMARY_COLUMNS[:-1]))


def driving_segments(readings: DataFrame, need_stop_before: bool = False, bucket_seconds: int = KEYED_BUCKET_SECONDS) -> DataFrame:
    """Runs of moving readings closed by a stop (speed 0), per car in
    ``(ts, id)`` order. With ``need_stop_before`` a stop must also directly
    precede the run (the pattern stop, moving+, stop).

    Each moving reading is labelled with the next stop after it (a bucketed
    reverse scan) and, for the pattern form, the previous stop; the label
    is the segment's key.
    """
    r = readings.where(F.col("speed").isNotNull())
    stop = F.col("speed") == 0
    marker = F.when(stop, F.struct(F.col("ts").alias("t"), F.col("id").alias("i")))
    rev = running_last(
        r, ["car_id"], [F.col("ts").desc(), F.col("id").desc()], -time_bucket("ts", bucket_seconds),
        marker, "next_stop", inclusive=True,
    )
    labelled = rev
    if need_stop_before:
        labelled = running_last(
            labelled, ["car_id"], ["ts", "id"], time_bucket("ts", bucket_seconds), marker, "prev_stop", inclusive=True
        ).where(F.col("prev_stop").isNotNull())
    moving = labelled.where(~stop & F.col("next_stop").isNotNull())
    seg = moving.groupBy("car_id", "next_stop").agg(*summary_aggs())
    return _labelled(seg.select("car_id", *SUMMARY_COLUMNS[:-1]))


# --- jobs over a table folder ----------------------------------------------------------

_ORDER_COLS = ["id", "car_id", "ts", "arrival_ts"]


def late_events_job(spark, folder):
    return late_events(load_readings(spark, folder, _ORDER_COLS))


def late_event_counts_job(spark, folder):
    return late_event_counts(load_readings(spark, folder, _ORDER_COLS))


def car_window_counts_job(spark, folder):
    return car_window_counts(load_readings(spark, folder, _ORDER_COLS))


def car_events_sorted_job(spark, folder):
    return car_events_sorted(load_readings(spark, folder, _ORDER_COLS + ["speed", "throttle"]))


def events_sorted_job(spark, folder):
    return events_sorted(load_readings(spark, folder, _ORDER_COLS))


_SUMMARY_COLS = ["id", "car_id", "ts", "speed", "throttle"]


def segment_summary_job(spark, folder):
    return segment_summary(load_readings(spark, folder, _SUMMARY_COLS))


def driving_sessions_batch_job(spark, folder):
    return driving_sessions(load_readings(spark, folder, _SUMMARY_COLS))


def driving_segments_job(spark, folder):
    return driving_segments(load_readings(spark, folder, _SUMMARY_COLS))


def driving_segments_pattern_job(spark, folder):
    return driving_segments(load_readings(spark, folder, _SUMMARY_COLS), need_stop_before=True)


def fleet_fuel_report(readings: DataFrame, hold_seconds: int = 15, bucket_seconds: int = KEYED_BUCKET_SECONDS) -> DataFrame:
    """Distance, fuel and mean consumption per car and UTC day.

    A reading's speed and consumption hold until the car's next reading, if
    that comes within ``hold_seconds``, and else for no time. A missing speed
    counts as 0. The next reading is found by a scan in reverse.
    """
    followed = running_last(
        readings, ["car_id"], [F.desc("ts"), F.desc("id")], -time_bucket("ts", bucket_seconds), F.col("ts"), "next_ts", inclusive=False)
    held = (F.unix_micros("next_ts") - F.unix_micros("ts")) / 1e6
    km = F.when(held <= hold_seconds, F.coalesce(F.col("speed").cast("double"), F.lit(0.0)) * held / 3600).otherwise(0.0)
    driven = followed.select("car_id", F.to_date("ts").alias("day"), km.alias("km"), F.col("consumption").cast("double").alias("rate"))
    totals = driven.groupBy("car_id", "day").agg(
        F.count("*").alias("readings"), F.sum("km").alias("km"), F.sum(F.col("km") * F.col("rate") / 100).alias("litres"))
    return totals.withColumn("l_per_100km", F.when(F.col("km") != 0, 100 * F.col("litres") / F.col("km")))


def fleet_fuel_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return fleet_fuel_report(load_readings(spark, folder, ["id", "car_id", "ts", "speed", "consumption"]))
