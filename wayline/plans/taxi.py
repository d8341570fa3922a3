"""Taxi ride and fare jobs: enrichment, windows, joins, alerts and models.

Rides are two events (START, END) per ``ride_id``; fares are one per ride.
Copies of an event (same ``ride_id`` and ``is_start``) or of a fare (same
``ride_id``) count once. These are the batch forms; ``wayline.streaming``
holds the stream jobs built from the same expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions import geo
from wayline.functions.rides import (
    FARE_COLUMNS, RIDE_COLUMNS, duration_ms, duration_s, event_lat, event_lon, event_time, micros_between,
)
from wayline.operators.scan import running_sum, time_bucket
from wayline.sources.tables import read_records, read_table

#: Tumbling window of the tips report and its event-time allowance.
TIPS_WINDOW = "1 hour"
#: Popular places: sliding windows and the minimum count.
PLACES_WINDOW, PLACES_SLIDE, PLACES_THRESHOLD = "15 minutes", "5 minutes", 20
#: Long rides alert after this many hours without an END.
LONG_RIDE_HOURS = 2
#: Expiring join: a START and a fare match within this many seconds.
FARE_MATCH_SECONDS = 60
#: Trailing arrivals: the monitored cell and the trailing span in seconds.
TRAILING_CELL, TRAILING_SECONDS = 50801, 600

#: Fixed-point scale for exact tip sums: every FLOAT cent amount below 8192
#: dollars is an integer multiple of 2^-40, so sums of scaled values are exact.
_TIP_SCALE = float(2 ** 40)


def load_rides(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_records(spark, folder, "ride_events", columns or RIDE_COLUMNS)


def load_fares(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_records(spark, folder, "ride_fares", columns or FARE_COLUMNS)


# --- projections and per-row enrichment -------------------------------------------

def ride_cleansing(rides: DataFrame) -> DataFrame:
    """Events whose pick-up and drop-off both lie in the city box."""
    return rides.where(geo.ride_in_city_box())


def ride_event_filter(rides: DataFrame, kind: str = "START", withhold: bool = True) -> DataFrame:
    """START or END events, optionally withholding every thousandth ride."""
    if kind not in ("START", "END"):
        raise ValueError("kind must be START or END")
    cond = F.col("is_start") == F.lit(kind == "START")
    if withhold:
        cond = cond & (F.col("ride_id") % 1000 != 0)
    return rides.where(cond)


def ride_event_projection(rides: DataFrame) -> DataFrame:
    return rides.select(
        "ride_id", "is_start", "taxi_id",
        event_time().alias("event_time"), event_lon().alias("lon"), event_lat().alias("lat"),
    )


def ride_grid_cells(rides: DataFrame) -> DataFrame:
    """Grid cell and cell centre of each event's own place (no range check)."""
    x, y = geo.grid_x(event_lon()), geo.grid_y(event_lat())
    known = x.isNotNull() & y.isNotNull()
    return rides.select(
        "ride_id", "is_start",
        F.when(known, (x + F.lit(geo.GRID_COLUMNS) * y).cast("int")).alias("cell"),
        F.when(known, geo.center_lon_from_x(x)).alias("cell_lon"),
        F.when(known, geo.center_lat_from_y(y)).alias("cell_lat"),
    )


def ride_distances(rides: DataFrame) -> DataFrame:
    pts = ("start_lon", "start_lat", "end_lon", "end_lat")
    return rides.select(
        "ride_id", "is_start",
        geo.legacy_km(*pts).alias("km_legacy"),
        geo.equirect_km(*pts).alias("km_equirect"),
    )


def ride_directions(rides: DataFrame) -> DataFrame:
    angle = geo.direction_angle("end_lon", "end_lat", "start_lon", "start_lat")
    return rides.select("ride_id", "is_start", angle.alias("angle"), geo.direction_sector(angle).alias("sector"))


def ride_durations(rides: DataFrame) -> DataFrame:
    ends = rides.where(~F.col("is_start"))
    return ends.select(
        "ride_id",
        duration_ms().alias("duration_ms"),
        (micros_between() / F.lit(60_000_000.0)).alias("minutes"),
    )


# --- aggregations -----------------------------------------------------------------

def avg_duration_by_passengers(rides: DataFrame) -> DataFrame:
    ends = rides.where(~F.col("is_start"))
    return ends.groupBy("passenger_cnt").agg(
        F.avg(micros_between() / F.lit(1_000_000.0)).alias("avg_s"),
        F.count("*").alias("rides"),
    )


def rides_per_hour(rides: DataFrame) -> DataFrame:
    w = F.window(event_time(), "1 hour")
    return rides.groupBy(w.alias("w"), "is_start").agg(F.count("*").alias("n")).select(
        F.col("w.start").alias("window_start"), "is_start", "n"
    )


def exact_tip_sum(col: str = "tip") -> Column:
    """Sum of FLOAT amounts without rounding, returned as DOUBLE.

    Whole dollars and the exact integer count of 2^-40 dollars beyond them are
    summed apart as decimals, so neither a large amount nor a key holding a
    third of all rows overflows, and the sum is rounded once when cast to
    DOUBLE.
    """
    return amount_of_units(sum_of_units(col))


def sum_of_units(col: str = "tip") -> Column:
    """The exact sum of FLOAT amounts in units of 2^-40 dollars, as a decimal
    that further sums may add up."""
    amount = F.col(col).cast("double")
    whole = F.floor(amount)
    part = ((amount - whole) * F.lit(_TIP_SCALE)).cast("bigint")
    dollars, rest = (F.sum(x.cast("decimal(19,0)")) for x in (whole, part))
    return dollars * F.lit(int(_TIP_SCALE)).cast("decimal(13,0)") + rest


def amount_of_units(units: Column) -> Column:
    return units.cast("double") / F.lit(_TIP_SCALE)


def hourly_tips(fares: DataFrame, size: str = TIPS_WINDOW) -> DataFrame:
    """Tip total per driver and clock hour, labelled by the window's end."""
    return fares.groupBy(F.window("start_time", size).alias("w"), "driver_id").agg(
        exact_tip_sum().alias("tips")
    ).select(F.col("w.end").alias("window_end"), "driver_id", "tips")


def driver_day_earnings(ended_rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Rides, revenue, tips and tolls per driver and UTC day of pick-up.

    Only fares of rides that have an END event count, so fares naming a
    ride that never finished (or never existed) are left out. ``ended_rides``
    holds the ``ride_id`` of END events; copies there do no harm because the
    semi join keeps each fare once. Partial aggregation before the shuffle
    folds a busy driver's fares into one row per task.
    """
    paid = fares.join(ended_rides.select("ride_id"), "ride_id", "left_semi")
    return paid.groupBy(F.to_date("start_time").alias("day"), "driver_id").agg(
        F.count("*").alias("rides"),
        exact_tip_sum("total_fare").alias("revenue"),
        exact_tip_sum("tip").alias("tips"),
        exact_tip_sum("tolls").alias("tolls"),
    )



def payment_day_summary(fares: DataFrame) -> DataFrame:
    """Fares, tipped fares, revenue and tips per UTC pick-up day and payment
    method, the method written in capitals without surrounding spaces (so
    ``card`` and ``CARD`` count together; a missing method stays null).

    Two methods carry nearly all fares; partial aggregation before the
    shuffle folds each task's fares into one row per day and method, so the
    hot groups cost no more than the rare ones.
    """
    method = F.upper(F.trim("payment_type")).alias("payment_type")
    return fares.groupBy(F.to_date("start_time").alias("day"), method).agg(
        F.count("*").alias("fares"),
        F.count_if(F.col("tip") > 0).alias("tipped"),
        exact_tip_sum("total_fare").alias("revenue"),
        exact_tip_sum("tip").alias("tips"),
    )

def hourly_max_tips(fares: DataFrame, size: str = TIPS_WINDOW) -> DataFrame:
    """The best-tipped driver of every hour; ties go to the smaller id."""
    return best_tipped(hourly_tips(fares, size))


def best_tipped(hourly: DataFrame) -> DataFrame:
    """The driver with the largest ``tips`` of each ``window_end``."""
    best = hourly.groupBy("window_end").agg(
        F.max(F.struct("tips", (-F.col("driver_id")).alias("neg_driver"))).alias("b")
    )
    return best.select("window_end", (-F.col("b.neg_driver")).alias("driver_id"), F.col("b.tips").alias("tips"))


def place_counts(rides: DataFrame, window: str = PLACES_WINDOW, slide: str = PLACES_SLIDE, latest: bool = False) -> DataFrame:
    """Events per grid cell, kind and sliding window, after city-box cleansing.
    ``latest`` adds the latest event time of each."""
    clean = ride_cleansing(rides).select(
        "is_start", event_time().alias("event_time"),
        geo.grid_cell(event_lon(), event_lat()).alias("cell"),
    )
    return clean.groupBy(F.window("event_time", window, slide).alias("w"), "cell", "is_start").agg(
        F.count("*").alias("n"), *([F.max("event_time").alias("latest")] if latest else [])
    )


def popular_places(rides: DataFrame, threshold: int = PLACES_THRESHOLD) -> DataFrame:
    return popular(place_counts(rides).select(F.col("w.end").alias("window_end"), "cell", "is_start", "n"), threshold)


def popular(counts: DataFrame, threshold: int = PLACES_THRESHOLD) -> DataFrame:
    """Centres of the cells with at least ``threshold`` events in a window."""
    return counts.where(F.col("n") >= threshold).select(
        geo.cell_center_lon("cell").alias("lon"), geo.cell_center_lat("cell").alias("lat"), "window_end", "is_start", "n",
    )


def cell_trailing_arrivals(
    rides: DataFrame, cell: int = TRAILING_CELL, span_seconds: int = TRAILING_SECONDS
) -> DataFrame:
    """For each END in ``cell``, ENDs in that cell over the trailing span.

    Both ends of ``[t - span, t]`` are inclusive. To keep a busy cell off a
    single task, ENDs are first counted per instant, then each instant's
    count is offered to its own span-wide bucket and the next one; a range
    window inside each bucket then sums the trailing span exactly.
    """
    ends = rides.where(~F.col("is_start")).where(geo.grid_cell("end_lon", "end_lat") == F.lit(cell))
    per_instant = ends.groupBy(F.col("end_time").alias("event_time")).agg(F.count("*").alias("k"))
    span_us = span_seconds * 1_000_000
    us = F.unix_micros("event_time")
    b = F.floor(us / F.lit(span_us))
    # Each instant is a query in its own bucket and a contribution to buckets b, b+1.
    offered = per_instant.select(
        "event_time", "k", us.alias("us"), F.explode(F.array(b, b + 1)).alias("bucket"), b.alias("own")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("bucket").orderBy("us").rangeBetween(-span_us, 0)
    summed = offered.withColumn("n", F.sum("k").over(w)).where(F.col("bucket") == F.col("own"))
    counts = summed.select("event_time", F.col("n").cast("bigint").alias("n"))
    return ends.select(F.col("end_time").alias("event_time")).join(counts, "event_time").select(
        F.lit(str(cell)).alias("cell"), "event_time", "n"
    )


# --- latest state per taxi ---------------------------------------------------------------

def latest_event_order() -> Column:
    """Ordering of a taxi's events: later time wins, then END, then smaller id."""
    return F.struct(event_time().alias("t"), (~F.col("is_start")).alias("is_end"), (-F.col("ride_id")).alias("neg_id"))


LATEST_COLUMNS = ["ride_id", "is_start", "event_time", "start_time", "end_time", "end_lon", "end_lat", "driver_id"]


def latest_taxi_event(rides: DataFrame) -> DataFrame:
    """Each taxi's newest event (``max_by`` with partial aggregation, so a
    taxi holding much of the data is reduced map-side)."""
    row = F.struct(
        "ride_id", "is_start", event_time().alias("event_time"), "start_time", "end_time",
        "end_lon", "end_lat", "driver_id", "passenger_cnt", "start_lon", "start_lat",
    )
    return rides.groupBy("taxi_id").agg(F.max_by(row, latest_event_order()).alias("e")).select(
        "taxi_id", "e.*"
    )


# --- joins and alerts -------------------------------------------------------------

def rides_with_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    starts = rides.where(F.col("is_start")).select(
        "ride_id", "taxi_id", "driver_id", "start_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt"
    )
    money = fares.select("ride_id", "payment_type", "tip", "tolls", "total_fare")
    return starts.join(money, "ride_id")


def expiring_ride_fare_join(rides: DataFrame, fares: DataFrame, tolerance_s: int = FARE_MATCH_SECONDS) -> DataFrame:
    """Matched pairs plus unmatched rides and fares, in one full outer join."""
    r = rides.where(F.col("is_start")).select(
        F.col("ride_id").alias("r_id"), F.col("taxi_id").alias("r_taxi"), F.col("start_time").alias("ride_time")
    )
    f = fares.select(
        F.col("ride_id").alias("f_id"), F.col("taxi_id").alias("f_taxi"),
        F.col("start_time").alias("fare_time"), "total_fare",
    )
    cond = (F.col("r_id") == F.col("f_id")) & (
        F.abs(F.unix_micros("ride_time") - F.unix_micros("fare_time")) <= F.lit(tolerance_s * 1_000_000)
    )
    j = r.join(f, cond, "full_outer")
    status = (
        F.when(F.col("r_id").isNotNull() & F.col("f_id").isNotNull(), F.lit("matched"))
        .when(F.col("r_id").isNotNull(), F.lit("unmatched_ride"))
        .otherwise(F.lit("unmatched_fare"))
    )
    return j.select(
        F.coalesce("r_id", "f_id").alias("ride_id"), status.alias("status"),
        F.coalesce("r_taxi", "f_taxi").alias("taxi_id"), "ride_time", "fare_time", "total_fare",
    )


ALERT_COLUMNS = [
    "ride_id", "start_time", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id",
]


def long_ride_alerts(rides: DataFrame, hours: int = LONG_RIDE_HOURS, inclusive: bool = False) -> DataFrame:
    """STARTs with no END within ``hours``.

    ``inclusive=False``: alert when the END is more than the limit later;
    ``inclusive=True`` (the pattern-timeout form): at the limit or more. An
    END before its start never alerts; an END alone raises nothing.
    """
    starts = rides.where(F.col("is_start")).select(*ALERT_COLUMNS)
    ends = rides.where(~F.col("is_start")).select(F.col("ride_id").alias("e_id"), F.col("end_time").alias("e_end"))
    limit_us = hours * 3600 * 1_000_000
    gap = F.unix_micros("e_end") - F.unix_micros("start_time")
    in_time = gap < F.lit(limit_us) if inclusive else gap <= F.lit(limit_us)
    return starts.join(ends, (F.col("ride_id") == F.col("e_id")) & in_time, "left_anti")


def trip_facts(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """One row per ride with an END: times and place from the END, duration,
    legacy distance, whether a START exists, and the fare's amounts."""
    ends = rides.where(~F.col("is_start"))
    starts = rides.where(F.col("is_start")).select("ride_id", F.lit(True).alias("has_start"))
    money = fares.select("ride_id", "tip", "total_fare")
    return trip_row(ends.join(starts, "ride_id", "left").join(money, "ride_id", "left"))


def trip_row(trips: DataFrame) -> DataFrame:
    return trips.select(
        "ride_id", "taxi_id", "driver_id", "passenger_cnt", "start_time", "end_time",
        duration_s().alias("duration_s"),
        geo.legacy_km("start_lon", "start_lat", "end_lon", "end_lat").alias("km"),
        F.coalesce("has_start", F.lit(False)).alias("has_start"), "tip", "total_fare",
    )


# --- online travel-time model ------------------------------------------------------------

def travel_time_prediction(rides: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Predict each START's minutes from a per (destination cell, sector)
    no-intercept regression of minutes on distance, trained on ENDs that
    finished strictly before the START.

    Running sums over the group in event-time order replace per-event model
    state; the scan is bucketed by time so busy cells spread over tasks.
    """
    return predicted_minutes(travel_features(rides), bucket_seconds).select("ride_id", "minutes")


def travel_features(rides: DataFrame) -> DataFrame:
    """Per event inside the city box: its group, distance, and what an END
    adds to the sums of the regression."""
    km = geo.legacy_km("start_lon", "start_lat", "end_lon", "end_lat")
    angle = geo.direction_angle("end_lon", "end_lat", "start_lon", "start_lat")
    feats = ride_cleansing(rides).select(
        "ride_id", "is_start", event_time().alias("t"),
        geo.grid_cell("end_lon", "end_lat").alias("cell"),
        geo.direction_sector(angle).alias("sector"),
        km.alias("km"),
        (micros_between() / F.lit(60_000_000.0)).alias("minutes"),
    )
    added = {"sxy": F.col("km") * F.col("minutes"), "sxx": F.col("km") * F.col("km"), "cnt": F.lit(1).cast("bigint")}
    return feats.select("ride_id", "is_start", "t", "cell", "sector", "km", *[F.when(~F.col("is_start"), c).alias(n) for n, c in added.items()])


def predicted_minutes(feats: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """``cell, sector, ride_id, minutes`` for the STARTs among
    ``travel_features``; rows of earlier sums may stand among the ENDs."""
    sums = running_sum(
        feats.select("ride_id", "is_start", "t", "cell", "sector", "km", *[F.col(c).alias(f"own_{c}") for c in ("sxy", "sxx", "cnt")]),
        ["cell", "sector"],
        ["t", (~F.col("is_start")).cast("int"), "ride_id"],
        time_bucket("t", bucket_seconds),
        {c: F.col(f"own_{c}") for c in ("sxy", "sxx", "cnt")},
        inclusive=True,
    )
    pred = F.when(
        (F.col("cnt") >= 2) & (F.col("sxx") != 0),
        (F.col("km") * F.col("sxy") / F.col("sxx")).cast("int"),
    ).otherwise(F.lit(-1))
    return sums.where(F.col("is_start")).select("cell", "sector", "ride_id", pred.cast("int").alias("minutes"))


# --- jobs over a table folder ----------------------------------------------------------

def ride_cleansing_job(spark, folder):
    return ride_cleansing(load_rides(spark, folder))


def ride_event_filter_job(spark, folder):
    return ride_event_filter(load_rides(spark, folder))


def ride_event_projection_job(spark, folder):
    return ride_event_projection(load_rides(spark, folder))


def ride_grid_cells_job(spark, folder):
    return ride_grid_cells(load_rides(spark, folder))


def ride_distances_job(spark, folder):
    return ride_distances(load_rides(spark, folder))


def ride_directions_job(spark, folder):
    return ride_directions(load_rides(spark, folder))


def ride_durations_job(spark, folder):
    return ride_durations(load_rides(spark, folder))


def avg_duration_by_passengers_job(spark, folder):
    return avg_duration_by_passengers(load_rides(spark, folder))


def rides_per_hour_job(spark, folder):
    return rides_per_hour(load_rides(spark, folder))


def hourly_tips_job(spark, folder):
    return hourly_tips(load_fares(spark, folder, ["ride_id", "driver_id", "start_time", "tip"]))


def popular_places_job(spark, folder):
    return popular_places(load_rides(spark, folder))


def cell_trailing_arrivals_job(spark, folder):
    return cell_trailing_arrivals(load_rides(spark, folder))


def latest_taxi_event_batch_job(spark, folder):
    return latest_taxi_event(load_rides(spark, folder)).select("taxi_id", *LATEST_COLUMNS)


def long_ride_alerts_job(spark, folder):
    return long_ride_alerts(load_rides(spark, folder))


def long_ride_pattern_timeout_job(spark, folder):
    return long_ride_alerts(load_rides(spark, folder), inclusive=True)


def expiring_ride_fare_join_job(spark, folder):
    return expiring_ride_fare_join(load_rides(spark, folder), load_fares(spark, folder))


def travel_time_prediction_job(spark, folder):
    return travel_time_prediction(load_rides(spark, folder))


def trip_facts_batch_job(spark, folder):
    return trip_facts(load_rides(spark, folder), load_fares(spark, folder))


def driver_day_earnings_job(spark, folder):
    ends = read_table(spark, folder, "ride_events", ["ride_id", "is_start"]).where(~F.col("is_start"))
    fares = load_fares(spark, folder, ["ride_id", "driver_id", "start_time", "tip", "tolls", "total_fare"])
    return driver_day_earnings(ends, fares)



def payment_day_summary_job(spark, folder):
    return payment_day_summary(load_fares(spark, folder, ["ride_id", "start_time", "payment_type", "tip", "total_fare"]))

def hourly_max_tips_batch_job(spark, folder):
    return hourly_max_tips(load_fares(spark, folder, ["ride_id", "driver_id", "start_time", "tip"]))


def hourly_max_tips_job(spark, folder):
    return hourly_max_tips_batch_job(spark, folder)


def ride_messages_roundtrip_job(spark, folder):
    """Export complete ride events as messages and import them back."""
    from wayline.session import scratch_path
    from wayline.sources.ride_messages import read_ride_messages, write_ride_messages

    rides = read_table(spark, folder, "ride_events").where(
        F.col("end_lon").isNotNull() & F.col("end_lat").isNotNull() & F.col("passenger_cnt").isNotNull()
    )
    out = scratch_path(spark, "ride-messages")
    write_ride_messages(rides, out + "/topic")
    return read_ride_messages(spark, out + "/topic", out + "/imported", out + "/_checkpoint")
