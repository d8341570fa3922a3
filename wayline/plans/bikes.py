"""Bike-share fleet questions over trips and stations.

Trips are a fact table; stations are a fixed list of a few hundred rows and
are broadcast behind a row-count check. Copies of a trip (same ``trip_id``)
count once everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.functions.geo import degree_distance, haversine_km
from wayline.operators.broadcast import bounded_broadcast
from wayline.operators.scan import row_sequence, running_last, time_bucket
from wayline.sources.bikes import parse_trip_date
from wayline.sources.tables import distinct_records, read_records, read_table

#: Trips strictly longer than this many seconds are long.
LONG_TRIP_SECONDS = 10800
#: Station lists are fixed and small; this bounds what is broadcast.
STATION_BROADCAST_ROWS = 100_000


def load_trips(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_records(spark, folder, "bike_trips", columns)


def load_stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bike_stations")


def with_trip_times(trips: DataFrame) -> DataFrame:
    """Parse the export dates into UTC ``start_time`` and ``end_time``."""
    return trips.withColumn("start_time", parse_trip_date("start_date")).withColumn(
        "end_time", parse_trip_date("end_date")
    )


# --- joins -------------------------------------------------------------------

def station_trips(trips: DataFrame, stations: DataFrame, terminal: str) -> DataFrame:
    """Trips paired with the station whose id equals ``terminal``."""
    st = bounded_broadcast(
        stations.select("station_id", F.col("name").alias("station_name")), STATION_BROADCAST_ROWS
    )
    return trips.select("trip_id", terminal).join(st, F.col(terminal) == F.col("station_id")).select(
        "trip_id", "station_id", "station_name"
    )


def station_activity(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures and arrivals per station, stations without trips included.

    Both counts are aggregated per terminal first (map-side partial counts),
    so the joins see one row per terminal rather than one per trip.
    """
    starts = trips.groupBy(F.col("start_terminal").alias("station_id")).agg(F.count("*").alias("starts"))
    ends = trips.groupBy(F.col("end_terminal").alias("station_id")).agg(F.count("*").alias("ends"))
    return (
        stations.select("station_id", "name")
        .join(starts, "station_id", "left")
        .join(ends, "station_id", "left")
        .select(
            "station_id", "name",
            F.coalesce("starts", F.lit(0)).cast("bigint").alias("starts"),
            F.coalesce("ends", F.lit(0)).cast("bigint").alias("ends"),
        )
    )


def pair_distances(stations: DataFrame, metric: str = "degrees") -> DataFrame:
    """Every ordered pair of stations with different names and their distance.

    A theta self-join; the station list is a fixed few hundred rows, so the
    broadcast nested-loop join is bounded by the broadcast check.
    """
    a = stations.select(
        F.col("station_id").alias("station_id_a"), F.col("name").alias("name_a"),
        F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"),
    )
    b = bounded_broadcast(
        stations.select(
            F.col("station_id").alias("station_id_b"), F.col("name").alias("name_b"),
            F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"),
        ),
        STATION_BROADCAST_ROWS,
    )
    if metric == "degrees":
        dist = degree_distance("lat_a", "lon_a", "lat_b", "lon_b")
    elif metric == "haversine":
        dist = haversine_km("lat_a", "lon_a", "lat_b", "lon_b")
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return a.join(b, F.col("name_a") != F.col("name_b")).select(
        "station_id_a", "name_a", "station_id_b", "name_b", dist.alias("distance")
    )


def farthest_pair(stations: DataFrame, metric: str = "degrees") -> DataFrame:
    """The pair of differently named stations farthest apart (one row)."""
    pairs = pair_distances(stations, metric)
    return (
        pairs.orderBy(
            F.desc("distance"), F.asc("name_a"), F.asc("name_b"), F.asc("station_id_a"), F.asc("station_id_b")
        )
        .limit(1)
        .select("name_a", "name_b", "distance")
    )


# --- aggregates and top-k -------------------------------------------------------

def total_duration(trips: DataFrame) -> DataFrame:
    """Total trip seconds per bike (partial sums before the shuffle)."""
    return trips.groupBy("bike_id").agg(F.sum(F.col("duration").cast("bigint")).alias("total"))


def top_bike(trips: DataFrame) -> DataFrame:
    """The bike with the largest total; a tie goes to the larger id."""
    return total_duration(trips).orderBy(F.desc("total"), F.desc("bike_id")).limit(1)


def top_bike_route(trips: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """The top bike's trips in the order ridden, numbered by ``leg``.

    The top bike (one row) is joined back by a broadcast semi-join; legs are
    numbered with a bucketed ordered scan so even a bike with a huge share of
    trips is numbered in parallel.
    """
    best = F.broadcast(top_bike(trips).select("bike_id"))
    route = with_trip_times(trips.join(best, "bike_id", "left_semi"))
    numbered = row_sequence(
        route, ["bike_id"], ["start_time", "trip_id"], time_bucket("start_time", bucket_seconds), "leg"
    )
    return numbered.select(
        F.col("leg").cast("int").alias("leg"), "trip_id", "start_station", "end_station", "start_time", "end_time"
    )


def distinct_bikes(trips: DataFrame) -> DataFrame:
    """Exact number of different bikes."""
    return trips.agg(F.count_distinct("bike_id").alias("n"))


def long_trips(trips: DataFrame, min_seconds: int = LONG_TRIP_SECONDS, n: int = 10) -> DataFrame:
    """The ``n`` shortest trips lasting strictly more than ``min_seconds``.

    ``trips`` may hold copies, which are equal: the filter comes first and
    reaches the Parquet scan. The top-k runs as a per-partition take-ordered
    before one small merge.
    """
    longer = distinct_records(trips.where(F.col("duration") > F.lit(min_seconds)), "bike_trips")
    top = longer.orderBy("duration", "trip_id").limit(n)
    w = Window.orderBy("duration", "trip_id")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "trip_id", "bike_id", "duration"
    )



def station_daily_flow(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow (arrivals minus departures) per
    station and UTC day, the numbers a rebalancing crew plans from.

    Each trip becomes two ledger rows, its start terminal on its start day
    and its end terminal on its end day, and one aggregation sums them: a
    single shuffle on (station, day) with partial sums before it, so a busy
    station costs one row per task. Terminals missing from the station list
    keep their rows with a null name; a trip with an unreadable date counts
    under a null day.
    """
    ledger = with_trip_times(trips).selectExpr(
        "stack(2,"
        " start_terminal, to_date(start_time), 1, 0,"
        " end_terminal, to_date(end_time), 0, 1)"
        " AS (station_id, day, departure, arrival)"
    )
    flow = ledger.groupBy("station_id", "day").agg(
        F.sum("departure").cast("bigint").alias("departures"),
        F.sum("arrival").cast("bigint").alias("arrivals"),
    )
    names = bounded_broadcast(
        stations.select("station_id", F.col("name").alias("station_name")), STATION_BROADCAST_ROWS
    )
    return flow.join(names, "station_id", "left").select(
        "station_id", "station_name", "day", "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_inflow"),
    )


def bike_relocations(trips: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """How often bikes were carried from one terminal to another without a ride.

    A bike was carried when a trip starts elsewhere than the bike's trip
    before it ended. Trips without a readable start date are left out. A bike
    makes few trips a day, so scans are bucketed by day.
    """
    timed = trips.withColumn("start_time", parse_trip_date("start_date")).where(F.col("start_time").isNotNull())
    moved = running_last(
        timed, ["bike_id"], ["start_time", "trip_id"], time_bucket("start_time", bucket_seconds),
        F.col("end_terminal"), "from_terminal", inclusive=False,
    ).where(F.col("from_terminal") != F.col("start_terminal"))
    # one row per bike and way first, so that a busy way is no single task
    per_bike = moved.groupBy("from_terminal", F.col("start_terminal").alias("to_terminal"), "bike_id").agg(F.count("*").alias("n"))
    return per_bike.groupBy("from_terminal", "to_terminal").agg(F.sum("n").alias("moves"), F.count("*").alias("bikes"))


# --- jobs over a table folder ------------------------------------------------------

def station_start_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    trips = load_trips(spark, folder, ["trip_id", "start_terminal"])
    return station_trips(trips, load_stations(spark, folder), "start_terminal")


def station_end_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    trips = load_trips(spark, folder, ["trip_id", "end_terminal"])
    return station_trips(trips, load_stations(spark, folder), "end_terminal")


def bike_station_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    trips = load_trips(spark, folder, ["trip_id", "start_terminal", "end_terminal"])
    return station_activity(trips, load_stations(spark, folder))


def station_pair_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    return pair_distances(load_stations(spark, folder))


def farthest_stations_job(spark: SparkSession, folder: str) -> DataFrame:
    return farthest_pair(load_stations(spark, folder))


def bike_total_duration_job(spark: SparkSession, folder: str) -> DataFrame:
    return total_duration(load_trips(spark, folder, ["trip_id", "bike_id", "duration"]))


def top_bike_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_bike(load_trips(spark, folder, ["trip_id", "bike_id", "duration"]))


def top_bike_route_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_bike_route(load_trips(spark, folder))


def distinct_bikes_job(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_bikes(read_table(spark, folder, "bike_trips", ["bike_id"]))


def long_bike_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    return long_trips(read_table(spark, folder, "bike_trips", ["trip_id", "bike_id", "duration"]))



def station_daily_flow_job(spark: SparkSession, folder: str) -> DataFrame:
    trips = load_trips(spark, folder, ["trip_id", "start_terminal", "end_terminal", "start_date", "end_date"])
    return station_daily_flow(trips, read_records(spark, folder, "bike_stations", ["station_id", "name"]))


def bike_relocations_job(spark: SparkSession, folder: str) -> DataFrame:
    return bike_relocations(load_trips(spark, folder, ["trip_id", "bike_id", "start_date", "start_terminal", "end_terminal"]))


def bike_share_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fleet report in one plan, one row per answer.

    Answers: departing and arriving trip counts matched to stations, the
    bike with the most riding time and its number of legs, the farthest
    station pair, the number of bikes, and the long trips listed. Each
    question reads only its own columns.
    """
    trips = load_trips(spark, folder)
    stations = load_stations(spark, folder)
    departures = station_trips(trips, stations, "start_terminal").agg(F.count("*").alias("v"))
    arrivals = station_trips(trips, stations, "end_terminal").agg(F.count("*").alias("v"))
    best = top_bike(trips)
    legs = top_bike_route(trips).agg(F.count("*").alias("v"))
    far = farthest_pair(stations)
    bikes = distinct_bikes(read_table(spark, folder, "bike_trips", ["bike_id"]))
    long_ = long_trips(read_table(spark, folder, "bike_trips", ["trip_id", "bike_id", "duration"]))
    s = F.col("v").cast("string")
    parts = [
        departures.select(F.lit("departing_trips").alias("question"), F.lit(1).alias("item"), s.alias("answer")),
        arrivals.select(F.lit("arriving_trips").alias("question"), F.lit(1).alias("item"), s.alias("answer")),
        best.select(
            F.lit("top_bike").alias("question"), F.lit(1).alias("item"),
            F.concat_ws(" ", F.col("bike_id").cast("string"), F.col("total").cast("string")).alias("answer"),
        ),
        legs.select(F.lit("top_bike_legs").alias("question"), F.lit(1).alias("item"), s.alias("answer")),
        far.select(
            F.lit("farthest_stations").alias("question"), F.lit(1).alias("item"),
            F.concat_ws(" | ", "name_a", "name_b", F.col("distance").cast("string")).alias("answer"),
        ),
        bikes.select(F.lit("distinct_bikes").alias("question"), F.lit(1).alias("item"), F.col("n").cast("string").alias("answer")),
        long_.select(
            F.lit("long_trips").alias("question"), F.col("rank").alias("item"),
            F.concat_ws(" ", F.col("trip_id").cast("string"), F.col("bike_id").cast("string"), F.col("duration").cast("string")).alias("answer"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
