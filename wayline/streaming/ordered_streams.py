"""Stream jobs over ordered records: trades with customer versions, sorted and
late car readings, driving sessions, travel times and shape rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.rides import RIDE_COLUMNS, event_time
from wayline.operators.lateness import with_arrival_watermark
from wayline.operators.scan import KEYED_BUCKET_SECONDS, row_sequence
from wayline.plans import requests, shapes, taxi, telemetry, trades
from wayline.session import scratch_path
from wayline.sources.requests import parse_requests
from wayline.sources.tables import read_table
from wayline.streaming.in_order import InOrder, late_rows, ordered_answers, run_in_order
from wayline.streaming.runtime import BATCH_BYTES, table_stream, use_rocksdb_state
from wayline.streaming.windows import first_seen

SECOND = 1_000_000
#: How long trades wait for versions that come late, and rides for events.
VERSION_ALLOWANCE, RIDE_ALLOWANCE = 900 * SECOND, 3600 * SECOND


def new_records(spark: SparkSession, folder: str, name: str, columns: list[str], batch_bytes: int) -> DataFrame:
    """Records of a table as a stream, copies marked by ``is_new``."""
    return first_seen(table_stream(spark, folder, name, columns, batch_bytes), name)


# --- trades with the customer version in force --------------------------------------

def enrich(rows: DataFrame, watermark: int, by_arrival: bool = False) -> tuple[DataFrame, DataFrame]:
    """Trades up to the watermark with their versions. Still needed: waiting
    trades, later versions, and each customer's newest one before."""
    trade, due = F.col("side") == 0, F.col("at") <= watermark
    versions = rows.filter(~trade)
    join = trades.trades_latest_customer if by_arrival else trades.trades_asof_customer
    answers = join(rows.filter(trade & due), versions)
    # of versions that the watermark has passed only the one in force can matter
    other = "ts" if by_arrival else "arrival_ts"
    in_force = versions.filter(due).groupBy("customer_id").agg(F.max_by(F.struct(*rows.columns), F.struct("at", other, "customer_info")).alias("r")).select("r.*")
    return answers, rows.filter(~due).unionByName(in_force)


TRADES_ASOF = InOrder(enrich, ["customer_id"], VERSION_ALLOWANCE, sides=2)
TRADES_LATEST = InOrder(partial(enrich, by_arrival=True), ["customer_id"], 0, sides=2)


def run_trades(spark: SparkSession, folder: str, out: str, job: InOrder = TRADES_ASOF, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Enrich trades with customer versions, two streams."""
    use_rocksdb_state(spark)
    at = F.unix_micros("arrival_ts" if job is TRADES_LATEST else "ts").alias("at")
    common = ["customer_id", "ts", "arrival_ts"]
    deals = table_stream(spark, folder, "trades", batch_bytes=batch_bytes).dropDuplicates()
    versions = table_stream(spark, folder, "customer_versions", batch_bytes=batch_bytes)
    return run_in_order(
        deals.select(F.lit(0).alias("side"), at, *common, "trade_info", F.lit(None).cast("string").alias("customer_info")).union(
            versions.select(F.lit(1), at, *common, F.lit(None).cast("string"), "customer_info")), job, out)


def trades_asof_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "trades")
    run_trades(spark, folder, out)
    return ordered_answers(spark, TRADES_ASOF, out)


def trades_latest_customer_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "trades")
    run_trades(spark, folder, out, TRADES_LATEST)
    return ordered_answers(spark, TRADES_LATEST, out)


# --- car readings in order, late ones apart ---------------------------------------------

def late_on_arrival(rows: DataFrame, latest: int | None, allowance: int) -> DataFrame:
    """Each reading's own watermark: the latest reading that arrived before
    it, in this batch or an earlier one, less the allowance."""
    own = with_arrival_watermark(rows, allowance / SECOND)
    if latest is not None:
        own = own.withColumn("watermark", F.greatest("watermark", F.timestamp_micros(F.lit(latest - allowance))))
    return own.withColumn("late", F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False)))


def in_sequence(rows: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
    """Readings up to the watermark, numbered per car in order of time. Still
    needed: the others, and how many each car has had."""
    due = rows.filter(F.col("at") <= watermark)
    bucket = F.floor(F.col("at") / (KEYED_BUCKET_SECONDS * SECOND)).cast("long")
    had = due.filter("id IS NULL").select("car_id", F.col("had").alias("before"))
    numbered = row_sequence(due.filter("id IS NOT NULL"), ["car_id"], ["ts", "id"], bucket)
    answers = numbered.join(had, "car_id", "left").select("car_id", (F.col("seq") + F.coalesce("before", F.lit(0))).alias("seq"), "id", "ts", "speed", "throttle")
    counts = due.groupBy("side", "car_id").agg(F.sum(F.coalesce("had", F.lit(1))).alias("had")).withColumn("at", F.lit(-1).cast("long"))
    return answers, rows.filter(F.col("at") > watermark).unionByName(counts, allowMissingColumns=True)


CARS_SORTED = InOrder(in_sequence, [], telemetry.CAR_DELAY_SECONDS * SECOND, mark_late=late_on_arrival)


def run_sorted_readings(spark: SparkSession, folder: str, out: str, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Release each car's readings in time order as the watermark passes them;
    late readings go to a table of their own."""
    readings = new_records(spark, folder, "car_readings", ["id", "car_id", "ts", "speed", "throttle", "arrival_ts"], batch_bytes)
    rows = readings.filter("is_new").select(F.lit(0).alias("side"), F.unix_micros("ts").alias("at"), *readings.columns[:-1], F.lit(None).cast("long").alias("had"))
    return run_in_order(rows, CARS_SORTED, out)


def car_events_sorted_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "sorted-readings")
    run_sorted_readings(spark, folder, out)
    return ordered_answers(spark, CARS_SORTED, out)


def late_readings(spark: SparkSession, out: str) -> DataFrame:
    return late_rows(spark, out).select("id", "car_id", "ts", "arrival_ts", "watermark")


def late_events_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "sorted-readings")
    run_sorted_readings(spark, folder, out)
    return late_readings(spark, out)


# --- driving sessions ------------------------------------------------------------------------

GAP_SECONDS = 15


def closed_sessions(rows: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
    """Sessions whose silence the watermark has passed; still needed are the
    readings of all others."""
    last = F.session_window("ts", telemetry.SESSION_GAP)
    ends = rows.groupBy("car_id", last.alias("s")).agg(F.max("at").alias("end"), F.min("at").alias("start"))
    open_from = ends.filter(F.col("end") > watermark - GAP_SECONDS * SECOND).groupBy("car_id").agg(F.min("start").alias("open_from"))
    marked = rows.join(open_from, "car_id", "left").withColumn("open", F.coalesce(F.col("at") >= F.col("open_from"), F.lit(False))).drop("open_from")
    return telemetry.driving_sessions(marked.filter("NOT open")), marked.filter("open").drop("open")


SESSIONS = InOrder(closed_sessions, ["car_id"], telemetry.CAR_DELAY_SECONDS * SECOND)


def run_driving_sessions(spark: SparkSession, folder: str, out: str, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Emit each car's driving session when the watermark closes it."""
    readings = new_records(spark, folder, "car_readings", ["id", "car_id", "ts", "speed", "throttle", "arrival_ts"], batch_bytes)
    return run_in_order(readings.filter("is_new").select(F.lit(0).alias("side"), F.unix_micros("ts").alias("at"), "car_id", "ts", "speed", "throttle"), SESSIONS, out)


def driving_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "driving-sessions")
    run_driving_sessions(spark, folder, out)
    return ordered_answers(spark, SESSIONS, out)


# --- travel times learned from finished rides ---------------------------------------------------

def predict(rows: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
    """Predictions for STARTs up to the watermark. Still needed: later events,
    and one row of regression sums per cell and sector."""
    due = F.col("at") <= watermark
    answers = taxi.predicted_minutes(rows.filter(due))
    model = rows.filter(due & ~F.col("is_start")).groupBy("side", "cell", "sector").agg(*[F.sum(c).alias(c) for c in ("sxy", "sxx", "cnt")])
    model = model.select("*", F.lit(False).alias("is_start"), F.lit(watermark).alias("at"), F.timestamp_micros(F.lit(max(watermark, 0))).alias("t"))
    return answers, rows.filter(~due).unionByName(model, allowMissingColumns=True)


TRAVEL_TIMES = InOrder(predict, ["cell", "sector"], RIDE_ALLOWANCE)


def run_travel_times(spark: SparkSession, folder: str, out: str, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Predict each ride's minutes at its START from the rides that had ended;
    the sums of each cell and sector go on after a stop."""
    rides = new_records(spark, folder, "ride_events", RIDE_COLUMNS + ["arrival_ts"], batch_bytes)
    rows = taxi.travel_features(rides.filter("is_new"))
    return run_in_order(rows.select(F.lit(0).alias("side"), F.unix_micros("t").alias("at"), *rows.columns), TRAVEL_TIMES, out)


def travel_time_prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "travel-times")
    run_travel_times(spark, folder, out)
    return ordered_answers(spark, TRAVEL_TIMES, out).select("ride_id", "minutes")


# --- shapes that wait for a partner ----------------------------------------------------------------

def match_shapes(rows: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
    """Matches among items in their roles. Still needed: first shapes that no
    second one has met."""
    matched = shapes.next_second(rows)
    return shapes.matches(matched), matched.filter("is_first AND second_seq IS NULL").drop("second_seq").withColumn("is_second", F.lit(False))


SHAPE_PAIRS = InOrder(match_shapes)


def run_shape_pairs(spark: SparkSession, folder: str, out: str, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Match items as they arrive, in order of ``seq``, with those waiting."""
    items = table_stream(spark, folder, "shape_items", batch_bytes=batch_bytes)
    roles = shapes.in_roles(items, read_table(spark, folder, "shape_rules"))
    return run_in_order(roles.select(F.lit(0).alias("side"), F.col("seq").alias("at"), *roles.columns), SHAPE_PAIRS, out)


def rule_pair_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "shape-pairs")
    run_shape_pairs(spark, folder, out)
    return ordered_answers(spark, SHAPE_PAIRS, out)


# --- requests on a control stream -----------------------------------------------------------------

def rides_and_requests(spark: SparkSession, folder: str, kind: str, batch_bytes: int) -> DataFrame:
    """Ride events (side 0) and requests of one kind (side 1) as one stream."""
    rides = new_records(spark, folder, "ride_events", RIDE_COLUMNS + ["arrival_ts"], batch_bytes).filter("is_new")
    asked = table_stream(spark, folder, "taxi_requests", ["query_id", "issued_at", "kind", "body"], batch_bytes).filter(F.col("kind") == kind)
    events = rides.select(F.lit(0).alias("side"), F.unix_micros(event_time()).alias("at"), *RIDE_COLUMNS)
    return events.unionByName(asked.select(F.lit(1).alias("side"), F.unix_micros("issued_at").alias("at"), "*"), allowMissingColumns=True)


def _requests(rows: DataFrame) -> DataFrame:
    return parse_requests(rows.sparkSession, rows.filter("side = 1").select("query_id", "issued_at", "kind", "body"))


def nearest_so_far(rows: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
    """The closest of the drop-offs at hand for each request. Still needed are
    the requests, which later drop-offs may improve."""
    ends = requests.drop_offs(rows.filter("side = 0"))
    return requests.closest(requests.near_distances(ends, requests.location_requests(_requests(rows)))), rows.filter("side = 1")


#: A drop-off counts whenever it comes, so none is late for a known request.
NEAREST = InOrder(nearest_so_far, ["query_id"], mark_late=lambda rows, latest, allowance: rows.withColumn("late", (F.col("side") == 1) & F.lit(latest is not None)))


def run_nearest_taxi(spark: SparkSession, folder: str, out: str, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Update each request's closest taxi as rides end."""
    return run_in_order(rides_and_requests(spark, folder, "nearest", batch_bytes), NEAREST, out)


def nearest_taxis(spark: SparkSession, out: str) -> DataFrame:
    """The least of the distances that the micro-batches have found."""
    return requests.closest(ordered_answers(spark, NEAREST, out, complete=False)).drop("ride_id")


def nearest_taxi_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "nearest-taxi")
    run_nearest_taxi(spark, folder, out)
    return nearest_taxis(spark, out)


def answer_ongoing(rows: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
    """Taxis on the road at each request up to the watermark. Still needed:
    each taxi's latest event, and whatever is later."""
    due = F.col("at") <= watermark
    events = rows.filter("side = 0")
    answers = requests.ongoing_rides(events.filter(due).select(RIDE_COLUMNS), _requests(rows.filter(due)))
    latest = events.filter(due).groupBy("taxi_id").agg(F.max_by(F.struct(*rows.columns), taxi.latest_event_order()).alias("r")).select("r.*")
    return answers, rows.filter(~due).unionByName(latest)


ONGOING = InOrder(answer_ongoing, ["taxi_id"], RIDE_ALLOWANCE)


def run_ongoing_rides(spark: SparkSession, folder: str, out: str, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Answer requests from the latest event of each taxi."""
    return run_in_order(rides_and_requests(spark, folder, "ongoing", batch_bytes), ONGOING, out)


def ongoing_rides_job(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "ongoing-rides")
    run_ongoing_rides(spark, folder, out)
    return ordered_answers(spark, ONGOING, out)
