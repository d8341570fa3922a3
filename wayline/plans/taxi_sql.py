"""Rides and fares as SQL views, with geo functions for user queries.

``register_taxi_views`` exposes ``rides`` (one row per event, with a single
``event_time``) and ``fares`` (``event_time`` = the ride's pick-up) to
``spark.sql``, over tables or streams; on streams ``event_time`` carries the
watermark. ``register_geo_functions`` adds SQL functions that Spark inlines
into the plan, so queries using them stay in generated JVM code:

- ``is_in_city(lon, lat)``: the point lies in the city box (null is false);
- ``cell_id(lon, lat)``: number of the 250-column city grid cell;
- ``cell_center_lon(cell)``, ``cell_center_lat(cell)``: centre of a cell;
- ``time_diff_ms(a, b)``: milliseconds from ``a`` to ``b``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.rides import event_time
from wayline.plans.taxi import load_fares, load_rides

#: SQL bodies of the geo functions (city box, grid of 0.0014 x 0.00125
#: degree cells, 250 per row, counted from 74.05 W and 41 N).
GEO_FUNCTIONS = [
    "CREATE OR REPLACE TEMPORARY FUNCTION is_in_city(lon DOUBLE, lat DOUBLE) RETURNS BOOLEAN "
    "RETURN coalesce(lon BETWEEN -74.05 AND -73.7 AND lat BETWEEN 40.5 AND 41.0, false)",
    "CREATE OR REPLACE TEMPORARY FUNCTION cell_id(lon DOUBLE, lat DOUBLE) RETURNS INT "
    "RETURN CAST(floor((74.05 - abs(lon)) / 0.0014) + 250 * floor((41.0 - lat) / 0.00125) AS INT)",
    "CREATE OR REPLACE TEMPORARY FUNCTION cell_center_lon(cell INT) RETURNS FLOAT "
    "RETURN CAST(-74.05 + 0.0014 * (pmod(cell, 250) + 0.5) AS FLOAT)",
    "CREATE OR REPLACE TEMPORARY FUNCTION cell_center_lat(cell INT) RETURNS FLOAT "
    "RETURN CAST(41.0 - 0.00125 * (floor(cell / 250) + 0.5) AS FLOAT)",
    "CREATE OR REPLACE TEMPORARY FUNCTION time_diff_ms(a TIMESTAMP, b TIMESTAMP) RETURNS BIGINT "
    "RETURN unix_millis(b) - unix_millis(a)",
]

#: How far behind the latest event a stream's watermark stays.
WATERMARK = "60 seconds"

RIDE_VIEW_COLUMNS = [
    "ride_id", "taxi_id", "driver_id", "is_start", "start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt",
]

#: Popular places as SQL: events of rides inside the city box, counted per
#: cell, sliding 15-minute window (every 5 minutes) and kind.
POPULAR_PLACES_SQL = """
WITH e AS (
  SELECT is_start, event_time,
         cell_id(CASE WHEN is_start THEN start_lon ELSE end_lon END,
                 CASE WHEN is_start THEN start_lat ELSE end_lat END) AS cell
  FROM rides
  WHERE is_in_city(start_lon, start_lat) AND is_in_city(end_lon, end_lat))
SELECT cell_center_lon(cell) AS lon, cell_center_lat(cell) AS lat,
       window.start AS window_start, window.end AS window_end, is_start, count(*) AS n
FROM e
GROUP BY cell, window(event_time, '15 minutes', '5 minutes'), is_start
HAVING count(*) > 20
"""

#: Example user query: fares of rides ending in each cell, with the mean
#: ride length in minutes and the mean tip share.
CELL_FARES_SQL = """
SELECT cell_id(r.end_lon, r.end_lat) AS cell,
       cell_center_lon(cell_id(r.end_lon, r.end_lat)) AS lon,
       cell_center_lat(cell_id(r.end_lon, r.end_lat)) AS lat,
       count(*) AS rides,
       avg(time_diff_ms(f.event_time, r.event_time)) / 60000.0 AS avg_minutes,
       sum(f.tip) / nullif(sum(f.total_fare), 0) AS tip_share
FROM rides r JOIN fares f ON r.ride_id = f.ride_id
WHERE NOT r.is_start AND is_in_city(r.start_lon, r.start_lat) AND is_in_city(r.end_lon, r.end_lat)
GROUP BY cell_id(r.end_lon, r.end_lat)
"""


def register_geo_functions(spark: SparkSession) -> None:
    for statement in GEO_FUNCTIONS:
        spark.sql(statement)


def rides_view(rides: DataFrame) -> DataFrame:
    return rides.select(*RIDE_VIEW_COLUMNS, event_time().alias("event_time"))


def fares_view(fares: DataFrame) -> DataFrame:
    return fares.select(*[c for c in fares.columns if c != "start_time"], F.col("start_time").alias("event_time"))


def register_taxi_views(spark: SparkSession, rides: DataFrame, fares: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Register ``rides`` and ``fares`` views. ``event_time`` is their
    watermarked time column: on streams an event may come ``watermark`` late,
    on tables every event counts. Returns the rides view."""
    r, f = (view.withWatermark("event_time", watermark) for view in (rides_view(rides), fares_view(fares)))
    r.createOrReplaceTempView("rides")
    f.createOrReplaceTempView("fares")
    register_geo_functions(spark)
    return r


def run_sql(spark: SparkSession, folder: str, query: str) -> DataFrame:
    """Run ``query`` over the ride and fare views of ``folder`` with the geo
    functions in scope."""
    register_taxi_views(spark, load_rides(spark, folder), load_fares(spark, folder))
    return spark.sql(query)


def taxi_sql_views_job(spark: SparkSession, folder: str) -> DataFrame:
    register_taxi_views(spark, load_rides(spark, folder), load_fares(spark, folder))
    return spark.table("rides")


def popular_places_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_sql(spark, folder, POPULAR_PLACES_SQL)


def geo_sql_query_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_sql(spark, folder, CELL_FARES_SQL)
