"""Grid cells crossed by each ride's straight path, and traffic per cell.

A ride's path is the segment from pick-up to drop-off in continuous grid
coordinates (``gx = (74.05 - |lon|) / 0.0014``, ``gy = (41 - lat) /
0.00125``). Cutting the segment where it crosses grid lines leaves pieces
that each lie inside one cell; the cell of each piece's midpoint is a cell
the path passes through. Everything is array expressions on one row, so the
work stays in generated code, and a ride inside the city box yields at most
about 650 cells. Counting rides per cell then aggregates map-side first,
which absorbs hot pick-up and drop-off cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions import geo
from wayline.plans.taxi import load_rides

_CELLS_EXPR = """
transform(
  sequence(0, size(ts) - 2),
  i -> CAST(floor(gx0 + (ts[i] + ts[i + 1]) / 2 * (gx1 - gx0))
            + 250 * floor(gy0 + (ts[i] + ts[i + 1]) / 2 * (gy1 - gy0)) AS INT))
"""

_CROSSINGS_EXPR = """
array_sort(array_distinct(concat(
  array(0D, 1D),
  CASE WHEN floor(least(gx0, gx1)) < floor(greatest(gx0, gx1)) THEN
    transform(sequence(CAST(floor(least(gx0, gx1)) AS BIGINT) + 1, CAST(floor(greatest(gx0, gx1)) AS BIGINT)),
              k -> (k - gx0) / (gx1 - gx0))
  ELSE array() END,
  CASE WHEN floor(least(gy0, gy1)) < floor(greatest(gy0, gy1)) THEN
    transform(sequence(CAST(floor(least(gy0, gy1)) AS BIGINT) + 1, CAST(floor(greatest(gy0, gy1)) AS BIGINT)),
              k -> (k - gy0) / (gy1 - gy0))
  ELSE array() END)))
"""


def ride_paths(rides: DataFrame) -> DataFrame:
    """Completed rides (END events) with both ends in the city box, as
    segments in grid coordinates."""
    ends = rides.where(~F.col("is_start") & geo.ride_in_city_box())
    return ends.select(
        "ride_id",
        ((F.lit(74.05) - F.abs(F.col("start_lon").cast("double"))) / F.lit(geo.CELL_DEG_LON)).alias("gx0"),
        ((F.lit(41.0) - F.col("start_lat").cast("double")) / F.lit(geo.CELL_DEG_LAT)).alias("gy0"),
        ((F.lit(74.05) - F.abs(F.col("end_lon").cast("double"))) / F.lit(geo.CELL_DEG_LON)).alias("gx1"),
        ((F.lit(41.0) - F.col("end_lat").cast("double")) / F.lit(geo.CELL_DEG_LAT)).alias("gy1"),
    )


def path_cells(paths: DataFrame) -> DataFrame:
    """One row per ride and grid cell its path passes through."""
    with_t = paths.withColumn("ts", F.expr(_CROSSINGS_EXPR))
    return with_t.select("ride_id", F.explode(F.array_distinct(F.expr(_CELLS_EXPR))).alias("cell"))


def route_cell_traffic(rides: DataFrame) -> DataFrame:
    """Rides whose straight path passes through each cell, with the centre."""
    counts = path_cells(ride_paths(rides)).groupBy("cell").agg(F.count("*").alias("rides"))
    return counts.select(
        "cell",
        geo.cell_center_lon("cell").alias("lon"),
        geo.cell_center_lat("cell").alias("lat"),
        "rides",
    )


def route_cell_traffic_job(spark: SparkSession, folder: str) -> DataFrame:
    rides = load_rides(spark, folder, ["ride_id", "is_start", "start_lon", "start_lat", "end_lon", "end_lat"])
    return route_cell_traffic(rides)
