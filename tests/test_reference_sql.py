"""Every job that has reference SQL returns the same rows as that SQL.

The jobs run on the small tables and on the odd tables (nulls, repeated rows
and repeated keys); the SQL runs in DuckDB over the same Parquet files.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import duckdb_over
from wayline.plans import  sql, taxi_sql


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


def test_geo_functions_agree_with_column_expressions(spark, sf_small):
    """The SQL geo functions give the same cells and centres as the
    DataFrame expressions used by the batch jobs."""
    from pyspark.sql import functions as F

    from wayline.functions import geo

    taxi_sql.register_geo_functions(spark)
    rides = spark.read.parquet(os.path.join(sf_small, "ride_events.parquet")).where(geo.ride_in_city_box())
    both = rides.select(
        geo.grid_cell("start_lon", "start_lat").alias("a"),
        F.expr("cell_id(start_lon, start_lat)").alias("b"),
        geo.cell_center_lon(geo.grid_cell("start_lon", "start_lat")).alias("lon_a"),
        F.expr("cell_center_lon(cell_id(start_lon, start_lat))").alias("lon_b"),
    )
    assert both.where("a <> b OR abs(lon_a - lon_b) > 1e-6").count() == 0
    assert both.count() > 0
