"""Ordered stream jobs: exact results, also over stops and small micro-batches,
in arrival order and with the newest files first."""

from __future__ import annotations

import os
import tempfile
from functools import partial

import pytest
from wayline.plans import sql
from wayline.streaming import ordered_streams as O
from wayline.streaming.in_order import ordered_answers

JOBS = {
    "trades_asof_customer": (O.run_trades, O.TRADES_ASOF, ("trades", "customer_versions")),
    "trades_latest_customer": (partial(O.run_trades, job=O.TRADES_LATEST), O.TRADES_LATEST, ("trades", "customer_versions")),
    "car_events_sorted": (O.run_sorted_readings, O.CARS_SORTED, ("car_readings",)),
    "late_events": (O.run_sorted_readings, O.late_readings, ("car_readings",)),
    "driving_sessions": (O.run_driving_sessions, O.SESSIONS, ("car_readings",)),
    "travel_time_prediction": (O.run_travel_times, O.TRAVEL_TIMES, ("ride_events",)),
    "nearest_taxi": (O.run_nearest_taxi, O.nearest_taxis, ("ride_events", "taxi_requests")),
    "ongoing_rides": (O.run_ongoing_rides, O.ONGOING, ("ride_events", "taxi_requests")),
    "rule_pair_matches": (O.run_shape_pairs, O.SHAPE_PAIRS, ("shape_items",)),
}
#: Lateness is a matter of the order of arrival, and items come in order.
ARRIVAL_ORDER_ONLY = {"car_events_sorted", "late_events", "rule_pair_matches"}


CASES = [(name, False) for name in sorted(JOBS)] + [(name, True) for name in sorted(JOBS.keys() - ARRIVAL_ORDER_ONLY)]


def test_state_is_small_and_answers_come_before_the_end(spark, data_root, tmp_path):
    """Waiting trades and needed versions, not the history."""
    folder = os.path.join(data_root, "sf0.01")
    O.run_trades(spark, folder, str(tmp_path))
    history = sum(spark.read.parquet(f"{folder}/{t}.parquet").count() for t in ("trades", "customer_versions"))
    answered = ordered_answers(spark, O.TRADES_ASOF, str(tmp_path), complete=False).count()
    trades = spark.read.parquet(f"{folder}/trades.parquet").distinct().count()
    waiting = spark.read.parquet(f"{tmp_path}/state").filter("side = 0").count()
    assert answered + waiting == trades and waiting < trades / 50
    assert spark.read.parquet(f"{tmp_path}/state").count() < history / 2
