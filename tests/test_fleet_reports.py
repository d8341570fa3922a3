"""Fleet, trade and arrival reports on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq

from wayline.plans import arrivals, fleet, telemetry, trades


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-05 {text}+00:00")


def test_rides_that_touch_do_not_overlap(spark):
    rows = [
        (at("08:00:00"), at("08:30:00")),
        (at("08:30:00"), at("09:00:00")),  # begins as the first ends, ends as the next hour begins
        (at("08:50:00"), at("11:10:00")),  # passes through two more hours
        (at("10:30:00"), at("10:30:00")),  # takes no time
        (at("12:00:00"), at("11:00:00")),  # ends before it begins
    ]
    found = fleet.rides_in_progress(spark.createDataFrame(rows, "start_time timestamp, end_time timestamp"), 60)
    found = {r.h: (r.peak, round(r.ride_hours, 6)) for r in found.selectExpr("hour(hour) AS h", "peak", "ride_hours").collect()}
    assert found == {8: (2, round(1 + 1 / 6, 6)), 9: (1, 1.0), 10: (1, 1.0), 11: (1, round(1 / 6, 6))}


def test_incomplete_rides_are_counted_by_what_they_have(spark):
    events = [
        (1, True, at("08:00:00"), at("08:00:01")), (1, False, at("08:00:00"), at("08:20:00")),
        (2, False, at("09:00:00"), at("09:20:00")),
        (2, False, at("09:00:00"), at("09:40:00")),  # sent again
    ]
    fares = [(1, at("08:00:00"), 12.5, at("08:21:00")), (3, at("10:00:00"), -4.0, at("10:01:00"))]
    found = fleet.ride_reconciliation(
        spark.createDataFrame(events, "ride_id long, is_start boolean, start_time timestamp, arrival_ts timestamp"),
        spark.createDataFrame(fares, "ride_id long, start_time timestamp, total_fare float, arrival_ts timestamp"))
    assert {tuple(r)[1:] for r in found.collect()} == {
        (True, True, True, 1, 12.5), (False, True, False, 1, None), (False, False, True, 1, -4.0)}


def test_limit_holds_for_all_trades_of_an_instant(spark):
    rows = [
        (at("08:00:00"), 7, "BUY 10 KQZ @ 5.00", at("08:00:01")),
        (at("09:00:00"), 7, "SELL 10 KQZ @ 5.00", at("09:00:01")),
        (at("09:00:00"), 7, "BUY 1 AAB @ 0.01", at("09:00:02")),
        (at("09:30:00"), 7, "BUY 99 KQZ at 5", at("09:30:01")),  # does not parse
        (at("09:30:00"), 8, "BUY 99 KQZ @ 5.00", at("09:30:01")),  # no record
    ]
    versions = [(at("07:00:00"), 7, "tier=gold;limit=100;region=north", at("07:00:00"))]
    good, bad = trades.parsed_trades(spark.createDataFrame(rows, "ts timestamp, customer_id long, trade_info string, arrival_ts timestamp"))
    assert [r.trade_info for r in bad.collect()] == ["BUY 99 KQZ at 5"]
    records = spark.createDataFrame(versions, "ts timestamp, customer_id long, customer_info string, arrival_ts timestamp")
    found = trades.trade_limit_breaches(good, records, 60).collect()
    assert {(r.trade_info, r.turnover, r.credit_limit) for r in found} == {
        ("SELL 10 KQZ @ 5.00", Decimal("100.01"), 100), ("BUY 1 AAB @ 0.01", Decimal("100.01"), 100)}


def test_reading_holds_for_fifteen_seconds_at_most(spark):
    rows = [
        ("a", "car", at("08:00:00"), 36.0, 10.0), ("b", "car", at("08:00:15"), 36.0, 10.0),
        ("c", "car", at("08:00:31"), None, 10.0), ("d", "car", at("08:00:40"), 36.0, 10.0),
    ]
    found = telemetry.fleet_fuel_report(spark.createDataFrame(rows, "id string, car_id string, ts timestamp, speed float, consumption float"), 15, 10).collect()
    assert [(r.readings, round(r.km, 9), round(r.litres, 9), round(r.l_per_100km, 9)) for r in found] == [(4, 0.15, 0.015, 10.0)]


def test_delays_lie_at_their_ranks(spark, sf_small):
    found = {r.source: r for r in arrivals.arrival_delay_report_job(spark, sf_small).collect()}
    assert set(found) == set(arrivals.TIME_COLUMNS)
    for name in ("car_readings", "trades", "customer_versions"):
        rows = pq.read_table(os.path.join(sf_small, f"{name}.parquet"), columns=["ts", "arrival_ts"]).to_pandas()
        delays = (rows.arrival_ts - rows.ts).dt.total_seconds()
        assert found[name].n == len(delays) and abs(found[name].max_s - delays.max()) < 1e-6
        for p, value in ((0.5, found[name].p50_s), (0.99, found[name].p99_s)):
            assert (delays < value - 1e-6).sum() <= len(delays) * (p + 0.001) + 1
            assert (delays <= value + 1e-6).sum() >= len(delays) * (p - 0.001) - 1
