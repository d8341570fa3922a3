"""Daily station flow on a handful of made-up trips, checked by hand-counting.

The rows are made up for the test; they include a repeated trip, a terminal
missing from the station list, a null terminal, an unreadable date and a trip
that ends on the next day.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from wayline.plans.bikes import station_daily_flow

TRIP_COLUMNS = "trip_id BIGINT, start_terminal BIGINT, end_terminal BIGINT, start_date STRING, end_date STRING"

TRIPS = [
    (1, 10, 20, "9/1/2014 7:5", "9/1/2014 7:30"),
    (1, 10, 20, "9/1/2014 7:5", "9/1/2014 7:30"),  # a copy of trip 1
    (2, 20, 10, "9/1/2014 23:50", "9/2/2014 0:10"),  # ends the next day
    (3, 10, 99, "9/2/2014 8:0", "9/2/2014 8:20"),  # 99 is not a listed station
    (4, None, 10, "9/2/2014 9:0", "9/2/2014 9:15"),  # start terminal unknown
    (5, 20, 20, "soon", "9/2/2014 10:0"),  # start date does not parse
]

STATIONS = [(10, "Market St"), (20, "Harbor Rd")]


def _expected():
    names = dict(STATIONS)
    seen = {}
    for trip_id, start, end, start_date, end_date in TRIPS:
        seen[trip_id] = (start, end, start_date, end_date)

    def day(text):
        try:
            return dt.datetime.strptime(text, "%m/%d/%Y %H:%M").date()
        except ValueError:
            return None

    dep, arr = Counter(), Counter()
    for start, end, start_date, end_date in seen.values():
        dep[(start, day(start_date))] += 1
        arr[(end, day(end_date))] += 1
    keys = set(dep) | set(arr)
    return {
        k: (names.get(k[0]), dep[k], arr[k], arr[k] - dep[k]) for k in keys
    }


def test_station_daily_flow_counts_each_trip_once_per_end(spark):
    trips = spark.createDataFrame(TRIPS, TRIP_COLUMNS).dropDuplicates(["trip_id"])
    stations = spark.createDataFrame(STATIONS, "station_id BIGINT, name STRING")
    rows = station_daily_flow(trips, stations).collect()
    got = {
        (r.station_id, r.day): (r.station_name, r.departures, r.arrivals, r.net_inflow) for r in rows
    }
    assert got == _expected()
    assert sum(v[1] for v in got.values()) == 5
    assert sum(v[2] for v in got.values()) == 5
