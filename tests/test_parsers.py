"""Raw line parsers keep bad lines apart instead of failing.

The lines below are made up for the test, including deliberately broken ones.
"""

from __future__ import annotations

from wayline.sources import bikes, car_lines, taxi_csv


def _lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def test_ride_lines_good_bad_and_empty_coordinates(spark):
    lines = _lines(spark, [
        "7,START,2024-03-04 10:00:00,1970-01-01 00:00:00,-73.99,40.75,-73.98,40.76,1,2013000001,3013000001",
        "7,END,2024-03-04 10:20:00,2024-03-04 10:00:00,,,-73.98,40.76,1,2013000001,3013000001",
        "8,MIDDLE,2024-03-04 10:00:00,1970-01-01 00:00:00,0,0,0,0,1,1,1",
        "9,START,2024-03-04 10:00:00,1970-01-01 00:00:00,0,0,0,0,,1,1",
        "10,START,not a time,1970-01-01 00:00:00,0,0,0,0,1,1,1",
        "11,START,2024-03-04 10:00:00",
    ])
    rides, bad = taxi_csv.parse_ride_lines(lines)
    got = {(r.ride_id, r.is_start): r for r in rides.collect()}
    assert set(got) == {(7, True), (7, False)}
    end = got[(7, False)]
    assert str(end.start_time) == "2024-03-04 10:00:00" and str(end.end_time) == "2024-03-04 10:20:00"
    assert end.start_lon == 0.0 and end.start_lat == 0.0
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == ["field count", "field value", "field value", "kind"]


def test_fare_lines_empty_amounts_become_zero(spark):
    lines = _lines(spark, [
        "5,2013000001,3013000001,2024-03-04 10:00:00,CARD,1.5,,12.25",
        "6,2013000001,3013000001,2024-03-04 10:00:00,,,,",
        "x,2013000001,3013000001,2024-03-04 10:00:00,CARD,1,0,2",
        "7,1,1,2024-03-04 10:00:00,CARD,1,0",
    ])
    fares, bad = taxi_csv.parse_fare_lines(lines)
    rows = {r.ride_id: r for r in fares.collect()}
    assert rows[5].tolls == 0.0 and rows[5].tip == 1.5
    assert rows[6].payment_type == "" and rows[6].total_fare == 0.0
    assert bad.count() == 2


def test_numbered_lines_follow_file_order(spark, tmp_path):
    path = str(tmp_path / "lines")
    spark.createDataFrame([(f"row {i:03d}",) for i in range(250)], "value string").repartition(1).orderBy(
        "value"
    ).coalesce(3).write.text(path)
    numbered = taxi_csv.numbered_lines(spark, path).orderBy("line").collect()
    assert [r.line for r in numbered] == list(range(1, 251))
    assert [r.value for r in numbered] == [f"row {i:03d}" for i in range(250)]


def test_numbered_lines_of_split_and_packed_files(spark, tmp_path):
    """Files cut into blocks, several files in a task, and empty files and lines.
    Numbers stay the same when files are split otherwise later."""
    texts = [[f"{name} {i}" * (i % 3) for i in range(size)] for name, size in enumerate([400, 0, 1, 90, 3000])]
    for name, lines in enumerate(texts):
        (tmp_path / f"part-{name}.txt").write_text("".join(f"{line}\n" for line in lines))
    sizes = {"spark.sql.files.maxPartitionBytes": "5000", "spark.sql.files.openCostInBytes": "10"}
    old = {key: spark.conf.get(key) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        numbered = taxi_csv.numbered_lines(spark, str(tmp_path))
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert [tuple(r) for r in numbered.orderBy("line").collect()] == list(enumerate(sum(texts, []), 1))


def test_no_lines_to_number(spark, tmp_path):
    (tmp_path / "empty.txt").write_text("")
    assert taxi_csv.numbered_lines(spark, str(tmp_path)).collect() == []


def test_trip_events_do_not_read_the_text_again(spark, tmp_path):
    (tmp_path / "trips.txt").write_text("1,2,2013-01-01 00:00:00,2013-01-01 00:10:00,1,-73.9,40.7,-73.8,40.8\n")
    events, _ = taxi_csv.trips_to_events(taxi_csv.numbered_lines(spark, str(tmp_path)))
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "FileScan text" not in plan and "hashpartitioning(__file" not in plan
    assert [(e.seq, e.ride_id, e.is_start) for e in events.orderBy("seq").collect()] == [(1, 1, True), (2, 1, False)]


def test_car_lines_mixed_separators_and_quarantine(spark):
    fields = ["WDB123", "00ff00ff00ff00ff"] + ["f"] * 5 + ["7.5", "f", "42.0", "f", "f", "30"] + ["f"] * 6
    good = ",".join(fields + ["", "-73.9", "40.7", "2024-03-04T10:00:05+0000"])
    mixed = good.replace(",", ";  ", 3)
    lines = _lines(spark, [good, mixed, "too,few", good.replace("42.0", "fast")])
    readings, bad = car_lines.parse_car_lines(lines)
    rows = readings.collect()
    assert len(rows) == 2 and all(r.engine_load is None and r.speed == 42.0 for r in rows)
    assert str(rows[0].ts) == "2024-03-04 10:00:05"
    assert bad.count() == 2


def test_bike_trip_fields_with_nothing_in_them(spark, tmp_path):
    good = "1,60,3/4/2024 9:5,A,1,3/4/2024 9:6,B,2,7,Subscriber,"
    (tmp_path / "trips.csv").write_text("\n".join(["trip_id,b,c,d,e,f,g,h,i,j,k", good, "trip_id,b,c,d,e,f,g,h,i,j,k", good[1:]]) + "\n")
    trips, bad = bikes.ingest_bike_trips(spark, str(tmp_path))
    assert [(r.trip_id, r.zip_code) for r in trips.collect()] == [(1, "")]
    assert [r.trip_id for r in bad.collect()] == [""]


def test_numbered_lines_with_wrong_field_count_are_set_aside(spark):
    # made-up lines: one whole, one cut short, one empty
    trip = "1,2,2013-01-01 00:00:00,2013-01-01 00:10:00,1,-73.9,40.7,-73.8,40.8"
    fare = "1,2,2013-01-01 00:00:00,CSH,0,0,5.5"
    lines = lambda *values: spark.createDataFrame(list(enumerate(values, 1)), "line long, value string")
    events, short_trips = taxi_csv.trips_to_events(lines(trip, "1,2,3", ""))
    assert [(e.ride_id, e.is_start) for e in events.orderBy("seq").collect()] == [(1, True), (1, False)]
    assert [tuple(r) for r in short_trips.orderBy("line").collect()] == [(2, "1,2,3", "field count"), (3, "", "field count")]
    fares, short_fares = taxi_csv.fare_lines_to_fares(lines(fare, "1,2,3", ""))
    assert [f.ride_id for f in fares.collect()] == [1]
    assert [tuple(r) for r in short_fares.collect()] == [(2, "1,2,3", "field count")]
