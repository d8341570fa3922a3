"""Pairs released by event time, and queries that start again after a failure."""

from __future__ import annotations

import datetime
import threading

import pytest
from pyspark.errors import StreamingQueryException
from wayline.streaming.runtime import drain, file_stream, run_with_restarts

DAY = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
RIDES = ("ride_id long, is_start boolean, start_time timestamp, end_time timestamp, start_lon float, start_lat float, end_lon float, end_lat float, "
         "passenger_cnt smallint, taxi_id long, driver_id long, arrival_ts timestamp")
FARES = "ride_id long, taxi_id long, start_time timestamp, total_fare float, arrival_ts timestamp"


def at(clock: str) -> datetime.datetime:
    hours, minutes = clock.split(":")
    return DAY + datetime.timedelta(hours=int(hours), minutes=float(minutes))


def ride(i: int, start: str, end: str | None = None, arrival: str | None = None) -> tuple:
    return (i, end is None, at(start), at(end) if end else EPOCH, -73.9, 40.7, -73.9, 40.7, None, 2**60 + i, i, at(arrival or end or start))


class Log:
    """A table that grows by one delivery at a time."""

    def __init__(self, spark, folder) -> None:
        self.spark, self.folder = spark, str(folder)
        self.add()

    def add(self, rides=(), fares=()) -> None:
        for name, rows, schema in (("ride_events", rides, RIDES), ("ride_fares", fares, FARES)):
            self.spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(f"{self.folder}/{name}.parquet")


@pytest.mark.parametrize("failures, attempts", [(2, 5), (3, 2)])
def test_continuous_run_starts_again_after_a_failure(spark, tmp_path, failures, attempts):
    spark.range(5).write.parquet(str(tmp_path / "in"))
    started, seen, done = [], [], threading.Event()

    def write(batch, number):
        if len(started) <= failures:
            raise ValueError("made up for the test")
        seen.extend(r.id for r in batch.collect())
        done.set()

    def start():
        stream = file_stream(spark, str(tmp_path / "in"), spark.range(1).schema)
        query = drain(stream.writeStream.foreachBatch(write), str(tmp_path / "checkpoint"), trigger_seconds=0.1)
        started.append(query)
        return query

    if attempts <= failures:
        with pytest.raises(StreamingQueryException):
            run_with_restarts(start, attempts, 0)
        assert len(started) == attempts
        return
    runner = threading.Thread(target=run_with_restarts, args=(start, attempts, 0))
    runner.start()
    assert done.wait(60)
    assert runner.is_alive()  # it keeps watching over the query
    started[-1].stop()
    runner.join(60)
    assert not runner.is_alive() and len(started) == failures + 1 and sorted(seen) == list(range(5))
