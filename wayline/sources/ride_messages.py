"""Ride events as messages: one CSV text line per event, as a binary value.

A message folder holds Parquet files with a single ``value BINARY`` column,
written in order like a topic partition; readers consume it as a stream.
The line is ``ride_id,START|END,event time,other time,start lon,start lat,
end lon,end lat,passengers,taxi,driver`` with times as ``yyyy-MM-dd
HH:mm:ss`` in UTC; the event's own time comes first for both kinds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from wayline.streaming.runtime import drain, file_stream

MESSAGE_SCHEMA = StructType([StructField("value", BinaryType())])
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
RIDE_FIELDS = [
    "ride_id", "is_start", "start_time", "end_time", "start_lon", "start_lat", "end_lon", "end_lat",
    "passenger_cnt", "taxi_id", "driver_id",
]


def ride_line(rides: DataFrame) -> DataFrame:
    """The CSV text line of each ride event as a binary ``value``."""
    start = F.col("is_start")
    own = F.when(start, F.col("start_time")).otherwise(F.col("end_time"))
    other = F.when(start, F.col("end_time")).otherwise(F.col("start_time"))
    fields = [
        F.col("ride_id").cast("string"),
        F.when(start, F.lit("START")).otherwise(F.lit("END")),
        F.date_format(own, TIME_FORMAT),
        F.date_format(other, TIME_FORMAT),
        *[F.col(c).cast("string") for c in ["start_lon", "start_lat", "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"]],
    ]
    return rides.select(F.encode(F.concat_ws(",", *fields), "UTF-8").alias("value"))


def parse_ride_line(messages: DataFrame) -> DataFrame:
    """Ride events from binary CSV messages (inverse of ``ride_line``)."""
    parts = F.split(F.decode(F.col("value"), "UTF-8"), ",", -1)
    start = parts[1] == F.lit("START")
    own = F.to_timestamp(parts[2], TIME_FORMAT)
    other = F.to_timestamp(parts[3], TIME_FORMAT)
    return messages.select(
        parts[0].cast("bigint").alias("ride_id"),
        start.alias("is_start"),
        F.when(start, own).otherwise(other).alias("start_time"),
        F.when(start, other).otherwise(own).alias("end_time"),
        parts[4].cast("float").alias("start_lon"),
        parts[5].cast("float").alias("start_lat"),
        parts[6].cast("float").alias("end_lon"),
        parts[7].cast("float").alias("end_lat"),
        parts[8].cast("smallint").alias("passenger_cnt"),
        parts[9].cast("bigint").alias("taxi_id"),
        parts[10].cast("bigint").alias("driver_id"),
    )


def write_ride_messages(rides: DataFrame, folder: str) -> None:
    """Append one message per ride event to the message folder."""
    ride_line(rides).write.mode("append").parquet(folder)


def read_ride_messages(spark: SparkSession, folder: str, sink: str, checkpoint: str) -> DataFrame:
    """Consume the message folder as a stream into the Parquet folder
    ``sink`` (exactly once, resumable from ``checkpoint``) and return the
    parsed events."""
    stream = parse_ride_line(file_stream(spark, folder, MESSAGE_SCHEMA))
    drain(stream.writeStream.format("parquet").option("path", sink), checkpoint)
    return spark.read.parquet(sink).select(*RIDE_FIELDS)
