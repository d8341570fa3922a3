"""Connected-car telemetry lines: 23 fields split on ',' or ';'.

Each separator may be followed by spaces. Nine fields are kept (1-based):
1 car id, 2 reading id, 8 consumption, 10 speed, 13 throttle, 20 engine
load, 21 longitude, 22 latitude, 23 time as ``yyyy-MM-dd'T'HH:mm:ssZ``
(an offset such as ``+0000``). Empty numbers are null. Lines with another
field count, or a non-empty field that does not parse, go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIELD_COUNT = 23
SEPARATOR = "[,;] *"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"
#: Output column -> 1-based field number of the numeric fields.
NUMBER_FIELDS = {"lon": 21, "lat": 22, "consumption": 8, "speed": 10, "throttle": 13, "engine_load": 20}
CAR_COLUMNS = ["id", "car_id", "ts", "lon", "lat", "consumption", "speed", "throttle", "engine_load"]


def parse_car_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(readings, quarantine)`` from text ``value`` lines."""
    f = F.split(F.col("value"), SEPARATOR, -1)
    ts_text = f[22]
    ts = F.try_to_timestamp(ts_text, F.lit(TIME_FORMAT))
    ok = (F.size(f) == FIELD_COUNT) & ts.isNotNull() & (f[0] != "") & (f[1] != "")
    numbers = {}
    for name, pos in NUMBER_FIELDS.items():
        text = f[pos - 1]
        value = F.when(text == "", F.lit(None).cast("float")).otherwise(text.try_cast("float"))
        ok = ok & ((text == "") | value.isNotNull())
        numbers[name] = value
    parsed = lines.select(
        "value", f[1].alias("id"), f[0].alias("car_id"), ts.alias("ts"),
        *[v.alias(n) for n, v in numbers.items()],
        F.coalesce(ok, F.lit(False)).alias("__ok"),
    )
    good = parsed.where("__ok").select(*CAR_COLUMNS)
    bad = parsed.where(~F.col("__ok")).select(F.col("value").alias("line"))
    return good, bad


def ingest_car_lines(spark: SparkSession, path: str, stream: bool = False) -> tuple[DataFrame, DataFrame]:
    """Telemetry lines at ``path`` as a batch, or as a file stream."""
    lines = spark.readStream.text(path) if stream else spark.read.text(path)
    return parse_car_lines(lines)
