"""Starting, draining and restarting streaming queries.

Jobs read the Parquet tables as file streams, run with a checkpoint folder
under the session's shared checkpoint root, and write to Parquet sinks whose
commit log gives exactly-once output across restarts. ``drain`` runs a query
with the ``availableNow`` trigger: it processes everything present in the
source in bounded micro-batches and stops, which is how the jobs run in
batch pipelines and tests. A long-running deployment passes a processing-time
trigger instead.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wayline.sources.tables import table_path

#: Scalable state store for keyed streaming state (spills to local disk,
#: snapshots to the checkpoint folder).
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Bytes of files that one micro-batch reads, so a failure repeats little.
BATCH_BYTES = 64 << 30


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: list[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Table ``name`` of ``folder`` read as a file stream (files in arrival order)."""
    path = table_path(folder, name)
    return file_stream(spark, path, spark.read.parquet(path).schema, columns, batch_bytes)


def file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    columns: list[str] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Parquet files under ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    parent = _parent_if_file(spark, path)
    if parent:
        # a file source lists folders; a one-file table is matched by a glob
        reader = reader.option("basePath", parent)
        path = f"{parent}/{{{path.rstrip('/').rsplit('/', 1)[-1]}}}"
    df = reader.option("maxBytesPerTrigger", str(batch_bytes)).parquet(path)
    return df.select(*columns) if columns else df


def _parent_if_file(spark: SparkSession, path: str) -> str | None:
    """The folder holding ``path`` when ``path`` is a single file (a file
    stream lists a folder; a one-file table streams from its parent)."""
    if any(ch in path for ch in "*?[{"):
        return None
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return jpath.getParent().toString()
    return None


def drain(writer: DataStreamWriter, checkpoint: str, trigger_seconds: float | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint; with no ``trigger_seconds`` process
    all available input and wait for the query to stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_seconds is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    return query


def run_with_restarts(start: Callable[[], StreamingQuery], attempts: int, delay_seconds: float) -> StreamingQuery:
    """Run the query that ``start`` starts from its checkpoint, and start it
    again ``delay_seconds`` after a failure, up to ``attempts`` times.

    Returns the query once it has used up its input or was stopped; a query
    that runs continuously keeps this call waiting. Progress is never lost:
    each start resumes from the checkpoint.
    """
    for attempt in range(1, attempts + 1):
        try:
            query = start()
            query.awaitTermination()
            return query
        except StreamingQueryException:
            if attempt == attempts:
                raise
            time.sleep(delay_seconds)
    raise ValueError("attempts must be at least 1")
