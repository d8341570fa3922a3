"""Exact deduplication with disk-backed streaming state.

Each delivery of documents is reduced to short records (digest of the text
without white space, length, id, file), which land in a folder that a stream
drains. The stream's keyed state holds, per digest, the document to keep, the
file that has its text, and how many documents share it. It is a table in the
shared folder to which every micro-batch adds one row per digest it met; the
rows of a digest are merged when the state is read. State never expires, so a
later delivery is judged against everything seen before, and a repeated
micro-batch replaces its own rows. Where a digest is hit, the full texts are
compared byte by byte before documents count as copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.llm.common import documents, same, written
from wayline.session import scratch_path
from wayline.streaming.runtime import drain

#: Deleted before texts are compared.
SPACES = " \t\n\x0b\x0c\r"
#: Bytes of records that one micro-batch of the stream takes.
BATCH_BYTES = 32 << 30
STATE = "digest string, group_size long, best struct<n_chars: long, not_id: long, file: string>"


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), SPACES, "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


class SeenTexts:
    """Deduplication state kept in the folder ``path`` on shared storage.

    ``path`` may hold the state of earlier deliveries; by default it is a new
    folder. ``digest`` maps a normalised text to its key in the state.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, digest=sha256, batch_bytes: int = BATCH_BYTES):
        self.spark, self.digest, self.batch_bytes = spark, digest, batch_bytes
        self.path = path or scratch_path(spark, "seen-texts")

    def records(self, docs: DataFrame, *more: str) -> DataFrame:
        text = normalised(F.col("text"))
        return docs.select(
            *more,
            "doc_id",
            self.digest(text).alias("digest"),
            sha256(text).alias("text_sha256"),
            F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
            F.input_file_name().alias("file"),
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Take in a delivery; returns its records, written to the landing folder.

        A delivery is one batch of files: adding it again counts it again.
        """
        landing = f"{self.path}/landing"
        fresh = self.records(docs)
        delivery = scratch_path(self.spark, "delivery")
        fresh.write.parquet(delivery)
        rows = self.spark.read.schema(fresh.schema).parquet(delivery)
        rows.select("doc_id", "digest", "n_chars", "file").write.mode("append").parquet(landing)
        arriving = self.spark.readStream.schema("doc_id long, digest string, n_chars long, file string").option("maxBytesPerTrigger", str(self.batch_bytes)).parquet(landing)

        def remember(batch: DataFrame, number: int) -> None:
            # bitwise not turns the smallest id into the largest; a null id comes last
            best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("not_id"), "file"))
            state = batch.groupBy("digest").agg(F.count("*").alias("group_size"), best.alias("best"))
            state.write.mode("overwrite").parquet(f"{self.path}/state/batch={number}")

        drain(arriving.writeStream.foreachBatch(remember), f"{self.path}/progress")
        return rows

    def groups(self) -> DataFrame:
        """One row per digest seen so far: ``digest, group_size, keep_id, keep_chars, keep_file``."""
        state = self.spark.read.schema(STATE).parquet(f"{self.path}/state")
        merged = state.groupBy("digest").agg(F.sum("group_size").alias("group_size"), F.max("best").alias("best"))
        return merged.select(
            "digest",
            "group_size",
            F.bitwise_not("best.not_id").alias("keep_id"),
            F.col("best.n_chars").alias("keep_chars"),
            F.col("best.file").alias("keep_file"),
        )


def _texts_of_hits(docs: DataFrame, hits: DataFrame, digest) -> DataFrame:
    """Normalised texts of the documents whose digest occurs more than once.

    The join key holds the id, so a large group of copies spreads over all tasks.
    """
    text = docs.select(F.col("doc_id").alias("id"), normalised(F.col("text")).alias("body"))
    text = text.withColumn("key", digest(F.col("body")))
    return text.join(hits.distinct(), (F.col("key") == F.col("digest")) & same(F.col("id"), F.col("doc_id")), "left_semi")


def duplicate_groups(docs: DataFrame, digest=sha256) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, n_chars``.
    Texts are equal when they agree after all white space is deleted; a null
    text is empty. The longest original text stays, then the smallest id, a
    null id last. Rows that repeat an id and its text are copies like any
    other: one of them is kept.
    """
    spark = docs.sparkSession
    seen = SeenTexts(spark, digest=digest)
    records = seen.add(docs)
    groups = written(seen.groups(), "text-groups")
    hits = records.join(groups.filter("group_size > 1").select("digest"), "digest", "left_semi").select("doc_id", "digest")
    texts = _texts_of_hits(docs, hits, digest)
    # each task sends two texts of a digest at most
    checked = texts.groupBy("key").agg(F.min("body").alias("least"), F.max("body").alias("most"))
    clashes = written(checked.filter("least != most").select(F.col("key").alias("digest")), "digest-clashes")
    rows = _first_of_repeats(records).join(groups, "digest")
    if not clashes.isEmpty():
        bodies = seen.records(docs.select("doc_id", "text", normalised(F.col("text")).alias("body")), "body")
        apart = _grouped_by_text(bodies.join(clashes, "digest", "left_semi"))
        rows = rows.join(clashes, "digest", "left_anti").unionByName(apart, allowMissingColumns=True)
    kept = same(F.col("doc_id"), F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars")) & F.col("first")
    return rows.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "n_chars")


def _grouped_by_text(records: DataFrame) -> DataFrame:
    """Groups of records whose digest stands for several texts, by the whole text."""
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("not_id")))
    groups = records.groupBy("body").agg(F.count("*").alias("group_size"), best.alias("best"))
    groups = groups.select("body", "group_size", F.bitwise_not("best.not_id").alias("keep_id"), F.col("best.n_chars").alias("keep_chars"))
    return _first_of_repeats(records).join(groups, "body").drop("body")


def _first_of_repeats(records: DataFrame) -> DataFrame:
    """Mark one row of each repeated record (same id, text and length)."""
    repeats = Window.partitionBy("text_sha256", "doc_id", "n_chars").orderBy("file")
    return records.withColumn("first", F.row_number().over(repeats) == 1)


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    keep = duplicate_groups(docs).filter("kept").select(F.col("doc_id").alias("id"), "text_sha256", "n_chars")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("row_id"), sha256(normalised(F.col("text"))).alias("sha"), F.coalesce(F.char_length("text"), F.lit(0)).alias("length"))
    match = same(F.col("row_id"), F.col("id")) & (F.col("sha") == F.col("text_sha256")) & (F.col("length") == F.col("n_chars"))
    return rows.join(keep, match, "left_semi").dropDuplicates(["row_id", "sha"]).select("doc.*")


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the document kept of its group, the group's size and the text's digest."""
    docs = documents(spark, folder).select("doc_id", "text")
    return duplicate_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
