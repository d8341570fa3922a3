"""Quality classifier by importance resampling.

Two generative models over hashed n-grams are counted, one from documents
labelled good (the target) and one from all documents (the raw text). The
log ratio of a document's probabilities under them is its importance weight.
Adding Gumbel noise to the log weights and taking the ``k`` largest samples
``k`` documents without replacement in proportion to their weights (Xie and
others, "Data selection for language models via importance resampling",
2023).

The n-grams are character sequences of two bytes, so that they carry over to
unseen words, and one more kind: whether a word repeats the one before it.
They are counted by language, so that the languages' shares among the labelled
documents do not weigh on the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.common import documents, same, written
from wayline.llm.words import slices, split, sums
from wayline.sources.tables import read_table

#: Buckets that the n-grams of a language hash into; the last two count words
#: by repetition.
BUCKETS = 1 << 12
#: Groups that languages hash into.
LANGUAGES = 64
NGRAM = 2
#: Labelled good documents that the target model is counted from.
TARGET_DOCUMENTS = 20_000
#: Scale of the Gumbel noise, in nats of the log weight.
TEMPERATURE = 0.1
SEED = 20_240_304
#: Bytes of text whose n-grams are held at once; each takes some 50 bytes.
PIECE_BYTES = 1 << 20
#: Scores that may be ordered on one machine to find the last one sampled.
SMALL = 10_000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts in a row, and the offsets between texts."""
    texts = pc.fill_null(texts, "")
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8).astype(np.uint32)
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(size)])
    code = np.zeros(max(len(data) - NGRAM + 1, 0), np.uint32)
    for k in range(NGRAM):
        code = (code << np.uint32(8)) | data[k : len(data) - NGRAM + 1 + k]
    code = ((code ^ (code >> np.uint32(16))) * np.uint32(0x7FEB352D)) >> np.uint32(8)
    inside = np.ones(len(code), bool)
    for k in range(1, NGRAM):  # n-grams that would cross into the next text
        edge = ends[1:-1] - k
        inside[edge[(edge >= 0) & (edge < len(code))]] = False
    grams = (code % np.uint32(BUCKETS - 2)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(inside)])
    gram_ends = before[np.minimum(ends, len(code))]
    words = split(texts)
    repeats = np.zeros(len(words.codes), np.int64)
    repeats[1:] = words.codes[1:] == words.codes[:-1]
    first = words.offsets[:-1]
    repeats[first[first < len(repeats)]] = 0
    return _interleave(grams[inside], gram_ends, BUCKETS - 2 + repeats, words.offsets)


def grouped_features(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """``features`` of ``text``, in the buckets of each row's ``language`` group."""
    found, ends = features(rows.column("text"))
    return found + np.repeat(rows.column("language").to_numpy().astype(np.int64) * BUCKETS, np.diff(ends)), ends


def language_group() -> Column:
    return F.pmod(F.xxhash64("lang"), F.lit(LANGUAGES)).cast("int").alias("language")


def _interleave(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text its part of ``a``, then its part of ``b``."""
    place_a = np.arange(len(a)) + np.repeat(b_ends[:-1], np.diff(a_ends))
    place_b = np.arange(len(b)) + np.repeat(a_ends[1:], np.diff(b_ends))
    out = np.empty(len(a) + len(b), np.int64)
    out[place_a], out[place_b] = a, b
    return out, a_ends + b_ends


def log_ratio(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Log of target over raw probability of each bucket.

    ``target`` holds the ids of target documents, a bounded number. Counts
    cover all of ``docs``; each task sends one number per bucket, and the
    driver gets a table of fixed size whatever the input.
    """

    size = LANGUAGES * BUCKETS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size), np.int64)
        for rows in slices(batches, size=PIECE_BYTES):
            found, ends = grouped_features(rows)
            total[0] += np.bincount(found, minlength=size)
            chosen = np.repeat(rows.column("chosen").to_numpy(zero_copy_only=False), np.diff(ends))
            total[1] += np.bincount(found[chosen], minlength=size)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_pydict({"bucket": used, "raw": total[0][used], "target": total[1][used]})

    ids = F.broadcast(target.select(F.col("doc_id").alias("id"), F.lit(True).alias("marked")))
    marked = docs.select("doc_id", "text", language_group()).join(ids, F.col("doc_id") == F.col("id"), "left")
    marked = marked.select("text", "language", F.coalesce("marked", F.lit(False)).alias("chosen"))
    counts = marked.mapInArrow(count, "bucket long, raw long, target long")
    counts = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, chosen = np.zeros(size), np.zeros(size)
    raw[counts["bucket"]], chosen[counts["bucket"]] = counts["raw"], counts["target"]
    totals = [x.reshape(LANGUAGES, BUCKETS).sum(axis=1) for x in (chosen, raw)]
    share = np.repeat(totals[0] / np.maximum(totals[1], 1), BUCKETS)
    # A document's own n-gram is among the raw ones, so one is taken off there.
    # One more count on both sides keeps buckets that are rarely seen near a
    # ratio of 1, and a language without labels has no other ratio.
    return np.where(share > 0, np.log((chosen + 1) / (np.maximum(raw - 1, 0) * share + 1)), 0.0)


def weights(docs: DataFrame, ratio: np.ndarray, temperature: float = TEMPERATURE, seed: int = SEED) -> DataFrame:
    """``doc_id, log_weight, drawn``: the log weight, and with Gumbel noise.

    The noise is hashed from the id, so reruns draw alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, size=PIECE_BYTES):
            found, ends = grouped_features(rows)
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "log_weight": sums(shared.value[found], ends)})

    weighed = docs.select("doc_id", "text", language_group()).mapInArrow(weigh, "doc_id long, log_weight double")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return weighed.withColumn("drawn", F.col("log_weight") - temperature * F.log(-F.log(uniform)))


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest number of ``column``, exactly; minus infinity when
    there are no more than ``k``.

    Counts per interval narrow the range down until few numbers are left.
    """
    low, high, n = values.agg(F.min(column), F.max(column), F.count(column)).first()
    if n <= k:
        return float("-inf")
    if k <= 0:
        return float("inf")
    while n > SMALL and high > low:
        width = (high - low) / 1000
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("part")
        bins = values.filter(F.col(column).between(low, high)).groupBy(part).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("part")).collect()
        for row in bins:
            if k <= row["n"]:
                break
            k -= row["n"]
        if row["n"] == n:
            break
        low, high, n = row["low"], row["high"], row["n"]
    if high == low:
        return high
    rest = values.filter(F.col(column).between(low, high)).select(column).orderBy(F.desc(column)).limit(k)
    return rest.agg(F.min(column)).first()[0]


def sampled(docs: DataFrame, labels: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """``doc_id, log_weight, drawn, kept`` for every row of ``docs``.

    ``labels``: ``doc_id, quality`` (1 is good). The sample's size is the
    expected number of target-like documents: each counts with its weight, 1
    at most. A null or empty text has log weight 0. Without good labels all
    weights are 0 and everything stays. Rows that repeat an id and text are
    drawn alike.
    """
    good = labels.filter("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TARGET_DOCUMENTS)
    drawn = written(weights(docs, log_ratio(docs, written(good, "target-ids")), temperature), "importance-weights")
    expected = drawn.agg(F.sum(F.exp(F.least("log_weight", F.lit(0.0))))).first()[0]
    least = kth_largest(drawn, "drawn", round(expected or 0))
    return drawn.withColumn("kept", F.col("drawn") >= least)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The sampled rows of ``docs``, columns unchanged."""
    keep = sampled(docs, labels).filter("kept").select(F.col("doc_id").alias("id")).distinct()
    return docs.select(F.struct("*").alias("doc")).join(keep, same(F.col("doc.doc_id"), F.col("id")), "left_semi").select("doc.*")


def quality_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its importance weight and whether it is sampled."""
    return sampled(documents(spark, folder), read_table(spark, folder, "labels"))
