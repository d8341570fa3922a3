"""Hard negatives for contrastive training, by slots of scores.

Each anchor has a few positives, its best rows of the same label. A negative
for a positive must score within a window that depends on the positive's
score, so the windows of one anchor overlap. Their upper limits, highest
first, cut the scores into disjoint slots: slot ``i`` lies between the limits
of window ``i`` and of the next one. Every task keeps only the best rows of
each slot. The best rows of window ``i`` are then found by reading slots ``i``,
``i + 1`` and so on in order, so one pass over the rows answers all windows.

All rows are scored against every anchor, in blocks of rows and blocks of
anchors; no pairs are written but those that a task keeps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.llm.common import written
from wayline.sources.tables import read_table

#: Positives of an anchor, and negatives of each positive.
POSITIVES, NEGATIVES = 5, 10
#: A negative scores from 30 to 90 percent of its positive.
LOW_PERCENT, HIGH_PERCENT = 30, 90
#: Rows of a block, and anchors of a block.
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 1024

#: Greater scores count as this one.
GREATEST = 2**63 - 1

BLOCK = "size int, ids binary, labels binary, vectors binary"


def whole_numbers(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with each component as floor(scale * x).

    Rows without an id, a label or a vector, and those with a component that
    is null or not finite, take no part.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return valid.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"))


def blocks(rows: DataFrame, size: int, limits: bool = False) -> DataFrame:
    """Rows in blocks of up to ``size``, as matrices. ``limits`` adds the
    column of that name, ``POSITIVES`` numbers a row."""
    columns = ["vec_id", "label", "vector", *(["limits"] if limits else [])]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in regrouped(batches, size):
            vectors = batch.column("vector")
            widths = vectors.value_lengths().to_numpy()
            # rows of another length have no product with the others
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                packed = [own.column("vec_id").to_numpy(), own.column("label").to_numpy(), own.column("vector").flatten().to_numpy(zero_copy_only=False)]
                if limits:
                    packed.append(own.column("limits").flatten().to_numpy())
                yield pa.RecordBatch.from_pydict(
                    {"size": pa.array([own.num_rows], pa.int32())} | {name: pa.array([part.tobytes()], pa.binary()) for name, part in zip(("ids", "labels", "vectors", "limits"), packed)})

    return rows.select(*columns).mapInArrow(pack, BLOCK + (", limits binary" if limits else ""))


def regrouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``size``, the last one smaller."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        while rows >= size:
            table = pa.Table.from_batches(held).combine_chunks()
            yield table.slice(0, size).to_batches()[0]
            held, rows = table.slice(size).to_batches(), rows - size
    if rows:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers. Partial sums stay below the
    product of the greatest norms, which says how many bits are needed."""
    bound = np.sqrt((left**2).sum(axis=1).max() * (right**2).sum(axis=1).max())
    if bound < 2**24:
        return (left.astype(np.float32) @ right.T.astype(np.float32)).astype(np.int64)
    if bound < 2**53:
        return (left @ right.T).astype(np.int64)
    exact = [np.array([[int(x) for x in row] for row in side], object).reshape(side.shape) for side in (left, right)]
    return np.clip(exact[0] @ exact[1].T, -GREATEST, GREATEST).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest ``scores``, ties by smaller id, in order."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


class Kept:
    """The best rows of each slot of each anchor that a task has met."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.rows: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def add(self, anchor: int, slot: int, ids: np.ndarray, scores: np.ndarray) -> None:
        if (anchor, slot) in self.rows:
            old = self.rows[anchor, slot]
            ids, scores = np.r_[old[0], ids], np.r_[old[1], scores]
        top = best(scores, ids, self.k)
        self.rows[anchor, slot] = ids[top], scores[top]

    def batch(self) -> pa.RecordBatch:
        sizes = [len(ids) for ids, _ in self.rows.values()]
        keys = np.array(list(self.rows), np.int64).reshape(-1, 2).repeat(sizes, axis=0)
        both = [np.concatenate(part) if self.rows else np.zeros(0, np.int64) for part in (list(zip(*self.rows.values())) or [(), ()])]
        return pa.RecordBatch.from_pydict({"anchor_id": keys[:, 0], "slot": keys[:, 1].astype(np.int32), "vec_id": both[0], "score": both[1]})


Choose = Callable[[Kept, dict, np.ndarray, np.ndarray, np.ndarray], None]


def scan(rows: DataFrame, anchors: DataFrame, choose: Choose, k: int) -> DataFrame:
    """``anchor_id, slot, vec_id, score``: what ``choose`` keeps of the scores
    of all blocks of ``rows`` against all blocks of ``anchors``, ``k`` rows for
    each anchor and slot."""
    named = anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns])
    pairs = rows.hint("shuffle_replicate_nl").join(named)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = Kept(k)
        for batch in batches:
            for pair in batch.to_pylist():
                left, right = ({c: np.frombuffer(pair[p + c], np.float64 if c == "vectors" else np.int64) for c in ("ids", "labels", "vectors")} for p in ("a_", ""))
                if len(left["vectors"]) * pair["size"] == len(right["vectors"]) * pair["a_size"]:
                    scores = products(left["vectors"].reshape(pair["a_size"], -1), right["vectors"].reshape(pair["size"], -1))
                    choose(kept, left | {"limits": np.frombuffer(pair.get("a_limits") or b"", np.int64).reshape(pair["a_size"], -1)}, right["ids"], right["labels"], scores)
        yield kept.batch()

    found = pairs.mapInArrow(keep, "anchor_id long, slot int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", rank).filter(F.col("place") <= k)


def same_label(kept: Kept, anchors: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
    for anchor, label, row in zip(anchors["ids"], anchors["labels"], scores):
        near = np.flatnonzero((labels == label) & (ids != anchor))
        if len(near):
            kept.add(int(anchor), 0, ids[near], row[near])


def other_labels(kept: Kept, anchors: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
    """Slot ``i`` holds scores up to limit ``i`` and above limit ``i + 1``; the
    last number of ``limits`` is the least score of any window."""
    for anchor, label, limits, row in zip(anchors["ids"], anchors["labels"], anchors["limits"], scores):
        near = np.flatnonzero((labels != label) & (row <= limits[0]) & (row >= limits[-1]))
        slots = np.searchsorted(-limits[:-1], -row[near], side="right") - 1
        for slot in np.unique(slots):
            own = near[slots == slot]
            kept.add(int(anchor), int(slot), ids[own], row[own])


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW_PERCENT, high: int = HIGH_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score`` for the ``vec_id, label, vector`` of ``rows``.

    Higher scores come first, ties by smaller id. An anchor with fewer
    positives uses all it has; one without any, or a positive without a row in
    its window, gives no rows. Rows with vectors of another length than the
    anchor's are not compared with it. Ids are taken as unique: a row that
    repeats an anchor's id is never its positive, and a repeated row may fill
    more than one place. Scores beyond 64 bits count as the greatest number.
    """
    rows = written(rows, "vectors")
    packed = written(blocks(rows, BLOCK_ROWS), "vector-blocks")
    # a task scores many blocks, so what all tasks keep grows with the anchors alone
    packed = packed.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, 1))
    anchors = rows.filter(is_anchor).dropDuplicates(["vec_id"])
    found = written(scan(packed, blocks(anchors, BLOCK_ANCHORS), same_label, positives), "positives").select("anchor_id", "vec_id", "score", "place")

    # windows of whole scores: low * p <= 100 * n <= high * p
    windows = found.select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("place") - 1).alias("window"),
        F.expr(f"CAST(ceil({low} * CAST(score AS DECIMAL(20, 0)) / 100) AS LONG)").alias("least"),
        F.expr(f"CAST(floor({high} * CAST(score AS DECIMAL(20, 0)) / 100) AS LONG)").alias("most"),
    ).filter("least <= most")
    limits = windows.groupBy("anchor_id").agg(F.sort_array(F.collect_list("most"), asc=False).alias("most"), F.min("least").alias("least"))
    # an anchor with fewer windows has empty slots above its least score
    filled = F.concat("most", F.array_repeat(F.col("least") - 1, F.lit(positives) - F.size("most")), F.array("least"))
    sought = anchors.join(limits.select(F.col("anchor_id").alias("vec_id"), filled.alias("limits")), "vec_id")
    slots = written(scan(packed, blocks(sought, BLOCK_ANCHORS, limits=True), other_labels, negatives), "slots")

    # window i reads the slots from i on, best first; slots are in order of score
    best_first = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "slot")))
    merged = windows.join(slots.groupBy("anchor_id").agg(best_first.alias("rows")), "anchor_id")
    suffix = F.slice(F.filter("rows", lambda r: r.slot >= F.col("window")), 1, negatives)
    fitting = F.filter(suffix, lambda r: -r.below >= F.col("least"))
    ranked = merged.select("anchor_id", "positive_id", "positive_score", F.posexplode(fitting).alias("place", "row"))
    return ranked.select(
        "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("row.vec_id").alias("negative_id"),
        "positive_score", (-F.col("row.below")).alias("negative_score"))


def hard_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh vector gets the
    next label, as a known share of wrong labels."""
    rows = whole_numbers(read_table(spark, folder, "embeddings"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)
