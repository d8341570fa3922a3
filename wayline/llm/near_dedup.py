"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct runs of five words. Two fixed
permutations give its whole signature: the first scatters the set, and the
second, shifted by one more place each time, gives one coordinate per shift
(Li and Li, "C-MinHash", 2022). Coordinates are banded into buckets.

Documents with equal sets are first reduced to one representative.
Representatives that are connected through buckets form clusters, and links
are confirmed inside a cluster on the full sets. Documents that are already
connected need no further comparison, so a group of copies yields about one
link per document, never all its pairs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.common import documents, same, written
from wayline.llm.components import components
from wayline.llm.words import slices, split

WORDS_PER_SHINGLE = 5
#: Documents are linked when 100 * |A and B| >= percent * |A or B|, by default this one.
MIN_PERCENT = 85
#: How often a pair that is just similar enough shares no bucket.
MISSED = 1e-5
#: Shingles that one comparison task holds; a larger cluster is cut into blocks.
BLOCK_SHINGLES = 8_000_000
#: Shingles hashed at a time, small enough for the processor's cache.
CHUNK = 1 << 15


def _scatter(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x7FEB352D)
    x = (x ^ (x >> np.uint32(15))) * np.uint32(0x846CA68B)
    return x ^ (x >> np.uint32(16))


def shingle_sets(texts: pa.Array, size: int = WORDS_PER_SHINGLE) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter
    text with words is one run."""
    words = split(texts, lower=True)
    hashes = words.hashes()
    step = np.uint64(0x9E3779B97F4A7C15)
    runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        runs = runs * step + hashes[k : k + len(runs)]
    runs = _scatter(runs)
    sets = []
    for start, stop in zip(words.offsets, words.offsets[1:]):
        if stop - start >= size:
            sets.append(np.unique(runs[start : stop - size + 1]))
        elif stop > start:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[start:stop].tobytes(), seed=size)], np.uint64))
        else:
            sets.append(hashes[:0])
    return sets


def banding(percent: int) -> tuple[int, int]:
    """Bands, and coordinates in each, that find pairs of ``percent``
    similarity but for ``MISSED`` of them.

    Less similar pairs get shorter bands, which keeps their number low.
    """
    rows = max(percent // 5 - 10, 1)
    agree = min(percent / 100, 0.999) ** rows
    return math.ceil(math.log(MISSED) / math.log1p(-agree)), rows


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Circulant MinHash of non-empty ``sets``, one row each.

    Coordinate ``k`` is the least value of the second permutation, shifted
    ``k`` places round its circle, over the scattered set.
    """
    out = np.empty((len(sets), length), np.uint32)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    chunk = (np.cumsum(sizes) - sizes) // CHUNK
    bounds = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1], True]) if len(sets) else []
    for first, last in zip(bounds[:-1], bounds[1:]):
        places = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum(sizes[first:last]) - sizes[first:last]
        for k in range(length):
            out[first:last, k] = np.minimum.reduceat(_permute(places + np.uint32(k)), starts)
    return out


def _buckets(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit bucket for each band of each signature."""
    parts = signature.reshape(len(signature), bands, rows).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for row in range(rows):
        key = _scatter(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, row])
    return key.view(np.int64)


def sketches(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, set_id, buckets`` per document; equal sets have
    equal ``set_id``, and an empty set has none."""
    bands, length = banding(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            sets = shingle_sets(rows.column("text"))
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            ids = np.fromiter((xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets), np.uint64, len(sets)).view(np.int64)
            some = sizes > 0
            found = _buckets(signatures([s for s in sets if len(s)], bands * length), bands, length)
            ends = np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "n_shingles": sizes,
                "set_id": pa.array(ids, mask=~some),
                "buckets": pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel())),
            })

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_id long, buckets array<long>")


def links_within(sets: list[np.ndarray], buckets: np.ndarray, percent: int = MIN_PERCENT) -> list[tuple[int, int]]:
    """Links that connect all members with a chain of pairs that share a
    bucket and are at least ``percent`` similar.

    Each member is compared with the earlier ones in its buckets, those that
    share most buckets first, and never with one it is already connected to.
    """
    parent = np.arange(len(sets))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    seen: dict[int, list[int]] = defaultdict(list)
    links = []
    for x, own in enumerate(buckets.tolist()):
        near = [y for bucket in own for y in seen[bucket]]
        for bucket in own:
            seen[bucket].append(x)
        if not near:
            continue
        others, shared = np.unique(near, return_counts=True)
        fit = 100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x])
        others = others[fit][np.argsort(-shared[fit], kind="stable")]
        step = 1
        while len(others):
            tried, others = others[:step], others[step:]
            every = np.concatenate([sets[y] for y in tried])
            at = np.minimum(np.searchsorted(sets[x], every), sizes[x] - 1)
            common = np.add.reduceat((sets[x][at] == every).astype(np.int64), np.cumsum(sizes[tried]) - sizes[tried])
            for y in tried[100 * common >= percent * (sizes[tried] + sizes[x] - common)]:
                if parent[y] != parent[x]:
                    parent[parent == parent[y]] = parent[x]
                    links.append((x, int(y)))
            others = others[parent[others] != parent[x]]
            step = min(step * 4, 1024)
    return links


def _confirmed_links(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each cluster. ``members``: ``doc_id, set_id,
    cluster, blocks, buckets`` of each representative."""
    own = docs.select(F.col("doc_id").alias("id"), "text")
    texts = own.join(members, same(F.col("id"), F.col("doc_id"))).drop("id")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            sets = shingle_sets(rows.column("text"))
            rows = rows.drop_columns(["text", "doc_id"]).append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
            # a repeated id may have another text than the representative
            ids = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
            yield rows.filter(pa.array(np.array(ids, np.uint64).view(np.int64) == rows.column("set_id").to_numpy()))

    sets = texts.mapInArrow(with_sets, "set_id long, cluster long, blocks int, buckets array<long>, shingles binary")
    # a member meets every other block of its cluster in one group each
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    spread = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = spread.select("set_id", "buckets", "shingles", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def confirm(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group.column("set_id").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        buckets = np.array(group.column("buckets").to_pylist(), np.int64)
        links = np.array(links_within(sets, buckets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return groups.groupBy("cluster", "low", "high").applyInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    A component holds the documents that links of at least ``percent``
    similarity connect, and its smallest id stays. A text without words is linked with nothing. Rows that repeat an
    id share its verdict. A row without an id is never chosen over one that
    has one; a component without any id has a null ``component_id`` and stays.
    """
    sketched = written(sketches(docs, percent), "sketches")
    sets = sketched.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"))
    sets = written(sets, "distinct-sets")
    places = sets.select("set_id", F.explode("buckets").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.min("set_id").alias("first"), F.count("*").alias("members")).filter("members > 1")
    clusters = written(components(places.join(shared, "bucket").select("set_id", "first")), "clusters")
    joined = clusters.withColumnRenamed("node", "set_id").join(sets, "set_id")
    sizes = joined.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = joined.join(sizes, "component").select("doc_id", "set_id", F.col("component").alias("cluster"), "blocks", "buckets")
    links = written(_confirmed_links(docs, members, percent), "near-links")
    linked = components(links).withColumnRenamed("node", "set_id")
    named = sets.select("set_id", "doc_id").join(linked, "set_id")
    named = written(named.join(named.groupBy("component").agg(F.min("doc_id").alias("least")), "component").select("set_id", "least"), "components")
    groups = sets.join(named, "set_id", "left").select("set_id", F.coalesce("least", "doc_id").alias("component_id"))
    rows = sketched.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), same(F.col("doc_id"), component).alias("kept"))


def without_near_copies(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each component, columns unchanged."""
    keep = near_duplicates(docs, percent).filter("kept").select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(keep, same(F.col("doc.doc_id"), F.col("id")), "left_semi").select("doc.*")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its set, its component, and whether it stays."""
    return near_duplicates(documents(spark, folder), 85)
