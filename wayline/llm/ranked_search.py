"""Ranked lexical search over all documents with Block-Max MaxScore.

The index holds shards of documents. A shard has one row per term: compressed
postings (document, occurrences) in blocks, with the last document and the
greatest weight factor of each block. Shards are searched apart, and their
best documents are merged.

Inside a shard, an item's terms are read in falling order of the most that
they can add anywhere in the index. Once the terms still unread can't lift a
document into the best ``k`` by themselves, they are no longer essential: the
documents met so far are the only candidates. For each candidate the block
maxima of the other terms bound its score, and only blocks with a candidate
that may still win are decompressed (Ding and Suel, "Faster top-k document
retrieval using block-max indexes", 2011).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.llm.common import documents, written
from wayline.llm.words import Words, slices, split
from wayline.sources.tables import read_table

#: Best documents of each item.
BEST = 10
#: Postings of a block, bytes of text in a shard, items searched together.
BLOCK, SHARD_BYTES, BLOCK_ITEMS = 128, 16 << 20, 256
#: Share of document length in a term's weight factor, in percent.
LENGTH_PERCENT = 90

#: Terms are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.
_FOLDED = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)

SHARD = "shard long, term string, size long, most long, lasts binary, maxima binary, offsets binary, postings binary"


def terms(texts: pa.Array) -> Words:
    """The terms of each text; a null text has none."""
    own = pc.if_else(pc.is_null(texts), "", texts)
    _, offsets, data = own.buffers()
    folded = _FOLDED[np.frombuffer(data, np.uint8)] if data and data.size else np.zeros(0, np.uint8)
    return split(pa.StringArray.from_buffers(len(own), offsets, pa.py_buffer(folded.tobytes()), None, 0, own.offset))


def lengths(docs: DataFrame) -> tuple[int, int]:
    """How many documents have terms, and how many terms all have together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            sizes = np.diff(terms(rows.column("text")).offsets)
            yield pa.RecordBatch.from_pydict({"documents": [int((sizes > 0).sum())], "terms": [int(sizes.sum())]})

    found = docs.select("text").mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


def packed_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2**35 in 7-bit groups, and where each one begins."""
    sizes = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    ends = np.cumsum(sizes)
    starts, out = ends - sizes, np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(5):
        some = sizes > k
        more = np.where(sizes[some] > k + 1, 128, 0)
        out[starts[some] + k] = (values[some] >> (7 * k)) & 127 | more
    return out, starts


def unpacked_numbers(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128)
    sizes = ends.copy()  # of what follows a number's first byte
    sizes[1:] -= ends[:-1] + 1
    starts = ends - sizes
    values = (data[starts] & 127).astype(np.int64)
    for k in range(1, int(sizes.max(initial=0)) + 1):
        some = sizes >= k
        values[some] |= (data[starts[some] + k] & 127).astype(np.int64) << (7 * k)
    return values


def factors(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Weight factors of terms that occur ``counts`` times in documents with ``norms``."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * norms)


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values[bounds[i]:bounds[i + 1]]`` as binary cells."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())])


def shard_rows(rows: pa.RecordBatch, shard: int, n_documents: int, n_terms: int) -> pa.RecordBatch:
    """One row per term of ``rows``, and one with the term "" for the documents
    themselves: ``lasts`` are their ids in order and ``maxima`` their norms."""
    rows = rows.take(pc.sort_indices(rows.column("doc_id")))  # nulls last
    words = terms(rows.column("text"))
    sizes = np.diff(words.offsets)
    norms = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * n_documents // max(n_terms, 1)
    pairs, counts = np.unique(words.codes.astype(np.int64) * max(len(sizes), 1) + words.text_of_word(), return_counts=True)
    codes, docs = np.divmod(pairs, max(len(sizes), 1))

    term_starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])[: len(codes)]
    place = np.arange(len(codes)) - np.repeat(term_starts, np.diff(np.r_[term_starts, len(codes)]))
    block_starts = np.flatnonzero(place % BLOCK == 0)
    steps = docs - np.r_[0, docs[:-1]][: len(docs)]
    steps[block_starts] = docs[block_starts]
    data, starts = packed_numbers(np.stack([steps, counts], axis=1).ravel())
    offsets = np.r_[starts[2 * block_starts], len(data)]
    maxima = np.maximum.reduceat(factors(counts, norms[docs]), block_starts) if len(docs) else docs
    lasts = docs[np.r_[block_starts[1:], len(docs)] - 1] if len(docs) else docs
    first_blocks = np.r_[np.searchsorted(block_starts, term_starts), len(block_starts)]

    ids = rows.column("doc_id")
    # offsets within a term's own postings
    own_offsets = offsets[:-1] - np.repeat(offsets[first_blocks[:-1]], np.diff(first_blocks))
    table = {
        "shard": np.full(len(term_starts) + 1, shard),
        "term": pa.concat_arrays([pa.array([""]), words.coded().dictionary.take(pa.array(codes[term_starts]))]),
        "size": np.r_[len(ids) - ids.null_count, np.diff(np.r_[term_starts, len(codes)])],
        "most": np.r_[0, np.maximum.reduceat(maxima, first_blocks[:-1]) if len(maxima) else maxima],
    }
    parts = [("lasts", pc.fill_null(ids, 0).to_numpy(), lasts), ("maxima", norms, maxima), ("offsets", norms[:0], own_offsets)]
    for name, of_docs, of_blocks in parts:
        cells = binaries(of_blocks.astype(np.int64 if name == "maxima" else np.int32), first_blocks)
        table[name] = pa.concat_arrays([pa.array([of_docs.tobytes()], pa.binary()), cells])
    table["postings"] = pa.concat_arrays([pa.array([b""], pa.binary()), binaries(data, offsets[first_blocks])])
    return pa.RecordBatch.from_pydict(table)


def build_index(docs: DataFrame, n_documents: int, n_terms: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index shards of ``docs``, every row and whole texts."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in enumerate(slices(batches, size=shard_bytes)):
            yield shard_rows(rows, TaskContext.get().partitionId() << 32 | number, n_documents, n_terms)

    return docs.select("doc_id", "text").mapInArrow(build, SHARD)


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term``, each term of an item once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            words = terms(rows.column("text"))
            yield pa.RecordBatch.from_pydict({
                "item_id": rows.column("item_id").take(pa.array(words.text_of_word())),
                "term": words.words,
            })

    return items.select("item_id", "text").mapInArrow(find, "item_id long, term string").distinct()


class Postings:
    """One term's postings in a shard."""

    def __init__(self, row: dict, norms: np.ndarray) -> None:
        self.weight, self.bound, self.norms = row["weight"], row["bound"], norms
        self.lasts, self.offsets = np.frombuffer(row["lasts"], np.int32), np.frombuffer(row["offsets"], np.int32)
        self.maxima = np.r_[np.frombuffer(row["maxima"], np.int64) * self.weight, 0]
        self.data = np.frombuffer(row["postings"], np.uint8)
        self.whole: tuple[np.ndarray, np.ndarray] | None = None

    def blocks_of(self, docs: np.ndarray) -> np.ndarray:
        """The block where each document would stand; past the last one, none."""
        return np.searchsorted(self.lasts, docs)

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and what the term adds to each, in ``blocks`` or in all."""
        if self.whole:
            return self.whole
        if blocks is not None and len(blocks) == len(self.lasts):
            blocks = None
        data = self.data
        if blocks is not None:
            ends = np.append(self.offsets[1:], len(data))
            data = np.concatenate([data[start:end] for start, end in zip(self.offsets[blocks], ends[blocks])])
        steps, counts = unpacked_numbers(data).reshape(-1, 2).T
        docs = np.cumsum(steps)
        starts = np.arange(0, len(docs), BLOCK)  # only a term's last block is shorter
        docs -= np.repeat(docs[starts] - steps[starts], BLOCK)[: len(docs)]
        found = docs.astype(np.int32), self.weight * factors(counts, self.norms[docs])
        if blocks is None:
            self.whole = found
        return found


def search(lists: list[Postings], n_docs: int, k: int = BEST) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest scores above 0, ties by place."""
    lists = sorted(lists, key=lambda p: -p.bound)
    unread = np.cumsum([0, *[p.bound for p in reversed(lists)]])[::-1]
    scores, least, essential = np.zeros(n_docs, np.int64), 0, 0
    while essential < len(lists) and unread[essential] >= max(least, 1):
        docs, added = lists[essential].read()
        scores[docs] += added
        essential += 1
        # no score exceeds the bounds read so far: while as much is unread, the next term is essential too
        if n_docs > k and unread[0] - unread[essential] > unread[essential]:
            least = np.partition(scores, n_docs - k)[n_docs - k]
    found = np.flatnonzero(scores)
    others = lists[essential:]
    if others and len(found):
        places = [p.blocks_of(found) for p in others]
        most = scores[found] + sum(p.maxima[at] for p, at in zip(others, places))
        able = most >= least
        found = found[able]
        for postings, at in zip(others, places):
            blocks = np.unique(at[able])
            blocks = blocks[blocks < len(postings.lasts)]
            if len(blocks):
                docs, added = postings.read(blocks)
                scores[docs] += added  # scores outside ``found`` are not read again
    top = found[np.lexsort((found, -scores[found]))][:k]
    return top, scores[top]


def best_documents(index: DataFrame, items: DataFrame, n_documents: int, k: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score`` of each item's ``k`` best documents.

    Equal scores go by id, those without one last. Rows that repeat an item's
    id are one item with the terms of all; repeated documents rank apart. Items
    and documents without text, or without a term in common, give no rows.
    """
    sought = written(item_terms(items), "item-terms")
    blocks = F.pmod(F.xxhash64("item_id"), F.lit(sought.select("item_id").distinct().count() // BLOCK_ITEMS + 1)).alias("block")
    sought = sought.groupBy(blocks, "term").agg(F.collect_list(F.struct("item_id")).alias("items"))
    lists = index.join(sought.select("term").distinct(), "term", "left_semi")
    found = written(lists.groupBy("term").agg(F.sum("size").alias("holding"), F.max("most").alias("most")), "term-bounds")
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * F.col("holding") + 1)))
    weighted = sought.join(found.select("term", weight.alias("weight"), (weight * F.col("most")).alias("bound")), "term").filter("weight > 0")
    # the shard's list of documents goes to every block of items
    shared = sought.select("block").distinct().selectExpr("'' AS term", "block", f"CAST(NULL AS {dict(sought.dtypes)['items']}) AS items", "0L AS weight", "0L AS bound")
    wanted = written(weighted.select(shared.columns).union(shared), "weighted-terms")

    def search_shard(rows: pa.Table) -> pa.Table:
        own: dict[int | None, list[Postings]] = {}
        rows = rows.to_pylist()
        documents = next(row for row in rows if row["term"] == "")
        ids, norms = np.frombuffer(documents["lasts"], np.int64), np.frombuffer(documents["maxima"], np.int64)
        for row in rows:
            if row["term"]:
                postings = Postings(row, norms)
                for item in row["items"]:
                    own.setdefault(item["item_id"], []).append(postings)
        out = {"item_id": [], "doc_id": [], "score": []}
        for item, lists in own.items():
            places, scores = search(lists, len(ids), k)
            out["item_id"] += [item] * len(places)
            out["doc_id"] += [int(ids[p]) if p < documents["size"] else None for p in places]
            out["score"] += scores.tolist()
        return pa.table({name: pa.array(column, pa.int64()) for name, column in out.items()})

    heaps = index.join(wanted, "term").groupBy("shard", "block").applyInArrow(search_shard, "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return heaps.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def best_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best, to find leaked items."""
    docs = documents(spark, folder)
    n_documents, n_terms = lengths(docs)
    index = written(build_index(docs, n_documents, n_terms), "index")
    return best_documents(index, read_table(spark, folder, "benchmark"), n_documents)
