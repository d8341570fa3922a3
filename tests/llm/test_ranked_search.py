"""Ranked search against plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from wayline.llm import ranked_search as R

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").encode().lower().decode())


def plain(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_documents, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scored = []
        for doc, own in counts:
            norm = 10 + 90 * own.total() * n_documents // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * norm))
                for t in set(terms(text)) if own[t])
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:10], 1)]
    return out


@pytest.mark.parametrize("shard_bytes", [R.SHARD_BYTES, 3000])
def test_equals_plain_scoring(spark, monkeypatch, shard_bytes):
    """Common and rare terms, ties, repeated documents, small blocks and shards."""
    monkeypatch.setattr(R, "BLOCK_ITEMS", 4)
    pick = random.Random(4)
    vocabulary = [f"w{n}é" for n in range(300)]
    weights = [1 / (n + 1) for n in range(300)]
    docs = [(i, " ".join(pick.choices(vocabulary, weights, k=pick.randint(1, 60))).upper()) for i in range(600)]
    docs += [(7, docs[7][1]), (1000, None), (1001, ""), (1002, " -- "), (None, "W1é w200é"), (1003, "w5é_W6É/w7é " * 5000)]
    items = [(i, ", ".join(pick.choices(vocabulary, k=12))) for i in range(12)] + [(50, None), (51, "absent"), (52, "w200é w1é")]
    table = spark.createDataFrame([(*d, 0, "clash") for d in docs], "doc_id long, text string, score int, term string").repartition(3)
    n_documents, n_terms = R.lengths(table)
    index = R.written(R.build_index(table, n_documents, n_terms, shard_bytes), "index")
    found = R.best_documents(index, spark.createDataFrame(items, "item_id long, text string"), n_documents)
    order = lambda row: (row[0], row[1])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain(docs, items), key=order)


def postings(docs: np.ndarray, weight: int, norms: np.ndarray) -> R.Postings:
    """A term that occurs once in each of ``docs``."""
    steps, counts = np.diff(docs, prepend=0), np.ones(len(docs), np.int64)
    starts = np.arange(0, len(docs), R.BLOCK)
    steps[starts] = docs[starts]
    data, places = R.packed_numbers(np.stack([steps, counts], axis=1).ravel())
    most = int(R.factors(np.array([1]), norms[:1])[0])
    lasts = docs[np.minimum(starts + R.BLOCK, len(docs)) - 1].astype(np.int32)
    return R.Postings({"weight": weight, "bound": weight * most, "lasts": lasts.tobytes(), "offsets": places[2 * starts].astype(np.int32).tobytes(),
                       "maxima": np.full(len(starts), most).tobytes(), "postings": data.tobytes()}, norms)


def test_search_skips_blocks_that_cannot_win(monkeypatch):
    """A rare term decides; of the common one only blocks with a candidate are read."""
    norms = np.full(100_000, 100)
    read = []
    real = R.Postings.read
    monkeypatch.setattr(R.Postings, "read", lambda self, blocks=None: read.append((self.weight, blocks)) or real(self, blocks))
    found, scores = R.search([postings(np.arange(100_000), 1, norms), postings(np.arange(0, 20_000, 1000), 5000, norms)], 100_000)
    assert found.tolist() == list(range(0, 10_000, 1000)) and len(set(scores)) == 1
    assert read[0] == (5000, None) and len(read) == 2 and len(read[1][1]) == 20


def test_common_terms_are_decompressed_once(monkeypatch):
    """Two items share a term of which each needs all blocks."""
    norms = np.full(1000, 100)
    unpacked = []
    real = R.unpacked_numbers
    monkeypatch.setattr(R, "unpacked_numbers", lambda data: unpacked.append(len(data)) or real(data))
    common = postings(np.arange(1000), 1, norms)
    for first in (0, 1):
        found, _ = R.search([common, postings(np.arange(first, 1000, 50), 5000, norms)], 1000)
        assert found.tolist() == list(range(first, 500, 50))
    assert len(unpacked) == 3


def test_packed_numbers():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2**31, 2**35 - 1])
    assert R.unpacked_numbers(R.packed_numbers(values)[0]).tolist() == values.tolist()
    assert R.unpacked_numbers(R.packed_numbers(values[:0])[0]).tolist() == []


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{name}_id long, text string") for name in ("doc", "item"))
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for table, n in ((docs, R.lengths(docs)), (some, R.lengths(some))):
        assert R.best_documents(R.written(R.build_index(table, *n), "index"), items, n[0]).count() == 0
    assert R.lengths(docs) == (0, 0)
