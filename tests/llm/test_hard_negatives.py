"""Hard negatives against a plain search through all rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wayline.llm import hard_negatives as H


def plain(rows: list[tuple], anchors: set) -> list[tuple]:
    out = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v in rows)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fit = [(s, i) for s, i, own in scored if own != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [2, 100, 2**30])
def test_equals_plain_search(spark, monkeypatch, spread):
    """With many ties, with few, and with products beyond 2**53; in small blocks."""
    monkeypatch.setattr(H, "BLOCK_ROWS", 7)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 3)
    pick = random.Random(spread)
    rows = [(i, i % 3, [float(pick.randint(-spread // 4, spread)) for _ in range(4)]) for i in range(150)] + [(900, 9, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, label long, vector array<double>").repartition(5)
    found = sorted(map(tuple, H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    exact = [(i, label, [int(x) for x in v]) for i, label, v in rows]
    assert found == plain(exact, {i for i, _, _ in rows if i % 10 == 0}) and found


def test_odd_rows_take_no_part(spark):
    rows = [
        (0, 1, [0.5, 0.5]), (1, 1, [0.5, 0.5]), (2, 2, [0.25, 0.25]), (2, 2, [0.25, 0.25]), (3, None, [0.25, 0.25]), (None, 2, [0.25, 0.25]),
        (4, 2, None), (5, 2, [0.25, None]), (6, 2, [0.25, float("nan")]), (7, 2, [float("inf"), 0.25]), (8, 2, []), (9, 2, [0.25]), (10, 3, [3e38, 3e38]),
    ]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, embedding array<float>, score string")
    found = H.hard_negatives(H.whole_numbers(table), F.col("vec_id") == 0)
    # both copies of row 2 fill a place
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2, 32768, 16384), (0, 1, 2, 2, 32768, 16384)]
    assert H.hard_negatives(H.whole_numbers(table.limit(0)), F.col("vec_id") == 0).count() == 0
