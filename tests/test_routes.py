"""Cells crossed by a ride path, checked against exact segment clipping."""

from __future__ import annotations

import math

from wayline.plans import routes


def _clip_hits(gx0, gy0, gx1, gy1, cx, cy):
    """True when the open segment meets the open unit cell (cx, cy)."""
    t0, t1 = 0.0, 1.0
    for p, q in ((-(gx1 - gx0), gx0 - cx), (gx1 - gx0, cx + 1 - gx0), (-(gy1 - gy0), gy0 - cy), (gy1 - gy0, cy + 1 - gy0)):
        if p == 0:
            if q <= 0:
                return False
        else:
            r = q / p
            if p < 0:
                t0 = max(t0, r)
            else:
                t1 = min(t1, r)
    return t1 - t0 > 1e-9


def _brute_force(gx0, gy0, gx1, gy1):
    cells = set()
    for cx in range(math.floor(min(gx0, gx1)) - 1, math.floor(max(gx0, gx1)) + 2):
        for cy in range(math.floor(min(gy0, gy1)) - 1, math.floor(max(gy0, gy1)) + 2):
            if _clip_hits(gx0, gy0, gx1, gy1, cx, cy):
                cells.add(cx + 250 * cy)
    if not cells:
        cells.add(math.floor(gx0) + 250 * math.floor(gy0))
    return cells


def test_path_cells_equal_exact_clipping(spark):
    # made-up segments in grid units: diagonal, flat, vertical, one point,
    # reversed direction, and through grid corners
    segments = [
        (10.3, 20.7, 15.9, 24.1), (3.5, 7.5, 9.5, 7.5), (4.2, 1.1, 4.2, 9.8), (6.6, 6.6, 6.6, 6.6),
        (30.9, 40.2, 21.4, 33.3), (1.0, 1.0, 5.0, 5.0), (120.25, 300.75, 2.5, 10.5),
    ]
    paths = spark.createDataFrame(
        [(i, *s) for i, s in enumerate(segments)], "ride_id long, gx0 double, gy0 double, gx1 double, gy1 double"
    )
    got = {}
    for row in routes.path_cells(paths).collect():
        got.setdefault(row.ride_id, set()).add(row.cell)
    for i, seg in enumerate(segments):
        assert got[i] == _brute_force(*seg), seg


def test_route_cell_traffic_counts_each_ride_once_per_cell(spark, sf_small):
    traffic = routes.route_cell_traffic_job(spark, sf_small)
    cells = routes.path_cells(routes.ride_paths(routes.load_rides(spark, sf_small)))
    assert cells.count() == cells.distinct().count()
    assert traffic.agg({"rides": "sum"}).first()[0] == cells.count()
