"""Hard negatives against scoring every row for every anchor, on vectors made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, score int"


def brute(rows, is_anchor):
    good = {}
    for i, e, l in rows:
        if None not in (i, e, l) and all(x is not None and math.isfinite(x) for x in e):
            good[i] = (l, [math.floor(256 * float(np.float32(x))) for x in e])
    out = set()
    for a in filter(is_anchor, good):
        score = {i: sum(x * y for x, y in zip(good[a][1], v)) for i, (_, v) in good.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if good[i][0] == good[a][0]][:5]:
            fits = [i for i in order if good[i][0] != good[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fits[:5])}
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 0.3, (12, 6))
    rows = [(n, [float(x) for x in centres[n % 12] + rng.normal(0, 0.05, 6)], int(n % 5)) for n in range(900)]
    rows += [(n, rows[11][1], n % 3) for n in range(900, 1000)]        # copies under several labels
    rows += [(1000, None, 1), (1010, [0.0] * 6, 1), (1020, [0.1, None, 0.2, 0.0, 0.0, 0.0], 1), (1030, [float("nan")] * 6, 2),
             (1040, [float("inf")] * 6, 2), (1050, [0.5] * 6, None), (1060, [0.5, 0.5], 2), (1070, [], 3), (None, [0.5] * 6, 2),
             (1080, [-0.9] * 6, 44)]
    return rows


@pytest.mark.parametrize("anchors_each", [hn.ANCHORS_EACH, 16])
def test_equals_scoring_every_row(spark, vectors, monkeypatch, anchors_each):
    monkeypatch.setattr(hn, "ANCHORS_EACH", anchors_each)
    table = spark.createDataFrame([(*r, "x", 1) for r in [*vectors, *vectors[:60]]], SCHEMA).repartition(3)   # some rows twice
    found = hn.mine(table, F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    want = brute(vectors, lambda i: i % 10 == 0)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 1000
    assert hn.mine(table, F.col("vec_id") == 1000).count() == hn.mine(table.limit(0), F.col("vec_id") > 0).count() == 0


@pytest.mark.parametrize("size", [1, 1 << 14])
def test_bounds_leave_out_scores_and_lose_none(monkeypatch, size):
    """Near anchors let many scores be skipped; large numbers are compared exactly."""
    monkeypatch.setattr(hn, "SCORES_AT_ONCE", 1 << 14)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 900, (8, 16))
    rows = (np.floor(centres[rng.integers(0, 8, 4000)] + rng.normal(0, 40, (4000, 16))) * size).astype(np.int64)
    anchors = (np.floor(centres[0] + rng.normal(0, 5, (60, 16))) * size).astype(np.int64)
    order, parent, edge = hn.spanning_tree(anchors)
    assert sorted(order) == list(range(60)) and all(parent[1:] < np.arange(1, 60))
    anchors = anchors[order]
    want = [np.sort(rows.astype(object) @ a.astype(object))[::-1][:5].tolist() for a in anchors]
    (window, score, _), computed = hn.search(
        {"id": -1 - np.arange(60), "label": np.zeros(60), "vector": anchors, "parent": parent, "edge": edge,
         "low": np.full((60, 1), hn.LOWEST), "high": np.full((60, 1), hn.HIGHEST)},
        {"id": np.arange(4000), "label": np.zeros(4000), "vector": rows}, True, 5)
    assert [score[window == n].tolist() for n in range(60)] == want
    assert computed < 0.5 * rows.shape[0] * 60
