"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pytest

from nightload.llm import hard_negatives as hn

VECTORS = "vec_id long, label int, embedding array<double>, score string"


def plain(rows, anchors, positives=5, negatives=10, low=30, high=90):
    good = {i: (label, [int(np.floor(x * hn.SCALE)) for x in v]) for i, label, v, _ in rows if i is not None and label is not None and v and len(v) == 6 and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in anchors:
        if a not in good:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, good[a][1], strict=True)), i) for i, (_, v) in good.items() if i != a)
        for s, p in [(s, i) for s, i in scored if good[i][0] == good[a][0]][:positives]:
            near = [(t, i) for t, i in scored if good[i][0] != good[a][0] and low * -s <= 100 * -t <= high * -s][:negatives]
            out |= {(a, p, rank, i, -s, -t) for rank, (t, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("large", [1, 1e5])
def test_negatives_match_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(hn, "BLOCK", 60)
    monkeypatch.setattr(hn, "LEAF", 8)
    made = np.random.default_rng(4)
    centres = made.normal(size=(9, 6))
    vectors = np.concatenate([centres[i % 9] * 3 + made.normal(size=6) * 0.3 for i in range(500)] + [made.normal(size=6) for _ in range(100)]).reshape(-1, 6) * large
    vectors[40:240] = vectors[40]  # a large group of equal vectors
    rows = [(i, int(made.integers(4)), v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 5, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6]
    rows += [(700 + 10 * i, 1, v, None) for i, v in enumerate(odd)] + [(800, None, [1.0] * 6, None), (None, 1, [1.0] * 6, None), (810, 77, [1.0] * 6, None)]
    found = [tuple(r) for r in hn.hard_negatives(spark.createDataFrame(rows, VECTORS), "id % 10 = 0").collect()]
    want = plain(rows, range(0, 1000, 10))
    assert len(want) > 1000
    assert len(found) == len(want) and set(found) == want


def test_bounds_hold_and_exclude_nodes():
    made = np.random.default_rng(5)
    vectors = np.floor(np.repeat(made.normal(size=(20, 6)), 50, axis=0) * 900 + made.normal(size=(1000, 6)) * 20)
    reach = np.sqrt((vectors**2).sum(axis=1)).max()
    tree = hn.CoverTree(np.arange(1000), np.zeros(1000), vectors, reach)
    read, scores = [], tree.scores
    tree.scores = lambda leaf, query: read.append(leaf) or scores(leaf, query)
    low, high = hn.score_bounds(vectors[3], tree.centres, tree.radii, reach)
    for leaf, own in tree.leaves.items():
        inside = tree.vectors[own] @ vectors[3]
        assert low[leaf] <= inside.min() and inside.max() <= high[leaf]
    found = [*tree.search(3, 0, vectors[3], [{"tag": 1, "low": -(2**63), "high": 2**63 - 1}], 5, True)]
    assert [s for *_, s in found] == sorted((int(v @ vectors[3]) for i, v in enumerate(vectors) if i != 3), reverse=True)[:5]
    assert len(read) < len(tree.leaves) / 2


def test_no_vectors_give_no_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], VECTORS), "id % 10 = 0").count() == 0
