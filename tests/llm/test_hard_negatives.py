import math

import numpy as np

from panefold.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, anchor_id string"


def product(v, w):
    largest = 2 ** 63 - 1
    return max(-largest, min(largest, sum(a * b for a, b in zip(v, w))))


def plain(rows):
    good = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in good:
        if i % 10:
            continue
        scored = sorted((-product(v, w), j, other) for j, other, w in good if j != i)
        for p, j, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(near, 1)]
    return sorted(out)


def rows():
    """Clustered vectors with ties, copies and unusable rows."""
    rng, out = np.random.default_rng(1), []
    for centre in rng.normal(size=(6, 7)):
        for _ in range(60):
            out.append((len(out), (centre + 0.6 * rng.normal(size=7)).tolist(), int(rng.integers(4)), "x"))
    same = out[3][1]
    out += [(len(out) + k, same, k % 3, "x") for k in range(40)]
    odd = [None, [], [0.0] * 7, [float("nan")] * 7, [1.0, None], [float("inf")] * 7, [1.5, -2.5], [1e9] * 7, [-1e9, 3.0]]
    out += [(1000 + 10 * k, v, 1, "x") for k, v in enumerate(odd)] + [(2000, same, None, "x"), (None, same, 1, "x"), (2010, same, 77, "x")]
    return out


def test_negatives_equal_brute_force(table, spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 16)
    data = table(rows(), SCHEMA)
    want = plain(rows())
    assert len(want) > 500
    for anchors in (4096, 12):
        monkeypatch.setattr(hn, "ANCHORS", anchors)
        found = hn.hard_negatives(data, data.vec_id % 10 == 0)
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert sorted(map(tuple, found.collect())) == want


def test_nothing_to_mine(table):
    none = table([], SCHEMA)
    assert hn.hard_negatives(none, none.vec_id % 10 == 0).count() == 0
    alone = table([(0, [1.0], 1, "x"), (10, None, 1, "x")], SCHEMA)
    assert hn.hard_negatives(alone, alone.vec_id % 10 == 0).count() == 0


def test_the_curve_visits_neighbours():
    grid = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    index = hn.hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(index)], axis=0)).sum(1) == 1).all()
