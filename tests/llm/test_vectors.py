import numpy as np

from panefold.llm import vectors

from .test_simhash import components


def plain(rows, threshold):
    good = {i: np.array(v, float) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    label = {i: (lab, len(v or [])) for i, v, lab in rows}
    near = lambda a, b: (a in good and b in good and label[a] == label[b]
                         and good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= threshold)
    groups = components(label, near)
    return {i: (sum(near(i, j) for j in label if j != i), groups[i]) for i in label}


def test_links_equal_brute_force(table, monkeypatch):
    rng, rows = np.random.default_rng(3), []
    for label in (1, 2):
        for centre in rng.normal(size=(12, 8)):
            for spread in (0.05, 0.1):
                rows += [(len(rows) + k, (centre + spread * rng.normal(size=8)).tolist(), label) for k in range(9)]
    same = rows[5][1]
    n = len(rows)
    rows += [(n + k, same, 1) for k in range(20)] + [(n + 20, same, None), (n + 21, same, 2), (n + 22, None, 1), (n + 23, [0.0] * 8, 1),
             (n + 24, [], 1), (n + 25, [float("nan")] * 8, 1), (n + 26, [1.0, None] * 4, 1), (n + 27, [float("inf")] * 8, 1),
             (n + 28, [1.0, 2.0], 1), (n + 29, [2.0, 4.0], 1), (n + 30, [3 * x for x in same], 1)]
    want = plain(rows, 0.98)
    data = table(rows, "vec_id long, embedding array<double>, label int")
    monkeypatch.setattr(vectors, "BLOCK", 40)  # several blocks a cell
    for size in (1000, 15):
        found = vectors.near_vectors(data, cell_size=size).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert vectors.near_vectors(data.limit(0)).count() == 0


def test_almost_equal_vectors_keep_their_links(table):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=8)
    # Rescaled copies, copies that differ in a late digit, and vectors about as far from them as links reach.
    group = [centre * s for s in rng.uniform(0.1, 9, 60)] + [centre + 1e-9 * rng.normal(size=8) for _ in range(60)]
    group += [centre + 0.15 * rng.normal(size=8) for _ in range(60)]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(group)]
    found = vectors.near_vectors(table(rows, "vec_id long, embedding array<double>, label int"), cell_size=6).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == plain(rows, 0.98)
