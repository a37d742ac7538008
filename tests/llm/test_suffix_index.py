import random

import numpy as np

from panefold.llm.suffix_index import SuffixFamily, remove_repeated_strings

from .words import prose


def plain(docs, length):
    seen, out = set(), []
    for doc, text in sorted(docs):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if raw[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(raw[i:i + length])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((doc, len(raw), kept, len(raw) - len(kept), sum(g and not h for g, h in zip(gone, [False, *gone]))))
    return out


def test_equals_brute_force(table):
    rng, base, shared = random.Random(2), prose(1, 400, "yb"), prose(2, 60)
    docs = [(i, prose(i, 60)) for i in range(10, 20)]
    for i in range(20, 50):  # near copies and documents around a common passage
        at = rng.randrange(len(base))
        docs.append((i, base[:at] + "X" * (i % 3) + base[at + i % 2:]) if i % 2 else (i, prose(i, i) + shared[i % 7:300 + i % 5] + prose(-i, 40)))
    docs += [(50, base), (3, base), (51, None), (52, ""), (53, "a" * 1000), (54, "ab" * 70), (55, shared[:99]), (56, shared[:100]), (57, shared[5:105] * 3)]
    found = remove_repeated_strings(table(docs, "doc_id long, text string"), length=100)
    assert sorted(tuple(r) for r in found.collect()) == plain(docs, 100)
    short = [(i, (t or "")[:300]) for i, t in docs]
    assert sorted(tuple(r) for r in remove_repeated_strings(table(short, "doc_id long, text string"), length=30).collect()) == plain(short, 30)


def test_repeated_rows_and_empty_table(table):
    docs = [(1, prose(1, 60)), (1, prose(1, 60)), (None, prose(1, 60)), (2, None)]
    found = remove_repeated_strings(table([(i, t, "x") for i, t in docs], "doc_id long, text string, kept string"))
    size = len(prose(1, 60))
    assert sorted((r.doc_id or 0, r.n_removed) for r in found.collect()) == [(0, 0), (1, size), (1, size), (2, 0)]
    assert remove_repeated_strings(table(docs, "doc_id long, text string").limit(0)).count() == 0


def test_family_stays_geometric():
    rng, family, seen = np.random.default_rng(1), SuffixFamily(), set()
    for _ in range(60):
        batch = rng.integers(0, 5000, 100).astype(np.uint64)
        want = []
        for x in batch.tolist():
            want.append(x in seen)
            seen.add(x)
        assert family.add(batch).tolist() == want
    sizes = [len(level) for level in family.levels]
    assert sum(sizes) == len(seen) and all(a > 2 * b for a, b in zip(sizes, sizes[1:]))
