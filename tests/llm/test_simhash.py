import random

import xxhash
from pyspark.sql import functions as F

from panefold.llm import simhash
from panefold.llm.components import connected_components

from .words import prose


def plain_fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """Smallest reachable node of each, by plain search."""
    label = {}
    for seed in sorted(nodes):
        wave = [seed] if seed not in label else []
        while wave:
            x = wave.pop()
            if x not in label:
                label[x] = seed
                wave += [y for y in nodes if y not in label and linked(x, y)]
    return label


def test_fingerprints_and_groups_equal_brute_force(table):
    base = prose(1, 300).split(" ")
    texts = {i: prose(i, 40) for i in range(10, 40)}
    for i in range(40, 80):  # near copies, each with one word changed
        words = list(base)
        words[i] = "anders"
        texts[i] = " ".join(words)
    texts |= {80: " ".join(base), 3: " ".join(base), 81: None, 82: "", 83: " \t\n", 84: "one", 85: "ONE", 86: "ÀÉ two x three"}
    found = {r.doc_id: r for r in simhash.near_duplicates(table(list(texts.items()), "doc_id long, text string")).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in found.items()} == want
    assert want[84] == want[85] and want[82] == want[81] == 81


def test_links_of_random_fingerprints_equal_brute_force(spark):
    rng = random.Random(4)
    bits = {rng.getrandbits(64) for _ in range(150)}
    for x in list(bits):  # chains of steps of one to five bits, so that groups end just where they should
        for _ in range(8):
            for b in rng.sample(range(64), rng.randint(1, 5)):
                x ^= 1 << b
            bits.add(x)
    bits = sorted(bits)
    nodes = spark.createDataFrame([(i, b - (1 << 64) if b >> 63 else b, 1) for i, b in enumerate(bits)],
                                  "node long, bits long, copies long")
    for most in (1, 4):
        found = dict(map(tuple, simhash.link_fingerprints(nodes, most).collect()))
        want = components(range(len(bits)), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= most)
        assert {i: found.get(i, i) for i in want} == want


def test_one_of_each_group_stays(table):
    text = prose(3, 50)
    docs = table([(5, text, "a"), (2, text, "b"), (2, text, "b"), (9, prose(4, 50), "c"), (None, text, "d"), (None, None, None)],
                 "doc_id long, text string, component_id string")
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id or "") for r in kept.collect()) == [(0, ""), (0, "d"), (2, "b"), (2, "b"), (9, "c")]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_another_text_of_a_dropped_id_stays(table):
    a, b = prose(3, 50), prose(4, 50)
    kept = simhash.keep_one_each(table([(1, a), (5, a), (5, b), (8, b)], "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, a), (5, b)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(300, 500)] + [(450, 3), (9, 9), (None, 4)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(100, 141)} | {i: 3 for i in [3, 7, *range(300, 500)]}
    assert connected_components(spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))).count() == 0
