import hashlib
import random
import re
from collections import defaultdict

import pytest

from panefold.llm import prefix_trie as trie
from panefold.llm.queries import conversation_openings

TURNS = "conv_id long, turns array<struct<role:string,text:string>>, node string"


@pytest.fixture
def many_ranges(spark):
    """Small tables keep all their ranges, so that openings cross from one task to the next."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def plain(conversations: dict[int, list[tuple]]) -> dict[tuple, tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        path = tuple((role or "", text or "") for role, text in conversations[c] or [])
        ends[path].append(c)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    out, leaves, saved, kids = {}, defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = leaves[path] or 1
        saved[path] += (len(members[path]) - 1) * words
        digest = hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()
        out[members[path][0], len(path)] = (members[path[:-1]][0] if path else None, len(members[path]), kids[path], leaves[path],
                                            saved[path], digest)
        if path:
            kids[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return out


def made_up() -> dict[int, list[tuple]]:
    """Conversations of made-up turns: many copies, many openings, long ones, empty ones and nulls."""
    rng, out = random.Random(2), {}
    hot = [("user", "one two"), ("assistant", "three"), ("user", "four five six")]
    for _ in range(400):
        out[len(out)] = hot[:rng.choice([3, 3, 3, 3, 1, 2])]
    for _ in range(300):
        out[len(out)] = hot[:rng.randint(0, 2)] + [(rng.choice(["user", "assistant"]), f"{rng.randint(0, 200)} a")
                                                   for _ in range(rng.randint(0, 5))]
    out[len(out)] = [("user", "x y")] * 300
    out[len(out)] = [("user", "x y")] * 299 + [("user", "z")]
    out.update({5000: None, 5001: [], 5002: [(None, None)], 5003: [("", "")], 5004: [("user", None), (None, "user")]})
    return out


def test_openings_equal_a_plain_count(table, many_ranges):
    rows = made_up()
    found = conversation_openings(table([(c, turns, "x") for c, turns in rows.items()] + [(None, [("user", "lost")], "x")], TURNS))
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
           for r in found.collect()}
    want = plain(rows)
    assert found.count() == len(want)
    assert got == want


def test_no_conversations(table):
    nodes, ends = trie.prefix_trie(table([], TURNS))
    assert nodes.count() == ends.count() == 0


def test_nodes_grow_into_tables():
    tree, width = trie.RadixTree(), trie.WIDTH
    keys = [bytes([k]) + b"\0" * (width - 1) for k in range(200)]
    for k, key in enumerate(keys):
        tree.add(k, key, [1])
    assert tree.root.bytes is None and [tree.root.find(k).least for k in range(200)] == list(range(200))
    assert tree.root.find(255) is None and len(list(tree.root.children())) == 200
