"""Trie of the shared openings of conversations, built from adaptive radix trees.

Every turn becomes an id of fixed width, so that a conversation is a byte string and its openings are the prefixes that
end with a turn. Conversations are ranged by that string; each task builds a radix tree of its range and reports the
nodes at turn boundaries. Only openings of the first or last conversation of a range can occur in other ranges too;
these few nodes are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panefold.llm.common import WORD_PATTERN, stored

#: Bytes of a turn's id: a cryptographic hash, so that different turns have different ids in practice.
WIDTH = 16
#: Children of a node that are kept in a list; more make it a table of all 256 bytes.
LISTED = 48
ROWS = 20_000

NODE = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long")


class RadixNode:
    """A node and the compressed path that leads to it from its parent, first byte included.

    ``words`` are the lengths of the turns that end on that path, ``ends`` the conversations that end at the node.
    """

    __slots__ = ("path", "words", "n", "least", "ends", "bytes", "kids", "border")

    def __init__(self, path: bytes, words: list[int], n: int, least: int):
        self.path, self.words, self.n, self.least = path, words, n, least
        self.ends: list[int] = []
        self.bytes: bytearray | None = bytearray()
        self.kids: list[RadixNode | None] = []
        self.border: list[bytes] | None = None

    def find(self, byte: int) -> RadixNode | None:
        if self.bytes is None:
            return self.kids[byte]
        at = self.bytes.find(byte)
        return self.kids[at] if at >= 0 else None

    def put(self, kid: RadixNode) -> None:
        """Add a child, or replace the one with the same first byte."""
        byte = kid.path[0]
        if self.bytes is None:
            self.kids[byte] = kid
        elif (at := self.bytes.find(byte)) >= 0:
            self.kids[at] = kid
        elif len(self.kids) < LISTED:
            self.bytes.append(byte)
            self.kids.append(kid)
        else:
            table: list[RadixNode | None] = [None] * 256
            for b, other in zip(self.bytes, self.kids):
                table[b] = other
            table[byte] = kid
            self.bytes, self.kids = None, table

    def children(self) -> Iterable[RadixNode]:
        return self.kids if self.bytes is not None else filter(None, self.kids)


def _common(a: bytes, b: bytes, at: int) -> int:
    """How many bytes ``a`` shares with ``b`` from ``at`` on."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if b.startswith(a[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


class RadixTree:
    """Adaptive radix tree of conversations, keyed by the ids of their turns."""

    def __init__(self):
        self.root: RadixNode | None = None

    def add(self, conversation: int, key: bytes, words: list[int]) -> None:
        if self.root is None:
            self.root = RadixNode(b"", [], 0, conversation)
        node, at = self.root, 0
        while True:
            node.n += 1
            node.least = min(node.least, conversation)
            if at == len(key):
                node.ends.append(conversation)
                return
            kid = node.find(key[at])
            if kid is None:
                kid = RadixNode(key[at:], words[at // WIDTH:], 0, conversation)
                node.put(kid)
            elif not key.startswith(kid.path, at):
                size = _common(kid.path, key, at)
                turns = (at + size) // WIDTH - at // WIDTH
                top = RadixNode(kid.path[:size], kid.words[:turns], kid.n, kid.least)
                kid.path, kid.words = kid.path[size:], kid.words[turns:]
                top.put(kid)
                node.put(top)
                kid = top
            node, at = kid, at + len(kid.path)

    def mark_border(self, key: bytes) -> None:
        """Name the openings of ``key``, which other trees may hold too, by a hash each."""
        running = hashlib.sha256()
        names = [running.digest()[:WIDTH]]
        for at in range(0, len(key), WIDTH):
            running.update(key[at:at + WIDTH])
            names.append(running.copy().digest()[:WIDTH])
        node, at = self.root, 0
        node.border = names
        while at < len(key):
            node = node.find(key[at])
            node.border, at = names, at + len(node.path)

    def nodes(self) -> Iterator[tuple]:
        """A row of NODE, the words of its last turn and the conversations that end there, per turn-aligned node.

        Nodes on the border have a name, and only what lies below them outside the border is added up.
        """
        # Parents first; each entry is a node, the turns above it, its parent's name or conversation, and the totals
        # of what hangs below: turn nodes next to it, leaves and saved tokens.
        entries = [[self.root, 0, None, None, 0, 0, 0, None]]
        for entry in entries:
            node, above, name, parent = entry[:4]
            if node.words or node is self.root:
                depth = above + len(node.words)
                name, parent = (node.border[depth], None) if node.border else (None, node.least)
            for kid in node.children():
                entries.append([kid, above + len(node.words), name, parent, 0, 0, 0, entry])
        for node, above, name, parent, nearest, leaves, saved, up in reversed(entries):
            ends = node.ends
            for k in range(len(node.words) - 1, -1, -1):
                depth, words = above + k + 1, node.words[k]
                if node.border:
                    yield (node.border[depth], node.border[depth - 1], node.least, depth, None, node.n, nearest, leaves, saved, words, ends)
                    nearest = leaves = saved = 0
                else:
                    leaves, saved = leaves or 1, saved + (node.n - 1) * words
                    yield (None, None if k else name, node.least, depth, node.least if k else parent, node.n, nearest, leaves, saved, words, ends)
                    nearest = 1
                ends = []
            if up is None:
                yield node.border[0], None, node.least, 0, None, node.n, nearest, leaves, saved, 0, ends
            else:
                up[4] += nearest
                up[5] += leaves
                up[6] += saved


_PART = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *[(name, pa.int64()) for name in (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words")], ("ends", pa.list_(pa.int64()))])


def _tree_of_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree, first, last = RadixTree(), None, None
    for batch in batches:
        for conversation, key, words in zip(*[column.to_pylist() for column in batch.columns]):
            tree.add(conversation, key, words)
            first, last = key if first is None else min(first, key), key if last is None else max(last, key)
    if tree.root is None:
        return
    tree.mark_border(first)
    tree.mark_border(last)
    rows = []
    for row in tree.nodes():
        rows.append(row)
        if len(rows) == ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PART.types)], schema=_PART)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PART.types)], schema=_PART)


def _border_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the merged border nodes from the deepest to the root."""
    nodes = {row["node"]: row for batch in batches for row in batch.to_pylist()}
    order = sorted(nodes.values(), key=lambda row: -row["depth"])
    for row in order:
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["words"]
        up = nodes.get(row["parent"])
        row["parent_conv_id"] = up and up["conv_id"]
        if up:
            up["n_children"] += 1
            up["n_leaves"] += row["n_leaves"]
            up["saved_tokens"] += row["saved_tokens"]
    schema = pa.schema(list(_PART)[:9])
    for at in range(0, len(order), ROWS):
        yield pa.RecordBatch.from_pylist([{name: row[name] for name in schema.names} for row in order[at:at + ROWS]], schema=schema)


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> tuple[DataFrame, DataFrame]:
    """The distinct openings of all conversations, and where each conversation ends.

    ``turns_col`` is an array of structs with ``role`` and ``text``, in order. The first table has a row per opening:
    ``conv_id`` (the smallest conversation that starts with it; with ``depth``, its turns, it names the node),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` of its subtree, and ``saved_tokens``, the words of the
    subtree's turns that need not be processed again for a repeated opening. The second has a row per conversation:
    ``ended`` (its id) and the node's ``conv_id`` and ``depth``.

    A null role or text counts as empty, null turns as none; rows without an id belong to no conversation and are left
    out; a repeated id counts as often as it occurs; no conversations give empty tables. A range of conversations, cut
    by size, is in one task's memory as ids of 16 bytes a turn, also where many are equal. The nodes merged in one task
    are at most two openings of each depth for every range.
    """
    turns = F.transform(F.coalesce(turns_col, F.array()), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    name = lambda t: F.substring(F.sha2(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary"), 256),
                                 1, 2 * WIDTH)
    keys = (conversations.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), turns.alias("turns"))
            .select("id", F.unhex(F.array_join(F.transform("turns", name), "")).alias("key"),
                    F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(WORD_PATTERN))).alias("words")))
    parts = stored(keys.repartitionByRange("key", "id").mapInArrow(_tree_of_range, f"{NODE}, words long, ends array<long>"), "openings")
    merged = (parts.filter("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.max("words").alias("words"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    border = stored(merged.coalesce(1).mapInArrow(_border_totals, NODE), "border_openings")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    above = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    inner = (parts.filter("node is null").join(above, "parent", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    own = border.select("node", F.col("conv_id").alias("own"))
    ends = (parts.filter(F.size("ends") > 0).join(own, "node", "left")
            .select(F.explode("ends").alias("ended"), F.coalesce("own", "conv_id").alias("conv_id"), "depth"))
    return inner.select(*columns).union(border.select(*columns)), ends
