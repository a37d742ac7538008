"""Exact removal of long repeated strings through a family of sorted suffix arrays.

Only suffixes that could matter are indexed. In every ``length``-byte window the position of the smallest hashed
``ANCHOR``-byte string is the window's anchor; equal windows have equal anchors. Windows that share an anchor form a
territory. A first scan finds the anchors that occur again; a second one sends the territories around them to the
index: whole, and where copies differ also window by window. A task sends a territory to the index once; its further
copies are known to be repeated, so a passage that many documents share does not gather in one place.

The index of a partition is a family of sorted arrays of suffixes, compared by the hash of their first ``length``
bytes. Batches arrive in document order. Each gets its own array, is looked up in the existing ones, and joins them;
arrays of equal size are merged, so that their sizes stay geometric.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panefold.llm.common import stored
from panefold.llm.hash_filter import hash_filter, may_contain
from panefold.llm.rolling import ByteHashes

#: Bytes of an anchor string. Shorter ones are sampled more thinly, but repeat more often by chance.
ANCHOR = 48
#: Bits of an anchor's hash that are counted: a few more than the filters tell apart.
_COUNTED = np.uint64((1 << 40) - 1)
#: Windows of a text that are looked at together.
_PART = 1 << 19


class SuffixFamily:
    """Sorted arrays of suffix hashes with geometric sizes."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Whether each suffix was there before: in an earlier batch, or earlier in this one."""
        order = np.argsort(suffixes, kind="stable")
        batch, seen = suffixes[order], np.zeros(len(suffixes), bool)
        seen[1:] = batch[1:] == batch[:-1]
        for level in self.levels:
            place = np.minimum(np.searchsorted(level, batch), len(level) - 1)
            seen |= level[place] == batch
        new = batch[~seen]
        while len(new) and self.levels and len(self.levels[-1]) <= 2 * len(new):
            new = np.sort(np.concatenate((self.levels.pop(), new)), kind="stable")
        if len(new):
            self.levels.append(new)
        found = np.empty(len(suffixes), bool)
        found[order] = seen
        return found


def territories(text: bytes, length: int) -> Iterator[tuple[ByteHashes, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes and offset of each part of a text; anchor hash, body hash, first window and number of windows of its territories."""
    anchor = min(ANCHOR, length)
    for at in range(0, len(text) - length + 1, _PART):
        hashes = ByteHashes(text[at:at + _PART + length - 1])
        strings = hashes.of_length(anchor)
        # The high bits are the order of the strings, the low ones their place: the first of equal strings wins.
        least = strings * np.uint64(0xFF51AFD7ED558CCD) & np.uint64(0xFFFFFFFFFF000000) | np.arange(len(strings), dtype=np.uint64)
        width, span = length - anchor + 1, 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        place = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        n = np.diff(np.concatenate((first, [len(place)])))
        yield hashes, at, strings[place[first]], hashes.between(first, first + n - 1 + length), first, n


def window_hashes(texts: list[bytes], length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes of each short text, in order."""
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and (to == at or size + len(texts[to]) <= _PART):
            size += len(texts[to])
            to += 1
        sizes = np.fromiter(map(len, texts[at:to]), np.int64, to - at)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(size)
        starts = np.flatnonzero(left >= length)
        found.append(ByteHashes(b"".join(texts[at:to])).between(starts, starts + length))
        at = to
    return np.concatenate(found)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Every string of ``length`` bytes that starts earlier too, as runs of starts: ``(doc, at, n)``.

    ``doc`` is a struct of id and text hash. Earlier means a smaller id (null first, then by text hash) or, in the same
    document, an earlier start. Rows that are equal in id and text are one document. Runs may overlap.
    """
    keyed = docs.filter(F.octet_length(text_col) >= length).select(
        F.struct(F.col(id_col).alias("id"), F.hash(text_col).alias("h")).alias("doc"), F.col(text_col).cast("binary").alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch[0]:
                for _, _, anchor, body, _, _ in territories(text.as_py(), length):
                    yield pa.RecordBatch.from_arrays([pa.array((anchor & _COUNTED).view(np.int64)), pa.array((body >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                                                     ["anchor", "body"])

    counted = (keyed.select("text").mapInArrow(anchors, "anchor long, body int").groupBy("anchor")
               .agg(F.count("*").alias("n"), F.min("body").alias("a"), F.max("body").alias("b")).filter("n > 1"))
    counted = stored(counted.select("anchor", (F.col("a") != F.col("b")).alias("differ")), "repeated_anchors")
    context = docs.sparkSession.sparkContext
    sent = context.broadcast((hash_filter(counted, "anchor"), hash_filter(counted.filter("differ"), "anchor")))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again, differ = sent.value
        own, last = SuffixFamily(), None
        for batch in batches:
            for i, (text, same) in enumerate(zip(batch[1], batch[2].to_numpy().tolist())):
                if same == last:  # an equal row: the same document
                    continue
                raw, last = text.as_py(), same
                for _, offset, anchor, body, first, n in territories(raw, length):
                    kept = np.flatnonzero(may_contain(again, anchor))
                    if not len(kept):
                        continue
                    anchor, body, first, n = anchor[kept], body[kept], first[kept] + offset, n[kept]
                    # What this task has met before is repeated for certain. It needs no index, so it may go anywhere.
                    known = own.add(body)
                    target = np.where(known, np.uint64(same & 0xFFFFFFFF) + first.astype(np.uint64) * np.uint64(0x9E3779B1), anchor)
                    windows = [None] * len(kept)
                    for k in np.flatnonzero(may_contain(differ, anchor) & ~known).tolist():
                        windows[k] = raw[int(first[k]):int(first[k]) + int(n[k]) - 1 + length]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(target.astype(np.uint32).view(np.int32)), pa.array(body.view(np.int64), mask=known),
                         batch[0].take(pa.array(np.full(len(kept), i))), pa.array(first.astype(np.int32)), pa.array(n.astype(np.int32)),
                         pa.array(windows, pa.binary())], ["target", "body", "doc", "at", "n", "windows"])

    kind = keyed.schema["doc"].dataType.simpleString()
    in_order = (keyed.select("doc", "text", F.xxhash64("doc").alias("same")).sortWithinPartitions("doc")
                .mapInArrow(suffixes, f"target int, body long, doc {kind}, at int, n int, windows binary")
                .repartition("target").sortWithinPartitions("doc", "at", F.col("windows").isNull())
                .select("body", "doc", "at", "n", "windows", F.xxhash64("doc", "at").alias("same")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, single, last = SuffixFamily(), SuffixFamily(), None
        for batch in batches:
            indexed = batch[0].is_valid()
            yield batch.select([1, 2, 3]).filter(pc.invert(indexed))
            batch = batch.filter(indexed)
            if not len(batch):
                continue
            same = batch[5].to_numpy()
            # Equal rows of the input are one document: its territories count once.
            fresh = np.concatenate(([same[0] != last], same[1:] != same[:-1]))
            last = same[-1]
            batch = batch.filter(pa.array(fresh))
            repeated = whole.add(batch[0].to_numpy().view(np.uint64))
            yield batch.select([1, 2, 3]).filter(pa.array(repeated))
            sizes = batch[3].to_numpy() * batch[4].is_valid().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(batch)), sizes)
            found = single.add(window_hashes([w for w in batch[4].to_pylist() if w], length)) & ~repeated[owner]
            # Neighbouring windows of a territory make a run.
            edge = np.concatenate(([True], owner[1:] != owner[:-1]))[:len(owner)]
            starts = np.flatnonzero(found & (edge | ~np.concatenate(([False], found[:-1]))[:len(found)]))
            ends = np.flatnonzero(found & np.concatenate((edge[1:] | ~found[1:], [True]))[:len(found)])
            inside = starts - (np.cumsum(sizes) - sizes)[owner[starts]]
            yield pa.RecordBatch.from_arrays(
                [batch[1].take(pa.array(owner[starts])), pa.array((batch[2].to_numpy()[owner[starts]] + inside).astype(np.int32)),
                 pa.array((ends - starts + 1).astype(np.int32))], ["doc", "at", "n"])

    return in_order.mapInArrow(look_up, f"doc {kind}, at int, n int")


def cut(text: Column, runs: Column, length: int) -> Column:
    """Remove the bytes covered by runs ``(at, n)`` of string starts; returns ``(kept binary, removed long, spans long)``."""

    @F.pandas_udf("kept binary, removed long, spans long")
    def of(texts: pd.Series, every: pd.Series) -> pd.DataFrame:
        out = []
        for raw, runs_ in zip(texts, every):
            raw, steps = raw or b"", np.zeros(len(raw or b"") + 1, np.int64)
            if runs_ is not None and len(runs_):
                at = np.array([r["at"] for r in runs_])
                np.add.at(steps, at, 1)
                np.add.at(steps, at + np.array([r["n"] for r in runs_]) - 1 + length, -1)
            gone = np.cumsum(steps)[:-1] > 0
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            out.append((kept, len(raw) - len(kept), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())))
        return pd.DataFrame(out, columns=["kept", "removed", "spans"])

    return of(text.cast("binary"), runs)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which starts earlier too (see ``repeated_spans``).

    Returns one row per input row: ``id_col``, ``n_bytes``, ``kept`` (binary: a cut may fall inside a character),
    ``n_removed`` and ``n_spans`` (separate cuts). All strings are judged on the input. A null text is empty; texts
    shorter than ``length`` stay whole; an empty table stays empty, and further columns are ignored.
    """
    runs = repeated_spans(docs, id_col, text_col, length).groupBy("doc").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
    texts = docs.select(F.col(id_col).alias("id"), F.struct(F.col(id_col).alias("id"), F.hash(text_col).alias("h")).alias("doc"),
                        F.col(text_col).alias("text"))
    return (texts.join(runs, "doc", "left").select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                                   cut(F.col("text"), F.col("runs"), length).alias("cut"))
            .select(F.col("id").alias(id_col), "n_bytes", "cut.kept", F.col("cut.removed").alias("n_removed"), F.col("cut.spans").alias("n_spans")))
