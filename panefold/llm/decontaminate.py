"""Benchmark passages in documents, found by a prefix-filtered set join.

Every benchmark item is a set of windows of consecutive words, and a window a set of word shingles. A document
contains a window only if it contains all its shingles, so one shingle is a sufficient prefix: the rarest in the
corpus. Documents are joined on these alone; positions and lengths then bound where the window would lie, and the
words there are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panefold.llm.common import stored
from panefold.llm.hash_filter import hash_filter, may_contain
from panefold.llm.rolling import shingle_hashes, word_hashes, words_of
from panefold.session import reuse

_WINDOWS = "item string, words string, n int, hash long, offset int"
_SCANNED = "row long, id {id}, text_hash long, n_words long, hits array<struct<at:int, hash:long, first:int, context:string>>"


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int, shingle: int) -> DataFrame:
    """One row per window and shingle of it: ``(item, words, n, hash, offset)``. Shorter items are one window."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                words, hashes = words_of(text), word_hashes(text)[0]
                for at in range(max(1, len(words) - window + 1) if words else 0):
                    n = min(window, len(words))
                    joined = b" ".join(words[at:at + n]).decode()
                    rows += [(item, joined, n, h, k) for k, h in enumerate(
                        shingle_hashes(hashes[at:at + n], min(shingle, n)).view(np.int64).tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 5, (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int32()))],
                ["item", "words", "n", "hash", "offset"])

    return items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).mapInArrow(split, _WINDOWS)


def _scan(docs: DataFrame, id_col: str, text_col: str, windows: DataFrame, window: int, shingle: int) -> DataFrame:
    """Each document's number of words, and its shingles that pass the filter with the words around them."""
    sizes = [r[0] for r in windows.select(F.least("n", F.lit(shingle))).distinct().collect()]
    sent = docs.sparkSession.sparkContext.broadcast(hash_filter(windows, "hash"))
    context = pa.list_(pa.struct([("at", pa.int32()), ("hash", pa.int64()), ("first", pa.int32()), ("context", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, hits = [], []
            for text in batch[3]:
                text = text.as_py()
                hashes, starts, ends = word_hashes(text)
                n_words.append(len(hashes))
                found = []
                for size in sizes:
                    shingles = shingle_hashes(hashes, size)
                    reach = window - size if size == shingle else 0
                    for at in np.flatnonzero(may_contain(sent.value, shingles)).tolist():
                        first, last = max(0, at - reach), min(len(hashes), at + size + reach) - 1
                        found.append({"at": at, "hash": int(shingles[at].view(np.int64)), "first": first,
                                      "context": b" ".join(words_of(text[starts[first]:ends[last]])).decode()})
                hits.append(found)
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], batch[2], pa.array(n_words, pa.int64()), pa.array(hits, context)],
                                             ["row", "id", "text_hash", "n_words", "hits"])

    rows = docs.select(F.monotonically_increasing_id(), F.col(id_col), F.xxhash64(text_col), F.col(text_col).cast("binary"))
    return rows.mapInArrow(scan, _SCANNED.format(id=docs.schema[id_col].dataType.simpleString()))


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                  shingle: int = 5) -> DataFrame:
    """How much of each document consists of benchmark passages.

    Words are runs of ASCII letters, digits and non-ASCII characters, in ASCII lower case. A window is ``window``
    consecutive words of an item, or all of a shorter one. Returns one row per input row: ``id_col``, ``text_hash``,
    ``n_words``, ``n_hit`` (words inside occurring windows, overlaps once) and ``items`` (sorted ids, as strings, of
    the items with an occurring window). Null and wordless texts, on either side, have no windows; repeated items
    count once per id; empty tables are fine on either side, and further columns are ignored.
    """
    windows = reuse(item_windows(items, item_id_col, item_text_col, window, shingle))
    scanned = stored(_scan(docs, id_col, text_col, windows, window, shingle), "passages")
    hits = scanned.select("row", "n_words", F.explode("hits").alias("hit")).select("row", "n_words", "hit.*")
    shingles = windows.select("words", "n", "hash", "offset").distinct()
    seen = hits.groupBy("hash").agg(F.count("*").alias("seen"))
    rarest = (shingles.join(seen, "hash", "left").groupBy("words", "n")
              .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "hash", "offset")).alias("prefix"))
              .filter("prefix.seen > 0").select("words", "n", "prefix.hash", "prefix.offset"))
    start = F.col("at") - F.col("offset")
    there = F.array_join(F.slice(F.split("context", " "), F.greatest(start - F.col("first") + 1, F.lit(1)), F.col("n")), " ")
    passages = reuse(hits.join(rarest, "hash").filter((start >= 0) & (start + F.col("n") <= F.col("n_words")))
                     .filter(there == F.col("words")).select("row", start.alias("start"), "n", "words").distinct())
    covered = passages.groupBy("row").agg(F.size(F.array_distinct(F.flatten(F.collect_set(
        F.sequence("start", F.col("start") + F.col("n") - 1))))).cast("long").alias("n_hit"))
    found = (passages.select("row", "words").distinct().join(windows.select("item", "words").distinct(), "words")
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (scanned.select("row", "id", "text_hash", "n_words").join(covered, "row", "left").join(found, "row", "left")
            .select(F.col("id").alias(id_col), "text_hash", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; ``options`` as for ``find_passages``."""
    found = find_passages(docs, items, id_col, text_col, **options).filter("n_hit > 0")
    hit = found.select(F.struct(F.col(id_col).alias("id"), F.col("text_hash").alias("h")).alias("_hit")).distinct()
    return docs.join(hit, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h")) == F.col("_hit"), "left_anti")
