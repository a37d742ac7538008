"""Near-duplicate documents by SimHash fingerprints, linked through pigeonring filtering.

A fingerprint of 64 bits is cut into ``max_distance + 1`` segments on a ring. If two fingerprints differ in at most
``max_distance`` bits, then somewhere on the ring starts a chain of segments whose cumulative differences stay within
the proportional budget: nothing in its first segment, at most one bit in its first two, and so on. Candidates share
the first segment of such a chain and two thirds of the second, and must pass the whole chain test before all bits
are compared.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from panefold.llm.components import connected_components
from panefold.session import reuse

BITS = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint_of(raw: bytes | None, shingle_words: int) -> int:
    """SimHash of a text as a signed 64-bit number: ASCII lower case, words between ASCII blanks, repeats included."""
    words = raw.lower().split() if raw else []
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    text, size = b" ".join(words), min(shingle_words, len(words))
    digests = b"".join([xxh64_digest(text[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())])
    n, table = len(words) - size + 1, np.frombuffer(digests, np.uint8).reshape(-1, 8)
    # How often each bit is set follows from how often each value of its byte occurs.
    ones = np.concatenate([np.bincount(table[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Column of fingerprints; null and wordless texts have fingerprint zero."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(x, shingle_words) for x in texts], dtype="int64")

    return of(text.cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _cuts(low: int, high: int, parts: int) -> list[int]:
    """Masks of ``parts`` even slices of the bits from ``low`` up to ``high``."""
    edges = [low + (high - low) * i // parts for i in range(parts + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _segments(max_distance: int) -> list[int]:
    return _cuts(0, BITS, max_distance + 1)


def _key_masks(max_distance: int) -> list[int]:
    """Bits that candidates must share: a chain's first segment, and two of three parts of its second.

    The first two segments of a chain differ in one bit at most, so that two of the three parts are equal.
    """
    edges = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    masks = []
    for i, first in enumerate(_segments(max_distance)):
        j = (i + 1) % (max_distance + 1)
        parts = _cuts(edges[j], edges[j + 1], 3)
        masks += [first | (sum(parts) - part) for part in parts]
    return masks


def _near(a: Column, b: Column, max_distance: int) -> Column:
    """The chain test, then the full comparison."""
    differing, m = a.bitwiseXOR(b), max_distance + 1
    counts = [F.bit_count(differing.bitwiseAND(F.lit(_signed(s)))) for s in _segments(max_distance)]
    chains = [reduce(and_, [reduce(lambda x, y: x + y, [counts[(i + k) % m] for k in range(n)])
                            <= n * max_distance // m for n in range(1, m)]) for i in range(m)]
    return reduce(or_, chains) & (F.bit_count(differing) <= max_distance)


def link_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Components of distinct fingerprints ``(node long, bits long, copies long)`` at ``max_distance`` bits or fewer.

    Returns ``(node, component)`` for nodes that link with another. Two steps avoid listing all pairs of a dense
    group: every fingerprint is first compared with the one of most copies in each of its buckets; after that, only
    fingerprints outside the component of that centre are compared with the rest of the bucket.
    """
    if max_distance < 1:
        return connected_components(nodes.select(F.col("node").alias("a"), F.col("node").alias("b")))
    keys = F.array(*[F.struct(F.lit(i).alias("band"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("part"))
                     for i, m in enumerate(_key_masks(max_distance))])
    members = nodes.select("node", "bits", "copies", F.explode(keys).alias("key")).select("key.*", "node", "bits", "copies")
    centres = (members.groupBy("band", "part")
               .agg(F.count("*").alias("n"), F.max(F.struct("copies", "node", "bits")).alias("centre"))
               .filter("n > 1").select("band", "part", F.col("centre.node").alias("c_node"), F.col("centre.bits").alias("c_bits")))
    shared = reuse(members.drop("copies").join(centres, ["band", "part"]))
    stars = connected_components(shared.filter(_near(F.col("bits"), F.col("c_bits"), max_distance))
                                 .select(F.col("node").alias("a"), F.col("c_node").alias("b")))
    label = stars.withColumnRenamed("component", "label")
    labelled = (shared.join(label, "node", "left")
                .join(label.select(F.col("node").alias("c_node"), F.col("label").alias("c_label")), "c_node", "left")
                .select("band", "part", "node", "bits", F.coalesce("label", "node").alias("label"),
                        F.coalesce("c_label", "c_node").alias("c_label")))
    labelled = reuse(labelled)
    outside = labelled.filter("label <> c_label").select("band", "part", F.col("bits").alias("o_bits"),
                                                         F.col("label").alias("o_label"))
    more = (labelled.join(outside, ["band", "part"])
            .filter((F.col("label") != F.col("o_label")) & _near(F.col("bits"), F.col("o_bits"), max_distance))
            .select(F.col("label").alias("a"), F.col("o_label").alias("b")))
    return connected_components(more.union(stars.select("node", "component")))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """``(id, text_hash, bits, component_id)`` for every row."""
    prints = reuse(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                               fingerprint(F.col(text_col), shingle_words).alias("bits")))
    nodes = prints.groupBy("bits").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    groups = link_fingerprints(nodes.filter("node is not null"), max_distance)
    component = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(component, "bits")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_distance`` differing bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (long) and ``component_id``, the smallest id of the
    group. Null, empty and blank texts have fingerprint zero and are linked like any other; rows with a null id join
    the group of their fingerprint and get a null ``component_id`` only if no row of that fingerprint has an id. An
    empty table gives an empty result, and further columns of ``docs`` are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_distance).select(
        F.col("id").alias(id_col), F.col("bits").alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                  max_distance: int = 4) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one of the smallest id.

    Rows of the group that repeat this id stay together; other texts of the same id belong to their own groups. Rows
    without an id are kept, as nothing tells them apart.
    """
    groups = _grouped(docs, id_col, text_col, shingle_words, max_distance).filter("id <> component_id")
    dropped = groups.select(F.struct("id", F.col("text_hash").alias("h")).alias("_dropped")).distinct()
    return docs.join(dropped, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("h")) == F.col("_dropped"), "left_anti")
