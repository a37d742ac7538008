"""Enrichment from side data: latest side record per key, as-of lookups and
small side files shipped to every task.

The side stream is never deleted from: a later record replaces the earlier
one of its key. A main record sees the side record of its key that arrived
last before it. In batch that is a running "last non-null" over the tagged
union of both streams in arrival order, computed with a bucketed scan, so a
hot key is not sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from panefold.operators import scan
from panefold.operators.records import ARRIVAL_ORDER, arrival_bucket



def latest_per_key(side: DataFrame, key: str, fields: Sequence[str],
                   order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The last-arriving side record per key; it replaces earlier ones wholesale,
    null fields included."""
    pick = F.max_by(F.struct(*fields), F.struct(*order)).alias("_last")
    return side.groupBy(key).agg(pick).select(key, *[F.col(f"_last.{f}").alias(f) for f in fields])


def as_of_lookup(main: DataFrame, side: DataFrame, key: str, fields: Sequence[str],
                 prefix: str = "side_", order: Sequence[str] = ARRIVAL_ORDER, bucket=None) -> DataFrame:
    """Attach to each main row the fields of the side row of the same key that
    comes last before it in ``order`` (all null when there is none).

    The default order is arrival. Both inputs carry the arrival columns
    (``broker_ts`` and coordinates), ``arrival_ms`` and every column named in
    ``order``; ``order`` may also name ``_is_main`` (false for side rows) to
    put side rows first among ties. ``bucket`` must not decrease along
    ``order`` (default: the arrival bucket).
    """
    packed = F.struct(*[F.col(f) for f in fields])
    main_cols = [c for c in main.columns]
    side_type = side.select(packed.alias("_side")).schema["_side"].dataType
    main_type = main.select(F.struct(*main_cols).alias("_main")).schema["_main"].dataType
    carried = list(dict.fromkeys([*ARRIVAL_ORDER, "arrival_ms", *[c for c in order if c != "_is_main"]]))
    tagged_side = side.select(key, *carried, F.lit(False).alias("_is_main"),
                              F.lit(None).cast(main_type).alias("_main"), packed.alias("_side"))
    tagged_main = main.select(key, *carried, F.lit(True).alias("_is_main"), F.struct(*main_cols).alias("_main"),
                              F.lit(None).cast(side_type).alias("_side"))
    both = tagged_main.unionByName(tagged_side)
    scanned = scan.running(both, keys=[key], order=list(order), bucket=arrival_bucket() if bucket is None else bucket,
                           specs=[("_seen", "last", "_side")])
    # The main row's own columns travel through the scan, so no join back is needed.
    return scanned.filter(F.col("_main").isNotNull()).select(
        *[F.col(f"_main.{c}").alias(c) for c in main_cols],
        *[F.col(f"_seen.{f}").alias(prefix + f) for f in fields])


def side_items(lines: DataFrame, value: str = "value") -> DataFrame:
    """Distinct items of comma-separated side lines, trimmed of spaces; empty
    items are ignored and case is kept."""
    items = lines.select(F.explode(F.split(F.col(value), ",", -1)).alias("_raw"))
    return items.select(F.trim(F.col("_raw")).alias("item")).filter(F.col("item") != "").distinct()


def tag_listed(records: DataFrame, items: DataFrame, column: str, output: str = "listed") -> DataFrame:
    """``output`` is true when ``column`` with surrounding spaces removed is one of ``items``."""
    side = items.select(F.col("item").alias("_item"), F.lit(True).alias("_hit"))
    joined = records.join(side, F.trim(F.col(column)) == F.col("_item"), "left")
    return joined.withColumn(output, F.coalesce(F.col("_hit"), F.lit(False))).drop("_item", "_hit")
