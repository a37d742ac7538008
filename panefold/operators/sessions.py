"""Sessions: runs of a key's records without a long silence between them.

Records closer together than the gap are always in one session, so a key's records are first combined to one span per
slice of time as long as the gap. Only these spans, few however hot the key, are put in order and joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def record_spans(records: DataFrame, keys: Sequence[str], gap_ms: int, ts: str = "ts_ms", money: str = "money") -> DataFrame:
    """One span per key and slice: ``session_start``, ``session_end``, ``n_rows`` and ``money_sum``."""
    return records.groupBy(*keys, F.floor(F.col(ts) / gap_ms).alias("_slice")).agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("n_rows"),
        F.sum(money).alias("money_sum")).drop("_slice")


def join_spans(spans: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Join the spans of a key that overlap or lie at most ``gap_ms`` apart. Sessions that are already whole stay as they are."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    earlier = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(earlier.isNull() | (F.col("session_start") - earlier > gap_ms), 1).otherwise(0)
    numbered = spans.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_rows").alias("n_rows"), F.sum("money_sum").alias("money_sum")).drop("_session")
