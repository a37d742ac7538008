"""Tumbling event-time panes: per-key and global windows and their aggregates.

A pane is the set of records of one key in one window ``[start, end)`` with
``start = floor(ts / S) * S``. Aggregates are built-in and partial, so a hot
key is pre-aggregated on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from panefold.functions.timefns import floor_to
from panefold.operators.records import ARRIVAL_ORDER


def assign_window(df: DataFrame, size_ms: int, *, ts: str = "ts_ms", output: str = "window_start") -> DataFrame:
    """Add the start (epoch ms) of the tumbling window holding each record."""
    return df.withColumn(output, floor_to(F.col(ts), size_ms))


def money_totals(money: str = "money") -> list[Column]:
    """Row count and the sum of non-null money (null when none is set)."""
    return [F.count(F.lit(1)).alias("n_rows"), F.sum(money).cast("bigint").alias("money_sum")]


def pane_totals(df: DataFrame, keys: Sequence[str], size_ms: int, *, ts: str = "ts_ms") -> DataFrame:
    """``n_rows`` and ``money_sum`` per key and window."""
    return assign_window(df, size_ms, ts=ts).groupBy(*keys, "window_start").agg(*money_totals())


def global_window_totals(df: DataFrame, size_ms: int, *, ts: str = "ts_ms", name: str = "name") -> DataFrame:
    """Unkeyed windows: records, distinct non-null names and money."""
    return assign_window(df, size_ms, ts=ts).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(name).alias("n_names"),
        F.sum("money").cast("bigint").alias("money_sum"))


def last_arrival(df: DataFrame, keys: Sequence[str], fields: Sequence[str],
                 order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The fields of the last-arriving record per group (not the latest event time).

    ``max_by`` is an ordinary aggregate: partial on the map side and merged
    correctly, so it scales with hot keys.
    """
    pick = F.max_by(F.struct(*fields), F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_last.{f}").alias(f) for f in fields])


def pane_row_lists(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The records of each pane in arrival order, as coordinate strings, with their money."""
    item = F.struct(*[F.col(c) for c in order],
                    F.concat_ws(":", "topic", F.col("kafka_partition").cast("string"),
                                F.col("kafka_offset").cast("string")).alias("rec"),
                    F.col("money").alias("money"))
    lists = df.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return lists.select(*keys,
                        F.transform("_items", lambda x: x["rec"]).alias("records"),
                        F.transform("_items", lambda x: x["money"]).alias("money_list"))
