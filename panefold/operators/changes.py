"""Change-log operators: compaction to current state, version history, live
row counts, running lag statistics.

Changes of a key are ordered by log position, never by time: snapshot rows
(``op = r``) first, then the log position. The last change per key is a
``max_by`` aggregate (partial on the map side, so a hot key costs one row per
task); deletes are removed only **after** picking the last change, so a
deleted row never comes back. Per-key sequences use the bucketed scans of
:mod:`panefold.operators.scan`, so a key changed very often is still split
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from panefold.functions.labels import truncated_div
from panefold.operators import scan


def snapshot_last(op: Column) -> Column:
    """0 for snapshot rows, 1 for log changes: snapshot rows come first."""
    return F.when(op == "r", F.lit(0)).otherwise(F.lit(1))


def current_state(changes: DataFrame, key: str, order: Sequence[str], fields: Sequence[str],
                  op: str = "op") -> DataFrame:
    """The last change per key in log order, then deletes removed.

    Returns the key, ``last_op`` and ``fields`` of the last change.
    """
    pick = F.max_by(F.struct(F.col(op).alias("last_op"), *[F.col(f) for f in fields]),
                    F.struct(*[F.col(c) for c in order])).alias("_last")
    last = changes.groupBy(key).agg(pick)
    return last.select(key, "_last.*").filter(F.col("last_op") != "d")


def version_history(changes: DataFrame, key: str, order: Sequence[str], bucket: Column,
                    fields: Sequence[str], commit_ms: str = "commit_ms", op: str = "op") -> DataFrame:
    """One row per version of each key.

    Each ``r``, ``c`` or ``u`` starts a version holding its image; the key's
    next change ends it, and ``d`` ends the current version without starting
    one. ``valid_to_ms`` is the commit time of the ending change.
    """
    starts = F.when(F.col(op) != "d", F.lit(1))
    d = changes.withColumn("_starts", starts)
    d = scan.running(d, keys=[key], order=order, bucket=bucket, specs=[("_version", "count", "_starts")])
    # The next change as a struct: null only when there is no next change.
    d = d.withColumn("_me", F.struct(F.col(commit_ms).alias("c")))
    nxt = scan.following(d, keys=[key], order=order, bucket=bucket, column="_me", output="_next")
    return nxt.filter(F.col(op) != "d").select(
        key, F.col("_version").cast("int").alias("version_no"), F.col(op).alias("start_op"), *fields,
        F.col(commit_ms).alias("valid_from_ms"),
        F.col("_next.c").alias("valid_to_ms"),
        F.col("_next").isNull().alias("is_current"))


def live_counts_by_day(changes: DataFrame, key: str, group: str, order: Sequence[str], bucket: Column,
                       day: str = "day", op: str = "op") -> DataFrame:
    """Per group and day with log changes: creates, updates, deletes and live keys at day end.

    A change moves the live count by ``alive_after - alive_before``; snapshot
    rows count before the first day. The day-end count is a running sum over
    the small (group, day) table.
    """
    alive = F.when(F.col(op) == "d", F.lit(0)).otherwise(F.lit(1))
    d = changes.withColumn("_alive", alive)
    d = scan.running(d, keys=[key], order=order, bucket=bucket, specs=[("_was", "last", "_alive")],
                     inclusive=False)
    d = d.withColumn("_delta", F.col("_alive") - F.coalesce(F.col("_was"), F.lit(0)))
    snap = d.filter(F.col(op) == "r").groupBy(group).agg(F.sum("_delta").alias("_initial"))
    per_day = d.filter(F.col(op) != "r").groupBy(group, day).agg(
        F.sum(F.when(F.col(op) == "c", 1).otherwise(0)).cast("bigint").alias("n_creates"),
        F.sum(F.when(F.col(op) == "u", 1).otherwise(0)).cast("bigint").alias("n_updates"),
        F.sum(F.when(F.col(op) == "d", 1).otherwise(0)).cast("bigint").alias("n_deletes"),
        F.sum("_delta").alias("_day_delta"))
    upto = Window.partitionBy(group).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_day.join(snap, on=group, how="left").withColumn(
        "live_at_end", (F.coalesce(F.col("_initial"), F.lit(0)) + F.sum("_day_delta").over(upto)).cast("bigint"))
    return out.select(group, day, "n_creates", "n_updates", "n_deletes", "live_at_end")


def running_lag(changes: DataFrame, order: Sequence[str], bucket: Column, lag: str = "lag_ms") -> DataFrame:
    """Per change in a total order: position ``n``, running ``total_ms`` of the
    lag and the mean as integers truncated toward zero (``mean_int``)."""
    d = scan.running(changes, keys=[], order=order, bucket=bucket,
                     specs=[("n", "count", None), ("total_ms", "sum", lag)])
    return d.withColumn("total_ms", F.col("total_ms").cast("bigint")) \
        .withColumn("n", F.col("n").cast("bigint")) \
        .withColumn("mean_int", truncated_div("total_ms", "n"))
