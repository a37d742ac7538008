"""When panes fire, and what each firing holds, for a replayed stream.

Stream jobs emit a pane at trigger points: at the watermark, again for each
late record, on every record, on processing-time ticks, or with eviction
after each firing. In a stored log those points are determined by the
arrival order and the ``arrival_ms`` column, so the firings are computed
exactly with aggregates, bucketed scans and joins on pane keys; nothing is
gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from panefold.functions.timefns import floor_to
from panefold.operators import scan
from panefold.operators.lateness import classify
from panefold.operators.records import ARRIVAL_ORDER, arrival_bucket
from panefold.session import reuse


def late_firings(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per firing of each pane under allowed lateness.

    ``classified`` comes from :func:`lateness.classify`. A pane's on-time
    records all arrive before the watermark passes ``end + D`` (after that no
    record is on time), so its first firing holds exactly its on-time records,
    whether it fires at the watermark or at the end of input. Each late record
    then joins the pane and fires it again. A pane with no on-time record is
    first fired by its first late record.
    """
    keys = list(keys)
    pane = [*keys, "window_start"]
    on_time = classified.filter(F.col("class") == "on_time").groupBy(*pane).agg(
        F.count(F.lit(1)).alias("_n_on"), F.sum("money").cast("bigint").alias("_sum_on"))
    late = classified.filter(F.col("class") == "late")
    late = scan.running(late, keys=pane, order=ARRIVAL_ORDER, bucket=arrival_bucket(),
                        specs=[("_n_late", "count", None), ("_sum_late", "sum", "money")])
    late = late.join(on_time, on=pane, how="left")
    n_on = F.coalesce(F.col("_n_on"), F.lit(0))
    late_rows = late.select(
        *pane,
        (F.col("_n_late") + F.when(n_on > 0, 1).otherwise(0)).cast("int").alias("firing_no"),
        (n_on + F.col("_n_late")).cast("bigint").alias("n_rows"),
        F.when(F.col("_sum_on").isNull() & F.col("_sum_late").isNull(), F.lit(None))
         .otherwise(F.coalesce("_sum_on", F.lit(0)) + F.coalesce("_sum_late", F.lit(0)))
         .cast("bigint").alias("money_sum"))
    first_rows = on_time.select(*pane, F.lit(1).alias("firing_no"),
                                F.col("_n_on").cast("bigint").alias("n_rows"),
                                F.col("_sum_on").alias("money_sum"))
    return first_rows.unionByName(late_rows)


def per_record_firings(kept_records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count trigger with ``n = 1``: every kept record fires its accumulated pane.

    Adds ``n_rows`` and ``money_sum`` of the pane up to and including the record.
    """
    pane = [*keys, "window_start"]
    return scan.running(kept_records, keys=pane, order=ARRIVAL_ORDER, bucket=arrival_bucket(),
                        specs=[("n_rows", "count", None), ("money_sum", "sum", "money")])


def pane_replay(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each firing re-emits every record of the pane so far.

    The k-th arrival of a pane fires it, emitting records 1..k. Record ``j``
    of a pane of ``n`` is therefore emitted by firings ``j..n``: it is
    exploded in place, with no self-join of the pane.
    """
    pane = [*keys, "window_start"]
    numbered = scan.running(records, keys=pane, order=ARRIVAL_ORDER, bucket=arrival_bucket(),
                            specs=[("row_no", "count", None)])
    sizes = records.groupBy(*pane).agg(F.count(F.lit(1)).alias("_pane_n"))
    joined = numbered.join(sizes.hint("merge"), on=pane, how="inner")  # there may be nearly as many panes as records
    return joined.select("*", F.explode(F.sequence(F.col("row_no"), F.col("_pane_n"))).alias("firing_no")) \
        .drop("_pane_n")


def evicting_deltas(records: DataFrame, keys: Sequence[str], tick_ms: int) -> DataFrame:
    """Evicting processing-time trigger: per pane and tick, only the records new
    since the previous tick. A record arriving at ``a`` is fired by the first
    tick strictly after it, ``floor(a / P) * P + P``. Ticks with nothing new
    give no row; the deltas of a pane add up to the whole pane."""
    tick = floor_to(F.col("arrival_ms"), tick_ms) + F.lit(tick_ms)
    return records.withColumn("tick_ms", tick).groupBy(*keys, "window_start", "tick_ms").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("money").cast("bigint").alias("money_sum"))


def close_times(classified: DataFrame, pane_ends: DataFrame, disorder_ms: int, *, ts: str = "ts_ms") -> DataFrame:
    """For each window end ``e``, the first arrival at which the largest event time
    reached ``e + D`` (null when it never did).

    ``classified`` holds every record with its earlier maximum
    (``prev_max_ts``, from :func:`lateness.classify`); the maximum after a
    record is the greater of that and its own time. The running maximum and
    the arrival time rise together, so the close is a suffix minimum over the
    union of thresholds and maxima (:func:`scan.first_reaching`).
    """
    after = F.greatest(F.col("prev_max_ts"), F.col(ts))
    maxima = classified.select(after.alias("_k"), "arrival_ms").groupBy("_k").agg(F.min("arrival_ms").alias("_a"))
    probes = pane_ends.select((F.col("window_end") + F.lit(disorder_ms)).alias("_threshold")).distinct()
    found = scan.first_reaching(probes, "_threshold", maxima, "_k", "_a", "close_ms", bucket_width=600_000)
    return found.select((F.col("_threshold") - F.lit(disorder_ms)).alias("window_end"), "close_ms")


def interval_firings(records: DataFrame, keys: Sequence[str], *, size_ms: int, disorder_ms: int,
                     tick_ms: int, ts: str = "ts_ms") -> DataFrame:
    """Accumulating processing-time trigger with a closing firing.

    ``records`` are all records that move the watermark; rows with a null key
    are dropped after classifying. A record is dropped when an earlier record
    reached ``end + D``. While a pane is open, every multiple of ``P`` above
    its first arrival and below its close fires the records that arrived
    strictly before the tick. A pane never closed ticks until the last
    arrival of the input. The close fires once with the whole pane.
    """
    keys = list(keys)
    pane = [*keys, "window_start"]
    # Classified records feed the panes, the close times and the last arrival: compute them once.
    classified = reuse(classify(records, size_ms=size_ms, disorder_ms=disorder_ms, lateness_ms=0, ts=ts))
    kept_rows = classified.filter(F.col("class") == "on_time")
    for k in keys:
        kept_rows = kept_rows.filter(F.col(k).isNotNull())
    panes = kept_rows.groupBy(*pane, "window_end").agg(
        F.min("arrival_ms").alias("first_ms"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("money").cast("bigint").alias("money_sum"))
    closes = close_times(classified, panes.select("window_end"), disorder_ms, ts=ts)
    last_arrival = classified.agg(F.max("arrival_ms").alias("_last_ms"))
    panes = panes.join(closes, on="window_end", how="left").crossJoin(F.broadcast(last_arrival))

    close_rows = panes.select(*pane, F.lit("close").alias("kind"), F.col("close_ms").alias("fire_ms"),
                              "n_rows", "money_sum")

    end_ms = F.coalesce(F.col("close_ms"), F.col("_last_ms"))
    lo = (F.floor(F.col("first_ms") / tick_ms) + 1) * tick_ms
    hi = (F.ceil(end_ms / tick_ms) - 1) * tick_ms
    grid = panes.filter(lo <= hi).select(
        *pane, F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"), F.lit(tick_ms).cast("bigint"))).alias("fire_ms"))
    deltas = kept_rows.withColumn("fire_ms", floor_to(F.col("arrival_ms"), tick_ms) + F.lit(tick_ms)) \
        .groupBy(*pane, "fire_ms").agg(F.count(F.lit(1)).alias("_dn"), F.sum("money").alias("_dm"))
    stacked = grid.withColumn("_is_tick", F.lit(1)).withColumn("_dn", F.lit(0).cast("bigint")) \
        .withColumn("_dm", F.lit(None).cast("bigint")) \
        .unionByName(deltas.withColumn("_is_tick", F.lit(0)))
    upto = Window.partitionBy(*pane).orderBy("fire_ms", "_is_tick") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tick_rows = stacked.select(*pane, "fire_ms", "_is_tick",
                               F.sum("_dn").over(upto).alias("n_rows"),
                               F.sum("_dm").over(upto).cast("bigint").alias("money_sum")) \
        .filter(F.col("_is_tick") == 1) \
        .select(*pane, F.lit("tick").alias("kind"), "fire_ms", "n_rows", "money_sum")
    return tick_rows.unionByName(close_rows)


def self_advancing_ticks(records: DataFrame, *, disorder_ms: int, period_ms: int, ts: str = "ts_ms") -> DataFrame:
    """Watermarks of a generator that adds 1 ms to the maximum on every tick.

    A record sets ``m = max(m, ts)``; a tick sets ``m = m + 1`` and emits
    ``m - D - 1``. Ticks are the multiples of ``P`` from the first after the
    first arrival to the first at or after the last arrival; a record arriving
    at or before a tick counts before it. With ``k_i`` ticks before record
    ``i``, tick ``k`` emits ``k + max(ts_i - k_i) - D - 1`` over the records
    counted by then: a running maximum over the tick table.
    """
    bounds = records.agg(F.min("arrival_ms").alias("_a0"), F.max("arrival_ms").alias("_a1")).select(
        ((F.floor(F.col("_a0") / period_ms) + 1) * period_ms).cast("bigint").alias("_t1"),
        (F.ceil(F.col("_a1") / period_ms) * period_ms).cast("bigint").alias("_tn"))
    b = F.broadcast(bounds)
    first_tick = F.greatest(F.lit(1), F.ceil((F.col("arrival_ms") - F.col("_t1")) / period_ms) + 1).cast("bigint")
    per_tick = records.crossJoin(b).select(first_tick.alias("tick_no"),
                                           (F.col(ts) - (first_tick - 1)).alias("_v")) \
        .groupBy("tick_no").agg(F.max("_v").alias("_v"))
    ticks = bounds.filter(F.col("_tn") >= F.col("_t1")).select(
        "_t1", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                    ((F.col("_tn") - F.col("_t1")) / period_ms + 1).cast("bigint"))).alias("tick_no"))
    joined = ticks.join(per_tick, on="tick_no", how="left")
    scanned = scan.running(joined, keys=[], order=["tick_no"], bucket=F.floor(F.col("tick_no") / 1024),
                           specs=[("_best", "max", "_v")])
    return scanned.select(
        (F.col("_t1") + (F.col("tick_no") - 1) * period_ms).cast("bigint").alias("tick_ms"),
        (F.col("tick_no") + F.col("_best") - F.lit(disorder_ms + 1)).cast("bigint").alias("watermark_ms"))


def idle_spans(messages: DataFrame, keys: Sequence[str], *, timeout_ms: int, ts: str = "broker_ts") -> DataFrame:
    """Spans where an input partition stayed silent longer than ``timeout_ms``.

    Each gap longer than the timeout between consecutive messages of a
    partition gives ``idle_from = earlier + timeout`` and ``idle_to = later``.
    The next arrival comes from a bucketed scan (one-minute buckets), so a
    busy partition is not sorted in one task.
    """
    keys = list(keys)
    d = messages.select(*keys, F.col(ts).alias("_t"), F.unix_micros(F.col(ts)).alias("_us"))
    nxt = scan.following(d, keys=keys, order=["_us"], bucket=F.floor(F.col("_us") / F.lit(60_000_000)),
                         column="_t", output="_next")
    gap_ok = F.unix_micros(F.col("_next")) - F.col("_us") > F.lit(timeout_ms * 1000)
    return nxt.filter(gap_ok).select(
        *keys, (F.col("_t") + F.make_dt_interval(secs=F.lit(timeout_ms / 1000.0))).alias("idle_from"),
        F.col("_next").alias("idle_to"))
