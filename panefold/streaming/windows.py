"""Native Structured Streaming forms of the window jobs.

Spark keeps one watermark per query, ``max(event time) - delay``, taken
from the previous micro-batch, and drops rows behind it. That is coarser
than the per-record watermark the batch replays compute exactly
(:mod:`panefold.operators.lateness`): with large micro-batches a record may
be kept that the per-record rule drops, or the reverse. Use these for live
results and the batch replays for exact answers over a stored log.

* :func:`pane_totals_stream`: money per key and window with a watermark;
  update mode emits early results at every trigger (for example every 5 s
  of processing time), and the last row per pane is its final result.
* :func:`cascade_stream`: keyed minute panes regrouped into global 5 s
  windows at their end; chained windows need append mode.
* :func:`count_by_hour_stream`: running count per hour, emitted on change.
* :func:`per_record_firings_stream`: count trigger with ``n = 1``; pane
  counters live in keyed state, so every record emits its accumulated pane.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from panefold.functions.timefns import floor_to
from panefold.streaming import sinks


def with_event_time(records: DataFrame, ts_ms: str = "ts_ms", output: str = "event_ts") -> DataFrame:
    """Add the event time as a timestamp, which ``withWatermark`` and ``window`` need."""
    return records.withColumn(output, F.timestamp_millis(F.col(ts_ms)))


def _ms(delay_ms: int) -> str:
    return f"{int(delay_ms)} milliseconds"


def pane_totals_stream(records: DataFrame, keys: Sequence[str], size_ms: int, delay_ms: int, out_dir: str,
                       checkpoint: str, every: str = "5 seconds") -> DataStreamWriter:
    """Money per key and window, updated at every trigger; rows behind the watermark are dropped."""
    timed = with_event_time(records).withWatermark("event_ts", _ms(delay_ms))
    totals = timed.groupBy(*keys, F.window("event_ts", _ms(size_ms)).alias("w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("money").cast("bigint").alias("money_sum"))
    out = totals.select(*keys, F.unix_millis(F.col("w.start")).alias("window_start"), "n_rows", "money_sum")
    return out.writeStream.outputMode("update").trigger(processingTime=every) \
        .foreachBatch(lambda b, i: sinks.write_batch_once(b, i, out_dir)) \
        .option("checkpointLocation", checkpoint)


def final_panes(spark, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """The final result of every pane of an update-mode window sink: its newest row."""
    rows = sinks.read_committed(spark, out_dir)
    return sinks.latest_per_key(rows, [*keys, "window_start"])


def cascade_stream(records: DataFrame, key: str, first_ms: int, second_ms: int, delay_ms: int, out_dir: str,
                   checkpoint: str) -> DataStreamWriter:
    """Keyed panes of ``first_ms`` regrouped, at their end, into global windows of ``second_ms``.

    A pane leaves stamped ``end - 1`` (``window_time``), so it lands in the
    last second-stage window of its span.

    Spark's watermark is the largest event time of the whole query minus the
    delay, so a silent input partition never holds it back and needs no
    idleness timeout (:func:`panefold.operators.firing.idle_spans` reports such
    silences). With several input streams, set
    ``spark.sql.streaming.multipleWatermarkPolicy`` to ``max`` for the same effect.
    """
    timed = with_event_time(records).withWatermark("event_ts", _ms(delay_ms))
    first = timed.groupBy(key, F.window("event_ts", _ms(first_ms)).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("money").alias("m"))
    second = first.groupBy(F.window(F.window_time("w"), _ms(second_ms)).alias("w2")).agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_names"),
        F.sum("m").cast("bigint").alias("money_sum"))
    out = second.select(F.unix_millis(F.col("w2.start")).alias("window_start"), "n_rows", "n_names", "money_sum")
    return out.writeStream.outputMode("append") \
        .foreachBatch(lambda b, i: sinks.write_batch_once(b, i, out_dir)) \
        .option("checkpointLocation", checkpoint)


def count_by_hour_stream(changes: DataFrame, time_ms: str, out_dir: str, checkpoint: str,
                         delay: str = "5 seconds") -> DataStreamWriter:
    """Running count of changes per hour of ``time_ms``, re-emitted whenever it changes."""
    timed = changes.withColumn("_t", F.timestamp_millis(F.col(time_ms))).withWatermark("_t", delay)
    counts = timed.groupBy(F.window("_t", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n_changes"))
    out = counts.select(F.unix_millis(F.col("w.start")).alias("hour_start"), "n_changes")
    return out.writeStream.outputMode("update") \
        .foreachBatch(lambda b, i: sinks.write_batch_once(b, i, out_dir)) \
        .option("checkpointLocation", checkpoint)


def per_record_firings_stream(records: DataFrame, keys: Sequence[str], size_ms: int, order: Sequence[str],
                              out_dir: str, checkpoint: str) -> DataStreamWriter:
    """Every record fires its pane with the pane's count and money so far.

    The pane counters are keyed state on ``(keys, window_start)``; within a
    micro-batch a pane's records are taken in ``order``. State of a pane is
    kept until the query ends (add a watermark and timeout to evict it).
    """
    keys = list(keys)
    order = list(order)
    panes = records.withColumn("window_start", floor_to(F.col("ts_ms"), size_ms))
    out_schema = StructType(panes.schema.fields + [StructField("n_rows", LongType(), False),
                                                   StructField("money_sum", LongType(), True)])
    state_schema = StructType([StructField("n", LongType(), False), StructField("m", LongType(), True)])

    def fire(k: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="mergesort")
        n, m = state.get if state.exists else (0, None)
        ns, ms = [], []
        for money in rows["money"]:
            n += 1
            if money is not None and not pd.isna(money):
                m = int(money) + (m or 0)
            ns.append(n)
            ms.append(m)
        state.update((n, m))
        yield rows.assign(n_rows=ns, money_sum=pd.array(ms, dtype="Int64"))

    fired = panes.groupBy(*keys, "window_start").applyInPandasWithState(
        fire, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
    return fired.writeStream.outputMode("append") \
        .foreachBatch(lambda b, i: sinks.write_batch_once(b, i, out_dir)) \
        .option("checkpointLocation", checkpoint)


def running_count_stream(records: DataFrame, key: str, order: Sequence[str], out_dir: str,
                         checkpoint: str) -> DataStreamWriter:
    """Per record, how many records of its key have arrived so far, in keyed state."""
    order = list(order)
    out_schema = StructType(records.schema.fields + [StructField("n", LongType(), False)])
    state_schema = StructType([StructField("n", LongType(), False)])

    def count(k: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(frames), ignore_index=True).sort_values(order, kind="mergesort")
        start = state.get[0] if state.exists else 0
        state.update((start + len(rows),))
        yield rows.assign(n=range(start + 1, start + len(rows) + 1))

    counted = records.groupBy(key).applyInPandasWithState(
        count, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
    return counted.writeStream.outputMode("append") \
        .foreachBatch(lambda b, i: sinks.write_batch_once(b, i, out_dir)) \
        .option("checkpointLocation", checkpoint)



def evicting_deltas_stream(records: DataFrame, keys: Sequence[str], size_ms: int, out_dir: str, checkpoint: str,
                           every: str = "5 seconds") -> DataStreamWriter:
    """Evicting processing-time trigger: each micro-batch (one per ``every`` of
    processing time) emits, per pane, only the records that arrived in it.

    No pane state is kept between firings; the deltas of a pane over all
    batches add up to the whole pane.
    """
    keys = list(keys)

    def deltas(batch: DataFrame, batch_id: int) -> None:
        fired = batch.withColumn("window_start", floor_to(F.col("ts_ms"), size_ms)) \
            .groupBy(*keys, "window_start").agg(F.count(F.lit(1)).alias("n_rows"),
                                                F.sum("money").cast("bigint").alias("money_sum"))
        sinks.write_batch_once(fired, batch_id, out_dir)

    return records.writeStream.trigger(processingTime=every).foreachBatch(deltas) \
        .option("checkpointLocation", checkpoint)


def totals_stream(changes: DataFrame, value: str, out_dir: str, checkpoint: str) -> DataStreamWriter:
    """Running count, total and mean (integer division, truncated) of ``value``
    over the whole stream, emitted at every micro-batch. The aggregate is partial
    in every task, so the single running total costs one row per task."""
    totals = changes.groupBy().agg(F.count(F.lit(1)).alias("n"), F.sum(value).cast("bigint").alias("total"))
    out = totals.select("n", "total", F.expr("total div n").alias("mean"))
    return out.writeStream.outputMode("update") \
        .foreachBatch(lambda b, i: sinks.write_batch_once(b, i, out_dir)) \
        .option("checkpointLocation", checkpoint)
