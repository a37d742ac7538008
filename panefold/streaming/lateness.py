"""Exact allowed lateness on a stream.

Spark's own watermark has one threshold and moves once per micro-batch. This
job keeps the per-record rule of :mod:`panefold.operators.lateness`: a record
is on time, late (joins its pane and fires it again) or dropped, judged by the
largest event time of every earlier record. Each micro-batch:

1. reads the state left by the previous batch: the largest event time so far
   and the open panes (rows, money, firings so far, fired or not);
2. classifies its records with the bucketed scan, seeded with that maximum;
3. fires every open pane whose end plus disorder the maximum has now reached,
   with its on-time rows, and fires a pane again for each late record;
4. writes the new state and the firings, committed under the batch id, and
   drops panes that can receive no more records.

Micro-batches must follow arrival order (one file or offset range after
another). :meth:`LateFiringStream.firings` adds the panes still open
when the input has ended. A replayed batch is skipped; a batch that failed before its
commit is computed again from the same state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from panefold.operators import scan
from panefold.operators.lateness import lateness_class, with_max_event_time
from panefold.operators.records import ARRIVAL_ORDER, arrival_bucket
from panefold.functions.timefns import floor_to
from panefold.session import reuse
from panefold.streaming import sinks

MAX_SCHEMA = StructType([StructField("m", LongType(), True)])


def _add(a, b):
    """Sum of two nullable totals: null only when both are null."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


class LateFiringStream:
    """A ``foreachBatch`` function firing per-key panes with disorder and allowed lateness."""

    def __init__(self, keys: Sequence[str], size_ms: int, disorder_ms: int, lateness_ms: int, out_dir: str,
                 key_type: StringType | None = None):
        self.keys = list(keys)
        self.pane = [*self.keys, "window_start"]
        self.size_ms, self.disorder_ms, self.lateness_ms = size_ms, disorder_ms, lateness_ms
        self.max_dir = f"{out_dir}/state_max"
        self.pane_dir = f"{out_dir}/state_panes"
        self.fire_dir = f"{out_dir}/firings"
        kt = key_type or StringType()
        self.pane_schema = StructType([StructField(k, kt, True) for k in self.keys] + [
            StructField("window_start", LongType(), True), StructField("n_rows", LongType(), True),
            StructField("money_sum", LongType(), True), StructField("firings", IntegerType(), True),
            StructField("fired", BooleanType(), True)])

    def _state(self, spark: SparkSession, batch_id: int | None = None) -> tuple[int | None, DataFrame]:
        prev_max = sinks.read_latest_version(spark, self.max_dir, MAX_SCHEMA, before=batch_id)
        m = prev_max.first()["m"] if prev_max is not None else None
        panes = sinks.read_latest_version(spark, self.pane_dir, self.pane_schema, before=batch_id)
        if panes is None:
            panes = spark.createDataFrame([], self.pane_schema)
        return m, panes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if sinks.is_committed(spark, self.fire_dir, batch_id):
            return
        batch = reuse(batch)
        m_prev, panes_prev = self._state(spark, batch_id)
        d = with_max_event_time(batch, output="_in_batch")
        d = d.withColumn("prev_max_ts", F.greatest(F.lit(m_prev).cast("bigint"), F.col("_in_batch"))) \
            .withColumn("window_start", floor_to(F.col("ts_ms"), self.size_ms))
        d = d.withColumn("class", lateness_class(F.col("prev_max_ts"), F.col("window_start") + F.lit(self.size_ms),
                                                 self.disorder_ms, self.lateness_ms))
        batch_max = batch.agg(F.max("ts_ms").alias("m")).first()["m"]
        known = [v for v in (m_prev, batch_max) if v is not None]
        k_now = max(known) if known else None

        kept = d.filter(F.col("class") != "dropped")
        for k in self.keys:
            kept = kept.filter(F.col(k).isNotNull())
        on_time = kept.filter(F.col("class") == "on_time").groupBy(*self.pane).agg(
            F.count(F.lit(1)).alias("_n_on"), F.sum("money").cast("bigint").alias("_s_on"))
        late = scan.running(kept.filter(F.col("class") == "late"), keys=self.pane, order=ARRIVAL_ORDER,
                            bucket=arrival_bucket(), specs=[("_j", "count", None), ("_s_late", "sum", "money")])
        late_totals = late.groupBy(*self.pane).agg(F.max("_j").alias("_n_late"),
                                                   F.max_by("_s_late", "_j").alias("_s_late_all"))

        merged = panes_prev.join(on_time, on=self.pane, how="full_outer").join(late_totals, on=self.pane, how="full_outer")
        end_reached = F.coalesce(
            (F.col("window_start") + F.lit(self.size_ms + self.disorder_ms)) <= F.lit(k_now).cast("bigint"), F.lit(False))
        fired_before = F.coalesce(F.col("fired"), F.lit(False))
        n_on = F.coalesce(F.col("n_rows"), F.lit(0)) + F.coalesce(F.col("_n_on"), F.lit(0))
        s_on = _add(F.col("money_sum"), F.col("_s_on"))
        merged = merged.select(
            *self.pane, n_on.alias("_n_before"), s_on.alias("_s_before"),
            F.coalesce(F.col("firings"), F.lit(0)).alias("_f_before"),
            (~fired_before & end_reached & (n_on > 0)).alias("_fire_now"),
            fired_before.alias("_fired_before"),
            F.coalesce(F.col("_n_late"), F.lit(0)).alias("_n_late"), F.col("_s_late_all"))

        first = merged.filter("_fire_now").select(
            *self.pane, F.lit(1).alias("firing_no"), F.col("_n_before").cast("bigint").alias("n_rows"),
            F.col("_s_before").cast("bigint").alias("money_sum"))
        base = F.col("_f_before") + F.when(F.col("_fire_now"), 1).otherwise(0)
        refires = late.join(merged, on=self.pane, how="inner").select(
            *self.pane, (base + F.col("_j")).cast("int").alias("firing_no"),
            (F.col("_n_before") + F.col("_j")).cast("bigint").alias("n_rows"),
            _add(F.col("_s_before"), F.col("_s_late")).cast("bigint").alias("money_sum"))

        new_state = merged.select(
            *self.pane, (F.col("_n_before") + F.col("_n_late")).alias("n_rows"),
            _add(F.col("_s_before"), F.col("_s_late_all")).cast("bigint").alias("money_sum"),
            (base + F.col("_n_late")).cast("int").alias("firings"),
            (F.col("_fired_before") | F.col("_fire_now") | (F.col("_n_late") > 0)).alias("fired"))
        # A pane whose end plus disorder and lateness the maximum has passed can get no more records.
        open_panes = new_state if k_now is None else new_state.filter(
            F.col("window_start") + F.lit(self.size_ms + self.disorder_ms + self.lateness_ms) > F.lit(k_now))

        sinks.write_batch_once(spark.createDataFrame([(k_now,)], MAX_SCHEMA), batch_id, self.max_dir)
        sinks.write_batch_once(open_panes.select(*[f.name for f in self.pane_schema.fields]), batch_id, self.pane_dir)
        sinks.write_batch_once(first.unionByName(refires), batch_id, self.fire_dir)

    def firings(self, spark: SparkSession, ended: bool = False) -> DataFrame:
        """All firings so far; once the input has ended, also those of panes that never fired, with all their rows.

        Reads only, so that the job can go on afterwards.
        """
        fired = sinks.read_committed(spark, self.fire_dir).drop("batch_id")
        if not ended:
            return fired
        _, panes = self._state(spark)
        unfired = panes.filter(~F.col("fired") & (F.col("n_rows") > 0))
        return fired.unionByName(unfired.select(*self.pane, F.lit(1).alias("firing_no"), F.col("n_rows").cast("bigint"),
                                                F.col("money_sum").cast("bigint")))
