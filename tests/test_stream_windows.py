"""Native stream forms of the window jobs agree with the batch forms where the watermark drops nothing."""

import tempfile

from pyspark.sql import functions as F

from panefold.operators import firing, keyed_state, panes
from panefold.operators.records import ARRIVAL_ORDER, main_people
from panefold.sources.tables import MESSAGE_KEYS, read_table
from panefold.streaming import jobs, sinks, windows
from panefold.streaming.sources import stored_stream
from tests.support import diff


def _stream_records(spark, small_dir):
    return main_people(stored_stream(spark, small_dir, "trade_messages")).filter(F.col("name").isNotNull())


def _batch_records(spark, small_dir):
    return main_people(read_table(spark, small_dir, "trade_messages")).filter(F.col("name").isNotNull())


def _same(a, b):
    found = diff(a.toPandas(), b.select(*a.columns).toPandas())
    assert found is None, found
    return True


def test_pane_totals_stream_final_rows(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = _stream_records(spark, small_dir).select("name", "ts_ms", "money")
    # A week of allowed delay: nothing is behind the watermark, so every pane's final row is its total.
    jobs.run_to_end(windows.pane_totals_stream(recs, ["name"], 10_000, 7 * 86_400_000, f"{run}/out", f"{run}/ck"))
    got = windows.final_panes(spark, f"{run}/out", ["name"]).select("name", "window_start", "n_rows", "money_sum")
    want = panes.pane_totals(_batch_records(spark, small_dir), ["name"], 10_000)
    assert _same(got, want)


def test_running_count_stream_matches_batch(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = _stream_records(spark, small_dir).select(*MESSAGE_KEYS, "broker_ts", "name")
    jobs.run_to_end(windows.running_count_stream(recs, "name", ARRIVAL_ORDER, f"{run}/out", f"{run}/ck"))
    got = sinks.read_committed(spark, f"{run}/out").select(*MESSAGE_KEYS, "n")
    want = keyed_state.running_count(_batch_records(spark, small_dir), "name").select(*MESSAGE_KEYS, "n")
    assert _same(got, want)


def test_per_record_firings_stream_matches_batch(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = _stream_records(spark, small_dir).select(*MESSAGE_KEYS, "broker_ts", "name", "ts_ms", "money")
    jobs.run_to_end(windows.per_record_firings_stream(recs, ["name"], 10_000, ARRIVAL_ORDER, f"{run}/out", f"{run}/ck"))
    got = sinks.read_committed(spark, f"{run}/out").select(*MESSAGE_KEYS, "n_rows", "money_sum")
    batch = panes.assign_window(_batch_records(spark, small_dir), 10_000)
    want = firing.per_record_firings(batch, ["name"]).select(*MESSAGE_KEYS, "n_rows",
                                                              F.col("money_sum").cast("bigint"))
    assert _same(got, want)


def test_count_by_hour_stream_counts_every_change(spark, small_dir):
    from panefold.plans.changes import change_count_by_hour
    from panefold.sources import changes as src
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    msgs = stored_stream(spark, small_dir, "oracle_changes")
    parsed = src.good(src.parse_envelopes(msgs, src.ORACLE_ENVELOPE)).select(*MESSAGE_KEYS, "env.ts_ms")
    unique = jobs.dedupe_messages(parsed.withColumn("broker_ts", F.lit(None).cast("timestamp")))
    jobs.run_to_end(windows.count_by_hour_stream(unique, "ts_ms", f"{run}/out", f"{run}/ck", delay="7 days"))
    got = sinks.latest_per_key(sinks.read_committed(spark, f"{run}/out"), ["hour_start"])
    assert _same(got, change_count_by_hour(spark, small_dir))


def test_evicting_deltas_add_up_to_panes(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = stored_stream(spark, small_dir, "trade_messages", max_files_per_trigger=1)
    recs = main_people(recs).filter(F.col("name").isNotNull()).select("name", "ts_ms", "money")
    jobs.run_to_end(windows.evicting_deltas_stream(recs, ["name"], 60_000, f"{run}/out", f"{run}/ck"))
    deltas = sinks.read_committed(spark, f"{run}/out")
    summed = deltas.groupBy("name", "window_start").agg(F.sum("n_rows").alias("n_rows"),
                                                        F.sum("money_sum").cast("bigint").alias("money_sum"))
    want = panes.pane_totals(_batch_records(spark, small_dir), ["name"], 60_000)
    assert _same(summed, want)


def test_totals_stream_matches_batch(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = main_people(stored_stream(spark, small_dir, "trade_messages"))
    jobs.run_to_end(windows.totals_stream(recs.select("money"), "money", f"{run}/out", f"{run}/ck"))
    last = sinks.read_committed(spark, f"{run}/out").orderBy(F.col("batch_id").desc()).first()
    batch = main_people(read_table(spark, small_dir, "trade_messages"))
    assert last["n"] == batch.count()
    assert last["total"] == batch.agg(F.sum("money")).first()[0]


def test_enrich_stream_joins_current_side(spark, small_dir):
    from panefold.plans.trades import profile_latest
    from panefold.streaming.enrich import enrich_stream
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main = _stream_records(spark, small_dir).select(*MESSAGE_KEYS, "name")
    writer = enrich_stream(main, lambda: profile_latest(spark, small_dir), "name", ["class_name"],
                           f"{run}/out", f"{run}/ck")
    jobs.run_to_end(writer)
    got = sinks.read_committed(spark, f"{run}/out").select(*MESSAGE_KEYS, "name", "side_class_name")
    want = _batch_records(spark, small_dir).select(*MESSAGE_KEYS, "name").join(
        profile_latest(spark, small_dir).select("name", F.col("class_name").alias("side_class_name")), "name", "left")
    assert _same(got, want)


def test_cascade_stream_regroups_every_pane(spark, small_dir):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = _stream_records(spark, small_dir).select("name", "ts_ms", "money")
    jobs.run_to_end(windows.cascade_stream(recs, "name", 60_000, 5_000, 0, f"{run}/out", f"{run}/ck"))
    got = sinks.read_committed(spark, f"{run}/out").select("window_start", "n_rows", "n_names", "money_sum")
    # One micro-batch: the watermark drops nothing, so every closed minute pane lands in its last 5 s
    # window. In append mode the pane holding the largest event time is still open and not emitted yet.
    batch = _batch_records(spark, small_dir)
    top = batch.agg(F.max("ts_ms")).first()[0]
    minute = panes.assign_window(batch, 60_000).filter(F.col("window_start") + F.lit(60_000) <= F.lit(top))
    want = minute.withColumn("window_start", F.col("window_start") + F.lit(55_000)).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("name").alias("n_names"),
        F.sum("money").cast("bigint").alias("money_sum"))
    assert _same(got, want)
