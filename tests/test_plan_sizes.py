"""Tables that grow with the input are never sent whole to every task, and Spark gets fair estimates of their size."""

import datetime as dt

from pyspark.sql import functions as F

from panefold.operators import enrich, firing, keyed_state
from panefold.operators.records import valid_people
from panefold.operators.userfns import each_pane
from panefold.plans import trades


def few_rows(spark, path):
    """Made-up records in a file so small that Spark would broadcast anything made from it."""
    rows = [("t", 0, k, dt.datetime(2026, 3, 2, 0, 0, k), f"name {k % 3}", k * 1_000, k * 1_000, k) for k in range(9)]
    spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, name string, "
                                "arrival_ms long, ts_ms long, money long").write.parquet(str(path))
    return spark.read.parquet(str(path))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsed_records_are_not_estimated_far_smaller_than_their_messages(spark, tmp_path):
    rows = [("TRADE-STAT", 0, k, dt.datetime(2026, 3, 2), None, '{"name":"made up","ts":1}') for k in range(100)]
    spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, msg_key string, value string") \
        .write.parquet(str(tmp_path / "in"))
    messages = spark.read.parquet(str(tmp_path / "in"))
    size = lambda df: int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    assert size(valid_people(messages)) > size(messages) / 2


def test_carries_of_a_scan_are_not_broadcast(spark, tmp_path):
    counted = keyed_state.running_count(few_rows(spark, tmp_path / "in"), "name")
    assert "BroadcastExchange" not in plan(counted)
    assert sorted((r.kafka_offset, r.n) for r in counted.collect()) == [(k, k // 3 + 1) for k in range(9)]


def test_sizes_of_replayed_panes_are_not_broadcast(spark, tmp_path):
    replayed = firing.pane_replay(few_rows(spark, tmp_path / "in").withColumn("window_start", F.lit(0)), ["name"])
    assert "BroadcastExchange" not in plan(replayed)
    assert replayed.count() == 3 * 6


def test_side_records_are_not_broadcast(spark, tmp_path):
    rows = few_rows(spark, tmp_path / "in")
    found = enrich.as_of_lookup(rows.filter("kafka_offset >= 3"), rows.filter("kafka_offset < 3"), "name", ["money"])
    assert "BroadcastExchange" not in plan(found)
    assert sorted((r.kafka_offset, r.side_money) for r in found.collect()) == [(k, k % 3) for k in range(3, 9)]


def test_keys_seen_before_are_not_broadcast(spark, tmp_path):
    marked = keyed_state.seen_before(few_rows(spark, tmp_path / "in"), "name")
    assert "BroadcastExchange" not in plan(marked)
    assert sorted((r.kafka_offset, r.seen_before) for r in marked.collect()) == [(k, k >= 3) for k in range(9)]


def test_sizes_of_whole_panes_are_not_broadcast(spark, tmp_path):
    count = lambda pane, records: [{"name": pane.key[0], "n": pane.n_rows, "seen": sum(1 for _ in records)}]
    counted = each_pane(few_rows(spark, tmp_path / "in"), ["name"], 100_000, ["ts_ms"], count, "name string, n long, seen long")
    assert "BroadcastExchange" not in plan(counted)
    assert sorted(map(tuple, counted.collect())) == [(f"name {k}", 3, 3) for k in range(3)]


def test_profile_classes_of_all_records_are_not_broadcast(spark, tmp_path):
    # Made-up messages: a profile that arrives after the first of 20 trades, but was in force before all of them.
    rows = [("profile-updates" if k == 1 else "TRADE-STAT", 0, k, dt.datetime(2026, 3, 2, 0, 0, k), None,
             '{"name":"made up","className":"1A","ts":%d}' % (1_000 if k == 1 else 2_000 + k)) for k in range(21)]
    spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, msg_key string, value string") \
        .write.parquet(str(tmp_path / "trade_messages.parquet"))
    drift = trades.profile_drift_hourly(spark, str(tmp_path))
    assert [tuple(r) for r in drift.collect()] == [(0, 20, 1, 0.05)]
    assert "BroadcastExchange" not in plan(drift)  # the plan as it ran, since Spark may choose a broadcast on the way
