"""Delivery jobs without a fixed output: checked against their defining properties."""

import json

from pyspark.sql import functions as F

from panefold.operators.records import main_people
from panefold.plans import delivery, stream_jobs
from panefold.sources.tables import MESSAGE_KEYS, read_table


def _named(spark, small_dir):
    return main_people(read_table(spark, small_dir, "trade_messages")).filter(F.col("name").isNotNull())


def test_keyed_writers_get_whole_names_in_arrival_order(spark, small_dir):
    out = delivery.keyed_parallel_write_job(spark, small_dir, n_writers=2)
    rows = out.rdd.mapPartitionsWithIndex(lambda i, it: [(i, r) for r in it]).collect()
    writers_of = {}
    for part, r in rows:
        assert r["writer"] == part and 0 <= part < 2
        writers_of.setdefault(r["name"], set()).add(part)
    assert all(len(w) == 1 for w in writers_of.values())
    arrival = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): (r["broker_ts"], r["topic"], r["kafka_partition"],
                                                                     r["kafka_offset"])
               for r in _named(spark, small_dir).collect()}
    for part in range(2):
        seq = [arrival[(r["topic"], r["kafka_partition"], r["kafka_offset"])] for p, r in rows if p == part]
        assert seq == sorted(seq)
    assert len(rows) == len(arrival)


def test_keyed_json_messages_round_trip(spark, small_dir):
    out = delivery.json_keyed_write_job(spark, small_dir, n_partitions=4).collect()
    recs = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r for r in _named(spark, small_dir).collect()}
    assert len(out) == len(recs)
    slot_of = {}
    for m in out:
        rec = recs[(m["topic"], m["kafka_partition"], m["kafka_offset"])]
        body = json.loads(m["out_value"])
        assert set(body) <= {"name", "age", "sex", "className", "money", "ts"}
        for field, col in [("name", "name"), ("age", "age"), ("sex", "sex"), ("className", "class_name"),
                           ("money", "money"), ("ts", "ts_ms")]:
            assert body.get(field) == rec[col]
        assert m["out_key"] == rec["name"] and 0 <= m["out_partition"] < 4
        assert slot_of.setdefault(m["out_key"], m["out_partition"]) == m["out_partition"]


def test_shard_history_holds_each_record_once(spark, small_dir):
    out = stream_jobs.shard_history_restore_job(spark, small_dir, n_shards=2)
    want = _named(spark, small_dir)
    assert out.count() == want.count()
    assert out.select(*MESSAGE_KEYS).distinct().count() == want.count()
    assert {r["shard"] for r in out.select("shard").distinct().collect()} <= {0, 1}
