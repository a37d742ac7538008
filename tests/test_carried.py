"""Running results that a stream carries from batch to batch: equal to the whole log's, over restarts and replays."""

import tempfile

import pytest
from pyspark.sql import functions as F

from panefold.plans import changes, stream_jobs, trades
from panefold.streaming import carried, jobs, sinks
from panefold.streaming.sources import folder_stream

# Made-up records: arrival time, key, whether it is a side record, value. Key null is a key too.
ROWS = [(1, "a", True, "x"), (2, "a", False, None), (3, "b", False, None), (4, "a", False, None), (5, "a", True, None),
        (6, "a", False, None), (7, None, False, None), (8, "b", True, "y"), (9, "b", False, None), (10, None, False, None),
        (11, "c", False, None), (12, "a", True, "z"), (13, "a", False, None), (14, "b", False, None)]
SCHEMA = "arrival_ms long, k string, side boolean, v string"


def _in_steps(spark, build):
    """Feed the rows in four steps, stopping and restarting the stream each time."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for at in range(0, len(ROWS), 4):
        rows = spark.createDataFrame(ROWS[at:at + 4], SCHEMA).selectExpr(
            "*", "'t' topic", "0 kafka_partition", "arrival_ms kafka_offset", "timestamp_millis(arrival_ms) broker_ts")
        rows.coalesce(1).write.mode("append").parquet(f"{base}/feed")
        jobs.run_to_end(build(folder_stream(spark, f"{base}/feed", rows.schema), f"{base}/run", f"{base}/checkpoint"))
    return sinks.read_committed(spark, f"{base}/run/out")


def test_counts_go_on_after_restarts(spark):
    found = _in_steps(spark, lambda s, folder, ck: carried.running_counts(s, "k", ["arrival_ms"], F.col("arrival_ms"), folder, ck))
    seen, want = {}, []
    for at, k, *_ in ROWS:
        seen[k] = seen.get(k, 0) + 1
        want.append((at, k, seen[k]))
    assert sorted(map(tuple, found.select("arrival_ms", "k", "n").collect())) == want


def test_latest_side_record_is_kept_over_restarts(spark):
    found = _in_steps(spark, lambda s, folder, ck: carried.with_latest_side(s, F.col("side"), "k", ["v"], folder, ck))
    latest, want = {}, []
    for at, k, side, v in ROWS:
        if side:
            latest[k] = v
        else:
            want.append((at, latest.get(k)))
    assert sorted(map(tuple, found.select("arrival_ms", "side_v").collect())) == want


class _Replayed:
    """Stands in for a stream's writer, to call its batch function with the same batch again."""

    def foreachBatch(self, function):
        self.run = function
        return self

    def option(self, *_):
        return self


@pytest.mark.parametrize("lost", ["output", "table"])
def test_replayed_batch_changes_nothing(spark, monkeypatch, lost):
    """A batch fails before its output, or after it and before the table; replayed, it gives the same rows once."""
    folder, writer = tempfile.mkdtemp(prefix="run-", dir="/tmp"), _Replayed()
    rows = spark.createDataFrame(ROWS, SCHEMA)
    monkeypatch.setattr(type(rows), "writeStream", property(lambda _: writer))
    carried.running_counts(rows, "k", ["arrival_ms"], F.col("arrival_ms"), folder, "unused")

    def fail(*_):
        raise OSError("made up")

    writer.run(rows.filter("arrival_ms <= 7"), 0)
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(*((sinks, "write_batch_once") if lost == "output" else (carried.ResultTable, "revise")), fail)
        writer.run(rows.filter("arrival_ms > 7"), 1)
    for _ in range(2):
        writer.run(rows.filter("arrival_ms > 7"), 1)
    found = sinks.read_committed(spark, f"{folder}/out").groupBy("k").agg(F.count("*"), F.max("n")).collect()
    assert {r.k: tuple(r)[1:] for r in found} == {"a": (7, 7), "b": (4, 4), None: (2, 2), "c": (1, 1)}


@pytest.mark.parametrize("stream,replay", [
    (stream_jobs.running_count_stream_job, trades.name_running_count),
    (stream_jobs.latest_profile_stream_job, trades.broadcast_profile_job),
    (stream_jobs.hourly_change_count_stream_job, changes.change_count_by_hour)])
def test_stream_equals_replay_of_the_log(spark, small_dir, stream, replay):
    found, want = stream(spark, small_dir), replay(spark, small_dir)
    assert found.columns == want.columns and sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
