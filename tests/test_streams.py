"""Stream jobs survive stops, restarts and replayed batches: nothing lost, nothing doubled."""

import os
import tempfile

import pytest

from pyspark.sql import Window, functions as F

from panefold.operators import keyed_state
from panefold.operators.records import ARRIVAL_ORDER, main_people
from panefold.sources.tables import MESSAGE_KEYS, read_table
from panefold.streaming import jobs, sinks
from panefold.streaming.sources import folder_stream


def _split_by_arrival(spark, small_dir, parts: int) -> tuple[str, list[str]]:
    """Copy trade messages into ``parts`` files ordered by arrival, written one at a time."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    msgs = read_table(spark, small_dir, "trade_messages")
    # A single ordered window is fine for this small test input.
    ranked = msgs.withColumn("_part", F.ntile(parts).over(Window.orderBy(*ARRIVAL_ORDER)))
    folders = []
    for i in range(1, parts + 1):
        f = os.path.join(base, f"part{i}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f)
        folders.append(f)
    return base, folders


def _feed(spark, feed_dir, folder):
    spark.read.parquet(folder).coalesce(1).write.mode("append").parquet(feed_dir)


def test_seen_before_survives_restart(spark, small_dir):
    base, parts = _split_by_arrival(spark, small_dir, 3)
    schema = spark.read.parquet(parts[0]).schema
    feed, out, ck = f"{base}/feed", f"{base}/out", f"{base}/ck"
    for i, part in enumerate(parts):
        _feed(spark, feed, part)
        recs = main_people(folder_stream(spark, feed, schema)).filter(F.col("name").isNotNull()) \
            .select(*MESSAGE_KEYS, "broker_ts", "name")
        jobs.run_to_end(jobs.seen_before(recs, "name", ARRIVAL_ORDER, out, ck))
    streamed = sinks.read_committed(spark, out).select(*MESSAGE_KEYS, "seen_before")
    msgs = read_table(spark, small_dir, "trade_messages")
    batch = keyed_state.seen_before(main_people(msgs).filter(F.col("name").isNotNull()), "name") \
        .select(*MESSAGE_KEYS, "seen_before")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_exactly_once_ignores_replayed_batch(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    msgs = read_table(spark, small_dir, "trade_messages").select(*MESSAGE_KEYS, "broker_ts", "value")
    first = msgs.filter(F.col("kafka_partition") < 4).dropDuplicates(MESSAGE_KEYS)
    second = msgs.filter(F.col("kafka_partition") >= 4).dropDuplicates(MESSAGE_KEYS)
    assert sinks.write_batch_once(first, 0, out)
    assert not sinks.write_batch_once(first, 0, out)
    assert sinks.write_batch_once(second, 1, out)
    got = sinks.read_committed(spark, out, msgs.schema)
    assert got.count() == msgs.dropDuplicates(MESSAGE_KEYS).count()


def test_line_echo_restart_loses_nothing(spark, small_dir):
    base, parts = _split_by_arrival(spark, small_dir, 2)
    lines = read_table(spark, small_dir, "socket_lines")
    feed = f"{base}/lines"
    lines.filter(F.col("line_id") % 2 == 0).coalesce(1).write.parquet(feed + "/a")
    schema = lines.schema
    def reader():
        return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(feed)
    jobs.run_to_end(jobs.line_echo(reader(), f"{base}/out", f"{base}/ck"))
    lines.filter(F.col("line_id") % 2 == 1).coalesce(1).write.parquet(feed + "/b")
    jobs.run_to_end(jobs.line_echo(reader(), f"{base}/out", f"{base}/ck"))
    got = spark.read.parquet(f"{base}/out")
    assert got.count() == lines.count()
    assert got.select("line_id").distinct().count() == lines.count()


def test_retry_buffer_delivers_each_once(spark, small_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    recs = main_people(read_table(spark, small_dir, "trade_messages")).select(*MESSAGE_KEYS)

    def receiver(pdf):
        # A made-up receiver that refuses the first send of every tenth offset.
        return ~((pdf["attempts"] == 1) & (pdf["kafka_offset"] % 10 == 0))

    delivery = sinks.RetryingDelivery(receiver, out, recs.schema)
    delivery(recs, 0)
    delivery(recs.filter(F.lit(False)), 0)
    delivery.drain(spark)
    got = delivery.delivered(spark)
    assert got.count() == recs.count()
    assert got.filter(F.col("attempts") == 2).count() == recs.filter(F.col("kafka_offset") % 10 == 0).count()
    assert delivery.pending_count(spark) == 0


def _feed_in_parts(spark, table_df, order_cols, parts: int, base: str) -> list[str]:
    """Write ``table_df`` as ``parts`` folders cut along ``order_cols`` (a small test input)."""
    ranked = table_df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order_cols)))
    folders = []
    for i in range(1, parts + 1):
        f = os.path.join(base, f"part{i}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f)
        folders.append(f)
    return folders


def test_mirror_merge_across_restarts_equals_compaction(spark, small_dir):
    from panefold.plans.changes import flatten_mysql, student_current_state
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_table(spark, small_dir, "mysql_changes")
    parts = _feed_in_parts(spark, raw, ["kafka_ts", "topic", "kafka_partition", "kafka_offset"], 3, base)
    feed, out, ck = f"{base}/feed", f"{base}/out", f"{base}/ck"
    for part in parts:
        _feed(spark, feed, part)
        changes = flatten_mysql(folder_stream(spark, feed, raw.schema))
        students = changes.filter((F.col("db") == "campus") & (F.col("table_name") == "student")
                                  & F.col("op").isin("r", "c", "u", "d"))
        jobs.run_to_end(jobs.mirror_merge(students, "s_id", ["snap", "file", "pos", "row"],
                                          ["server", "s_name", "s_birth", "s_sex"], out, ck))
    mirror = jobs.read_mirror(spark, out).select("s_id", "server", "s_name", "s_birth", "s_sex")
    want = student_current_state(spark, small_dir).select("s_id", "server", "s_name", "s_birth", "s_sex")
    from tests.support import diff
    assert diff(mirror.toPandas(), want.toPandas()) is None


def test_partition_progress_resumes(spark, small_dir):
    from tests.support import diff
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_table(spark, small_dir, "trade_messages")
    parts = _feed_in_parts(spark, raw, ARRIVAL_ORDER, 2, base)
    feed, out, ck = f"{base}/feed", f"{base}/out", f"{base}/ck"
    for part in parts:
        _feed(spark, feed, part)
        jobs.run_to_end(jobs.partition_progress(folder_stream(spark, feed, raw.schema), "TRADE-STAT", out, ck))
    from pyspark.sql.types import _parse_datatype_string
    schema = _parse_datatype_string("kafka_partition int, n_messages bigint, first_offset bigint, "
                                    "last_offset bigint, last_broker_ts timestamp")
    got = jobs.latest_rows(spark, out, ["kafka_partition"], schema)
    want = raw.filter(F.col("topic") == "TRADE-STAT").dropDuplicates(MESSAGE_KEYS).groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"), F.max("broker_ts").alias("last_broker_ts"))
    assert diff(got.toPandas(), want.select(*got.columns).toPandas()) is None


@pytest.mark.parametrize("scale,n_parts", [("sf0.001", 3), ("sf0.01", 4)])
def test_exact_lateness_stream_matches_replay(spark, scale, n_parts):
    from panefold.plans.trades import late_window_firings_job
    from panefold.streaming.lateness import LateFiringStream
    from tests.support import diff
    small_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_table(spark, small_dir, "trade_messages")
    parts = _feed_in_parts(spark, raw, ARRIVAL_ORDER, n_parts, base)
    feed, ck = f"{base}/feed", f"{base}/ck"
    firing_job = LateFiringStream(["name"], 10_000, 5_000, 2_000, f"{base}/out")
    last = -1
    for part in parts:
        _feed(spark, feed, part)
        recs = main_people(folder_stream(spark, feed, raw.schema)) \
            .select(*MESSAGE_KEYS, "broker_ts", "arrival_ms", "name", "ts_ms", "money")
        q = jobs.run_to_end(recs.writeStream.foreachBatch(firing_job).option("checkpointLocation", ck))
        last = max(last, q.lastProgress["batchId"] if q.lastProgress else last)
    got = firing_job.firings(spark, ended=True)
    want = late_window_firings_job(spark, small_dir)
    assert diff(got.toPandas(), want.select(*got.columns).toPandas()) is None


def test_ticks_over_landed_records_match_the_replay(spark, small_dir):
    from panefold.operators import firing
    from panefold.plans.stream_jobs import land_times
    from panefold.plans.trades import self_advancing_watermark_ticks
    from tests.support import diff
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_table(spark, small_dir, "trade_messages")
    for part in _feed_in_parts(spark, raw, ARRIVAL_ORDER, 3, base):
        _feed(spark, f"{base}/feed", part)
        landed = land_times(main_people(folder_stream(spark, f"{base}/feed", raw.schema)), f"{base}/out", f"{base}/ck")
    got = firing.self_advancing_ticks(landed, disorder_ms=0, period_ms=60_000)
    assert diff(got.toPandas(), self_advancing_watermark_ticks(spark, small_dir).toPandas()) is None


def test_jobs_read_tables_of_one_file_and_of_many(spark, small_dir):
    from panefold.plans.stream_jobs import exactly_once_file_write_job, line_echo_job
    from tests.support import diff
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("socket_lines", "trade_messages"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (line_echo_job, exactly_once_file_write_job):
        one, many = job(spark, small_dir).toPandas(), job(spark, folder).toPandas()
        assert len(one) > 0 and diff(one, many) is None


def test_delivery_survives_replays_and_goes_on_after_a_drain(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    rows = lambda a, b: spark.range(a, b).withColumnRenamed("id", "kafka_offset")

    def receiver(pdf):
        # A made-up receiver that refuses every third offset twice.
        return (pdf["attempts"] > 2) | (pdf["kafka_offset"] % 3 != 0)

    delivery = sinks.RetryingDelivery(receiver, out, rows(0, 1).schema)
    delivery(rows(0, 30), 0)
    delivery(rows(0, 30), 0)  # a replay after the commit
    delivery.drain(spark)
    delivery(rows(30, 50), 1)
    delivery.drain(spark)
    assert sorted(r["kafka_offset"] for r in delivery.delivered(spark).collect()) == list(range(50))


def test_only_the_latest_version_is_read(spark, tmp_path):
    out = str(tmp_path / "out")
    for version in range(3):
        sinks.write_batch_once(spark.range(version, version + 2), version, out)
    latest = sinks.read_latest_version(spark, out, before=2)
    assert sorted(r["id"] for r in latest.collect()) == [1, 2]
    assert all("/batch_id=1/" in f for f in latest.inputFiles())
    assert sinks.read_latest_version(spark, out, before=0) is None
