"""The stream jobs, run over the stored captures to completion.

Each job takes ``(spark, data_dir)``, streams the stored table with a file
source (the same columns a broker subscription yields, see
:mod:`panefold.streaming.sources`), runs with ``availableNow`` into a fresh
folder under ``spark.checkpoint.dir`` and returns what the job's output then
holds. Restarting any of them from its checkpoint continues without loss or
repeats; the tests stop and restart them midway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter

from panefold.functions.timefns import floor_to
from panefold.operators import firing
from panefold.operators.records import (ARRIVAL_ORDER, MAIN_TOPIC, PROFILE_TOPIC, arrival_bucket, main_people, topic_matches,
                                        valid_people)
from panefold.plans.changes import BAD, flatten_mysql, flatten_mysql_all, flatten_oracle
from panefold.session import run_folder
from panefold.sources.state_snapshot import read_keyed_state
from panefold.sources.tables import MESSAGE_KEYS
from panefold.streaming import carried, jobs, sinks
from panefold.streaming.sources import stored_stream


def line_echo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text lines and write every line unchanged to an output folder."""
    run = run_folder(spark, "line_echo")
    lines = stored_stream(spark, data_dir, "socket_lines").select("line_id", "value")
    jobs.run_to_end(jobs.line_echo(lines, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def exactly_once_file_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every distinct message exactly once in a folder, replay-safe."""
    run = run_folder(spark, "exactly_once")
    msgs = stored_stream(spark, data_dir, "trade_messages").select(*MESSAGE_KEYS, "broker_ts", "value")
    jobs.run_to_end(jobs.exactly_once_messages(msgs, f"{run}/out", f"{run}/checkpoint"))
    return sinks.read_committed(spark, f"{run}/out", msgs.schema).select(*MESSAGE_KEYS, "broker_ts", "value")


def distinct_values_checkpointed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct message values of topic TRADE-STAT kept in checkpointed keyed state."""
    run = run_folder(spark, "distinct_values")
    msgs = stored_stream(spark, data_dir, "trade_messages")
    writer = jobs.distinct_values(msgs, MAIN_TOPIC, f"{run}/out", f"{run}/checkpoint")
    jobs.run_to_end(writer)
    schema = "value string, n_messages bigint"
    from pyspark.sql.types import _parse_datatype_string
    return jobs.latest_rows(spark, f"{run}/out", ["value"], _parse_datatype_string(schema))


def kafka_resume_read_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was read per partition of topic TRADE-STAT, resumable from the checkpoint."""
    run = run_folder(spark, "partition_progress")
    msgs = stored_stream(spark, data_dir, "trade_messages")
    jobs.run_to_end(jobs.partition_progress(msgs, MAIN_TOPIC, f"{run}/out", f"{run}/checkpoint"))
    from pyspark.sql.types import _parse_datatype_string
    schema = _parse_datatype_string("kafka_partition int, n_messages bigint, first_offset bigint, "
                                    "last_offset bigint, last_broker_ts timestamp")
    return jobs.latest_rows(spark, f"{run}/out", ["kafka_partition"], schema)


def _stream_named_main(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = stored_stream(spark, data_dir, "trade_messages")
    return main_people(msgs, MAIN_TOPIC).filter(F.col("name").isNotNull())


def seen_before_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each record's name appeared earlier, with the marker in durable keyed state."""
    run = run_folder(spark, "seen_before")
    recs = _stream_named_main(spark, data_dir).select(*MESSAGE_KEYS, "broker_ts", "name")
    writer = jobs.seen_before(recs, "name", ARRIVAL_ORDER, f"{run}/out", f"{run}/checkpoint")
    jobs.run_to_end(writer)
    out = sinks.read_committed(spark, f"{run}/out")
    return out.select(*MESSAGE_KEYS, "name", "seen_before")


def running_count_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, how many records of its name have arrived so far, itself included, with a count per name that outlives
    the stream."""
    run = run_folder(spark, "running_count")
    recs = _stream_named_main(spark, data_dir).select(*MESSAGE_KEYS, "broker_ts", "arrival_ms", "name")
    jobs.run_to_end(carried.running_counts(recs, "name", ARRIVAL_ORDER, arrival_bucket(), run, f"{run}/checkpoint"))
    return sinks.read_committed(spark, f"{run}/out").select(*MESSAGE_KEYS, "name", "n")


def latest_profile_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each main record with its name's latest profile as it stood on arrival, from one stream of records and profiles."""
    run = run_folder(spark, "latest_profile")
    both = stored_stream(spark, data_dir, "trade_messages").filter(
        topic_matches(F.col("topic"), MAIN_TOPIC) | (F.col("topic") == PROFILE_TOPIC))
    jobs.run_to_end(carried.with_latest_side(
        valid_people(both).filter(F.col("name").isNotNull()), F.col("topic") == PROFILE_TOPIC, "name", ["age", "class_name", "sex"],
        run, f"{run}/checkpoint", prefix="profile_"))
    return sinks.read_committed(spark, f"{run}/out").select(*MESSAGE_KEYS, "name", "profile_age", "profile_class_name", "profile_sex")


def hourly_change_updates(messages: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """For every database change, the number of changes in its hour of capture so far, in ``<folder>/out``."""
    changes = flatten_oracle(messages).filter(F.col("capture_ms").isNotNull()).select(
        *MESSAGE_KEYS, "capture_ms", floor_to(F.col("capture_ms"), 3_600_000).alias("hour_start"))
    return carried.running_counts(changes, "hour_start", ["capture_ms", *MESSAGE_KEYS], arrival_bucket("capture_ms"), folder, checkpoint)


def hourly_change_count_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per hour of capture time: the last of the updated counts that every change gives out."""
    run = run_folder(spark, "hourly_changes")
    jobs.run_to_end(hourly_change_updates(stored_stream(spark, data_dir, "oracle_changes"), run, f"{run}/checkpoint"))
    return sinks.read_committed(spark, f"{run}/out").groupBy("hour_start").agg(F.max("n").alias("n_changes"))


def shard_history_restore_job(spark: SparkSession, data_dir: str, n_shards: int = 2) -> DataFrame:
    """Append each record once to one of ``n_shards`` history shards, then read the union back."""
    run = run_folder(spark, "shard_history")
    recs = _stream_named_main(spark, data_dir).select(*MESSAGE_KEYS, "broker_ts", "name", "ts_ms")
    jobs.run_to_end(jobs.shard_history(recs, n_shards, f"{run}/out", f"{run}/checkpoint"))
    return sinks.read_committed(spark, f"{run}/out").select(*MESSAGE_KEYS, "name", "ts_ms", "shard")


def state_snapshot_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-name counting job, then open its saved state read-only and fetch every key."""
    run = run_folder(spark, "name_counts")
    recs = _stream_named_main(spark, data_dir).select("name")
    jobs.run_to_end(jobs.key_counts(recs, "name", f"{run}/out", f"{run}/checkpoint"))
    state = read_keyed_state(spark, f"{run}/checkpoint", "stateStoreSave")
    count_field = [c for c in state.columns if c != "name"][0]
    return state.select("name", F.col(count_field).cast("bigint").alias("n"))


def mysql_change_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the changes of campus.student to a table as they are captured, and return the table."""
    run = run_folder(spark, "change_capture")
    return capture_students(stored_stream(spark, data_dir, "mysql_changes"), f"{run}/out", f"{run}/checkpoint")[0]


def capture_students(messages: DataFrame, out_dir: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Capture the changes of campus.student from a stream of envelopes; returns the table and its quarantine, which
    holds the envelopes that did not parse with their coordinates."""
    changes = flatten_mysql_all(messages)
    students = changes.filter(F.col(BAD).isNotNull() | (F.col("db") == "campus") & (F.col("table_name") == "student")
                              & F.col("op").isin("r", "c", "u", "d"))
    columns = ["server", "op", "s_id", "s_name", "s_birth", "s_sex", "file", "pos", "row", "commit_ms", "capture_ms"]
    written = students.select(*columns, *MESSAGE_KEYS, BAD)
    jobs.run_to_end(jobs.change_capture(written, out_dir, checkpoint))
    table = sinks.read_committed(messages.sparkSession, out_dir, written.schema)
    return table.filter(F.col(BAD).isNull()).select(*columns), table.filter(F.col(BAD).isNotNull()).select(*MESSAGE_KEYS, BAD)


def student_mirror_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror of current campus.student rows, merged batch by batch from the change stream."""
    run = run_folder(spark, "student_mirror")
    changes = flatten_mysql(stored_stream(spark, data_dir, "mysql_changes"))
    students = changes.filter((F.col("db") == "campus") & (F.col("table_name") == "student")
                              & F.col("op").isin("r", "c", "u", "d"))
    writer = jobs.mirror_merge(students, "s_id", ["snap", "file", "pos", "row"],
                               ["server", "s_name", "s_birth", "s_sex"], f"{run}/out", f"{run}/checkpoint")
    jobs.run_to_end(writer)
    mirror = jobs.read_mirror(spark, f"{run}/out")
    return mirror.select("s_id", "server", "s_name", "s_birth", "s_sex")


# SQL stating what each stream job's output holds once the input is consumed.
LINE_ECHO_JOB_SQL = "SELECT line_id, value FROM socket_lines"

EXACTLY_ONCE_FILE_WRITE_JOB_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, value FROM trade_messages"""

DISTINCT_VALUES_CHECKPOINTED_JOB_SQL = """
SELECT value, count(*) AS n_messages FROM (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM trade_messages
  WHERE topic = 'TRADE-STAT' AND value IS NOT NULL) m
GROUP BY value"""

KAFKA_RESUME_READ_JOB_SQL = """
SELECT kafka_partition, count(*) AS n_messages, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       max(broker_ts) AS last_broker_ts
FROM (SELECT DISTINCT kafka_partition, kafka_offset, broker_ts FROM trade_messages WHERE topic = 'TRADE-STAT') m
GROUP BY kafka_partition"""


def late_window_firings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-name 10 s panes with 5 s disorder and 2 s allowed lateness, fired by the
    exact stream job (per-record watermark, re-firing per late record)."""
    from panefold.streaming.lateness import LateFiringStream

    run = run_folder(spark, "late_firings")
    recs = main_people(stored_stream(spark, data_dir, "trade_messages"), MAIN_TOPIC) \
        .select(*MESSAGE_KEYS, "broker_ts", "arrival_ms", "name", "ts_ms", "money")
    job = LateFiringStream(["name"], 10_000, 5_000, 2_000, f"{run}/out")
    jobs.run_to_end(recs.writeStream.foreachBatch(job).option("checkpointLocation", f"{run}/checkpoint"))
    return job.firings(spark, ended=True)


def land_times(records: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Append the arrival and event times of a stream's records to a table, and return all that it holds."""
    times = records.select("arrival_ms", "ts_ms")
    jobs.run_to_end(jobs.change_capture(times, out_dir, checkpoint))
    return sinks.read_committed(records.sparkSession, out_dir, times.schema).drop("batch_id")


def self_advancing_watermark_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark ticks of a generator adding 1 ms per 60 s tick (no disorder), over records that a stream lands."""
    run = run_folder(spark, "advancing_watermark")
    records = main_people(stored_stream(spark, data_dir, "trade_messages"), MAIN_TOPIC)
    landed = land_times(records, f"{run}/out", f"{run}/checkpoint")
    return firing.self_advancing_ticks(landed, disorder_ms=0, period_ms=60_000)
