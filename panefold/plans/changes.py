"""Jobs over captured database change logs (MySQL binlog and Oracle redo
envelopes): unwrap, table selection, replay, compaction, version history,
daily counts, transaction summaries and capture-lag statistics.

Each job takes ``(spark, data_dir)`` and reads ``mysql_changes`` and/or
``oracle_changes``. Envelopes are parsed once with explicit schemas and
flattened; everything after that is grouping, ``max_by`` compaction and
bucketed scans in log order. ``*_SQL`` constants state the results in
DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panefold.functions.labels import lag_label
from panefold.functions.timefns import floor_to, from_epoch_days, utc_date
from panefold.operators import changes as ops
from panefold.operators.records import arrival_bucket
from panefold.session import reuse, run_folder
from panefold.sources import changes as src
from panefold.sources.tables import MESSAGE_KEYS, distinct_messages, read_table

# Log order of a MySQL key: snapshot rows first, then binlog file, position and row.
MYSQL_ORDER = ["snap", "file", "pos", "row"]
# Log order of an Oracle key: snapshot rows first, then the system change number.
ORACLE_ORDER = ["snap", "scn", "kafka_partition", "kafka_offset"]


def mysql_bucket():
    """Scan bucket along MySQL log order: snapshot flag, file and 1 MiB of position."""
    return F.struct(F.col("snap"), F.col("file"), F.floor(F.col("pos") / F.lit(1 << 20)).alias("p"))


def oracle_bucket():
    return F.struct(F.col("snap"), F.floor(F.col("scn") / F.lit(100_000)).alias("s"))


def mysql_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed MySQL change envelopes, one per message, flattened."""
    return flatten_mysql(read_table(spark, data_dir, "mysql_changes"))


# Text of an envelope that did not parse; null in the rows of all others.
BAD = "bad_envelope"


def _bad_text():
    return F.when(F.col("env").isNull(), F.col("value")).otherwise(F.col(f"env.{src.CORRUPT}")).alias(BAD)


def _parsed_only(flat: DataFrame) -> DataFrame:
    return flat.filter(F.col(BAD).isNull()).drop(BAD)


def flatten_mysql(messages: DataFrame) -> DataFrame:
    """Parse and flatten MySQL change messages (batch or stream), one per coordinate; those that don't parse are left out."""
    return _parsed_only(flatten_mysql_all(messages))


def flatten_mysql_all(messages: DataFrame) -> DataFrame:
    """As :func:`flatten_mysql`, with a row of nulls and its text in ``BAD`` for an envelope that does not parse."""
    parsed = src.parse_envelopes(messages, src.MYSQL_ENVELOPE)
    flat = parsed.select(
        _bad_text(),
        *MESSAGE_KEYS,
        F.col("env.source.connector").alias("connector"),
        F.col("env.source.name").alias("server"),
        F.col("env.source.db").alias("db"),
        F.col("env.source.table").alias("table_name"),
        F.col("env.op").alias("op"),
        src.row_id("s_id", "c_id").alias("row_id"),
        src.row_id("s_id").alias("s_id"),
        src.image("s_name").alias("s_name"),
        from_epoch_days(src.image("s_birth")).alias("s_birth"),
        src.image("s_sex").alias("s_sex"),
        F.col("env.source.file").alias("file"),
        F.col("env.source.pos").alias("pos"),
        F.col("env.source.row").alias("row"),
        F.col("env.source.ts_ms").alias("commit_ms"),
        F.col("env.ts_ms").alias("capture_ms"),
        F.col("env.transaction.id").alias("transaction_id"),
        ops.snapshot_last(F.col("env.op")).alias("snap"))
    # Copies go before the filter on BAD: on an aggregate's output it is not pushed into the scan, so envelopes parse once.
    return distinct_messages(flat)


def oracle_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed Oracle change envelopes, one per message, flattened."""
    return flatten_oracle(read_table(spark, data_dir, "oracle_changes"))


def flatten_oracle(messages: DataFrame) -> DataFrame:
    """Parse and flatten Oracle change messages, as :func:`flatten_mysql` does the MySQL ones."""
    return _parsed_only(flatten_oracle_all(messages))


def flatten_oracle_all(messages: DataFrame) -> DataFrame:
    """Oracle change messages as :func:`flatten_mysql_all` has the MySQL ones."""
    parsed = src.parse_envelopes(messages, src.ORACLE_ENVELOPE)
    flat = parsed.select(
        _bad_text(),
        *MESSAGE_KEYS,
        F.col("env.source.connector").alias("connector"),
        F.col("env.source.name").alias("server"),
        F.col("env.source.db").alias("db"),
        F.col("env.source.schema").alias("schema"),
        F.col("env.source.table").alias("table_name"),
        F.col("env.op").alias("op"),
        src.row_id("S_ID", "C_ID").alias("row_id"),
        src.row_id("S_ID").alias("s_id"),
        src.image("S_NAME").alias("s_name"),
        src.image("S_BIRTH").alias("s_birth_ms"),
        src.image("S_SEX").alias("s_sex"),
        F.col("env.after.S_BIRTH").alias("after_birth_ms"),
        F.col("env.source.scn").cast("decimal(38,0)").cast("bigint").alias("scn"),
        F.col("env.source.ts_ms").alias("commit_ms"),
        F.col("env.ts_ms").alias("capture_ms"),
        ops.snapshot_last(F.col("env.op")).alias("snap"))
    return distinct_messages(flat)


def _campus_students(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = mysql_flat(spark, data_dir)
    return flat.filter((F.col("db") == "campus") & (F.col("table_name") == "student")
                       & F.col("op").isin("r", "c", "u", "d"))


# SQL: flattened envelopes of both logs.
MYSQL_FLAT_SQL = """
(SELECT topic, kafka_partition, kafka_offset,
   json_extract_string(value, '$.source.connector') AS connector,
   json_extract_string(value, '$.source.name') AS server,
   json_extract_string(value, '$.source.db') AS db,
   json_extract_string(value, '$.source.table') AS table_name,
   json_extract_string(value, '$.op') AS op,
   coalesce(TRY_CAST(json_extract_string(value, '$.after.s_id') AS BIGINT),
            TRY_CAST(json_extract_string(value, '$.after.c_id') AS BIGINT),
            TRY_CAST(json_extract_string(value, '$.before.s_id') AS BIGINT),
            TRY_CAST(json_extract_string(value, '$.before.c_id') AS BIGINT)) AS row_id,
   coalesce(TRY_CAST(json_extract_string(value, '$.after.s_id') AS BIGINT),
            TRY_CAST(json_extract_string(value, '$.before.s_id') AS BIGINT)) AS s_id,
   json_extract_string(value, CASE WHEN json_extract_string(value, '$.op') = 'd' THEN '$.before.s_name' ELSE '$.after.s_name' END) AS s_name,
   DATE '1970-01-01' + TRY_CAST(json_extract_string(value, CASE WHEN json_extract_string(value, '$.op') = 'd' THEN '$.before.s_birth' ELSE '$.after.s_birth' END) AS INTEGER) AS s_birth,
   json_extract_string(value, CASE WHEN json_extract_string(value, '$.op') = 'd' THEN '$.before.s_sex' ELSE '$.after.s_sex' END) AS s_sex,
   json_extract_string(value, '$.source.file') AS file,
   TRY_CAST(json_extract_string(value, '$.source.pos') AS BIGINT) AS pos,
   TRY_CAST(json_extract_string(value, '$.source.row') AS INTEGER) AS row,
   TRY_CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT) AS commit_ms,
   TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) AS capture_ms,
   json_extract_string(value, '$.transaction.id') AS transaction_id,
   CASE WHEN json_extract_string(value, '$.op') = 'r' THEN 0 ELSE 1 END AS snap
 FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM mysql_changes) m
 WHERE value IS NOT NULL AND NOT starts_with(topic, '__debezium-heartbeat.'))"""

ORACLE_FLAT_SQL = """
(SELECT topic, kafka_partition, kafka_offset,
   json_extract_string(value, '$.source.connector') AS connector,
   json_extract_string(value, '$.source.name') AS server,
   json_extract_string(value, '$.source.db') AS db,
   json_extract_string(value, '$.source.schema') AS schema,
   json_extract_string(value, '$.source.table') AS table_name,
   json_extract_string(value, '$.op') AS op,
   coalesce(TRY_CAST(json_extract_string(value, '$.after.S_ID') AS BIGINT),
            TRY_CAST(json_extract_string(value, '$.after.C_ID') AS BIGINT),
            TRY_CAST(json_extract_string(value, '$.before.S_ID') AS BIGINT),
            TRY_CAST(json_extract_string(value, '$.before.C_ID') AS BIGINT)) AS row_id,
   coalesce(TRY_CAST(json_extract_string(value, '$.after.S_ID') AS BIGINT),
            TRY_CAST(json_extract_string(value, '$.before.S_ID') AS BIGINT)) AS s_id,
   json_extract_string(value, CASE WHEN json_extract_string(value, '$.op') = 'd' THEN '$.before.S_NAME' ELSE '$.after.S_NAME' END) AS s_name,
   TRY_CAST(json_extract_string(value, CASE WHEN json_extract_string(value, '$.op') = 'd' THEN '$.before.S_BIRTH' ELSE '$.after.S_BIRTH' END) AS BIGINT) AS s_birth_ms,
   json_extract_string(value, CASE WHEN json_extract_string(value, '$.op') = 'd' THEN '$.before.S_SEX' ELSE '$.after.S_SEX' END) AS s_sex,
   TRY_CAST(json_extract_string(value, '$.after.S_BIRTH') AS BIGINT) AS after_birth_ms,
   TRY_CAST(json_extract_string(value, '$.source.scn') AS BIGINT) AS scn,
   TRY_CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT) AS commit_ms,
   TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) AS capture_ms,
   CASE WHEN json_extract_string(value, '$.op') = 'r' THEN 0 ELSE 1 END AS snap
 FROM (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM oracle_changes) m
 WHERE value IS NOT NULL AND NOT starts_with(topic, '__debezium-heartbeat.'))"""

CAMPUS_STUDENTS_SQL = f"""(SELECT * FROM {MYSQL_FLAT_SQL} f
 WHERE db = 'campus' AND table_name = 'student' AND op IN ('r', 'c', 'u', 'd'))"""


# ---------------------------------------------------------------- quarantine

def change_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change log and topic, the envelopes that do not fit the connector's
    schema: how many, and the smallest such value as a sample for inspection."""
    logs = [("mysql", "mysql_changes", src.MYSQL_ENVELOPE), ("oracle", "oracle_changes", src.ORACLE_ENVELOPE)]
    parts = []
    for name, table, schema in logs:
        msgs = distinct_messages(read_table(spark, data_dir, table).select(*MESSAGE_KEYS, "value"))
        bad = src.quarantine(src.parse_envelopes(msgs, schema))
        parts.append(bad.select(F.lit(name).alias("log"), "topic", "value"))
    both = parts[0].unionByName(parts[1])
    return both.groupBy("log", "topic").agg(F.count(F.lit(1)).alias("n_envelopes"),
                                            F.min("value").alias("sample_value"))


# ---------------------------------------------------------------- unwrap and select

def unwrap_envelopes(mysql: DataFrame, oracle: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the envelopes of both logs as one table of flat fields; returns its rows and its quarantine.

    Both are read from the same table, so each envelope is parsed once and lands on one side.
    """
    my = flatten_mysql_all(mysql).select(
        *MESSAGE_KEYS, "connector", "server", "db", F.lit(None).cast("string").alias("schema"), "table_name",
        "op", "row_id", "file", "pos", "row", F.lit(None).cast("bigint").alias("scn"), "commit_ms", "capture_ms", BAD)
    ora = flatten_oracle_all(oracle).select(
        *MESSAGE_KEYS, "connector", "server", "db", "schema", "table_name", "op", "row_id",
        F.lit(None).cast("string").alias("file"), F.lit(None).cast("bigint").alias("pos"),
        F.lit(None).cast("int").alias("row"), "scn", "commit_ms", "capture_ms", BAD)
    my.unionByName(ora).write.parquet(out_dir)
    both = mysql.sparkSession.read.parquet(out_dir)
    return _parsed_only(both), both.filter(F.col(BAD).isNotNull()).select(*MESSAGE_KEYS, BAD)


def change_envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every envelope of both logs as flat fields; unparseable ones stay in the quarantine of the written table."""
    logs = [read_table(spark, data_dir, name) for name in ("mysql_changes", "oracle_changes")]
    return unwrap_envelopes(*logs, run_folder(spark, "unwrapped_changes"))[0]


CHANGE_ENVELOPE_UNWRAP_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, connector, server, db, NULL::VARCHAR AS schema, table_name, op,
       row_id, file, pos, row, NULL::BIGINT AS scn, commit_ms, capture_ms FROM {MYSQL_FLAT_SQL} a
UNION ALL
SELECT topic, kafka_partition, kafka_offset, connector, server, db, schema, table_name, op, row_id,
       NULL, NULL, NULL, scn, commit_ms, capture_ms FROM {ORACLE_FLAT_SQL} b"""


def change_table_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the listed tables only (campus.student, SCHOOL.STUDENT), counted per table and op."""
    my = mysql_flat(spark, data_dir).filter((F.col("db") == "campus") & (F.col("table_name") == "student"))
    ora = oracle_flat(spark, data_dir).filter((F.col("schema") == "SCHOOL") & (F.col("table_name") == "STUDENT"))
    both = my.select("connector", "table_name", "op").unionByName(ora.select("connector", "table_name", "op"))
    return both.groupBy("connector", "table_name", "op").agg(F.count(F.lit(1)).alias("n_changes"))


CHANGE_TABLE_SELECT_SQL = f"""
SELECT connector, table_name, op, count(*) AS n_changes FROM (
  SELECT connector, table_name, op FROM {MYSQL_FLAT_SQL} a WHERE db = 'campus' AND table_name = 'student'
  UNION ALL
  SELECT connector, table_name, op FROM {ORACLE_FLAT_SQL} b WHERE schema = 'SCHOOL' AND table_name = 'STUDENT') u
GROUP BY 1, 2, 3"""


def change_ops_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily change counts per connector, database (or schema), table and op; snapshots skipped."""
    my = mysql_flat(spark, data_dir).select("connector", F.col("db").alias("container"), "table_name", "op",
                                            "commit_ms")
    ora = oracle_flat(spark, data_dir).select("connector", F.col("schema").alias("container"), "table_name",
                                              "op", "commit_ms")
    both = my.unionByName(ora).filter(F.col("op") != "r").withColumn("day", utc_date(F.col("commit_ms")))
    return both.groupBy("connector", "container", "table_name", "day", "op").agg(
        F.count(F.lit(1)).alias("n_changes"))


CHANGE_OPS_DAILY_SQL = f"""
SELECT connector, container, table_name, CAST(to_timestamp(commit_ms / 1000.0) AS DATE) AS day, op,
       count(*) AS n_changes FROM (
  SELECT connector, db AS container, table_name, op, commit_ms FROM {MYSQL_FLAT_SQL} a
  UNION ALL
  SELECT connector, schema, table_name, op, commit_ms FROM {ORACLE_FLAT_SQL} b) u
WHERE op <> 'r' GROUP BY 1, 2, 3, 4, 5"""


def change_replay_from(spark: SparkSession, data_dir: str, start_ms: int = 1772668800000) -> DataFrame:
    """Every campus.student change committed at or after ``start_ms`` (snapshot rows excluded)."""
    return _campus_students(spark, data_dir).filter((F.col("op") != "r") & (F.col("commit_ms") >= start_ms)) \
        .select("server", "file", "pos", "row", "op", "s_id", "commit_ms")


CHANGE_REPLAY_FROM_SQL = f"""
SELECT server, file, pos, row, op, s_id, commit_ms FROM {CAMPUS_STUDENTS_SQL} c
WHERE op <> 'r' AND commit_ms >= 1772668800000"""


def change_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction id and op: changes and their commit and capture time ranges."""
    flat = mysql_flat(spark, data_dir).filter(F.col("transaction_id").isNotNull())
    return flat.groupBy("transaction_id", "op").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.min("commit_ms").alias("first_commit_ms"), F.max("commit_ms").alias("last_commit_ms"),
        F.min("capture_ms").alias("first_capture_ms"), F.max("capture_ms").alias("last_capture_ms"))


CHANGE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, op, count(*) AS n_changes, min(commit_ms) AS first_commit_ms,
       max(commit_ms) AS last_commit_ms, min(capture_ms) AS first_capture_ms, max(capture_ms) AS last_capture_ms
FROM {MYSQL_FLAT_SQL} f WHERE transaction_id IS NOT NULL GROUP BY 1, 2"""


def change_count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of Oracle changes per hour of capture time (every op and table)."""
    flat = oracle_flat(spark, data_dir).filter(F.col("capture_ms").isNotNull())
    return flat.withColumn("hour_start", floor_to(F.col("capture_ms"), 3_600_000)) \
        .groupBy("hour_start").agg(F.count(F.lit(1)).alias("n_changes"))


CHANGE_COUNT_BY_HOUR_SQL = f"""
SELECT floor(capture_ms / 3600000)::BIGINT * 3600000 AS hour_start, count(*) AS n_changes
FROM {ORACLE_FLAT_SQL} f WHERE capture_ms IS NOT NULL GROUP BY 1"""


def mysql_capture_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture delay of MySQL log changes per server and commit hour."""
    flat = mysql_flat(spark, data_dir).filter((F.col("op") != "r") & F.col("op").isNotNull())
    flat = flat.withColumn("lag_ms", F.col("capture_ms") - F.col("commit_ms")) \
        .withColumn("hour_start", floor_to(F.col("commit_ms"), 3_600_000))
    return flat.groupBy("server", "hour_start").agg(
        F.count(F.lit(1)).alias("n_changes"), F.avg("lag_ms").alias("mean_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"))


MYSQL_CAPTURE_LAG_HOURLY_SQL = f"""
SELECT server, floor(commit_ms / 3600000)::BIGINT * 3600000 AS hour_start, count(*) AS n_changes,
       avg(capture_ms - commit_ms) AS mean_lag_ms, max(capture_ms - commit_ms) AS max_lag_ms
FROM {MYSQL_FLAT_SQL} f WHERE op <> 'r' GROUP BY 1, 2"""


def change_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hourly p50, p95 and p99 of Oracle capture lag per table (rank error under 0.01 n)."""
    flat = oracle_flat(spark, data_dir).filter(F.col("op").isin("c", "u", "d") & F.col("commit_ms").isNotNull())
    flat = flat.withColumn("lag_ms", F.col("capture_ms") - F.col("commit_ms")) \
        .withColumn("hour_start", floor_to(F.col("commit_ms"), 3_600_000))
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], 10_000)
    return flat.groupBy("table_name", "hour_start").agg(F.count(F.lit(1)).alias("n_changes"), q.alias("_q")) \
        .select("table_name", "hour_start", "n_changes",
                *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


# ---------------------------------------------------------------- compaction and history

def student_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current campus.student rows: last change per s_id in log order, then deletes removed."""
    return ops.current_state(_campus_students(spark, data_dir), "s_id", MYSQL_ORDER,
                             ["server", "s_name", "s_birth", "s_sex"]) \
        .select("s_id", "server", "last_op", "s_name", "s_birth", "s_sex")


STUDENT_CURRENT_STATE_SQL = f"""
SELECT s_id, server, op AS last_op, s_name, s_birth, s_sex FROM (
  SELECT *, row_number() OVER (PARTITION BY s_id ORDER BY snap DESC, file DESC, pos DESC, row DESC) AS rn
  FROM {CAMPUS_STUDENTS_SQL} c) x
WHERE rn = 1 AND op <> 'd'"""


# The mirror after all changes: current rows without the last operation.
STUDENT_MIRROR_SQL = f"SELECT s_id, server, s_name, s_birth, s_sex FROM ({STUDENT_CURRENT_STATE_SQL}) c"


def oracle_student_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current SCHOOL.STUDENT rows: last change per S_ID by numeric SCN, then deletes removed."""
    flat = oracle_flat(spark, data_dir).filter((F.col("schema") == "SCHOOL") & (F.col("table_name") == "STUDENT"))
    return ops.current_state(flat, "s_id", ORACLE_ORDER, ["server", "s_name", "s_birth_ms", "s_sex"]) \
        .select("s_id", "server", "last_op", "s_name", "s_birth_ms", "s_sex")


ORACLE_STUDENT_CURRENT_STATE_SQL = f"""
SELECT s_id, server, op AS last_op, s_name, s_birth_ms, s_sex FROM (
  SELECT *, row_number() OVER (PARTITION BY s_id
                               ORDER BY snap DESC, scn DESC, kafka_partition DESC, kafka_offset DESC) AS rn
  FROM {ORACLE_FLAT_SQL} c WHERE schema = 'SCHOOL' AND table_name = 'STUDENT') x
WHERE rn = 1 AND op <> 'd'"""


def student_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per version of each campus.student row, with its commit-time validity."""
    return ops.version_history(reuse(_campus_students(spark, data_dir)), "s_id", MYSQL_ORDER, mysql_bucket(),
                               ["s_name", "s_birth", "s_sex"])


STUDENT_VERSION_HISTORY_SQL = f"""
WITH c AS (SELECT *, lead(commit_ms) OVER w AS next_commit, lead(1) OVER w AS has_next,
                  count(CASE WHEN op <> 'd' THEN 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                    AS version_no
           FROM {CAMPUS_STUDENTS_SQL} s
           WINDOW w AS (PARTITION BY s_id ORDER BY snap, file, pos, row))
SELECT s_id, version_no::INTEGER AS version_no, op AS start_op, s_name, s_birth, s_sex,
       commit_ms AS valid_from_ms, next_commit AS valid_to_ms, has_next IS NULL AS is_current
FROM c WHERE op <> 'd'"""


def student_live_count_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and UTC day: creates, updates, deletes and live student rows at day end."""
    recs = reuse(_campus_students(spark, data_dir).withColumn(
        "day", F.when(F.col("op") != "r", utc_date(F.col("commit_ms")))))
    return ops.live_counts_by_day(recs, "s_id", "server", MYSQL_ORDER, mysql_bucket())


STUDENT_LIVE_COUNT_DAILY_SQL = f"""
WITH c AS (SELECT *, CASE WHEN op = 'd' THEN 0 ELSE 1 END AS alive,
                  CASE WHEN op <> 'r' THEN CAST(to_timestamp(commit_ms / 1000.0) AS DATE) END AS day
           FROM {CAMPUS_STUDENTS_SQL} s),
d AS (SELECT *, alive - coalesce(lag(alive) OVER (PARTITION BY s_id ORDER BY snap, file, pos, row), 0) AS delta
      FROM c),
init AS (SELECT server, sum(delta) AS initial FROM d WHERE op = 'r' GROUP BY server),
per_day AS (SELECT server, day, count(*) FILTER (WHERE op = 'c') AS n_creates,
                   count(*) FILTER (WHERE op = 'u') AS n_updates, count(*) FILTER (WHERE op = 'd') AS n_deletes,
                   sum(delta) AS day_delta
            FROM d WHERE op <> 'r' GROUP BY server, day)
SELECT p.server, p.day, n_creates, n_updates, n_deletes,
       (coalesce(i.initial, 0) + sum(day_delta) OVER (PARTITION BY p.server ORDER BY p.day
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS live_at_end
FROM per_day p LEFT JOIN init i ON p.server = i.server"""


# The change table of campus.student, one row per change (see stream_jobs.mysql_change_capture_job).
MYSQL_CHANGE_CAPTURE_JOB_SQL = f"""
SELECT server, op, s_id, s_name, s_birth, s_sex, file, pos, row, commit_ms, capture_ms
FROM {CAMPUS_STUDENTS_SQL} c"""


# ---------------------------------------------------------------- capture lag

def _oracle_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = oracle_flat(spark, data_dir).filter(
        (F.col("table_name") == "STUDENT") & F.col("op").isin("r", "c", "u") & F.col("after_birth_ms").isNotNull())
    flat = reuse(flat.withColumn("lag_ms", F.col("capture_ms") - F.col("after_birth_ms")))
    order = ["capture_ms", "server", "scn", "s_id"]
    return ops.running_lag(flat, order, arrival_bucket("capture_ms"))


def oracle_change_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running capture-lag statistics per Oracle student change: n, total, this lag and truncated mean."""
    return _oracle_lag(spark, data_dir).select(
        "server", "scn", "s_id", "n", "total_ms", "lag_ms", F.col("mean_int").cast("double").alias("mean_ms"))


_ORACLE_LAG_SQL = f"""
(SELECT server, scn, s_id, capture_ms - after_birth_ms AS lag_ms,
        count(*) OVER w AS n, sum(capture_ms - after_birth_ms) OVER w AS total_ms
 FROM {ORACLE_FLAT_SQL} f
 WHERE table_name = 'STUDENT' AND op IN ('r', 'c', 'u') AND after_birth_ms IS NOT NULL
 WINDOW w AS (ORDER BY capture_ms, server, scn, s_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

ORACLE_CHANGE_LAG_JOB_SQL = f"""
SELECT server, scn, s_id, n, total_ms::BIGINT AS total_ms, lag_ms,
       CAST(trunc(total_ms / n) AS DOUBLE) AS mean_ms FROM {_ORACLE_LAG_SQL} x"""


def lag_label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed label line of the running capture-lag statistics, per change."""
    d = _oracle_lag(spark, data_dir)
    return d.select("server", "scn", "s_id",
                    lag_label(F.col("n"), F.col("total_ms"), F.col("lag_ms"), F.col("mean_int")).alias("label"))


LAG_LABEL_LINES_SQL = f"""
SELECT server, scn, s_id,
       '解析数据:' || n || ',总延迟:' || total_ms::BIGINT || ',当前解析延迟:' || lag_ms || ',平均延迟:'
         || trunc(total_ms / n)::BIGINT || '.0' AS label
FROM {_ORACLE_LAG_SQL} x"""
