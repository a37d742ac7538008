"""Jobs over captured trade messages: ingestion, reports, event-time windows,
lateness, firings, keyed state and enrichment.

Every job takes ``(spark, data_dir)`` and reads ``trade_messages`` (and side
tables) from ``data_dir``. Main records are the valid person records of the
topics whose whole name is ``TRADE-STAT`` or ``letters.TRADE-STAT``; arrival
order is ``broker_ts`` then the message coordinates.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the raw
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panefold.functions.random_tags import uniform_int
from panefold.functions.timefns import floor_to, utc_date, utc_hour_start
from panefold.operators import enrich, firing, keyed_state, lateness, panes
from panefold.operators.records import (ARRIVAL_ORDER, MAIN_TOPIC, PERSON_FIELDS, PROFILE_TOPIC,
                                        main_people, parse_people, side_people, topic_matches,
                                        valid_people)
from panefold.plans.sql_fragments import (ARRIVAL, ARRIVAL_DESC, MAIN, MAIN_TOPIC_SQL, MAIN_WITH_PREV_MAX, PEOPLE,
                                          PROFILES)
from panefold.session import reuse
from panefold.sources.tables import MESSAGE_KEYS, distinct_messages, read_table

# Window size, disorder and allowed lateness of the windowed jobs, in ms.
WINDOW_MS = 10_000
DISORDER_MS = 5_000
LATENESS_MS = 2_000
TICK_MS = 5_000


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_messages")


def _main(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return main_people(_messages(spark, data_dir), MAIN_TOPIC, extra)


def _main_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main records parsed and de-duplicated once, for plans that read them in several branches."""
    return reuse(_main(spark, data_dir))


def _named(df: DataFrame) -> DataFrame:
    return df.filter(F.col("name").isNotNull())


# ---------------------------------------------------------------- ingestion

def ingest_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message once, parsed into a typed person record or rejected with a reason."""
    parsed = parse_people(_messages(spark, data_dir).select(*MESSAGE_KEYS, "value"))
    return distinct_messages(parsed.select(*MESSAGE_KEYS, "status", "reason", *PERSON_FIELDS))


INGEST_TYPED_RECORDS_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, status, reason, name, age, sex, class_name, money, ts_ms
FROM {PEOPLE} p"""


def reject_report_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per topic and reason."""
    return ingest_typed_records(spark, data_dir).filter(F.col("reason").isNotNull()) \
        .groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n_messages"))


REJECT_REPORT_BY_TOPIC_SQL = f"""
SELECT topic, reason, count(*) AS n_messages FROM {PEOPLE} p
WHERE reason IS NOT NULL GROUP BY topic, reason"""


def message_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: delivered rows, distinct messages and repeated deliveries."""
    per_message = _messages(spark, data_dir).groupBy(*MESSAGE_KEYS).agg(F.count(F.lit(1)).alias("_copies"))
    return per_message.groupBy("topic").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"))


MESSAGE_REDELIVERY_REPORT_SQL = """
SELECT topic, count(*) AS n_rows,
       count(DISTINCT (kafka_partition, kafka_offset)) AS n_messages,
       count(*) - count(DISTINCT (kafka_partition, kafka_offset)) AS n_repeats
FROM trade_messages GROUP BY topic"""


def topic_pattern_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics whose whole name matches the base name, with their message counts."""
    msgs = _messages(spark, data_dir).filter(topic_matches(F.col("topic"), MAIN_TOPIC))
    msgs = distinct_messages(msgs.select(*MESSAGE_KEYS, "broker_ts"))
    return msgs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("kafka_partition").alias("n_partitions"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"))


TOPIC_PATTERN_SELECT_SQL = f"""
SELECT topic, count(*) AS n_messages, count(DISTINCT kafka_partition) AS n_partitions,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts FROM trade_messages
      WHERE {MAIN_TOPIC_SQL}) m
GROUP BY topic"""


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, share of the topic and distinct keys."""
    msgs = distinct_messages(_messages(spark, data_dir).select(*MESSAGE_KEYS, "msg_key"))
    per_part = msgs.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("n_messages"), F.countDistinct("msg_key").alias("n_keys"))
    topic_total = per_part.groupBy("topic").agg(F.sum("n_messages").alias("_topic_n"))
    return per_part.join(topic_total, "topic").select(
        "topic", "kafka_partition", "n_messages",
        (F.col("n_messages") / F.col("_topic_n")).cast("double").alias("share"), "n_keys")


PARTITION_LOAD_REPORT_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM trade_messages),
p AS (SELECT topic, kafka_partition, count(*) AS n_messages, count(DISTINCT msg_key) AS n_keys
      FROM m GROUP BY topic, kafka_partition)
SELECT topic, kafka_partition, n_messages,
       n_messages / sum(n_messages) OVER (PARTITION BY topic) AS share, n_keys
FROM p"""


# ---------------------------------------------------------------- reports over valid records

def hourly_money_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money and record counts per topic and event-time hour, over valid records of every topic."""
    from panefold.operators.records import valid_people
    recs = valid_people(_messages(spark, data_dir))
    return recs.withColumn("hour_start", floor_to(F.col("ts_ms"), 3_600_000)) \
        .groupBy("topic", "hour_start").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("money").alias("n_with_money"),
            F.sum("money").cast("bigint").alias("money_sum"))


HOURLY_MONEY_BY_TOPIC_SQL = f"""
SELECT topic, floor(ts_ms / 3600000)::BIGINT * 3600000 AS hour_start, count(*) AS n_rows,
       count(money) AS n_with_money, sum(money)::BIGINT AS money_sum
FROM {PEOPLE} p WHERE status = 'ok' GROUP BY 1, 2"""


def name_window_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money per name and 10 s event-time window over every valid main record."""
    return panes.pane_totals(_named(_main(spark, data_dir)), ["name"], WINDOW_MS)


NAME_WINDOW_MONEY_SQL = f"""
SELECT name, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start, count(*) AS n_rows,
       sum(money)::BIGINT AS money_sum
FROM {MAIN} m WHERE name IS NOT NULL GROUP BY 1, 2"""


def global_five_second_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed 5 s windows over all valid main records."""
    return panes.global_window_totals(_main(spark, data_dir), 5_000)


GLOBAL_FIVE_SECOND_TOTALS_SQL = f"""
SELECT floor(ts_ms / 5000)::BIGINT * 5000 AS window_start, count(*) AS n_rows,
       count(DISTINCT name) AS n_names, sum(money)::BIGINT AS money_sum
FROM {MAIN} m GROUP BY 1"""


def window_row_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of each per-name 10 s pane in arrival order."""
    recs = panes.assign_window(_named(_main(spark, data_dir)), WINDOW_MS)
    return panes.pane_row_lists(recs, ["name", "window_start"])


WINDOW_ROW_LISTS_SQL = f"""
SELECT name, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start,
       list(topic || ':' || kafka_partition || ':' || kafka_offset ORDER BY {ARRIVAL}) AS records,
       list(money ORDER BY {ARRIVAL}) AS money_list
FROM {MAIN} m WHERE name IS NOT NULL GROUP BY 1, 2"""


def top_names_by_money_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of event time, the ten names with the most money.

    ``row_number() <= 10`` lets Spark insert a per-partition group limit
    before the shuffle, so each day's ranking only sees local top tens.
    """
    from pyspark.sql import Window
    recs = _named(_main(spark, data_dir)).withColumn("day", utc_date(F.col("ts_ms")))
    totals = recs.groupBy("day", "name").agg(
        F.coalesce(F.sum("money"), F.lit(0)).cast("bigint").alias("money_sum"),
        F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("day").orderBy(F.col("money_sum").desc(), F.col("n_rows").desc(), F.col("name").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 10)
    return ranked.select("day", F.col("rank").cast("int"), "name", "money_sum", "n_rows")


TOP_NAMES_BY_MONEY_DAILY_SQL = f"""
WITH t AS (SELECT CAST(to_timestamp(ts_ms / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day, name,
                  coalesce(sum(money), 0)::BIGINT AS money_sum, count(*) AS n_rows
           FROM {MAIN} m WHERE name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY money_sum DESC, n_rows DESC, name ASC) AS rank
      FROM t)
SELECT day, rank::INTEGER AS rank, name, money_sum, n_rows FROM r WHERE rank <= 10"""


def event_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of arrival delay per topic (rank error under 0.001 n)."""
    from panefold.operators.records import valid_people
    recs = valid_people(_messages(spark, data_dir)).withColumn("delay_ms", F.col("arrival_ms") - F.col("ts_ms"))
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99, 0.999], 20_000)
    return recs.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "topic", "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99", "p999"])])


def hourly_distinct_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct names per event-time hour (HyperLogLog++, 0.5 % standard error)."""
    recs = _named(_main(spark, data_dir)).withColumn("hour_start", floor_to(F.col("ts_ms"), 3_600_000))
    return recs.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("name", rsd=0.005).cast("double").alias("n_names_est"))


def frequent_names_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Names holding more than ``share`` of valid main records, with their counts.

    A grouped count is partial on the map side, so it needs no sketch: each
    task ships at most one row per name it saw, and the counts are exact.
    """
    recs = _named(_main(spark, data_dir))
    counts = recs.groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
    total = recs.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(F.broadcast(total)).filter(F.col("_n") > F.col("_total") * share) \
        .select("name", F.col("_n").cast("double").alias("n_est"))


FREQUENT_NAMES_APPROX_SQL = f"""
WITH r AS (SELECT * FROM {MAIN} m WHERE name IS NOT NULL)
SELECT name, count(*)::DOUBLE AS n_est FROM r GROUP BY name
HAVING count(*) > 0.01 * (SELECT count(*) FROM r)"""


# ---------------------------------------------------------------- watermarks and lateness

def lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record on_time, late or dropped (10 s windows, 5 s disorder, 2 s lateness)."""
    classified = lateness.classify(_main_once(spark, data_dir), size_ms=WINDOW_MS, disorder_ms=DISORDER_MS,
                                   lateness_ms=LATENESS_MS)
    return _named(classified).select(*MESSAGE_KEYS, "name", "window_start", "prev_max_ts", "class")


LATENESS_CLASSES_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, name, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start,
       prev_max_ts,
       CASE WHEN prev_max_ts IS NULL OR prev_max_ts < floor(ts_ms / 10000) * 10000 + 10000 + 5000 THEN 'on_time'
            WHEN prev_max_ts < floor(ts_ms / 10000) * 10000 + 10000 + 7000 THEN 'late'
            ELSE 'dropped' END AS class
FROM {MAIN_WITH_PREV_MAX} x WHERE name IS NOT NULL"""


def lateness_report_by_topic_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly on_time, late and dropped counts per topic (hour of arrival)."""
    classified = lateness.classify(_main_once(spark, data_dir), size_ms=WINDOW_MS, disorder_ms=DISORDER_MS,
                                   lateness_ms=LATENESS_MS)
    return _named(classified).withColumn("hour_start", utc_hour_start(F.col("broker_ts"))) \
        .groupBy("topic", "hour_start", "class").agg(F.count(F.lit(1)).alias("n_records"))


LATENESS_REPORT_BY_TOPIC_HOUR_SQL = f"""
SELECT topic, date_trunc('hour', broker_ts) AS hour_start, class, count(*) AS n_records
FROM ({LATENESS_CLASSES_SQL.replace("SELECT topic,", "SELECT broker_ts, topic,", 1)}) c
GROUP BY 1, 2, 3"""


def row_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, the watermark after it arrives: largest event time so far - 5 s - 1 ms."""
    return lateness.with_watermark_ms(_main_once(spark, data_dir), DISORDER_MS) \
        .select(*MESSAGE_KEYS, "ts_ms", "watermark_ms")


ROW_WATERMARKS_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, ts_ms,
       max(ts_ms) OVER (ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 5001
         AS watermark_ms
FROM {MAIN} m"""


def self_advancing_watermark_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watermark of a generator that adds 1 ms per 60 s tick, with no disorder."""
    return firing.self_advancing_ticks(_main_once(spark, data_dir), disorder_ms=0, period_ms=60_000)


SELF_ADVANCING_WATERMARK_TICKS_SQL = f"""
WITH r AS (SELECT arrival_ms, ts_ms FROM {MAIN} m),
b AS (SELECT (floor(min(arrival_ms) / 60000) + 1)::BIGINT * 60000 AS t1,
             ceil(max(arrival_ms) / 60000)::BIGINT * 60000 AS tn FROM r),
t AS (SELECT t1 + i * 60000 AS tick_ms, i + 1 AS k FROM b, range(0::BIGINT, ((tn - t1) // 60000 + 1)::BIGINT) AS g(i)),
g AS (SELECT greatest(1, ceil((arrival_ms - t1) / 60000)::BIGINT + 1) AS k, ts_ms FROM r, b),
v AS (SELECT k, max(ts_ms - (k - 1)) AS v FROM g GROUP BY k)
SELECT tick_ms, (t.k + max(v.v) OVER (ORDER BY t.k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)::BIGINT
       AS watermark_ms
FROM t LEFT JOIN v ON t.k = v.k"""


def idle_partition_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans where a main-topic partition stayed silent for more than 60 s."""
    msgs = _messages(spark, data_dir).filter(topic_matches(F.col("topic"), MAIN_TOPIC))
    msgs = distinct_messages(msgs.select(*MESSAGE_KEYS, "broker_ts"))
    return firing.idle_spans(msgs, ["topic", "kafka_partition"], timeout_ms=60_000)


IDLE_PARTITION_SPANS_SQL = f"""
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts FROM trade_messages
           WHERE {MAIN_TOPIC_SQL}),
n AS (SELECT topic, kafka_partition, broker_ts,
             lead(broker_ts) OVER (PARTITION BY topic, kafka_partition ORDER BY broker_ts, kafka_offset) AS nxt
      FROM m)
SELECT topic, kafka_partition, broker_ts + INTERVAL 60 SECOND AS idle_from, nxt AS idle_to
FROM n WHERE nxt - broker_ts > INTERVAL 60 SECOND"""


# ---------------------------------------------------------------- windows and firings

def interval_trigger_money_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final money per name and 10 s window with 5 s disorder and no allowed lateness.

    Early results every 5 s change only what is emitted before the end, not
    the final rows; the stream form is :func:`panefold.streaming.windows.pane_totals_stream`.
    """
    kept = lateness.kept(_main_once(spark, data_dir), size_ms=WINDOW_MS, disorder_ms=DISORDER_MS)
    return _named(kept).groupBy("name", "window_start").agg(*panes.money_totals())


INTERVAL_TRIGGER_MONEY_JOB_SQL = f"""
SELECT name, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start, count(*) AS n_rows,
       sum(money)::BIGINT AS money_sum
FROM {MAIN_WITH_PREV_MAX} x
WHERE name IS NOT NULL AND (prev_max_ts IS NULL OR prev_max_ts < floor(ts_ms / 10000) * 10000 + 15000)
GROUP BY 1, 2"""


def late_window_firings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per firing of each per-name pane, re-firings by late records included."""
    classified = lateness.classify(_main_once(spark, data_dir), size_ms=WINDOW_MS, disorder_ms=DISORDER_MS,
                                   lateness_ms=LATENESS_MS)
    return firing.late_firings(reuse(_named(classified)), ["name"])


LATE_WINDOW_FIRINGS_JOB_SQL = f"""
WITH c AS (
  SELECT *, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start,
    CASE WHEN prev_max_ts IS NULL OR prev_max_ts < floor(ts_ms / 10000) * 10000 + 15000 THEN 'on_time'
         WHEN prev_max_ts < floor(ts_ms / 10000) * 10000 + 17000 THEN 'late' ELSE 'dropped' END AS class
  FROM {MAIN_WITH_PREV_MAX} x WHERE name IS NOT NULL),
o AS (SELECT name, window_start, count(*) AS n_on, sum(money) AS sum_on FROM c WHERE class = 'on_time'
      GROUP BY 1, 2),
l AS (SELECT name, window_start,
        count(*) OVER w AS n_late, sum(money) OVER w AS sum_late
      FROM c WHERE class = 'late'
      WINDOW w AS (PARTITION BY name, window_start ORDER BY {ARRIVAL}
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT name, window_start, 1 AS firing_no, n_on AS n_rows, sum_on::BIGINT AS money_sum FROM o
UNION ALL
SELECT l.name, l.window_start, (n_late + CASE WHEN coalesce(n_on, 0) > 0 THEN 1 ELSE 0 END)::INTEGER,
       coalesce(n_on, 0) + n_late,
       CASE WHEN sum_on IS NULL AND sum_late IS NULL THEN NULL
            ELSE coalesce(sum_on, 0) + coalesce(sum_late, 0) END::BIGINT
FROM l LEFT JOIN o ON l.name = o.name AND l.window_start = o.window_start"""


def count_trigger_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted record fires its per-name 10 s pane (no disorder)."""
    kept = lateness.kept(_main_once(spark, data_dir), size_ms=WINDOW_MS, disorder_ms=0)
    fired = firing.per_record_firings(reuse(_named(kept)), ["name"])
    return fired.select(*MESSAGE_KEYS, "name", "window_start", "n_rows", F.col("money_sum").cast("bigint"))


COUNT_TRIGGER_WINDOW_JOB_SQL = f"""
WITH k AS (SELECT *, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start FROM {MAIN_WITH_PREV_MAX} x
           WHERE name IS NOT NULL AND (prev_max_ts IS NULL OR prev_max_ts < floor(ts_ms / 10000) * 10000 + 10000))
SELECT topic, kafka_partition, kafka_offset, name, window_start,
       count(*) OVER w AS n_rows, (sum(money) OVER w)::BIGINT AS money_sum
FROM k WINDOW w AS (PARTITION BY name, window_start ORDER BY {ARRIVAL}
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def last_arrival_per_second_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name and 1 s window (no disorder), the accepted record that arrived last."""
    kept = lateness.kept(_main_once(spark, data_dir), size_ms=1_000, disorder_ms=0)
    return panes.last_arrival(_named(kept), ["name", "window_start"],
                              ["topic", "kafka_partition", "kafka_offset", "age", "money", "ts_ms"])


LAST_ARRIVAL_PER_SECOND_JOB_SQL = f"""
WITH k AS (SELECT *, floor(ts_ms / 1000)::BIGINT * 1000 AS window_start FROM {MAIN_WITH_PREV_MAX} x
           WHERE name IS NOT NULL AND (prev_max_ts IS NULL OR prev_max_ts < floor(ts_ms / 1000) * 1000 + 1000)),
r AS (SELECT *, row_number() OVER (PARTITION BY name, window_start ORDER BY {ARRIVAL_DESC}) AS rn FROM k)
SELECT name, window_start, topic, kafka_partition, kafka_offset, age, money, ts_ms FROM r WHERE rn = 1"""


def topic_pattern_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-name minute panes regrouped into global 5 s windows at their end.

    A minute pane leaves its window stamped ``end - 1``, so it lands in the
    5 s window ``[end - 5000, end)``; each name has one pane per minute.
    """
    kept = _named(lateness.kept(_main_once(spark, data_dir), size_ms=60_000, disorder_ms=0))
    regrouped = kept.withColumn("window_start", F.col("window_end") - F.lit(5_000))
    return regrouped.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("name").alias("n_names"),
        F.sum("money").cast("bigint").alias("money_sum"))


TOPIC_PATTERN_CASCADE_JOB_SQL = f"""
WITH k AS (SELECT *, floor(ts_ms / 60000)::BIGINT * 60000 + 60000 AS window_end FROM {MAIN_WITH_PREV_MAX} x
           WHERE name IS NOT NULL AND (prev_max_ts IS NULL OR prev_max_ts < floor(ts_ms / 60000) * 60000 + 60000))
SELECT window_end - 5000 AS window_start, count(*) AS n_rows, count(DISTINCT name) AS n_names,
       sum(money)::BIGINT AS money_sum
FROM k GROUP BY 1"""


def pane_replay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Under a per-record trigger, every firing re-emits the pane so far."""
    recs = panes.assign_window(_named(_main_once(spark, data_dir)), WINDOW_MS)
    replay = firing.pane_replay(recs, ["name"])
    return replay.select("name", "window_start", F.col("firing_no").cast("bigint"),
                         F.col("row_no").cast("bigint"), *MESSAGE_KEYS)


PANE_REPLAY_ROWS_SQL = f"""
WITH r AS (SELECT *, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start,
                  row_number() OVER (PARTITION BY name, floor(ts_ms / 10000) ORDER BY {ARRIVAL}) AS j
           FROM {MAIN} m WHERE name IS NOT NULL)
SELECT a.name, a.window_start, f.j AS firing_no, a.j AS row_no, a.topic, a.kafka_partition, a.kafka_offset
FROM r a JOIN r f ON a.name = f.name AND a.window_start = f.window_start AND a.j <= f.j"""


def interval_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name and minute window, the records new since the previous 5 s tick."""
    recs = panes.assign_window(_named(_main(spark, data_dir)), 60_000)
    return firing.evicting_deltas(recs, ["name"], TICK_MS)


INTERVAL_DELTAS_SQL = f"""
SELECT name, floor(ts_ms / 60000)::BIGINT * 60000 AS window_start,
       floor(arrival_ms / 5000)::BIGINT * 5000 + 5000 AS tick_ms, count(*) AS n_rows,
       sum(money)::BIGINT AS money_sum
FROM {MAIN} m WHERE name IS NOT NULL GROUP BY 1, 2, 3"""


def interval_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulated per-name 10 s panes at every 5 s tick while open, plus the closing firing."""
    return firing.interval_firings(_main_once(spark, data_dir), ["name"], size_ms=WINDOW_MS,
                                   disorder_ms=DISORDER_MS, tick_ms=TICK_MS)


INTERVAL_FIRINGS_SQL = f"""
WITH a AS (SELECT *, max(ts_ms) OVER (ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
           FROM {MAIN_WITH_PREV_MAX} x),
c AS (SELECT *, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start,
             floor(ts_ms / 10000)::BIGINT * 10000 + 10000 AS window_end FROM a
      WHERE name IS NOT NULL AND (prev_max_ts IS NULL OR prev_max_ts < floor(ts_ms / 10000) * 10000 + 15000)),
p AS (SELECT name, window_start, window_end, min(arrival_ms) AS first_ms, count(*) AS n_rows,
             sum(money)::BIGINT AS money_sum FROM c GROUP BY 1, 2, 3),
e AS (SELECT DISTINCT window_end FROM p),
cl AS (SELECT e.window_end, (SELECT min(arrival_ms) FROM a WHERE a.k >= e.window_end + 5000) AS close_ms FROM e),
pc AS (SELECT p.*, cl.close_ms, coalesce(cl.close_ms, (SELECT max(arrival_ms) FROM a)) AS end_ms
       FROM p JOIN cl ON p.window_end = cl.window_end),
t AS (SELECT name, window_start, t.tick AS fire_ms FROM pc,
      LATERAL (SELECT unnest(range((floor(first_ms / 5000)::BIGINT + 1) * 5000,
                                   (ceil(end_ms / 5000)::BIGINT - 1) * 5000 + 1, 5000)) AS tick) t)
SELECT t.name, t.window_start, 'tick' AS kind, t.fire_ms, count(*) AS n_rows, sum(c.money)::BIGINT AS money_sum
FROM t JOIN c ON t.name = c.name AND t.window_start = c.window_start AND c.arrival_ms < t.fire_ms
GROUP BY 1, 2, 3, 4
UNION ALL
SELECT name, window_start, 'close', close_ms, n_rows, money_sum FROM pc"""


# ---------------------------------------------------------------- keyed state

def name_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record, how many records of its name have arrived so far, itself included."""
    counted = keyed_state.running_count(_named(_main_once(spark, data_dir)), "name")
    return counted.select(*MESSAGE_KEYS, "name", "n")


NAME_RUNNING_COUNT_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, name,
       count(*) OVER (PARTITION BY name ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM {MAIN} m WHERE name IS NOT NULL"""


def seen_before_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each record's name appeared earlier: exact replay of the durable marker
    job (:func:`panefold.plans.stream_jobs.seen_before_stream_job`) over a stored log."""
    marked = keyed_state.seen_before(_named(_main_once(spark, data_dir)), "name")
    return marked.select(*MESSAGE_KEYS, "name", "seen_before")


SEEN_BEFORE_REPLAY_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, name,
       row_number() OVER (PARTITION BY name ORDER BY {ARRIVAL}) > 1 AS seen_before
FROM {MAIN} m WHERE name IS NOT NULL"""


# Final per-name counts a counting job leaves in its state.
STATE_SNAPSHOT_LOOKUP_SQL = f"SELECT name, count(*) AS n FROM {MAIN} m WHERE name IS NOT NULL GROUP BY name"


def profile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest profile per name from the side topic; later records replace earlier ones."""
    side = _named(side_people(_messages(spark, data_dir), PROFILE_TOPIC))
    return enrich.latest_per_key(side, "name", ["age", "sex", "class_name", "ts_ms", "broker_ts"])


PROFILE_LATEST_SQL = f"""
SELECT name, arg_max(age, ({ARRIVAL})) AS age, arg_max(sex, ({ARRIVAL})) AS sex,
       arg_max(class_name, ({ARRIVAL})) AS class_name, arg_max(ts_ms, ({ARRIVAL})) AS ts_ms,
       max(broker_ts) AS broker_ts
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY {ARRIVAL_DESC}) AS rn FROM {PROFILES} s
      WHERE name IS NOT NULL) z
WHERE rn = 1 GROUP BY name"""


def _with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = _messages(spark, data_dir)
    both = msgs.filter(topic_matches(F.col("topic"), MAIN_TOPIC) | (F.col("topic") == PROFILE_TOPIC))
    recs = reuse(_named(valid_people(both)))
    main = recs.filter(F.col("topic") != PROFILE_TOPIC)
    side = recs.filter(F.col("topic") == PROFILE_TOPIC)
    return enrich.as_of_lookup(main, side, "name", ["age", "class_name", "sex"], prefix="profile_")


def broadcast_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each main record with its name's latest profile as it stood on arrival."""
    return _with_profile(spark, data_dir).select(*MESSAGE_KEYS, "name", "profile_age", "profile_class_name",
                                                 "profile_sex")


_AS_OF_PROFILE = f"""
WITH u AS (
  SELECT topic, kafka_partition, kafka_offset, broker_ts, name, ts_ms, money, true AS is_main,
         NULL::STRUCT(age INTEGER, cls VARCHAR, sex VARCHAR) AS p
  FROM {MAIN} m WHERE name IS NOT NULL
  UNION ALL
  SELECT topic, kafka_partition, kafka_offset, broker_ts, name, ts_ms, money, false,
         {{'age': age, 'cls': class_name, 'sex': sex}} FROM {PROFILES} s WHERE name IS NOT NULL),
l AS (SELECT *, last_value(p IGNORE NULLS) OVER (PARTITION BY name ORDER BY {ARRIVAL}
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen FROM u)
SELECT topic, kafka_partition, kafka_offset, name, ts_ms, money,
       seen.age AS profile_age, seen.cls AS profile_class_name, seen.sex AS profile_sex
FROM l WHERE is_main"""

BROADCAST_PROFILE_JOB_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, name, profile_age, profile_class_name, profile_sex
FROM ({_AS_OF_PROFILE}) x"""


def _profiles_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named main records with the profile class at arrival and the class in force at their event time."""
    msgs = _messages(spark, data_dir)
    both = msgs.filter(topic_matches(F.col("topic"), MAIN_TOPIC) | (F.col("topic") == PROFILE_TOPIC))
    recs = reuse(_named(valid_people(both)))
    main = recs.filter(F.col("topic") != PROFILE_TOPIC)
    side = recs.filter(F.col("topic") == PROFILE_TOPIC)
    at_arrival = enrich.as_of_lookup(main, side, "name", ["class_name"], prefix="arrival_")
    by_event = ["ts_ms", "_is_main", *ARRIVAL_ORDER]
    at_event = enrich.as_of_lookup(main.select(*MESSAGE_KEYS, "broker_ts", "arrival_ms", "name", "ts_ms"), side,
                                   "name", ["class_name"], prefix="event_", order=by_event,
                                   bucket=F.floor(F.col("ts_ms") / F.lit(1_000)))
    classes = at_event.select(*MESSAGE_KEYS, "event_class_name")
    return at_arrival.join(classes.hint("merge"), on=MESSAGE_KEYS, how="inner")  # a row per record, too many to broadcast


def late_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main records whose profile class at arrival differs from the class in force at their event time.

    The profile in force at event time is the side record of the same name
    with the latest event time at or before the record's, ties broken by
    arrival. The rows show how far arrival-time enrichment strays for records
    that arrive late or out of order.
    """
    joined = _profiles_both_ways(spark, data_dir)
    return joined.filter(~F.col("arrival_class_name").eqNullSafe(F.col("event_class_name"))).select(
        *MESSAGE_KEYS, "name", "ts_ms", "arrival_class_name", "event_class_name")


def profile_drift_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time hour: named main records, how many got a different profile class at
    arrival than at event time, and that share."""
    joined = _profiles_both_ways(spark, data_dir)
    differs = ~F.col("arrival_class_name").eqNullSafe(F.col("event_class_name"))
    out = joined.withColumn("hour_start", floor_to(F.col("ts_ms"), 3_600_000)).groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.when(differs, 1).otherwise(0)).cast("bigint").alias("n_changed"))
    return out.withColumn("share_changed", (F.col("n_changed") / F.col("n_rows")).cast("double"))


LATE_PROFILE_CHANGES_SQL = f"""
WITH u AS (
  SELECT topic, kafka_partition, kafka_offset, broker_ts, name, ts_ms, true AS is_main, NULL::VARCHAR AS cls,
         false AS has_p
  FROM {MAIN} m WHERE name IS NOT NULL
  UNION ALL
  SELECT topic, kafka_partition, kafka_offset, broker_ts, name, ts_ms, false, class_name, true
  FROM {PROFILES} s WHERE name IS NOT NULL),
l AS (SELECT *,
        last_value(CASE WHEN has_p THEN {{'c': cls}} END IGNORE NULLS) OVER (PARTITION BY name ORDER BY {ARRIVAL}
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_arrival,
        last_value(CASE WHEN has_p THEN {{'c': cls}} END IGNORE NULLS) OVER (PARTITION BY name
          ORDER BY ts_ms, is_main, {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_event
      FROM u)
SELECT topic, kafka_partition, kafka_offset, name, ts_ms, at_arrival.c AS arrival_class_name,
       at_event.c AS event_class_name
FROM l WHERE is_main AND at_arrival.c IS DISTINCT FROM at_event.c"""

PROFILE_DRIFT_HOURLY_SQL = LATE_PROFILE_CHANGES_SQL.replace(
    "SELECT topic, kafka_partition, kafka_offset, name, ts_ms, at_arrival.c AS arrival_class_name,\n"
    "       at_event.c AS event_class_name\nFROM l WHERE is_main AND at_arrival.c IS DISTINCT FROM at_event.c",
    "SELECT floor(ts_ms / 3600000)::BIGINT * 3600000 AS hour_start, count(*) AS n_rows,\n"
    "       count(*) FILTER (WHERE at_arrival.c IS DISTINCT FROM at_event.c) AS n_changed,\n"
    "       (count(*) FILTER (WHERE at_arrival.c IS DISTINCT FROM at_event.c))::DOUBLE / count(*) AS share_changed\n"
    "FROM l WHERE is_main GROUP BY 1")


def class_hourly_money_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money per event-time hour by the class code of each record's profile at arrival."""
    enriched = _with_profile(spark, data_dir)
    return enriched.withColumn("hour_start", floor_to(F.col("ts_ms"), 3_600_000)) \
        .groupBy(F.col("profile_class_name").alias("class_name"), "hour_start") \
        .agg(*panes.money_totals())


CLASS_HOURLY_MONEY_ENRICHED_SQL = f"""
SELECT profile_class_name AS class_name, floor(ts_ms / 3600000)::BIGINT * 3600000 AS hour_start,
       count(*) AS n_rows, sum(money)::BIGINT AS money_sum
FROM ({_AS_OF_PROFILE}) x GROUP BY 1, 2"""


def side_file_tag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each valid main record by whether its class code is listed in the side files."""
    items = enrich.side_items(read_table(spark, data_dir, "side_lines"))
    recs = _main(spark, data_dir)
    tagged = enrich.tag_listed(recs, items, "class_name")
    return tagged.select(*MESSAGE_KEYS, "class_name", "listed")


SIDE_FILE_TAG_JOB_SQL = f"""
WITH s AS (SELECT DISTINCT trim(item, ' ') AS item FROM
             (SELECT unnest(string_split(value, ',')) AS item FROM side_lines) x
           WHERE trim(item, ' ') <> '')
SELECT topic, kafka_partition, kafka_offset, class_name,
       coalesce(trim(class_name, ' ') IN (SELECT item FROM s), false) AS listed
FROM {MAIN} m"""


def random_int_tag(spark: SparkSession, data_dir: str, start: int = 0, end: int = 10, seed: int = 42) -> DataFrame:
    """Tag each valid main record with a uniform integer in ``[start, end)``."""
    recs = _main(spark, data_dir)
    return recs.select(*MESSAGE_KEYS, uniform_int(start, end, seed, *[F.col(c) for c in MESSAGE_KEYS]).alias("bucket"))


def connected_streams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Socket lines and typed trade records in one tagged stream, nothing paired."""
    lines = read_table(spark, data_dir, "socket_lines").select(
        F.lit("lines").alias("side"), F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"), F.col("line_id").alias("source_id"),
        F.col("value").alias("text"))
    recs = _main(spark, data_dir).select(
        F.lit("records").alias("side"), "topic", F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("source_id"), F.col("name").alias("text"))
    return lines.unionByName(recs)


CONNECTED_STREAMS_JOB_SQL = f"""
SELECT 'lines' AS side, NULL::VARCHAR AS topic, NULL::INTEGER AS partition, line_id AS source_id, value AS text
FROM socket_lines
UNION ALL
SELECT 'records', topic, kafka_partition, kafka_offset, name FROM {MAIN} m"""
