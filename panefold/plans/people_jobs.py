"""Jobs over trade messages that keep results per name: sessions, profile changes, balances, corrected totals and
unusual amounts.

Each takes ``(spark, data_dir)``; ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from panefold.functions.json import field_type, is_object, path, string_field, with_parsed
from panefold.operators import lateness, sessions
from panefold.operators.aggregates import Aggregate, aggregate_runs
from panefold.operators.records import ARRIVAL_ORDER, MAIN_TOPIC, PROFILE_TOPIC, main_people, side_people
from panefold.operators.userfns import Pane, each_pane, map_with_setup
from panefold.plans.sql_fragments import ARRIVAL, MAIN, MAIN_WITH_PREV_MAX, PROFILES
from panefold.session import replanned, reuse, run_folder
from panefold.sources.state_snapshot import read_keyed_state
from panefold.sources.tables import MESSAGE_KEYS, distinct_messages, read_table
from panefold.streaming import carried, jobs, sinks
from panefold.streaming.keyed_function import with_keyed_state
from panefold.streaming.result_table import ResultTable
from panefold.streaming.sources import stored_stream

DAY_MS, HOUR_MS, MINUTE_MS = 86_400_000, 3_600_000, 60_000


def _named(records: DataFrame) -> DataFrame:
    return records.filter(F.col("name").isNotNull())


# ---------------------------------------------------------------- sessions

SESSION_SCHEMA = "name string, session_start long, session_end long, n_rows long, money_sum long"


def keep_sessions(records: DataFrame, table: ResultTable, checkpoint: str, gap_ms: int = MINUTE_MS):
    """A stream that keeps ``table`` at the sessions of all records so far. A late record extends the session it belongs
    to, or joins two that were written apart."""
    def correct(batch: DataFrame, batch_id: int) -> None:
        table.revise(sessions.record_spans(batch, ["name"], gap_ms), batch_id,
                     lambda held, new: sessions.join_spans(held.unionByName(new), ["name"], gap_ms))

    return records.writeStream.foreachBatch(correct).option("checkpointLocation", checkpoint)


def name_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name's records in sessions that end after a minute of silence."""
    run = run_folder(spark, "name_sessions")
    table = ResultTable(f"{run}/sessions", ["name"], SESSION_SCHEMA)
    records = _named(main_people(stored_stream(spark, data_dir, "trade_messages"), MAIN_TOPIC))
    jobs.run_to_end(keep_sessions(records, table, f"{run}/checkpoint"))
    return table.rows(spark)


NAME_SESSIONS_JOB_SQL = f"""
WITH r AS (SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY name ORDER BY ts_ms) AS silence FROM {MAIN} m WHERE name IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN silence IS NULL OR silence > 60000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY name ORDER BY ts_ms RANGE UNBOUNDED PRECEDING) AS session FROM r)
SELECT name, min(ts_ms) AS session_start, max(ts_ms) AS session_end, count(*) AS n_rows, sum(money)::BIGINT AS money_sum
FROM s GROUP BY name, session"""


# ---------------------------------------------------------------- profile changes

PROFILE_STATE = "version_no long, age int, class_name string, sex string"
PROFILE_FEED = ("kafka_partition int, kafka_offset long, name string, version_no long, changed array<string>, age int, "
                "class_name string, sex string")


def changed_profiles(key: tuple, records: list[Row], state: tuple | None) -> tuple[Iterable[Row], tuple]:
    """The records that differ from the profile before them, with the fields that changed; the first one always counts."""
    fields, out = ("age", "class_name", "sex"), []
    for r in records:
        profile = tuple(r[f] for f in fields)
        changed = [f for f, new, old in zip(fields, profile, state[1:]) if new != old] if state else []
        if changed or state is None:
            state = ((state[0] if state else 0) + 1, *profile)
            out.append(Row(kafka_partition=r.kafka_partition, kafka_offset=r.kafka_offset, name=r.name, version_no=state[0],
                           changed=changed, age=r.age, class_name=r.class_name, sex=r.sex))
    return out, state


def profile_feed(records: DataFrame, function=changed_profiles) -> DataFrame:
    """Run ``function`` over a stream of profile records, with its state per name."""
    return with_keyed_state(_named(records), ["name"], ARRIVAL_ORDER, function, PROFILE_FEED, PROFILE_STATE)


def profile_change_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile updates that changed something, numbered per name."""
    run = run_folder(spark, "profile_feed")
    feed = profile_feed(side_people(stored_stream(spark, data_dir, "trade_messages"), PROFILE_TOPIC))
    jobs.run_to_end(jobs.change_capture(feed, f"{run}/out", f"{run}/checkpoint"))
    return sinks.read_committed(spark, f"{run}/out", feed.schema).drop("batch_id")


PROFILE_CHANGE_FEED_JOB_SQL = f"""
WITH p AS (SELECT *, lag({{'a': age, 'c': class_name, 's': sex}}) OVER w AS old, row_number() OVER w AS place FROM {PROFILES} p
           WHERE name IS NOT NULL WINDOW w AS (PARTITION BY name ORDER BY {ARRIVAL})),
c AS (SELECT *, CASE WHEN place = 1 THEN []::VARCHAR[] ELSE list_filter([
        CASE WHEN age IS DISTINCT FROM old.a THEN 'age' END, CASE WHEN class_name IS DISTINCT FROM old.c THEN 'class_name' END,
        CASE WHEN sex IS DISTINCT FROM old.s THEN 'sex' END], lambda x: x IS NOT NULL) END AS changed FROM p)
SELECT kafka_partition, kafka_offset, name, row_number() OVER (PARTITION BY name ORDER BY {ARRIVAL}) AS version_no, changed, age,
       class_name, sex
FROM c WHERE place = 1 OR len(changed) > 0"""


# ---------------------------------------------------------------- balances

class Balance(Aggregate):
    """Number of records, their total, and the lowest and highest running total; the last two are None at the start."""

    def start(self):
        return 0, 0, None, None

    def add(self, state, record):
        n, total, low, high = state
        total += record["money"] or 0
        return n + 1, total, total if low is None else min(low, total), total if high is None else max(high, total)

    def merge(self, state, following):
        (n, total, low, high), (m, more, lower, higher) = state, following
        if not n or not m:
            return following if m else state
        return n + m, total + more, min(low, total + lower), max(high, total + higher)

    def result(self, before, state):
        opening = before[1]
        return {"n_rows": state[0], "opening": opening, "lowest": opening + state[2], "highest": opening + state[3],
                "closing": opening + state[1]}


def daily_balance_job(spark: SparkSession, data_dir: str, aggregate: Aggregate | None = None) -> DataFrame:
    """Opening, lowest, highest and closing balance per name and day, each day starting where the last one closed."""
    records = _named(main_people(read_table(spark, data_dir, "trade_messages"), MAIN_TOPIC)).select("name", "ts_ms", *MESSAGE_KEYS, "money")
    return aggregate_runs(records, ["name"], F.floor(F.col("ts_ms") / DAY_MS) * DAY_MS, F.floor(F.col("ts_ms") / MINUTE_MS),
                          ["ts_ms", *MESSAGE_KEYS], aggregate or Balance(),
                          "n_rows long, opening long, lowest long, highest long, closing long", group_name="day_start")


DAILY_BALANCE_JOB_SQL = f"""
WITH b AS (SELECT name, floor(ts_ms / 86400000)::BIGINT * 86400000 AS day_start, coalesce(money, 0) AS money,
                  sum(coalesce(money, 0)) OVER (PARTITION BY name ORDER BY ts_ms, topic, kafka_partition, kafka_offset
                                                ROWS UNBOUNDED PRECEDING)::BIGINT AS balance,
                  row_number() OVER (PARTITION BY name ORDER BY ts_ms, topic, kafka_partition, kafka_offset) AS place
           FROM {MAIN} m WHERE name IS NOT NULL)
SELECT name, day_start, count(*) AS n_rows, arg_min(balance - money, place)::BIGINT AS opening, min(balance) AS lowest,
       max(balance) AS highest, arg_max(balance, place) AS closing
FROM b GROUP BY name, day_start"""


# ---------------------------------------------------------------- totals that missed late records

BACKFILL_SCHEMA = "name string, window_start long, n_published long, n_missed long, money_published long, money_total long"


def missed_money(records: DataFrame, size_ms: int = 10_000, disorder_ms: int = 5_000, lateness_ms: int = 2_000) -> DataFrame:
    """Per name and window that a live job closed too early: what it published and what the total should be."""
    classed = _named(lateness.classify(records, size_ms=size_ms, disorder_ms=disorder_ms, lateness_ms=lateness_ms))
    missed = F.col("class") == "dropped"
    return classed.groupBy("name", "window_start").agg(
        F.count(F.when(~missed, 1)).alias("n_published"), F.count(F.when(missed, 1)).alias("n_missed"),
        F.sum(F.when(~missed, F.col("money"))).alias("money_published"), F.sum("money").alias("money_total")).filter("n_missed > 0")


def late_money_backfill_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the corrected totals to the table in ``folder`` (a fresh one if not given) and return it."""
    table = ResultTable(folder or run_folder(spark, "late_money"), ["name", "window_start"], BACKFILL_SCHEMA)
    table.put(missed_money(reuse(main_people(read_table(spark, data_dir, "trade_messages"), MAIN_TOPIC))))
    return table.rows(spark)


LATE_MONEY_BACKFILL_JOB_SQL = f"""
WITH r AS (SELECT *, floor(ts_ms / 10000)::BIGINT * 10000 AS window_start FROM {MAIN_WITH_PREV_MAX} m),
c AS (SELECT *, coalesce(prev_max_ts >= window_start + 17000, false) AS missed FROM r WHERE name IS NOT NULL)
SELECT name, window_start, count(*) FILTER (WHERE NOT missed) AS n_published, count(*) FILTER (WHERE missed) AS n_missed,
       (sum(money) FILTER (WHERE NOT missed))::BIGINT AS money_published, sum(money)::BIGINT AS money_total
FROM c GROUP BY name, window_start HAVING count(*) FILTER (WHERE missed) > 0"""


# ---------------------------------------------------------------- unusual amounts

def far_above_median(pane: Pane, records: Iterator[dict], times: int = 10) -> Iterator[dict]:
    """Records of more than ``times`` the pane's median money, if that is above 0. They come in order of money, so the
    median is known before any record that can exceed it."""
    half, before, median = pane.n_rows // 2, None, None
    for place, record in enumerate(records):
        if place == half:
            median = float(record["money"]) if pane.n_rows % 2 else (before + record["money"]) / 2
        before = record["money"]
        if median is not None and 0 < median * times < record["money"]:
            yield {**{c: record[c] for c in MESSAGE_KEYS}, "name": pane.key[0], "hour_start": pane.start, "money": record["money"],
                   "median_money": median}


def unusual_money_job(spark: SparkSession, data_dir: str, function=far_above_median) -> DataFrame:
    """What ``function`` finds in each whole hour of a name: records far above the usual money."""
    records = main_people(read_table(spark, data_dir, "trade_messages"), MAIN_TOPIC).filter("name is not null and money is not null")
    return each_pane(records.select(*MESSAGE_KEYS, "name", "ts_ms", "money"), ["name"], HOUR_MS, ["money", *MESSAGE_KEYS], function,
                     "topic string, kafka_partition int, kafka_offset long, name string, hour_start long, money long, median_money double")


UNUSUAL_MONEY_JOB_SQL = f"""
WITH r AS (SELECT *, floor(ts_ms / 3600000)::BIGINT * 3600000 AS hour_start FROM {MAIN} m WHERE name IS NOT NULL AND money IS NOT NULL),
m AS (SELECT *, median(money) OVER (PARTITION BY name, hour_start)::DOUBLE AS median_money FROM r)
SELECT topic, kafka_partition, kafka_offset, name, hour_start, money, median_money FROM m
WHERE median_money > 0 AND money > 10 * median_money"""


# ---------------------------------------------------------------- notices

NOTICE = "topic string, kafka_partition int, kafka_offset long, name string, sent_us long, n_held long, money_sum long"


def keep_notices(records: DataFrame, out_dir: str, checkpoint: str, wait_ms: int = 600_000) -> DataFrame:
    """Send at most one notice per name in ``wait_ms`` of arrival time, with each name's last notice kept for the next batch;
    returns all notices so far."""
    spark = records.sparkSession
    timed = _named(records).select(*MESSAGE_KEYS, "name", F.unix_micros("broker_ts").alias("sent_us"), "money")
    jobs.run_to_end(carried.throttled_notices(timed, "name", wait_ms * 1_000, out_dir, checkpoint))
    sent = sinks.latest_per_key(sinks.read_committed(spark, out_dir, spark.createDataFrame([], NOTICE).schema), MESSAGE_KEYS)
    return sent.select(*MESSAGE_KEYS, "name", F.timestamp_micros("sent_us").alias("broker_ts"), "n_held", "money_sum")


def notice_throttle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One notice per name in ten minutes, with the records held back until the next one."""
    run = run_folder(spark, "notices")
    return keep_notices(main_people(stored_stream(spark, data_dir, "trade_messages"), MAIN_TOPIC), f"{run}/out", f"{run}/checkpoint")


# ---------------------------------------------------------------- pseudonyms

def keyed_hash(secret: str):
    """Setup for :func:`export_messages`: a function that turns a name into a pseudonym by a hash keyed with ``secret``."""
    def setup():
        key = hmac.new(secret.encode(), digestmod="sha256")

        def pseudonym(name: str) -> str:
            running = key.copy()
            running.update(name.encode())
            return running.hexdigest()
        return pseudonym
    return setup


def export_messages(messages: DataFrame, setup) -> DataFrame:
    """All messages with names replaced, in keys and values, by the function that ``setup`` returns in each task.

    Values that are JSON objects keep age, sex, className, money and ts as they are; other fields, and names that are no
    strings, are left out. Other values become null, as they may hold names.
    """
    rows = with_parsed(distinct_messages(messages.select(*MESSAGE_KEYS, "broker_ts", "msg_key", "value")), "value", "_doc")
    kept = []
    for field in ("age", "sex", "className", "money", "ts"):
        kind = field_type(F.col("_doc"), field)
        text = F.when(kind == "VOID", "null").otherwise(F.to_json(F.variant_get("_doc", path(field), "variant")))
        kept.append(F.when(kind.isNotNull(), F.concat(F.lit(f'"{field}":'), text)))
    is_doc = F.coalesce(is_object(F.col("value"), F.col("_doc")), F.lit(False))
    plain = rows.select(*MESSAGE_KEYS, "broker_ts", "msg_key", F.when(is_doc, string_field(F.col("_doc"), "name")).alias("name"),
                        F.when(is_doc, F.concat_ws(",", *kept)).alias("fields"))

    def replace(frame: pd.DataFrame, pseudonym) -> pd.DataFrame:
        hidden = {c: [None if n is None else pseudonym(n) for n in frame[c]] for c in ("msg_key", "name")}
        return frame.assign(**hidden)

    named = map_with_setup(plain, setup, replace, plain.schema)
    name = F.regexp_replace(F.to_json(F.struct("name")), r"^\{|\}$", "")
    inside = F.concat_ws(",", F.when(F.col("name").isNotNull(), name), F.when(F.col("fields") != "", F.col("fields")))
    return named.select(*MESSAGE_KEYS, "broker_ts", F.col("msg_key").alias("out_key"),
                        F.when(F.col("fields").isNotNull(), F.concat(F.lit("{"), inside, F.lit("}"))).alias("out_value"))


#: Session setting that holds the secret of exported pseudonyms.
SECRET_CONF = "spark.panefold.export.secret"


def pseudonym_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All messages for use outside the team, every name replaced by a pseudonym.

    Pseudonyms are the same in all exports that share the secret in SECRET_CONF; without one, a run makes up its own.
    """
    secret = spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32)
    return export_messages(read_table(spark, data_dir, "trade_messages"), keyed_hash(secret))


# ---------------------------------------------------------------- a new version of a running job

TOTALS = "name string, n_taken long, n_rows long, money_sum long"


def take_over(records: DataFrame, old_checkpoint: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Start the job that also sums money from the saved state of the stopped one that only counts, and return its totals.

    The new job keeps its totals in a table with a row per name. A batch is summed up per name before it is added, so that
    no task gathers the records of a hot name; when the job is started again, the table goes on as it is.
    """
    spark = records.sparkSession
    old = read_keyed_state(spark, old_checkpoint, "stateStoreSave")
    count = next(c for c in old.columns if c != "name")
    taken = old.select("name", F.col(count).alias("n_taken"), F.col(count).alias("n_rows"), F.lit(None).cast("long").alias("money_sum"))
    table = ResultTable(out_dir, ["name"], TOTALS)
    table.revise(taken, -1, table.replace)  # comes before the first batch, which is number 0

    def add(batch: DataFrame, batch_id: int) -> None:
        with replanned(batch.sparkSession):
            new = batch.groupBy("name").agg(F.lit(0).cast("long").alias("n_taken"), F.count(F.lit(1)).alias("n_rows"),
                                            F.sum("money").alias("money_sum"))
            table.revise(new, batch_id, lambda held, more: held.unionByName(more).groupBy("name").agg(
                *[F.sum(c).alias(c) for c in ("n_taken", "n_rows", "money_sum")]))

    jobs.run_to_end(_named(records).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))
    return table.rows(spark)


def state_upgrade_job(spark: SparkSession, data_dir: str, switch: str = "2026-03-05 00:00:00") -> DataFrame:
    """Count names until ``switch`` (UTC) with the old job, then go on with the new one from its saved state."""
    run = run_folder(spark, "state_upgrade")
    moment = F.unix_millis(F.to_timestamp(F.lit(f"{switch}Z")))
    side = lambda before: _named(main_people(stored_stream(spark, data_dir, "trade_messages").filter(
        (F.unix_millis("broker_ts") < moment) == F.lit(before)), MAIN_TOPIC))
    jobs.run_to_end(jobs.key_counts(side(True).select("name"), "name", f"{run}/old", f"{run}/old_checkpoint"))
    return take_over(side(False), f"{run}/old_checkpoint", f"{run}/new", f"{run}/new_checkpoint")


STATE_UPGRADE_JOB_SQL = f"""
SELECT name, count(*) FILTER (WHERE broker_ts < TIMESTAMP '2026-03-05') AS n_taken, count(*) AS n_rows,
       (sum(money) FILTER (WHERE broker_ts >= TIMESTAMP '2026-03-05'))::BIGINT AS money_sum
FROM {MAIN} m WHERE name IS NOT NULL GROUP BY name"""
