"""Per-name results survive late records, restarts and repeated runs."""

import datetime as dt
import os


from panefold.operators.aggregates import Aggregate, aggregate_runs
from panefold.operators.userfns import each_pane
from panefold.plans import people_jobs as jobs_under_test
from panefold.streaming import jobs, sinks
from panefold.streaming.result_table import ResultTable
from panefold.streaming.sources import folder_stream

RECORD = "name string, ts_ms long, money long"


def feed(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_a_late_record_joins_two_written_sessions(spark, tmp_path):
    table = ResultTable(str(tmp_path / "out"), ["name"], jobs_under_test.SESSION_SCHEMA)
    found = lambda: sorted(map(tuple, table.rows(spark).collect()))

    def run():
        records = folder_stream(spark, str(tmp_path / "in"), spark.createDataFrame([], RECORD).schema)
        jobs.run_to_end(jobs_under_test.keep_sessions(records, table, str(tmp_path / "checkpoint")))

    feed(spark, str(tmp_path / "in"), [("a", 0, 1), ("a", 100_000, 2), ("b", 5, None)], RECORD)
    run()
    assert found() == [("a", 0, 0, 1, 1), ("a", 100_000, 100_000, 1, 2), ("b", 5, 5, 1, None)]
    feed(spark, str(tmp_path / "in"), [("a", 50_000, 4), ("a", 160_001, 8)], RECORD)
    run()
    assert found() == [("a", 0, 100_000, 3, 7), ("a", 160_001, 160_001, 1, 8), ("b", 5, 5, 1, None)]


def test_profile_state_survives_a_restart(spark, tmp_path):
    schema = "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp_ntz, name string, age int, class_name string, sex string"
    row = lambda at, age, sex="F": ("profile-updates", 0, at, dt.datetime(2026, 3, 2, 0, 0, at), "made-up name", age, None, sex)

    def run():
        stream = jobs_under_test.profile_feed(folder_stream(spark, str(tmp_path / "in"), spark.createDataFrame([], schema).schema))
        jobs.run_to_end(jobs.change_capture(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
        return sorted((r.kafka_offset, r.version_no, r.changed) for r in sinks.read_committed(spark, str(tmp_path / "out")).collect())

    feed(spark, str(tmp_path / "in"), [row(2, 9), row(1, 9), row(3, None)], schema)
    assert run() == [(1, 1, []), (3, 2, ["age"])]
    feed(spark, str(tmp_path / "in"), [row(4, None), row(5, 10, "M"), row(6, 10, "M")], schema)
    assert run() == [(1, 1, []), (3, 2, ["age"]), (5, 3, ["age", "sex"])]


class Text(Aggregate):
    """Joins the records' letters; wrong as soon as parts are merged out of order."""

    def start(self):
        return ""

    def add(self, state, record):
        return state + record["letter"]

    def merge(self, state, following):
        return state + following

    def result(self, before, state):
        return {"before": before, "own": state}


def test_a_callers_aggregate_sees_parts_in_order(spark):
    letters = "made up words"
    rows = spark.createDataFrame([(name, k, c) for k, c in enumerate(letters) for name in ("a", None)], "name string, at long, letter string")
    found = aggregate_runs(rows.repartition(5), ["name"], rows.at / 5, rows.at / 2, ["at"], Text(), "before string, own string").collect()
    for name in ("a", None):
        runs = sorted((r["group"], r.before, r.own) for r in found if r.name == name)
        assert runs == [(k, letters[:5 * k], letters[5 * k:5 * k + 5]) for k in range(3)]


def test_a_pane_function_returns_any_number_of_rows(spark):
    rows = spark.createDataFrame([("a", 1, 3), ("a", 2, 1), ("a", 15, 2), (None, 1, 5), (None, 12, 0)], RECORD)
    seen = lambda pane, records: [{"name": pane.key[0], "start": pane.start, "end": pane.end, "n": pane.n_rows, "money": r["money"]}
                                  for r in records for _ in range(r["money"])]
    found = each_pane(rows, ["name"], 10, ["money"], seen, "name string, start long, end long, n long, money long").collect()
    want = [("a", 0, 10, 2, 1)] + 3 * [("a", 0, 10, 2, 3)] + 2 * [("a", 10, 20, 1, 2)] + 5 * [(None, 0, 10, 1, 5)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_a_second_backfill_leaves_the_table_as_it_is(spark, small_dir, tmp_path):
    files = lambda: {(folder, name): os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(tmp_path) for name in names}
    first = jobs_under_test.late_money_backfill_job(spark, small_dir, str(tmp_path)).collect()
    written = files()
    assert sorted(jobs_under_test.late_money_backfill_job(spark, small_dir, str(tmp_path)).collect()) == sorted(first) and first
    assert files() == written


def test_result_table_grows_and_ignores_replays(spark, tmp_path):
    table = ResultTable(str(tmp_path), ["k"], "k long, v long", first_buckets=2, rows_per_bucket=50)
    for batch in range(5):
        new = spark.range(100 * batch, 100 * batch + 150).selectExpr("id k", f"{batch} v")
        table.revise(new, batch, table.replace)
    table.revise(spark.range(3).selectExpr("id k", "99 v"), 4, table.replace)
    assert {r.k: r.v for r in table.rows(spark).collect()} == {k: min(k // 100, 4) for k in range(550)}
    assert len(table._held(spark)) >= 8
