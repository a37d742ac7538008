"""Notices, event patterns, exported names and whole transactions against plain definitions."""

import datetime as dt
import json
import random
from panefold.plans import people_jobs
from panefold.streaming import jobs
from panefold.streaming.sources import folder_stream


def plain_runs(events, kinds, limit):
    """Tries every start in turn."""
    out, begin = [], 0
    while begin < len(events):
        for start in range(begin, len(events)):
            places = []
            for kind in kinds:
                following = [k for k in range(places[-1] + 1 if places else start, len(events)) if events[k][0] == kind]
                if not following or (not places and following[0] != start):
                    break
                places.append(following[0])
            if len(places) == len(kinds) and events[places[-1]][1] - events[start][1] <= limit:
                out.append([events[k][1:] for k in places])
                begin = places[-1] + 1
                break
        else:
            return out
    return out


def test_last_notice_survives_a_restart(spark, tmp_path):
    schema = "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, name string, money long"
    start, rows = dt.datetime(2026, 3, 2), []
    for offset, minute, money in [(1, 0, 5), (2, 9, None), (3, 10, 1), (4, 19, 2), (5, 19.5, 4), (6, 21, None)]:
        rows.append(("t", 0, offset, start + dt.timedelta(minutes=minute), "made-up name", money))
    for part in (rows[1::-1] + rows[2:4], rows[4:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = folder_stream(spark, str(tmp_path / "in"), spark.createDataFrame([], schema).schema)
        found = people_jobs.keep_notices(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted((r.kafka_offset, r.n_held, r.money_sum) for r in found.collect()) == [(1, 1, 5), (3, 2, 7), (6, 0, None)]


def test_exported_messages_hold_no_names(spark):
    values = ['{"name":"Ann","age":"7","money":1.5,"ts":null,"note":"Ann"}', '{"name":5,"sex":""}', "{}", "Ann", "[]", None, '{"name":"ann"}']
    rows = [("t", 0, k, dt.datetime(2026, 3, 2), key, value) for k, (key, value) in enumerate(zip(["Ann", None, "", "ann ", "x", "Ann", "ann"], values))]
    data = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, msg_key string, value string")
    export = lambda secret: {r.kafka_offset: (r.out_key, r.out_value and json.loads(r.out_value))
                             for r in people_jobs.export_messages(data, people_jobs.keyed_hash(secret)).collect()}
    found, other = export("made up"), export("another")
    keys = [found[k][0] for k in range(7)]
    assert keys[0] == keys[5] != other[0][0] and keys[1] is None and len(set(keys)) == 6
    assert found[0][1] == {"name": keys[0], "age": "7", "money": 1.5, "ts": None}
    assert [found[k][1] for k in range(1, 7)] == [{"sex": ""}, {}, None, None, None, {"name": keys[6]}]


def plain_notices(batches, wait):
    """Goes through one name's records of every batch in order: [offset of the notice, records held back, money]."""
    out = []
    for batch in batches:
        for at, offset, money in sorted(batch):
            if not out or at - out[-1][0] >= wait:
                out.append([at, offset, 0, money])
            else:
                out[-1][2] += 1
                out[-1][3] = money if out[-1][3] is None else out[-1][3] + (money or 0)
    return [tuple(notice[1:]) for notice in out]


def test_notices_equal_a_plain_search_without_gathering_a_names_records(spark, tmp_path):
    schema = "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, name string, money long"
    rng, start, batches, offset = random.Random(2), dt.datetime(2026, 3, 2), [], 0
    for first in (0, 3_000, 5_900):  # the last batch also has records that come late
        batch = []
        for name, n in (("made-up hot name", 400), ("made-up name", 9), (None, 5)):
            for _ in range(n):
                offset += 1
                batch.append((name, first + rng.randrange(3_000), offset, rng.choice([None, 1, 20])))
        batches.append(batch)
        rows = [("t", 0, k, start + dt.timedelta(seconds=at), name, money) for name, at, k, money in batch]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(tmp_path / "in"))
        stream = folder_stream(spark, str(tmp_path / "in"), spark.createDataFrame([], schema).schema)
        found = people_jobs.keep_notices(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    found = found.collect()
    for name in ("made-up hot name", "made-up name"):
        plain = plain_notices([[r[1:] for r in batch if r[0] == name] for batch in batches], 600)
        assert sorted((r.kafka_offset, r.n_held, r.money_sum) for r in found if r.name == name) == sorted(plain)
    assert {r.name for r in found} == {"made-up hot name", "made-up name"}
    assert not (tmp_path / "checkpoint" / "state").exists()  # state per name would need all of a name's records in one task


def test_a_new_version_goes_on_from_the_old_counts(spark, tmp_path):
    schema = "name string, money long"

    def feed(folder, rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(tmp_path / folder))
        return folder_stream(spark, str(tmp_path / folder), spark.createDataFrame([], schema).schema)

    jobs.run_to_end(jobs.key_counts(feed("before", [("a", 1), ("a", 2), ("b", 3)]), "name", str(tmp_path / "old"), str(tmp_path / "old_checkpoint")))
    for rows in ([("a", 5), ("a", None), ("c", None), (None, 1)], [("a", 7), ("c", 1)]):
        totals = people_jobs.take_over(feed("after", rows), str(tmp_path / "old_checkpoint"), str(tmp_path / "new"), str(tmp_path / "checkpoint"))
    assert sorted(map(tuple, totals.collect())) == [("a", 2, 5, 12), ("b", 1, 1, None), ("c", 0, 2, 1)]
    assert not (tmp_path / "checkpoint" / "state").exists()  # state per name would need all of a name's records in one task
