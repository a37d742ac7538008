"""Worked examples: small inputs built here, with results worked out by hand."""

import datetime as dt
import json

from pyspark.sql import functions as F

from panefold.operators import enrich, firing, keyed_state, lateness, panes, pipeline
from panefold.operators.changes import current_state, running_lag
from panefold.operators.records import main_people, parse_people, topic_matches

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def messages(spark, records, topic="TRADE-STAT", arrival_s=None):
    """Captured messages for the given person records (made up for the test), one second apart."""
    rows = []
    for i, rec in enumerate(records):
        t = T0 + dt.timedelta(seconds=(arrival_s[i] if arrival_s else i))
        value = rec if isinstance(rec, str) or rec is None else json.dumps(rec)
        rows.append((topic, 0, i, t, None, value))
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, "
                                       "broker_ts timestamp, msg_key string, value string")


def test_parse_rejects_and_types(spark):
    vals = ['{"ts":1000}', '{"age":"18","ts":2000}', '{"name":"a"}', "oops", None, "[]", "null",
            '{"ts":1.5}', '{"ts":"7"}', ' {"ts":5, "money":-3, "name":" Ann "}\r']
    got = parse_people(messages(spark, vals)).orderBy("kafka_offset").collect()
    assert [r["reason"] for r in got] == [None, None, "no_ts", "not_json", "null_value", "not_object",
                                          "not_object", "no_ts", "no_ts", None]
    assert got[1]["age"] == 18 and got[0]["age"] is None
    assert got[9]["money"] == -3 and got[9]["name"] == " Ann " and got[9]["ts_ms"] == 5


def test_whole_topic_pattern(spark):
    df = spark.createDataFrame([(t,) for t in ["T", "abc.T", ".T", "a1.T", "a.b.T", "TS"]], "topic string")
    kept = [r[0] for r in df.filter(topic_matches(F.col("topic"), "T")).collect()]
    assert sorted(kept) == sorted(["T", "abc.T", ".T"])


def _lateness_example(spark):
    ts_s = [1, 7, 10, 15, 9, 8, 17, 8]
    recs = [{"name": "k", "money": 2 ** i, "ts": t * 1000} for i, t in enumerate(ts_s)]
    return main_people(messages(spark, recs))


def test_lateness_classes_example(spark):
    c = lateness.classify(_lateness_example(spark), size_ms=10_000, disorder_ms=5_000, lateness_ms=2_000)
    got = [r["class"] for r in c.orderBy("kafka_offset").collect()]
    assert got == ["on_time"] * 4 + ["late", "late", "on_time", "dropped"]


def test_late_firings_example(spark):
    c = lateness.classify(_lateness_example(spark), size_ms=10_000, disorder_ms=5_000, lateness_ms=2_000)
    got = {(r["window_start"], r["firing_no"]): r["money_sum"] for r in firing.late_firings(c, ["name"]).collect()}
    assert got == {(0, 1): 3, (0, 2): 19, (0, 3): 51, (10_000, 1): 76}


def test_count_trigger_sums(spark):
    recs = [{"name": "k", "money": m, "ts": 1000 + i} for i, m in enumerate([5, 7, 1])]
    kept = lateness.kept(main_people(messages(spark, recs)), size_ms=10_000, disorder_ms=0)
    got = [r["money_sum"] for r in firing.per_record_firings(kept, ["name"]).orderBy("kafka_offset").collect()]
    assert got == [5, 12, 13]


def test_running_count_per_key(spark):
    recs = [{"name": n, "ts": 1000 + i} for i, n in enumerate("aaba")]
    got = keyed_state.running_count(main_people(messages(spark, recs)), "name").orderBy("kafka_offset")
    assert [r["n"] for r in got.collect()] == [1, 2, 1, 3]


def test_as_of_profile(spark):
    main = [{"name": "a", "ts": 1}, None, {"name": "a", "ts": 3}, None, {"name": "a", "ts": 5}]
    side = [None, {"name": "a", "age": 1, "ts": 2}, None, {"name": "a", "age": 2, "ts": 4}, None]
    arrival = list(range(5))
    m = main_people(messages(spark, [r or "null" for r in main], arrival_s=arrival))
    s = main_people(messages(spark, [r or "null" for r in side], topic="P", arrival_s=arrival), base="P")
    out = enrich.as_of_lookup(m, s, "name", ["age"], prefix="p_").orderBy("kafka_offset").collect()
    assert [r["p_age"] for r in out] == [None, 1, 2]


def test_pane_replay_is_triangular(spark):
    recs = [{"name": "k", "ts": 100 + i} for i in range(3)]
    d = panes.assign_window(main_people(messages(spark, recs)), 10_000)
    out = firing.pane_replay(d, ["name"]).collect()
    assert len(out) == 6
    assert sorted((r["firing_no"], r["row_no"]) for r in out) == [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3)]


def test_self_advancing_ticks(spark):
    recs = main_people(messages(spark, [{"name": "k", "ts": 1000}], arrival_s=[0]))
    later = messages(spark, ['{"name":"k","ts":0}'], arrival_s=[150])
    recs = recs.unionByName(main_people(later).withColumn("kafka_offset", F.lit(9).cast("bigint")))
    out = firing.self_advancing_ticks(recs, disorder_ms=0, period_ms=60_000).orderBy("tick_ms").collect()
    assert [r["watermark_ms"] for r in out] == [1000, 1001, 1002]


def test_interval_ticks_and_deltas(spark):
    recs = [{"name": "k", "money": m, "ts": 1000} for m in (5, 7, 1)]
    d = main_people(messages(spark, recs, arrival_s=[1, 2, 12]))
    deltas = firing.evicting_deltas(panes.assign_window(d, 60_000), ["name"], 5_000).orderBy("tick_ms").collect()
    assert [(r["tick_ms"] - int(T0.timestamp() * 1000), r["money_sum"]) for r in deltas] == [(5000, 12), (15000, 1)]


def test_current_state_removes_deletes_after_picking(spark):
    rows = [(1, "c", 1, "x"), (1, "u", 2, "y"), (2, "c", 3, "z"), (2, "d", 4, None)]
    df = spark.createDataFrame(rows, "k long, op string, pos long, v string")
    got = current_state(df, "k", ["pos"], ["v"]).collect()
    assert [(r["k"], r["last_op"], r["v"]) for r in got] == [(1, "u", "y")]


def test_running_lag_truncated_mean(spark):
    df = spark.createDataFrame([(1, 10), (2, 15), (3, 21)], "t long, lag_ms long")
    got = running_lag(df, ["t"], F.col("t")).orderBy("t").collect()
    assert [r["total_ms"] for r in got] == [10, 25, 46]
    assert [r["mean_int"] for r in got] == [10, 12, 15]


def test_step_lists(spark):
    specs = spark.createDataFrame([("a", '{"operators":[{"id":"1"},{"id":2}]}'), ("b", '{"operators":[{"id":"9"}]}'),
                                   ("c", '{"operators":[]}'), ("d", '{"x":1}'), ("e", '{"operators":')],
                                  "spec_name string, spec_json string")
    got = {r["spec_name"]: (r["valid"], r["error"], r["steps"]) for r in pipeline.validate_specs(specs).collect()}
    assert got == {"a": (True, None, ["1", "2"]), "b": (False, "unknown_step", ["9"]), "c": (True, None, []),
                   "d": (False, "no_operators", None), "e": (False, "bad_json", None)}


def test_envelope_quarantine(spark):
    from panefold.sources import changes as src
    # Made-up change envelopes: one well formed, one with a text key, one cut off.
    rows = [("s.campus.student", 0, 1, '{"op":"c","after":{"s_id":1},"source":{"name":"s"},"ts_ms":5}'),
            ("s.campus.student", 0, 2, '{"op":"c","after":{"s_id":"x"},"ts_ms":6}'),
            ("s.campus.student", 0, 3, '{"op":"c","after":'),
            ("__debezium-heartbeat.s", 0, 4, '{"ts_ms":7}'),
            ("s.campus.student", 0, 5, None)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string")
    parsed = src.parse_envelopes(df, src.MYSQL_ENVELOPE)
    assert [r["kafka_offset"] for r in src.good(parsed).collect()] == [1]
    assert sorted(r["kafka_offset"] for r in src.quarantine(parsed).collect()) == [2, 3]


def test_scans_keep_null_keys(spark):
    from panefold.operators import scan
    rows = [(None, 1, 5), (None, 2, 7), ("a", 3, 1), ("a", 4, None)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = scan.running(df, keys=["k"], order=["t"], bucket=F.col("t"),
                       specs=[("n", "count", None), ("s", "sum", "v")]).orderBy("t").collect()
    assert [(r["n"], r["s"]) for r in got] == [(1, 5), (2, 12), (1, 1), (2, 1)]
    nxt = scan.following(df, keys=["k"], order=["t"], bucket=F.col("t"), column="v", output="nv").orderBy("t").collect()
    assert [r["nv"] for r in nxt] == [7, None, None, None]


def test_first_reaching_matches_brute_force(spark):
    import random
    from panefold.operators import scan
    rng = random.Random(7)
    # Made-up running maxima (non-decreasing) with their arrival times, plus probe thresholds.
    k, events = 0, []
    for a in range(300):
        k += rng.choice([0, 0, 1, 3, 10])
        events.append((k, a))
    probes = sorted({rng.randint(-5, k + 5) for _ in range(80)})
    ev = spark.createDataFrame(events, "k long, a long")
    pr = spark.createDataFrame([(p,) for p in probes], "p long")
    got = {r["p"]: r["first"] for r in scan.first_reaching(pr, "p", ev, "k", "a", "first", bucket_width=7).collect()}
    want = {p: min((a for kk, a in events if kk >= p), default=None) for p in probes}
    assert got == want


def test_running_scan_matches_brute_force(spark):
    import random
    from panefold.operators import scan
    rng = random.Random(11)
    # Made-up rows: three keys (one null), a total order t, values with some nulls.
    rows = [(rng.choice(["a", "b", None]), t, rng.choice([None, rng.randint(-5, 9)])) for t in range(400)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    specs = [("n", "count", None), ("nv", "count", "v"), ("s", "sum", "v"), ("mx", "max", "v"), ("mn", "min", "v"),
             ("lv", "last", "v")]
    for inclusive in (True, False):
        out = scan.running(df, keys=["k"], order=["t"], bucket=F.floor(F.col("t") / 13), specs=specs,
                           inclusive=inclusive).collect()
        got = {r["t"]: tuple(r[s[0]] for s in specs) for r in out}
        for k_, t, _ in rows:
            seen = [v for kk, tt, v in rows if kk == k_ and (tt <= t if inclusive else tt < t)]
            vals = [v for v in seen if v is not None]
            want = (len(seen), len(vals), sum(vals) if vals else None, max(vals) if vals else None,
                    min(vals) if vals else None, vals[-1] if vals else None)
            assert got[t] == want, (inclusive, t)


def test_following_matches_brute_force(spark):
    import random
    from panefold.operators import scan
    rng = random.Random(5)
    # Made-up rows: keys with a null one, values that are sometimes null themselves.
    rows = [(rng.choice(["a", "b", None]), t, rng.choice([None, rng.randint(0, 50)])) for t in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    out = scan.following(df, keys=["k"], order=["t"], bucket=F.floor(F.col("t") / 11), column="v", output="nv")
    got = {r["t"]: r["nv"] for r in out.collect()}
    for k_, t, _ in rows:
        later = [(tt, v) for kk, tt, v in rows if kk == k_ and tt > t]
        assert got[t] == (min(later)[1] if later else None), t


def test_as_of_lookup_matches_brute_force(spark):
    import random
    rng = random.Random(3)
    # Made-up interleaved stream: main and side rows of three keys, in arrival order.
    rows = []
    for i in range(300):
        rows.append((rng.choice(["main", "side"]), rng.choice(["a", "b", "c"]), i, rng.randint(0, 99)))
    schema = "topic string, name string, kafka_offset long, age int"
    df = spark.createDataFrame(rows, schema).withColumn("kafka_partition", F.lit(0)) \
        .withColumn("broker_ts", F.timestamp_millis(F.col("kafka_offset") * 1000)) \
        .withColumn("arrival_ms", F.col("kafka_offset") * 1000)
    main = df.filter(F.col("topic") == "main")
    side = df.filter(F.col("topic") == "side")
    got = {r["kafka_offset"]: r["p_age"] for r in enrich.as_of_lookup(main, side, "name", ["age"], prefix="p_").collect()}
    want = {}
    for topic, name, off, _ in rows:
        if topic == "main":
            earlier = [a for t, n, o, a in rows if t == "side" and n == name and o < off]
            want[off] = earlier[-1] if earlier else None
    assert got == want


def test_late_firings_match_record_by_record_simulation(spark):
    import random
    rng = random.Random(17)
    size, disorder, lateness_ms = 10_000, 5_000, 2_000
    # Made-up records in arrival order: event times drift forward with disorder, some far behind.
    recs, t = [], 0
    for i in range(400):
        t += rng.randint(0, 900)
        ts = t - rng.choice([0, 0, 0, rng.randint(0, 8_000), rng.randint(0, 20_000)])
        recs.append({"name": rng.choice(["a", "b"]), "money": rng.choice([None, rng.randint(1, 9)]), "ts": ts})
    # Simulate: classify on arrival, add to the pane, re-fire on late records, then advance the maximum
    # and fire every pane whose end plus disorder it reached; unfired panes fire at the end.
    m, panes, fired, firings = None, {}, {}, []

    def fire(p):
        rows = panes[p]
        vals = [r for r in rows if r is not None]
        fired[p] = fired.get(p, 0) + 1
        firings.append((p[0], p[1], fired[p], len(rows), sum(vals) if vals else None))

    for r in recs:
        start = r["ts"] // size * size
        end = start + size
        p = (r["name"], start)
        if m is not None and m >= end + disorder + lateness_ms:
            pass
        elif m is not None and m >= end + disorder:
            panes.setdefault(p, []).append(r["money"])
            fire(p)
        else:
            panes.setdefault(p, []).append(r["money"])
        m = r["ts"] if m is None else max(m, r["ts"])
        for q in list(panes):
            if q not in fired and q[1] + size + disorder <= m:
                fire(q)
    for q in list(panes):
        if q not in fired:
            fire(q)
    got = main_people(messages(spark, recs))
    c = lateness.classify(got, size_ms=size, disorder_ms=disorder, lateness_ms=lateness_ms)
    out = {(r["name"], r["window_start"], r["firing_no"], r["n_rows"], r["money_sum"])
           for r in firing.late_firings(c, ["name"]).collect()}
    assert out == set(firings)


def test_interval_firings_match_brute_force(spark):
    import random
    rng = random.Random(23)
    size, disorder, tick = 10_000, 5_000, 5_000
    # Made-up records: arrivals (whole seconds) with gaps, event times trailing arrival by up to 12 s.
    arrivals, a = [], 0
    for i in range(150):
        a += rng.choice([0, 1, 1, 2, 7])
        arrivals.append(a)
    recs = [{"name": rng.choice(["a", "b"]), "money": rng.choice([None, rng.randint(1, 9)]),
             "ts": s * 1000 - rng.choice([0, 500, 3_000, 12_000])} for s in arrivals]
    arr_ms = [s * 1000 + int(T0.timestamp() * 1000) for s in arrivals]
    # Event times are relative to the arrival clock used by the messages helper.
    base = int(T0.timestamp() * 1000)
    for r in recs:
        r["ts"] += base
    prev_max, k_after, run = [], [], None
    for r in recs:
        prev_max.append(run)
        run = r["ts"] if run is None else max(run, r["ts"])
        k_after.append(run)
    kept = [i for i, r in enumerate(recs)
            if prev_max[i] is None or prev_max[i] < r["ts"] // size * size + size + disorder]
    want = set()
    panes = {}
    for i in kept:
        panes.setdefault((recs[i]["name"], recs[i]["ts"] // size * size), []).append(i)
    last_a = max(arr_ms)
    for (name, start), idx in panes.items():
        end = start + size
        closes = [arr_ms[j] for j in range(len(recs)) if k_after[j] >= end + disorder]
        close = min(closes) if closes else None
        first = min(arr_ms[i] for i in idx)
        stop = close if close is not None else last_a
        money = [recs[i]["money"] for i in idx if recs[i]["money"] is not None]
        want.add((name, start, "close", close, len(idx), sum(money) if money else None))
        t = (first // tick + 1) * tick
        while t < stop:
            before = [i for i in idx if arr_ms[i] < t]
            m = [recs[i]["money"] for i in before if recs[i]["money"] is not None]
            want.add((name, start, "tick", t, len(before), sum(m) if m else None))
            t += tick
    got_df = firing.interval_firings(main_people(messages(spark, recs, arrival_s=arrivals)), ["name"],
                                     size_ms=size, disorder_ms=disorder, tick_ms=tick)
    got = {(r["name"], r["window_start"], r["kind"], r["fire_ms"], r["n_rows"], r["money_sum"])
           for r in got_df.collect()}
    assert got == want
