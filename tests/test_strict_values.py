"""Strict JSON and exact integers."""

from pyspark.sql import functions as F

from panefold.functions.json import is_object, parse
from panefold.functions.timefns import floor_to
from panefold.operators.userfns import async_map, echo
from panefold.sources import changes
from panefold.sources.tables import accept_repeated_keys


def test_only_whole_objects_count(spark):
    accept_repeated_keys(spark)
    good = ['{"id":1}', ' {"id":1,"id":2} ', '{}', '{"a":"]"}']
    bad = ['{"id":1} x', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"id":1}]', '', ' ', '{"id":', '[]', '1', 'null', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = {r[0] for r in rows.filter(is_object(F.col("t"), parse(F.col("t")))).collect()}
    assert found == set(good)


def test_odd_envelopes_go_to_the_quarantine(spark):
    values = ['{"op":"c","ts_ms":1}', '', '{"op":"c"} {"op":"d"}', 'oops']
    parsed = changes.parse_envelopes(spark.createDataFrame([("s.campus.student", v) for v in values], "topic string, value string"),
                                     changes.MYSQL_ENVELOPE)
    assert [r["value"] for r in changes.good(parsed).collect()] == values[:1]
    assert sorted(r["value"] for r in changes.quarantine(parsed).collect()) == sorted(values[1:])


def test_large_integers_stay_exact(spark):
    big = 2 ** 53 + 1
    rows = spark.createDataFrame([(1, big), (2, None), (3, -big)], "id long, money long")
    assert sorted(map(tuple, async_map(rows, echo, rows.schema).collect())) == [(1, big), (2, None), (3, -big)]
    starts = [r[0] for r in spark.createDataFrame([(9007199254740993999,), (-1,)], "ms long").select(floor_to(F.col("ms"), 10_000)).collect()]
    assert starts == [9007199254740990000, -10000]
