"""User functions: per-task setup, per-key and per-pane processing, pane aggregates, async calls."""

import pandas as pd
from pyspark.sql import functions as F

from panefold.operators import userfns


def _rows(spark):
    # Made-up records: two keys over two 10 s windows.
    data = [("a", 1_000, 5), ("a", 2_000, 7), ("a", 12_000, 1), ("b", 3_000, 2), ("b", 4_000, None)]
    return spark.createDataFrame(data, "name string, ts_ms long, money long")


def test_map_with_setup_runs_setup_per_task(spark):
    df = _rows(spark).repartition(2)

    def setup():
        return {"bonus": 100}

    def add(pdf, res):
        return pdf.assign(money=pdf["money"].fillna(0) + res["bonus"])

    out = userfns.map_with_setup(df, setup, add, df.schema).orderBy("ts_ms").collect()
    assert [r["money"] for r in out] == [105, 107, 102, 100, 101]


def test_keyed_process_sees_rows_in_order(spark):
    def firsts(key, pdf):
        return pd.DataFrame({"name": [key[0]], "first_ts": [int(pdf["ts_ms"].iloc[0])]})

    out = userfns.keyed_process(_rows(spark), ["name"], ["ts_ms"], firsts, "name string, first_ts long").collect()
    assert sorted((r["name"], r["first_ts"]) for r in out) == [("a", 1000), ("b", 3000)]


def test_window_process_per_pane(spark):
    def size(key, pdf):
        return pd.DataFrame({"name": [key[0]], "window_start": [key[1]], "n": [len(pdf)]})

    out = userfns.window_process(_rows(spark), ["name"], 10_000, ["ts_ms"], size,
                                 "name string, window_start long, n long").collect()
    assert sorted((r["name"], r["window_start"], r["n"]) for r in out) == [("a", 0, 2), ("a", 10_000, 1), ("b", 0, 2)]


def test_pane_aggregate_with_pandas_udaf(spark):
    last_money = userfns.grouped_udaf(lambda s: float(s.dropna().iloc[-1]) if s.notna().any() else None, "double")
    sums = userfns.pane_aggregate(_rows(spark), ["name"], 10_000, [F.sum("money").alias("m")])
    lasts = userfns.pane_aggregate(_rows(spark), ["name"], 10_000, [last_money(F.col("money")).alias("last")])
    got = sorted((r["name"], r["window_start"], r["m"], r["last"])
                 for r in sums.join(lasts, ["name", "window_start"]).collect())
    assert got == [("a", 0, 12, 7.0), ("a", 10_000, 1, 1.0), ("b", 0, 2, 2.0)]


def test_async_map_echoes_every_row(spark):
    df = _rows(spark)
    out = userfns.async_map(df, userfns.echo, df.schema, max_in_flight=2, timeout_s=10)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
