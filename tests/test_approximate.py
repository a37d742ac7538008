"""Approximate results stay within their stated error of the exact ones."""

import pandas as pd
from pyspark.sql import functions as F

from panefold.plans import changes, trades
from panefold.operators.records import main_people
from panefold.sources.tables import read_table
from panefold.plans.changes import oracle_flat


def _rank_ok(values: list[int], q: float, got: int, tol: float) -> bool:
    s = sorted(values)
    n = len(s)
    lo = sum(1 for v in s if v < got)
    hi = sum(1 for v in s if v <= got)
    return got in s and (lo - tol * n <= q * n <= hi + tol * n)


def test_event_delay_quantiles_rank_error(spark, small_dir):
    from panefold.operators.records import valid_people
    recs = valid_people(read_table(spark, small_dir, "trade_messages")) \
        .select("topic", (F.col("arrival_ms") - F.col("ts_ms")).alias("d")).toPandas()
    for r in trades.event_delay_quantiles(spark, small_dir).collect():
        vals = recs[recs.topic == r["topic"]]["d"].tolist()
        assert r["n"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99"), (0.999, "p999")]:
            assert _rank_ok(vals, q, r[col], 0.001 + 1.0 / len(vals)), (r["topic"], col)


def test_change_lag_quantiles_rank_error(spark, small_dir):
    flat = oracle_flat(spark, small_dir).filter(F.col("op").isin("c", "u", "d") & F.col("commit_ms").isNotNull())
    pdf = flat.select("table_name", (F.floor(F.col("commit_ms") / 3600000) * 3600000).alias("h"),
                      (F.col("capture_ms") - F.col("commit_ms")).alias("lag")).toPandas()
    for r in changes.change_lag_quantiles(spark, small_dir).collect():
        vals = pdf[(pdf.table_name == r["table_name"]) & (pdf.h == r["hour_start"])]["lag"].tolist()
        assert r["n_changes"] == len(vals)
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            assert _rank_ok(vals, q, r[col], 0.01 + 1.0 / len(vals))


def test_distinct_names_within_two_percent(spark, small_dir):
    recs = main_people(read_table(spark, small_dir, "trade_messages")).filter(F.col("name").isNotNull())
    exact = recs.groupBy((F.floor(F.col("ts_ms") / 3600000) * 3600000).alias("hour_start")) \
        .agg(F.countDistinct("name").alias("exact"))
    got = trades.hourly_distinct_names_approx(spark, small_dir).join(exact, "hour_start")
    for r in got.collect():
        assert abs(r["n_names_est"] - r["exact"]) <= 0.02 * r["exact"] + 1e-9


def test_random_tags_uniform_and_stable(spark):
    df = spark.range(20_000).select(F.col("id").alias("kafka_offset"), F.lit("T").alias("topic"),
                                    F.lit(0).alias("kafka_partition"))
    from panefold.functions.random_tags import uniform_int
    tags = df.select(uniform_int(0, 10, 7, F.col("topic"), F.col("kafka_partition"), F.col("kafka_offset")).alias("b"))
    counts = pd.Series([r["b"] for r in tags.collect()]).value_counts(normalize=True)
    assert set(counts.index) == set(range(10))
    assert (abs(counts - 0.1) <= 0.01).all()
    again = df.repartition(7).select(uniform_int(0, 10, 7, F.col("topic"), F.col("kafka_partition"),
                                                 F.col("kafka_offset")).alias("b"))
    assert sorted(r["b"] for r in again.collect()) == sorted(r["b"] for r in tags.collect())
    fixed = df.select(uniform_int(5, 6, 7, F.col("kafka_offset")).alias("b")).distinct().collect()
    assert [r["b"] for r in fixed] == [5]
