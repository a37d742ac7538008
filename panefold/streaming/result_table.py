"""A table of results with one row per key, which later batches correct.

The rows lie in hash buckets of their key. A batch reads the buckets that its keys fall into, merges, and writes new
files for those buckets only; an index row per bucket, committed last, names the files that count. A replayed batch
finds its number in the index and changes nothing, and a reader never sees half a batch. The table doubles its buckets
when they outgrow ``rows_per_bucket``, so that a batch's tasks stay small however large the table becomes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from panefold.session import reuse
from panefold.streaming import sinks

_INDEX = "bucket int, buckets int, n_rows long, path string"


class ResultTable:
    """Results under ``folder``, keyed by ``key``, with the columns of the DDL string ``schema``."""

    def __init__(self, folder: str, key: Sequence[str], schema: str, first_buckets: int = 8, rows_per_bucket: int = 1_000_000):
        self.folder, self.key, self.schema = folder, list(key), schema
        self.first_buckets, self.rows_per_bucket = first_buckets, rows_per_bucket

    def _held(self, spark: SparkSession) -> list[Row]:
        """The index rows that count: the latest of each bucket, since the table last grew."""
        if not sinks.has_commits(spark, f"{self.folder}/index"):
            return []
        index = sinks.read_committed(spark, f"{self.folder}/index")
        latest = index.groupBy("buckets", "bucket").agg(F.max_by(F.struct("n_rows", "path"), "batch_id").alias("at")).collect()
        buckets = max(r.buckets for r in latest)
        return [Row(bucket=r.bucket, buckets=buckets, n_rows=r["at"].n_rows, path=r["at"].path) for r in latest if r.buckets == buckets]

    def _read(self, spark: SparkSession, held: list[Row]) -> DataFrame:
        paths = [f"{r.path}/_bucket={r.bucket}" for r in held if r.n_rows]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The table as of the last committed batch."""
        return self._read(spark, self._held(spark))

    def revise(self, changes: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Apply a batch. ``merge(held, changes)`` gets the present rows of all buckets that hold a key of ``changes``,
        rows of other keys included, and returns what these buckets hold from now on."""
        spark = changes.sparkSession
        if sinks.is_committed(spark, f"{self.folder}/index", batch_id):
            return
        changes, held = reuse(changes), self._held(spark)
        before = held[0].buckets if held else self.first_buckets
        buckets = before
        while sum(r.n_rows for r in held) > buckets * self.rows_per_bucket:
            buckets *= 2
        bucket = lambda n: F.pmod(F.hash(*self.key), F.lit(n)).cast("int")
        touched = set(range(before))
        if buckets == before:
            touched = {r[0] for r in changes.select(bucket(buckets)).distinct().collect()}
        if not touched:
            return
        merged = merge(self._read(spark, [r for r in held if r.bucket in touched]), changes)
        path = f"{self.folder}/data/{uuid.uuid4().hex}"
        (merged.select(*spark.createDataFrame([], self.schema).columns).withColumn("_bucket", bucket(buckets))
         .repartition("_bucket").write.partitionBy("_bucket").parquet(path))
        counts = spark.read.schema(f"{self.schema}, _bucket int").parquet(path).groupBy("_bucket").count().collect()
        sizes = {r["_bucket"]: r["count"] for r in counts}
        written = touched if buckets == before else range(buckets)
        index = [(k, buckets, sizes.get(k, 0), path) for k in written]
        sinks.write_batch_once(spark.createDataFrame(index, _INDEX).coalesce(1), batch_id, f"{self.folder}/index")

    def put(self, rows: DataFrame) -> None:
        """Insert or replace whole rows. Rows that the table holds already are not written again, so that repeating a
        call leaves its files as they are."""
        spark = rows.sparkSession
        new = reuse(rows.exceptAll(self.rows(spark)))
        if new.isEmpty():
            return
        folder = f"{self.folder}/index"
        last = sinks.read_committed(spark, folder).agg(F.max("batch_id")).first()[0] if sinks.has_commits(spark, folder) else -1
        self.revise(new, last + 1, self.replace)

    def replace(self, held: DataFrame, new: DataFrame) -> DataFrame:
        """The ``merge`` that inserts or replaces whole rows."""
        keys = new.select(*[F.col(c).alias(f"_{c}") for c in self.key])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in self.key]
        return held.join(keys, same, "left_anti").unionByName(new)
