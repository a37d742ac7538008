"""Idempotent and retried output for micro-batches.

Spark re-runs a micro-batch after a failure with the same ``batch_id``.
The sinks here make that harmless:

* every attempt writes to a fresh folder ``<out>/data/batch_id=N/attempt=U``;
* a commit row ``(batch_id, attempt)`` is appended to ``<out>/commits`` only
  after the data is written;
* a batch that already has a commit row is skipped;
* readers see only committed attempts, so a half-written attempt is never read.

Nothing is deleted or overwritten, so a replay can only add an unread
attempt, never lose or double rows.
"""

from __future__ import annotations

import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException


COMMIT_SCHEMA = StructType([StructField("batch_id", LongType(), False), StructField("attempt", StringType(), False)])


def _commits(spark: SparkSession, out_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{out_dir}/commits")
    except AnalysisException:
        return None


def has_commits(spark: SparkSession, out_dir: str) -> bool:
    """True once any batch has been committed under ``out_dir``."""
    return _commits(spark, out_dir) is not None


def is_committed(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    commits = _commits(spark, out_dir)
    return commits is not None and commits.filter(F.col("batch_id") == batch_id).limit(1).count() > 0


def write_batch_once(batch: DataFrame, batch_id: int, out_dir: str, partition_by: Sequence[str] = ()) -> bool:
    """Write a micro-batch exactly once; returns False when it was already committed."""
    spark = batch.sparkSession
    if is_committed(spark, out_dir, batch_id):
        return False
    attempt = uuid.uuid4().hex
    writer = batch.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{out_dir}/data/batch_id={batch_id}/attempt={attempt}")
    spark.createDataFrame([(int(batch_id), attempt)], COMMIT_SCHEMA).write.mode("append").parquet(f"{out_dir}/commits")
    return True


def read_committed(spark: SparkSession, out_dir: str, schema: StructType | None = None) -> DataFrame:
    """All committed rows, with their ``batch_id`` (first committed attempt per batch)."""
    commits = _commits(spark, out_dir)
    if commits is None:
        if schema is None:
            raise FileNotFoundError(f"nothing committed under {out_dir}")
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    first = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType(schema.fields + COMMIT_SCHEMA.fields))
    data = reader.option("basePath", f"{out_dir}/data").parquet(f"{out_dir}/data")
    return data.join(first, on=["batch_id", "attempt"], how="inner").drop("attempt")


def read_latest_version(spark: SparkSession, out_dir: str, schema: StructType | None = None,
                        before: int | None = None) -> DataFrame | None:
    """The rows of the highest committed batch (below ``before`` when given): for
    sinks that write a whole new version per batch. Only that version's folder is
    listed and read, so that the cost does not grow with the versions before it."""
    commits = _commits(spark, out_dir)
    if commits is None:
        return None
    if before is not None:
        commits = commits.filter(F.col("batch_id") < before)
    top = commits.orderBy(F.col("batch_id").desc(), "attempt").first()
    if top is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{out_dir}/data/batch_id={top['batch_id']}/attempt={top['attempt']}")


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str = "batch_id") -> DataFrame:
    """For sinks that append per-batch updates: the newest row of each key."""
    other = [c for c in rows.columns if c not in keys and c != version]
    pick = F.max_by(F.struct(*other), F.col(version)).alias("_v")
    return rows.groupBy(*keys).agg(pick).select(*keys, "_v.*")


# ---------------------------------------------------------------- retried delivery

Sender = Callable[[pd.DataFrame], pd.Series]


class RetryingDelivery:
    """Deliver rows to an external receiver, keeping failures for the next batch.

    For batch ``N`` the pending rows left by batch ``N-1`` are sent first,
    then the new rows. ``sender`` gets a pandas frame (with an ``attempts``
    column counting this attempt) inside Arrow-batched tasks and returns one
    boolean per row. All rows are written to one table with a ``delivered``
    column and a single commit: the refused ones are the pending rows of the
    next batch, the others the delivery log. A committed batch is never sent
    again and no row is lost. A batch that fails before its commit is sent
    again when it is replayed (at least once), so receivers should ignore
    repeats by the message coordinates.
    """

    #: Resend rounds that fit between two batches of the stream.
    ROUNDS = 1 << 20

    def __init__(self, sender: Sender, out_dir: str, schema: StructType):
        self.sender = sender
        self.out_dir = out_dir
        self.schema = schema
        self.sent_schema = StructType([*schema.fields, StructField("attempts", IntegerType(), True),
                                       StructField("delivered", BooleanType(), True)])

    def _pending(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        last = read_latest_version(spark, self.out_dir, self.sent_schema, before)
        if last is None:
            last = spark.createDataFrame([], self.sent_schema)
        return last.filter(~F.col("delivered")).drop("delivered")

    def _send(self, new: DataFrame, version: int) -> None:
        spark = new.sparkSession
        if is_committed(spark, self.out_dir, version):
            return
        rows = new.select(*[F.col(f.name) for f in self.schema.fields]).withColumn("attempts", F.lit(0))
        sender = self.sender

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                pdf = pdf.assign(attempts=pdf["attempts"] + 1)
                yield pdf.assign(delivered=sender(pdf).astype(bool).values)

        todo = self._pending(spark, before=version).unionByName(rows)
        write_batch_once(todo.mapInPandas(send, self.sent_schema), version, self.out_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._send(batch, batch_id * self.ROUNDS)

    def pending_count(self, spark: SparkSession) -> int:
        return self._pending(spark).count()

    def drain(self, spark: SparkSession, max_rounds: int | None = None, first_wait_s: float = 0.1,
              longest_wait_s: float = 60.0) -> None:
        """Resend pending rows until none is left, with a growing wait between rounds.

        Rounds are numbered between the stream's batches, which may go on afterwards. With ``max_rounds``, raises when
        rows are still pending after so many; rows are never dropped.
        """
        rounds, wait = 0, first_wait_s
        while self.pending_count(spark) > 0:
            if max_rounds is not None and rounds >= max_rounds:
                raise RuntimeError("receiver keeps refusing rows; they stay pending")
            if rounds:
                time.sleep(wait)
                wait = min(2 * wait, longest_wait_s)
            last = _commits(spark, self.out_dir).agg(F.max("batch_id")).first()[0]
            self._send(spark.createDataFrame([], self.schema), last + 1)
            rounds += 1

    def delivered(self, spark: SparkSession) -> DataFrame:
        return read_committed(spark, self.out_dir, self.sent_schema).filter("delivered").drop("batch_id", "delivered")


# ---------------------------------------------------------------- per-key push

class Connection:
    """What a push sink needs from a connection: ``send`` raises ``ConnectionError`` when it drops."""

    def send(self, row: dict) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


def push_per_key(df: DataFrame, key: str, order: Sequence[str], connect: Callable[[str], Connection], *,
                 max_failures: int | None = None, longest_wait_s: float = 60.0) -> DataFrame:
    """Push rows over one long-lived connection per key, in ``order`` within a key.

    Rows are hash-partitioned by key and sorted, so each key is served by one
    task. A row first joins its key's backlog; the backlog is sent in order,
    and a dropped connection is reopened before retrying, so backlog rows go
    first, with a growing wait between attempts. With ``max_failures``, more
    drops in a row fail the task (and the job) instead of losing rows. A key's
    connection is closed once its rows are sent. Returns one receipt per delivered row with
    ``delivery_no``, its position among the key's deliveries.

    Delivery is at least once: a task lost midway is run again and resends
    its rows from the start, so receivers should ignore repeats by the
    message coordinates.
    """
    routed = df.repartition(F.col(key)).sortWithinPartitions(key, *order)
    out_schema = StructType(df.schema.fields + [StructField("delivery_no", LongType(), False)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conns: dict = {}
        counts: dict = {}
        backlog: dict = {}
        for pdf in batches:
            receipts = []
            for row in pdf.to_dict("records"):
                k = row[key]
                for other in [c for c in conns if c != k]:
                    conns.pop(other).close()
                    counts.pop(other, None), backlog.pop(other, None)
                q = backlog.setdefault(k, deque())
                q.append(row)
                failures = 0
                while q:
                    if k not in conns:
                        conns[k] = connect(k)
                    try:
                        conns[k].send(q[0])
                    except ConnectionError:
                        failures += 1
                        conns.pop(k).close()
                        if max_failures is not None and failures > max_failures:
                            raise
                        if failures > 1:
                            time.sleep(min(0.05 * 2 ** min(failures, 20), longest_wait_s))
                        continue
                    failures = 0
                    sent = q.popleft()
                    counts[k] = counts.get(k, 0) + 1
                    receipts.append({**sent, "delivery_no": counts[k]})
            if receipts:
                yield pd.DataFrame.from_records(receipts, columns=[f.name for f in out_schema.fields])
        for c in conns.values():
            c.close()

    return routed.mapInPandas(run, out_schema)


# ---------------------------------------------------------------- routed topics

def write_routed(df: DataFrame, brokers: str, checkpoint: str | None = None):
    """Write rows with ``topic`` and ``value`` columns to Kafka; each row goes to its own topic.

    Batch frames are written at once; streaming frames return the started
    query. Needs the Kafka connector on the classpath.
    """
    out = df.select("topic", F.col("value").cast("binary").alias("value"))
    if df.isStreaming:
        return out.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers) \
            .option("checkpointLocation", checkpoint).start()
    out.write.format("kafka").option("kafka.bootstrap.servers", brokers).save()
    return None


# ---------------------------------------------------------------- results and lines

def write_results(df: DataFrame, out_dir: str, checkpoint: str | None = None, fmt: str = "parquet"):
    """Write result rows to a folder: at once for a batch frame; as an append
    stream (exactly once through the file sink's log) for a streaming frame."""
    if df.isStreaming:
        return df.writeStream.format(fmt).option("path", out_dir).option("checkpointLocation", checkpoint) \
            .outputMode("append")
    df.write.mode("append").format(fmt).save(out_dir)
    return None


def send_lines(df: DataFrame, value: str, connect: Callable[[], "Connection"]) -> None:
    """Send every line of a batch frame over one connection per partition (a
    socket or similar peer given by ``connect``)."""
    def run(rows) -> None:
        conn = connect()
        try:
            for row in rows:
                conn.send({value: row[value]})
        finally:
            conn.close()

    df.select(value).foreachPartition(run)
