"""Stream jobs. Each builder takes a streaming DataFrame and output folders
and returns a configured ``DataStreamWriter``; :func:`run_to_end` drives it
over everything available and stops. Progress and state live in the
checkpoint folder, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from panefold.session import replanned, reuse
from panefold.sources.tables import MESSAGE_KEYS
from panefold.streaming import sinks
from panefold.streaming.result_table import ResultTable


def run_to_end(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now, then stop; raises on failure, and after ``timeout_s`` if one is given."""
    query = writer.trigger(availableNow=True).start()
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def dedupe_messages(messages: DataFrame, within: str | None = None) -> DataFrame:
    """Drop redelivered copies of a message across micro-batches.

    Without ``within`` every coordinate seen is kept in state. With a delay
    such as ``"1 hour"``, copies are only recognised within that much broker
    time, and state older than the watermark is evicted.
    """
    if within is None:
        return messages.dropDuplicates(MESSAGE_KEYS)
    return messages.withWatermark("broker_ts", within).dropDuplicatesWithinWatermark(MESSAGE_KEYS)


def line_echo(lines: DataFrame, out_dir: str, checkpoint: str) -> DataStreamWriter:
    """Write every line unchanged to a folder. The file sink records each
    committed batch in its log, so a restart neither loses nor repeats lines."""
    return lines.writeStream.format("parquet").option("path", out_dir) \
        .option("checkpointLocation", checkpoint).outputMode("append")


def exactly_once_messages(messages: DataFrame, out_dir: str, checkpoint: str,
                          dedupe_within: str | None = None) -> DataStreamWriter:
    """Land each distinct message once in ``out_dir`` (see :mod:`panefold.streaming.sinks`)."""
    unique = dedupe_messages(messages, dedupe_within)
    return unique.writeStream.foreachBatch(lambda b, i: sinks.write_batch_once(b, i, out_dir)) \
        .option("checkpointLocation", checkpoint)


def _updates_sink(out_dir: str):
    return lambda b, i: sinks.write_batch_once(b, i, out_dir)


def distinct_values(messages: DataFrame, topic: str, out_dir: str, checkpoint: str,
                    interval: str = "60 seconds") -> DataStreamWriter:
    """Distinct message values of one topic with the number of distinct messages
    carrying each, in keyed state checkpointed every ``interval``. Each batch
    appends the values it changed; :func:`latest_rows` reads the current set."""
    m = dedupe_messages(messages.filter((F.col("topic") == topic) & F.col("value").isNotNull()))
    counts = m.groupBy("value").agg(F.count(F.lit(1)).alias("n_messages"))
    return counts.writeStream.outputMode("update").foreachBatch(_updates_sink(out_dir)) \
        .option("checkpointLocation", checkpoint).trigger(processingTime=interval)


def partition_progress(messages: DataFrame, topic: str, out_dir: str, checkpoint: str) -> DataStreamWriter:
    """What has been read per partition of one topic: distinct offsets, first and
    last offset and the last broker time."""
    m = dedupe_messages(messages.filter(F.col("topic") == topic))
    per_part = m.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"), F.max("broker_ts").alias("last_broker_ts"))
    return per_part.writeStream.outputMode("update").foreachBatch(_updates_sink(out_dir)) \
        .option("checkpointLocation", checkpoint)


def latest_rows(spark, out_dir: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Current rows of an update sink: the newest committed row per key."""
    return sinks.latest_per_key(sinks.read_committed(spark, out_dir, schema), keys)


def key_counts(records: DataFrame, key: str, out_dir: str, checkpoint: str) -> DataStreamWriter:
    """Per-key counter in keyed state (the state a lookup can later open read-only)."""
    counts = records.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.writeStream.outputMode("update").foreachBatch(_updates_sink(out_dir)) \
        .option("checkpointLocation", checkpoint)


def seen_before(records: DataFrame, key: str, order: Sequence[str], out_dir: str, checkpoint: str) -> DataStreamWriter:
    """Mark each record whether its key appeared before.

    The first record of a key, in ``order``, is the only one not seen before. Within a micro-batch it is a minimum per
    key, combined before the shuffle, so that no key's records are gathered; earlier batches' keys are kept in a table of
    their own, one row each. A batch adds its keys to it after its output, so that a replay marks the same records.
    Micro-batches follow arrival order.
    """
    seen = ResultTable(f"{out_dir}/seen", [key], f"`{key}` {records.schema[key].dataType.simpleString()}")

    def mark(batch: DataFrame, batch_id: int) -> None:
        rows = reuse(batch.withColumn("_at", F.struct(*order)))
        with replanned(rows.sparkSession):
            first = rows.groupBy(key).agg(F.min("_at").alias("_first"))
            known = seen.rows(batch.sparkSession).select(F.col(key).alias("_known"))
            first = reuse(first.join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti").select(F.col(key).alias("_key"), "_first"))
            marked = rows.join(first, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_at") == F.col("_first")), "left")
            sinks.write_batch_once(marked.withColumn("seen_before", F.col("_first").isNull()).drop("_at", "_key", "_first"),
                                   batch_id, out_dir)
            seen.revise(first.select(F.col("_key").alias(key)), batch_id, lambda held, new: held.unionByName(new))

    return records.writeStream.foreachBatch(mark).option("checkpointLocation", checkpoint)


def mirror_merge(changes: DataFrame, key: str, order: Sequence[str], fields: Sequence[str], out_dir: str,
                 checkpoint: str, n_buckets: int = 64) -> DataStreamWriter:
    """Keep a mirror of current rows by merging each micro-batch of changes.

    The mirror keeps, per key, the image and log position of the last change
    applied (deletes as tombstones, so an older change can never bring a row
    back). It is split into ``n_buckets`` hash buckets of the key. A batch
    takes the latest version of the buckets its changes touch, merges (the
    later log position wins), writes new versions of those buckets only and
    records them in a version index; untouched buckets keep their versions.
    So a batch costs what its buckets hold, not the whole mirror. The index
    commit is the batch commit: a replayed batch is skipped.
    """
    order = list(order)
    cols = [key, "op", *order, *fields]
    data_dir, index_dir = f"{out_dir}/buckets", f"{out_dir}/index"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if sinks.is_committed(spark, index_dir, batch_id):
            return
        rows = batch.select(*cols).withColumn("_bucket", F.pmod(F.hash(F.col(key)), F.lit(n_buckets)))
        touched = [r["_bucket"] for r in rows.select("_bucket").distinct().collect()]
        prev = _bucket_versions(spark, data_dir, index_dir, before=batch_id)
        if prev is not None:
            rows = prev.filter(F.col("_bucket").isin(touched)).select(*rows.columns).unionByName(rows)
        pick = F.max_by(F.struct(*[F.col(c) for c in cols if c != key]), F.struct(*[F.col(c) for c in order]))
        merged = rows.groupBy(key, "_bucket").agg(pick.alias("_m")).select(key, "_bucket", "_m.*")
        # One file per touched bucket.
        merged = merged.repartition(F.col("_bucket"))
        sinks.write_batch_once(merged, batch_id, data_dir, partition_by=["_bucket"])
        index = spark.createDataFrame([(int(b),) for b in touched], "_bucket int")
        sinks.write_batch_once(index, batch_id, index_dir)

    return changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)


def _bucket_versions(spark, data_dir: str, index_dir: str, before: int | None = None) -> DataFrame | None:
    """Rows of the latest committed version of every bucket (below ``before`` when given)."""
    if not sinks.has_commits(spark, index_dir):
        return None
    index = sinks.read_committed(spark, index_dir)
    if before is not None:
        index = index.filter(F.col("batch_id") < before)
    latest = index.groupBy("_bucket").agg(F.max("batch_id").alias("batch_id"))
    data = sinks.read_committed(spark, data_dir)
    return data.join(latest, on=["_bucket", "batch_id"], how="inner").drop("batch_id")


def read_mirror(spark, out_dir: str) -> DataFrame | None:
    """Live rows of the mirror: latest version of every bucket, tombstones removed."""
    latest = _bucket_versions(spark, f"{out_dir}/buckets", f"{out_dir}/index")
    return None if latest is None else latest.filter(F.col("op") != "d").drop("_bucket")


def shard_history(records: DataFrame, n_shards: int, out_dir: str, checkpoint: str) -> DataStreamWriter:
    """Append every record once to the history of one of ``n_shards`` shards.

    A shard is a partition of the history table, so any number of tasks can
    restore the union by reading it; a replayed batch is skipped.
    """
    unique = dedupe_messages(records)
    sharded = unique.withColumn("shard", F.pmod(F.hash(*[F.col(c) for c in MESSAGE_KEYS]), F.lit(n_shards)).cast("int"))
    return sharded.writeStream.foreachBatch(_updates_sink(out_dir)).option("checkpointLocation", checkpoint)


def change_capture(changes: DataFrame, out_dir: str, checkpoint: str) -> DataStreamWriter:
    """Append typed changes to a table, once per micro-batch; readers order them by log position."""
    return changes.writeStream.foreachBatch(_updates_sink(out_dir)).option("checkpointLocation", checkpoint)
