"""Streaming inputs.

All message sources produce the same columns as the stored captures:
``topic, kafka_partition, kafka_offset, broker_ts, msg_key, value``, so a
job written for one runs on the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panefold.sources.tables import accept_repeated_keys

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare(spark: SparkSession) -> None:
    """Settings that a stream's query takes over when it starts: its state lies on disk, so that it may outgrow memory."""
    accept_repeated_keys(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def stored_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored table ``<data_dir>/<name>.parquet``, a file or a folder of part files, and part files that
    arrive later; progress is kept in the query checkpoint."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    prepare(spark)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream reads folders only; as a pattern, the path may also be a single file.
    return reader.parquet(path[:-1] + "[t]")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of a folder in the order they appear."""
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, brokers: str, *, topics: str | None = None, pattern: str | None = None,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Messages of a Kafka subscription as captured-message columns.

    Give ``topics`` (comma separated) or ``pattern`` (a whole-name regex, see
    :func:`panefold.operators.records.whole_topic_pattern`). Positions are
    resumed from the query checkpoint on restart, so ``starting_offsets``
    only applies to the first run. Needs the Kafka connector on the classpath.
    """
    prepare(spark)
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers) \
        .option("startingOffsets", starting_offsets)
    if pattern:
        reader = reader.option("subscribePattern", pattern)
    elif topics:
        reader = reader.option("subscribe", topics)
    else:
        raise ValueError("give topics or pattern")
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("broker_ts"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


def line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Newline-delimited text files as a stream of ``value`` lines."""
    return spark.readStream.text(folder)
