"""Stored captures: one parquet table per input, read with column pruning.

Captured message logs may hold redeliveries: rows equal in their coordinates
are copies of one message, so ``distinct_messages`` keeps one of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_KEYS = ["topic", "kafka_partition", "kafka_offset"]


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key; the last value counts. Spark rejects such objects otherwise."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes unused columns and pushes filters."""
    accept_repeated_keys(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_messages(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per message coordinate.

    Copies are equal in every column, so any survivor is correct. The
    aggregate is partial on the map side, so a hot coordinate never reaches
    a reducer more than once per map task.
    """
    return df.dropDuplicates(keys or MESSAGE_KEYS)
