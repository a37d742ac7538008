"""Routing rows to outputs: topic picked from content, key-stable partitions
and writers, and message serialization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F


def route_by_value(df: DataFrame, column: str, routes: Mapping[str, str], default_topic: str,
                   output: str = "topic") -> DataFrame:
    """Add the topic of each row: the route of an exactly equal value, else the default.

    A default is required, so no row leaves without a topic.
    """
    if not default_topic:
        raise ValueError("a default topic is required")
    topic = F.lit(default_topic)
    for value, target in reversed(list(routes.items())):
        topic = F.when(F.col(column) == F.lit(value), F.lit(target)).otherwise(topic)
    return df.withColumn(output, topic)


def stable_slot(key: Column, n: int) -> Column:
    """A slot in ``[0, n)`` that depends only on the key (Murmur3, as Spark's hash partitioner)."""
    return F.pmod(F.hash(key), F.lit(n)).cast("int")


def to_writers(df: DataFrame, key: str, n: int, order: Sequence[str], output: str = "writer") -> DataFrame:
    """Send every row of a key to the same one of ``n`` writers, each receiving its rows in ``order``.

    Rows are hash-partitioned on the key into exactly ``n`` partitions and
    sorted within each partition, so partition ``i`` is writer ``i``'s input.
    """
    routed = df.repartition(n, F.col(key)).sortWithinPartitions(*order)
    return routed.withColumn(output, F.spark_partition_id())


def json_message(fields: Mapping[str, Column]) -> Column:
    """UTF-8 JSON text of the given fields (null fields are left out)."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]))
