"""Output-side jobs over valid main trade records: keyed parallel writers,
keyed JSON messages and asynchronous per-record calls.

Each job takes ``(spark, data_dir)`` and returns the rows as the sink would
receive them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from panefold.operators import routing, userfns
from panefold.operators.records import ARRIVAL_ORDER, MAIN_TOPIC, main_people
from panefold.sources.tables import MESSAGE_KEYS, read_table


def _named_main(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = main_people(read_table(spark, data_dir, "trade_messages"), MAIN_TOPIC)
    return recs.filter(F.col("name").isNotNull())


def keyed_parallel_write_job(spark: SparkSession, data_dir: str, n_writers: int = 2) -> DataFrame:
    """Every record of a name goes to the same one of ``n_writers`` writers, in arrival order.

    Partition ``i`` of the result is writer ``i``'s input, sorted by arrival.
    """
    recs = _named_main(spark, data_dir)
    routed = routing.to_writers(recs, "name", n_writers, ARRIVAL_ORDER)
    return routed.select(*MESSAGE_KEYS, "name", "writer")


def json_keyed_write_job(spark: SparkSession, data_dir: str, n_partitions: int = 4) -> DataFrame:
    """Valid records as UTF-8 JSON messages keyed by name, each name on one fixed partition."""
    recs = _named_main(spark, data_dir)
    value = routing.json_message({"name": F.col("name"), "age": F.col("age"), "sex": F.col("sex"),
                                  "className": F.col("class_name"), "money": F.col("money"),
                                  "ts": F.col("ts_ms")})
    return recs.select(*MESSAGE_KEYS, F.col("name").alias("out_key"),
                       routing.stable_slot(F.col("name"), n_partitions).alias("out_partition"),
                       value.alias("out_value"))


def async_echo_job(spark: SparkSession, data_dir: str, max_in_flight: int = 64,
                   timeout_s: float = 1_000.0) -> DataFrame:
    """Each named main record passed through an asynchronous echo call, unordered."""
    recs = _named_main(spark, data_dir).select(*MESSAGE_KEYS, "name", "money", "ts_ms")
    return userfns.async_map(recs, userfns.echo, recs.schema, max_in_flight=max_in_flight, timeout_s=timeout_s)
