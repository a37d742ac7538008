"""Read the saved keyed state of a stream query, read-only.

Spark's state data source opens a query checkpoint as a table of ``key``
and ``value`` structs per stateful operator; nothing in the checkpoint is
changed. The operator is found by name through the checkpoint's state
metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def state_operators(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Stateful operators of a checkpoint: id, name, partitions and batch range."""
    return spark.read.format("state-metadata").load(checkpoint)


def read_keyed_state(spark: SparkSession, checkpoint: str, operator_name: str = "stateStoreSave",
                     batch_id: int | None = None) -> DataFrame:
    """The key and value fields of one stateful operator's saved state.

    ``stateStoreSave`` is the state of a streaming aggregation; ``dedupe`` that
    of a de-duplication. ``batch_id`` picks an older snapshot.
    """
    ops = state_operators(spark, checkpoint).filter(F.col("operatorName") == operator_name) \
        .select("operatorId").collect()
    if not ops:
        raise ValueError(f"no {operator_name} state in {checkpoint}")
    reader = spark.read.format("statestore").option("operatorId", ops[0]["operatorId"])
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    state = reader.load(checkpoint)
    return state.select("key.*", "value.*")
