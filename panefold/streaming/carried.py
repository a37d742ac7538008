"""Running results per key in a stream, carried from one micro-batch to the next in a table with a row per key.

A micro-batch starts from the rows that the table holds for its keys, as if they had arrived before all others. The
bucketed scan then treats both alike, so that the records of a hot key are spread over tasks and never gathered in the
state of one. The batch's results are written first, and then what it leaves in the table. Each step is skipped if it was
committed before, so a batch that is replayed after a failure between or after them changes nothing.

Micro-batches follow arrival order; a null key is a key like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.streaming import DataStreamWriter

from panefold.operators import enrich, scan, throttle
from panefold.operators.records import ARRIVAL_ORDER
from panefold.session import replanned, reuse
from panefold.sources.tables import MESSAGE_KEYS
from panefold.streaming import sinks
from panefold.streaming.result_table import ResultTable


def _table(records: DataFrame, folder: str, key: str, more: str) -> ResultTable:
    return ResultTable(f"{folder}/held", [key], f"`{key}` {records.schema[key].dataType.simpleString()}, {more}")


def _held_for(table: ResultTable, rows: DataFrame, key: str) -> DataFrame:
    """What the table holds for the keys of ``rows``."""
    keys = rows.select(F.col(key).alias("_key")).distinct()
    return table.rows(rows.sparkSession).join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def running_counts(records: DataFrame, key: str, order: Sequence[str], bucket: Column, folder: str, checkpoint: str) -> DataStreamWriter:
    """Append every record to ``<folder>/out`` with ``n``, the number of its key's records so far, itself included.

    ``bucket`` is the scan bucket of a record (see :mod:`panefold.operators.scan`); it does not decrease along ``order``.
    """
    table = _table(records, folder, key, "n long")

    def count(batch: DataFrame, batch_id: int) -> None:
        rows = reuse(batch)
        with replanned(rows.sparkSession):
            start = _held_for(table, rows, key).select(key, F.col("n").alias("_step"))
            steps = rows.withColumn("_step", F.lit(1).cast("long")).withColumn("_is_new", F.lit(True))
            counted = scan.running(steps.unionByName(start, allowMissingColumns=True), keys=[key], order=order, bucket=bucket,
                                   specs=[("n", "sum", "_step")])
            sinks.write_batch_once(counted.filter("_is_new").drop("_step", "_is_new"), batch_id, f"{folder}/out")
            table.revise(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")), batch_id,
                         lambda held, new: held.unionByName(new).groupBy(key).agg(F.sum("n").alias("n")))

    return records.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)


def with_latest_side(records: DataFrame, is_side: Column, key: str, fields: Sequence[str], folder: str, checkpoint: str,
                     prefix: str = "side_") -> DataStreamWriter:
    """Append every main record to ``<folder>/out`` with the ``fields`` of the side record of its key that arrived last
    before it, all null if there was none.

    ``is_side`` tells side records from main ones in the one stream that carries both.
    """
    types = ", ".join(f"`{f}` {records.schema[f].dataType.simpleString()}" for f in fields)
    table = _table(records, folder, key, types)

    def look_up(batch: DataFrame, batch_id: int) -> None:
        rows = reuse(batch.withColumn("_is_side", is_side))
        with replanned(rows.sparkSession):
            main, side = rows.filter("not _is_side").drop("_is_side"), rows.filter("_is_side")
            known = (side.select(key, *ARRIVAL_ORDER, "arrival_ms", *fields)
                     .unionByName(_held_for(table, main, key), allowMissingColumns=True))
            sinks.write_batch_once(enrich.as_of_lookup(main, known, key, fields, prefix), batch_id, f"{folder}/out")
            table.revise(enrich.latest_per_key(side, key, fields), batch_id, table.replace)

    return records.writeStream.foreachBatch(look_up).option("checkpointLocation", checkpoint)


def throttled_notices(records: DataFrame, key: str, wait_us: int, folder: str, checkpoint: str) -> DataStreamWriter:
    """Append the notices of :func:`panefold.operators.throttle.notices` to ``folder``. A key's last notice is appended again
    with its new totals when a later batch has more records of the key."""
    fields = [*MESSAGE_KEYS, "sent_us"]
    types = ", ".join(f"`{f}` {records.schema[f].dataType.simpleString()}" for f in fields)
    table = _table(records, folder, key, f"{types}, n_held long, money_sum long")

    def send(batch: DataFrame, batch_id: int) -> None:
        rows = reuse(batch)
        with replanned(rows.sparkSession):
            sent = reuse(throttle.notices(rows, _held_for(table, rows, key), key, wait_us))
            sinks.write_batch_once(sent, batch_id, folder)
            table.revise(enrich.latest_per_key(sent, key, [*fields, "n_held", "money_sum"], ["sent_us"]), batch_id, table.replace)

    return records.writeStream.foreachBatch(send).option("checkpointLocation", checkpoint)
