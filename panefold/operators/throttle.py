"""Notices that are at least a given time apart, per key.

Whether a record gives a notice depends on the notice before it, so a key's times must be walked in order. The walk sees no
records, only one sorted array of times per key and slice of time, made by as many tasks as there are slices; it finds the
next notice in an array by binary search. The records are then assigned to their notices slice by slice, so that no task
gathers the records of a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from panefold.sources.tables import MESSAGE_KEYS


def _spans(times: DataFrame, key: str, wait_us: int) -> DataFrame:
    """For each key and slice, the last notice before it and the one inside it; a slice of ``wait_us`` holds one at most."""
    out = times.select(key, "_slice", F.lit(None).cast("long").alias("_before"), F.lit(None).cast("long").alias("_inside")).schema
    schema = to_arrow_schema(out)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = last = None
        for batch in batches:
            before, inside = [], []
            for value, moments in zip(batch.column(key).to_pylist(), batch.column("_times")):
                if value != present:
                    present, last = value, None
                moments = moments.values.to_numpy()
                place = 0 if last is None else np.searchsorted(moments, last + wait_us)
                before.append(last)
                inside.append(int(moments[place]) if place < len(moments) else None)
                last = last if inside[-1] is None else inside[-1]
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("_slice"), pa.array(before, pa.int64()),
                                              pa.array(inside, pa.int64())], schema=schema)

    return times.repartition(key).sortWithinPartitions(key, "_slice").mapInArrow(walk, out)


def notices(records: DataFrame, last: DataFrame, key: str, wait_us: int) -> DataFrame:
    """A row per notice: its record's coordinates, ``key`` and ``sent_us``; ``n_held``, the records held back after it; and
    ``money_sum`` of them all.

    A record gives a notice if it is the first of its key or comes ``wait_us`` or more after the last notice. ``records`` have
    their coordinates, a key that is not null, ``sent_us`` and ``money``. ``last`` has each key's last notice so far, if any,
    in the form of the result; it is returned with its new totals.
    """
    rows = records.select(*MESSAGE_KEYS, key, "sent_us", "money", (F.col("sent_us") - F.pmod("sent_us", F.lit(wait_us))).alias("_slice"))
    times = rows.groupBy(key, "_slice").agg(F.sort_array(F.collect_set("sent_us")).alias("_times"))
    # The last notice so far comes first, as nulls do.
    start = last.select(key, F.lit(None).cast("long").alias("_slice"), F.array("sent_us").alias("_times"))
    spans = _spans(times.unionByName(start), key, wait_us).filter("_slice is not null")
    notice = F.when(F.col("sent_us") >= F.col("_inside"), F.col("_inside")).otherwise(F.col("_before"))
    placed = rows.join(spans.hint("merge"), [key, "_slice"]).select(
        key, notice.alias("_notice"), F.lit(True).alias("_is_new"), "sent_us", *MESSAGE_KEYS, F.lit(1).cast("long").alias("_n"), "money")
    known = last.select(key, F.col("sent_us").alias("_notice"), F.lit(False).alias("_is_new"), "sent_us", *MESSAGE_KEYS,
                        (F.col("n_held") + 1).alias("_n"), F.col("money_sum").alias("money"))
    found = placed.unionByName(known).groupBy(key, "_notice").agg(
        F.min(F.struct("_is_new", "sent_us", *MESSAGE_KEYS)).alias("_first"), (F.sum("_n") - 1).alias("n_held"),
        F.sum("money").alias("money_sum"))
    return found.select(*[f"_first.{c}" for c in MESSAGE_KEYS], key, "_first.sent_us", "n_held", "money_sum")
