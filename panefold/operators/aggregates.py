"""Aggregates written by the caller, over runs of records in order.

An :class:`Aggregate` starts empty, adds records, merges with what follows it and gives a result. Records are added up
in parts, each a slice of a key's time, and the parts are then merged in order; so a hot key's records are spread over
as many tasks as it has parts, and every task reads its sorted rows once without holding them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema

ROWS = 10_000


class Aggregate:
    """What a caller defines. States are any values that can be pickled; ``merge`` must not depend on how runs are cut."""

    def start(self):
        """The state of no records."""
        raise NotImplementedError

    def add(self, state, record: dict):
        """The state with one more record at its end."""
        raise NotImplementedError

    def merge(self, state, following):
        """The state of two runs, the second right after the first."""
        raise NotImplementedError

    def result(self, before, state) -> dict:
        """The result columns of a group, given the state of everything of the key before it."""
        raise NotImplementedError


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def aggregate_runs(records: DataFrame, keys: Sequence[str], group: Column, part: Column, order: Sequence[str], aggregate: Aggregate,
                   result_schema: str, group_name: str = "group") -> DataFrame:
    """One row per key and ``group``, with the columns of ``result_schema`` that ``aggregate.result`` returns.

    ``group`` and ``part`` are whole numbers that never fall along ``order``; a part lies within one group.
    """
    keys = list(keys)
    place = [*keys, "_group", "_part"]
    rows = records.withColumn("_group", group.cast("long")).withColumn("_part", part.cast("long"))
    key_schema = rows.select(*place).schema
    states = key_schema.add("_state", "binary")
    state_rows = to_arrow_schema(states)
    out = rows.select(*keys, F.col("_group").alias(group_name)).schema
    for field in records.sparkSession.createDataFrame([], result_schema).schema:
        out = out.add(field)
    out_rows = to_arrow_schema(out)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[dict]:
            for at, run in groupby(_records(batches), key=lambda r: tuple(r[c] for c in place)):
                state = aggregate.start()
                for record in run:
                    state = aggregate.add(state, record)
                yield {**dict(zip(place, at)), "_state": pickle.dumps(state)}
        yield from _batches(parts(), state_rows)

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[dict]:
            for key, parts in groupby(_records(batches), key=lambda r: tuple(r[c] for c in keys)):
                before = aggregate.start()
                for number, run in groupby(parts, key=lambda r: r["_group"]):
                    state = aggregate.start()
                    for row in run:
                        state = aggregate.merge(state, pickle.loads(row["_state"]))
                    yield {**dict(zip(keys, key)), group_name: number, **aggregate.result(before, state)}
                    before = aggregate.merge(before, state)
        yield from _batches(results(), out_rows)

    added = rows.repartition(*place).sortWithinPartitions(*place, *order).mapInArrow(add_up, states)
    return added.repartition(*keys).sortWithinPartitions(*place).mapInArrow(put_together, out)
