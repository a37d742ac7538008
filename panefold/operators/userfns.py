"""User functions that Spark expressions cannot express: asynchronous calls
per row, run inside Arrow-batched ``mapInPandas`` tasks.

Calls in a task overlap up to a concurrency limit and each has a timeout; a
call that times out fails the task (and so the job) rather than dropping its
row. Output order is free.
"""

from __future__ import annotations

import asyncio
from collections.abc import Awaitable, Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panefold.functions.timefns import floor_to

AsyncCall = Callable[[dict], Awaitable[dict]]


async def echo(record: dict) -> dict:
    """An asynchronous call that returns its input unchanged."""
    await asyncio.sleep(0)
    return record


def _run_batch(rows: list[dict], call: AsyncCall, limit: int, timeout_s: float) -> list[dict]:
    async def main() -> list[dict]:
        gate = asyncio.Semaphore(limit)

        async def one(r: dict) -> dict:
            async with gate:
                return await asyncio.wait_for(call(r), timeout=timeout_s)

        tasks = [asyncio.create_task(one(r)) for r in rows]
        out = []
        for done in asyncio.as_completed(tasks):
            out.append(await done)
        return out

    return asyncio.run(main())


def async_map(df: DataFrame, call: AsyncCall, schema: StructType | str, *, max_in_flight: int = 64,
              timeout_s: float = 1_000.0) -> DataFrame:
    """Apply an asynchronous ``call`` to every row (as a dict), unordered.

    At most ``max_in_flight`` calls are pending per task; a call slower than
    ``timeout_s`` raises ``TimeoutError`` and fails the job.
    """
    out = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # as Python rows, integers next to nulls stay integers
            yield pa.RecordBatch.from_pylist(_run_batch(batch.to_pylist(), call, max_in_flight, timeout_s), schema=out)

    return df.mapInArrow(run, schema)


# ---------------------------------------------------------------- functions with setup, per key and per pane

def map_with_setup(df: DataFrame, setup: Callable[[], object], fn: Callable[[pd.DataFrame, object], pd.DataFrame],
                   schema: StructType | str) -> DataFrame:
    """One row in, one row out, with ``setup`` run once per task (for example to
    load a side file or open a client) and its result handed to every call."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        for pdf in batches:
            yield fn(pdf, resource)

    return df.mapInPandas(run, schema)


def keyed_process(df: DataFrame, keys: list[str], order: list[str],
                  fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: StructType | str) -> DataFrame:
    """Run ``fn`` over all rows of each key, in ``order``; any number of rows out.

    A key's rows go to one task, so use this only where a key's rows are
    bounded; running counts, sums and latest values over unbounded keys are
    the bucketed scans of :mod:`panefold.operators.scan`.
    """
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(key, pdf.sort_values(order, kind="mergesort").reset_index(drop=True))

    return df.groupBy(*keys).applyInPandas(run, schema)


def window_process(df: DataFrame, keys: list[str], size_ms: int, order: list[str],
                   fn: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: StructType | str,
                   ts: str = "ts_ms") -> DataFrame:
    """Run ``fn`` over each pane (key and tumbling window) with its rows in ``order``.

    The group key handed to ``fn`` ends with the pane's ``window_start``; a
    pane holds one key's rows of one window, so its size is bounded by time.
    """
    panes = df.withColumn("window_start", floor_to(F.col(ts), size_ms))
    return keyed_process(panes, [*keys, "window_start"], order, fn, schema)


def pane_aggregate(df: DataFrame, keys: list[str], size_ms: int, aggregates: list, ts: str = "ts_ms") -> DataFrame:
    """Aggregate each pane with column aggregates: built-in ones, or grouped-aggregate
    ``pandas_udf`` ones (see :func:`grouped_udaf`); Spark runs the two kinds in
    separate aggregations, so pass one kind per call."""
    return df.withColumn("window_start", floor_to(F.col(ts), size_ms)).groupBy(*keys, "window_start").agg(*aggregates)


def grouped_udaf(fn: Callable[[pd.Series], object], return_type: str):
    """Turn ``fn(series) -> scalar`` into a grouped-aggregate Pandas UDF (Arrow batches)."""
    from pyspark.sql.functions import pandas_udf

    def aggregate(values: pd.Series) -> float:
        return fn(values)

    return pandas_udf(aggregate, return_type)


# ---------------------------------------------------------------- whole panes of any size

@dataclass(frozen=True)
class Pane:
    """A key's window: its key, its bounds in ms and its number of records."""

    key: tuple
    start: int
    end: int
    n_rows: int


def each_pane(df: DataFrame, keys: list[str], size_ms: int, order: list[str],
              fn: Callable[[Pane, Iterator[dict]], Iterable[dict]], schema: StructType | str, ts: str = "ts_ms") -> DataFrame:
    """Call ``fn`` once per pane with all of its records, in ``order``; it returns any number of rows.

    The records are an iterator over rows that Spark has sorted, and their number is known beforehand, so a pane may be
    larger than memory. A pane is read by one task.
    """
    panes = df.withColumn("_start", floor_to(F.col(ts), size_ms))
    place = [*keys, "_start"]
    pane = F.struct(*place).alias("_pane")  # compares null keys as equal
    sizes = panes.groupBy(pane).agg(F.count(F.lit(1)).alias("_n"))
    rows = panes.withColumn("_pane", pane).join(sizes.hint("merge"), "_pane")  # too many panes to hold them all in each task
    out = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(batch.to_pylist() for batch in batches)
        held = []
        for at, members in groupby(records, key=lambda r: tuple(r[c] for c in place)):
            first = next(members)
            window = Pane(at[:-1], at[-1], at[-1] + size_ms, first["_n"])
            for row in fn(window, chain([first], members)):
                held.append(row)
                if len(held) == 10_000:
                    yield pa.RecordBatch.from_pylist(held, schema=out)
                    held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=out)

    return rows.drop("_pane").repartition(*place).sortWithinPartitions(*place, *order).mapInArrow(run, schema)
