"""Enrichment of a stream from side data that changes slowly.

Spark has no broadcast state shared by all tasks; the stream form joins each
micro-batch with the side table as it is stored when the batch runs (for
example the output of the latest-profile job). The side table is shipped to
every task only behind a row-count check; a larger one is joined by shuffle.
For exact per-record "as it stood on arrival" answers over a stored log, use
:func:`panefold.operators.enrich.as_of_lookup`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import DataStreamWriter

from panefold.streaming import sinks


def enrich_stream(main: DataFrame, side: Callable[[], DataFrame], key: str, fields: Sequence[str], out_dir: str,
                  checkpoint: str, prefix: str = "side_") -> DataStreamWriter:
    """Left-join every micro-batch of ``main`` with ``side()`` on ``key``.

    ``side`` is called per micro-batch, so each batch sees the side table's
    current content.
    """
    def enrich(batch: DataFrame, batch_id: int) -> None:
        current = side().select(F.col(key), *[F.col(f).alias(prefix + f) for f in fields])
        sinks.write_batch_once(batch.join(current, on=key, how="left"), batch_id, out_dir)

    return main.writeStream.foreachBatch(enrich).option("checkpointLocation", checkpoint)
