"""Per-key running state, batch forms.

These are the replay forms of keyed stream state: a per-key counter, a
"seen before" marker and a set of distinct values. Each is exact over a
stored log in arrival order; the stream forms with durable state are in
:func:`panefold.streaming.jobs.seen_before`, :func:`panefold.streaming.windows.running_count_stream` and
:func:`panefold.streaming.jobs.distinct_values`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from panefold.operators import scan
from panefold.operators.records import ARRIVAL_ORDER, arrival_bucket
from panefold.sources.tables import distinct_messages


def running_count(records: DataFrame, key: str, output: str = "n",
                  order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """How many records of the key have arrived so far, this one included."""
    return scan.running(records, keys=[key], order=order, bucket=arrival_bucket(),
                        specs=[(output, "count", None)])


def seen_before(records: DataFrame, key: str, output: str = "seen_before",
                order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """True when an earlier record has the same key."""
    counted = scan.running(records, keys=[key], order=order, bucket=arrival_bucket(),
                           specs=[("_earlier", "count", None)], inclusive=False)
    return counted.withColumn(output, F.col("_earlier") > 0).drop("_earlier")


def distinct_value_counts(messages: DataFrame, value: str = "value", output: str = "n_messages") -> DataFrame:
    """Distinct values compared exactly, with the number of distinct messages carrying each."""
    return distinct_messages(messages).groupBy(value).agg(F.count(F.lit(1)).alias(output))


def key_totals(records: DataFrame, key: str, output: str = "n") -> DataFrame:
    """Final per-key count: the value a per-key counter holds at the end of input."""
    return records.groupBy(key).agg(F.count(F.lit(1)).alias(output))
