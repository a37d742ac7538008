"""Event-time watermarks and lateness classes for a replayed stream.

Times are epoch milliseconds. ``S`` is the window size, ``D`` the tolerated
disorder and ``L`` the allowed lateness. The watermark is shared by all keys
(it is assigned before keying) and advances after every record: after a
record it is ``K - D - 1``, where ``K`` is the largest event time so far.

For a record in window ``[start, end)`` with ``M`` the largest event time of
the records that arrived **before** it:

=========================  =========  ===============================
``M`` null or ``< end+D``  on_time    joins its pane
``end+D <= M < end+D+L``   late       joins its pane and fires it again
``M >= end+D+L``           dropped    ignored
=========================  =========  ===============================
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from panefold.functions.timefns import floor_to
from panefold.operators import scan
from panefold.operators.records import ARRIVAL_ORDER, arrival_bucket


def with_max_event_time(df: DataFrame, *, ts: str = "ts_ms", output: str = "prev_max_ts",
                        inclusive: bool = False, order: Sequence[str] = ARRIVAL_ORDER,
                        bucket: Column | None = None) -> DataFrame:
    """Add the largest event time over all earlier records (``inclusive`` adds the
    record itself), in arrival order, across all keys."""
    return scan.running(df, keys=[], order=order, bucket=arrival_bucket() if bucket is None else bucket,
                        specs=[(output, "max", ts)], inclusive=inclusive)


def with_watermark_ms(df: DataFrame, disorder_ms: int, *, ts: str = "ts_ms",
                      output: str = "watermark_ms") -> DataFrame:
    """Add the watermark after each record: largest event time so far - D - 1."""
    d = with_max_event_time(df, ts=ts, output="_max_so_far", inclusive=True)
    return d.withColumn(output, F.col("_max_so_far") - F.lit(disorder_ms + 1)).drop("_max_so_far")


def lateness_class(prev_max: Column, window_end: Column, disorder_ms: int, lateness_ms: int) -> Column:
    """``on_time``, ``late`` or ``dropped`` from the earlier maximum and the window end."""
    return (F.when(prev_max.isNull() | (prev_max < window_end + F.lit(disorder_ms)), "on_time")
            .when(prev_max < window_end + F.lit(disorder_ms + lateness_ms), "late")
            .otherwise("dropped"))


def classify(df: DataFrame, *, size_ms: int, disorder_ms: int, lateness_ms: int,
             ts: str = "ts_ms") -> DataFrame:
    """Add ``window_start``, ``window_end``, ``prev_max_ts`` and ``class`` to every record.

    The earlier maximum runs over every record of ``df``; filter keys only
    after classifying, because records of all keys move the watermark.
    """
    d = with_max_event_time(df, ts=ts, output="prev_max_ts")
    d = d.withColumn("window_start", floor_to(F.col(ts), size_ms)) \
         .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
    return d.withColumn("class", lateness_class(F.col("prev_max_ts"), F.col("window_end"),
                                                disorder_ms, lateness_ms))


def kept(df: DataFrame, *, size_ms: int, disorder_ms: int, ts: str = "ts_ms") -> DataFrame:
    """Records a window with disorder ``D`` and no allowed lateness still accepts."""
    return classify(df, size_ms=size_ms, disorder_ms=disorder_ms, lateness_ms=0, ts=ts) \
        .filter(F.col("class") == "on_time")
