"""Live panes that report at a fixed interval of processing time while they are open, and once more when they close.

Every pane sets a timer when its first record arrives. Each time it fires, the pane's totals so far are emitted; the
first firing after the watermark has passed the pane's end emits the final result and drops the state. Records that
arrive behind the watermark's pane are ignored, as their result is final.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, functions as F
from pyspark.sql.streaming import StatefulProcessor

from panefold.functions.timefns import floor_to

FIRED = "name string, window_start long, n_rows long, money_sum long, is_final boolean"


class _IntervalPane(StatefulProcessor):
    def __init__(self, size_ms: int, every_ms: int):
        self.size_ms, self.every_ms = size_ms, every_ms

    def init(self, handle) -> None:
        self.handle, self.totals = handle, handle.getValueState("totals", "n_rows long, money_sum long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        if timerValues.getCurrentWatermarkInMs() >= key[1] + self.size_ms:
            return iter(())
        if self.totals.exists():
            n, money = self.totals.get()
        else:
            n, money = 0, None
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.every_ms)
        for row in rows:
            n += 1
            money = money if row.money is None else row.money + (money or 0)
        self.totals.update((n, money))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        final = timerValues.getCurrentWatermarkInMs() >= key[1] + self.size_ms
        n, money = self.totals.get()
        if final:
            self.totals.clear()
        else:
            self.handle.registerTimer(expiredTimerInfo.getExpiryTimeInMs() + self.every_ms)
        yield Row(name=key[0], window_start=key[1], n_rows=n, money_sum=money, is_final=final)

    def close(self) -> None:
        pass


def interval_panes(records: DataFrame, size_ms: int = 10_000, disorder_ms: int = 5_000, every_ms: int = 5_000) -> DataFrame:
    """Totals per name and window of a live stream, every ``every_ms`` while open and at the end (``is_final``).

    Spark's watermark advances once per micro-batch, so a record may be kept that a watermark per record would drop;
    :func:`panefold.plans.trades.interval_trigger_money_job` gives the exact final results of a stored log.
    """
    timed = records.withColumn("_event", F.timestamp_millis("ts_ms")).withWatermark("_event", f"{disorder_ms} milliseconds")
    panes = timed.withColumn("window_start", floor_to(F.col("ts_ms"), size_ms)).select("name", "window_start", "money", "_event")
    return panes.groupBy("name", "window_start").transformWithState(_IntervalPane(size_ms, every_ms), FIRED, "append", "processingTime")
