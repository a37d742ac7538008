"""Relay of text lines as byte streams, one per feeder, over connections that may drop.

A line's place in its feeder's stream follows from the lines before it, so it is the same in every run. A connection can
say how many bytes its receiver has; sending goes on from exactly there, after a drop as well as in a new run.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from panefold.operators import scan

#: Lines that are kept until the receiver is known to have them.
UNCONFIRMED = 1_000


class ByteConnection:
    """What a relay needs: both methods raise ``ConnectionError`` when the connection drops."""

    def received(self) -> int:
        """Bytes of the stream that the receiver holds."""
        raise NotImplementedError

    def send(self, data: bytes) -> None:
        """Send the bytes that follow; they may be lost if the connection drops before ``received`` counts them."""
        raise NotImplementedError

    def close(self) -> None:
        pass


def with_positions(lines: DataFrame, feeder: str, order: Sequence[str], bucket: Column, value: str = "value") -> DataFrame:
    """Add ``start_byte`` and ``n_bytes`` of each line in its feeder's stream; a line ends with one newline byte."""
    sized = lines.withColumn("n_bytes", (F.octet_length(value) + 1).cast("long"))
    placed = scan.running(sized, keys=[feeder], order=order, bucket=bucket, specs=[("_before", "sum", "n_bytes")], inclusive=False)
    return placed.withColumn("start_byte", F.coalesce("_before", F.lit(0)).cast("long")).drop("_before")


class _Stream:
    """One feeder's stream; reopens its connection when it drops, at most ``attempts`` times in a row."""

    def __init__(self, connect: Callable[[], ByteConnection], attempts: int):
        self.connect, self.attempts = connect, attempts
        self.connection: ByteConnection | None = None
        self.waiting: deque[dict] = deque()
        self.at = 0

    def _open(self) -> None:
        self.connection = self.connect()
        self.at = self.connection.received()
        if self.waiting and self.at < self.waiting[0]["start_byte"]:
            raise RuntimeError(f"the receiver has {self.at} bytes, fewer than it confirmed")

    def _try(self, send: bool) -> int:
        """Send what waits; returns how many bytes the receiver confirms (only asked for if nothing is to be sent)."""
        for attempt in range(self.attempts + 1):
            try:
                if self.connection is None:
                    self._open()
                for line in self.waiting:
                    if line["start_byte"] + line["n_bytes"] > self.at:
                        self.connection.send((line["value"].encode() + b"\n")[self.at - line["start_byte"]:])
                        self.at = line["start_byte"] + line["n_bytes"]
                return -1 if send else self.connection.received()
            except ConnectionError:
                if self.connection is not None:
                    self.connection.close()
                    self.connection = None
                if attempt == self.attempts:
                    raise
        return -1

    def add(self, line: dict) -> Iterator[dict]:
        """Take the next line; yields the lines that the receiver has confirmed meanwhile."""
        self.waiting.append(line)
        if len(self.waiting) >= UNCONFIRMED:
            yield from self.confirmed()
        else:
            self._try(send=True)

    def confirmed(self) -> Iterator[dict]:
        """Wait until all lines have arrived, and yield them."""
        last = self.waiting[-1]["start_byte"] + self.waiting[-1]["n_bytes"] if self.waiting else 0
        if self.waiting and self._try(send=False) < last:
            raise RuntimeError("the receiver does not confirm all bytes that were sent")
        while self.waiting:
            yield self.waiting.popleft()

    def close(self) -> None:
        if self.connection is not None:
            self.connection.close()


def relay(placed: DataFrame, feeder: str, connect: Callable[[str], ByteConnection], attempts: int = 5, value: str = "value") -> DataFrame:
    """Send every line to its feeder's receiver in stream order, and return a row per line received: ``line_id``,
    ``feeder``, ``start_byte`` and ``n_bytes``.

    ``connect`` is called once per feeder, and again after a drop. A feeder's stream is one connection and so one task;
    its lines pass through in sorted order and only unconfirmed ones are held. Lines that the receiver has from an
    earlier run or a lost task are not sent again.
    """
    schema = placed.select("line_id", F.col(feeder).alias("feeder"), "start_byte", "n_bytes").schema
    rows = placed.select("line_id", F.col(feeder).alias("feeder"), "start_byte", "n_bytes", F.col(value).alias("value"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        for name, lines in groupby(chain.from_iterable(b.to_pylist() for b in batches), key=lambda r: r["feeder"]):
            stream = _Stream(lambda: connect(name), attempts)
            for line in lines:
                done += stream.add(line)
                if len(done) >= 10_000:
                    yield _receipts(done)
                    done = []
            done += stream.confirmed()
            stream.close()
        yield _receipts(done)

    return rows.repartition("feeder").sortWithinPartitions("feeder", "start_byte").mapInArrow(run, schema)


def _receipts(lines: list[dict]) -> pa.RecordBatch:
    types = {"line_id": pa.int64(), "feeder": pa.string(), "start_byte": pa.int64(), "n_bytes": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([line[c] for line in lines], t) for c, t in types.items()], list(types))
