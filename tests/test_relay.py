"""Relayed lines arrive as one gapless byte stream per feeder, through drops and repeated runs."""

import os

from pyspark.sql import functions as F

from panefold.streaming import relay


class FileReceiver(relay.ByteConnection):
    """Appends a feeder's bytes to a file. Every seventh send drops the connection, with some of its bytes lost."""

    def __init__(self, path):
        self.path, self.sends = path, 0
        with open(f"{path}.opened", "a") as file:
            file.write("x")

    def received(self):
        return os.path.getsize(self.path) if os.path.exists(self.path) else 0

    def send(self, data):
        self.sends += 1
        with open(self.path, "ab") as file:
            file.write(data if self.sends % 7 else data[:3])
        if self.sends % 7 == 0:
            raise ConnectionError("made-up drop")


def test_streams_have_no_gap_or_overlap(spark, tmp_path):
    texts = ["", "plain", "ünïcode 日本", "same", "same", "ends in\r", " blanks "]
    rows = [(k, f"feeder{k % 3}", k // 2, texts[k % 7]) for k in range(200)]
    lines = spark.createDataFrame(rows, "line_id long, feeder string, recv_ts long, value string").repartition(4)
    placed = lambda kept: relay.with_positions(kept, "feeder", ["recv_ts", "line_id"], F.col("recv_ts") / 10)
    folder = str(tmp_path)
    connect = lambda feeder: FileReceiver(f"{folder}/{feeder}")
    first = relay.relay(placed(lines.filter("recv_ts < 60")), "feeder", connect).collect()
    again = relay.relay(placed(lines), "feeder", connect).collect()
    assert len(first) == 120 and len(again) == 200
    for feeder in range(3):
        sent = "".join(f"{r[3]}\n" for r in sorted(rows, key=lambda r: (r[2], r[0])) if r[1] == f"feeder{feeder}").encode()
        assert (tmp_path / f"feeder{feeder}").read_bytes() == sent
        received = sorted((r.start_byte, r.n_bytes) for r in again if r.feeder == f"feeder{feeder}")
        assert [a for a, _ in received] == [0, *(a + n for a, n in received)][:-1] and sum(received[-1]) == len(sent)
        assert (tmp_path / f"feeder{feeder}.opened").stat().st_size < 30  # not once per line
