"""Envelopes that don't parse never reach a change table; they lie in its quarantine with their coordinates."""

import pytest
from pyspark.sql import functions as F

from panefold.plans.changes import unwrap_envelopes
from panefold.plans.stream_jobs import capture_students
from panefold.streaming.sources import folder_stream

COLUMNS = "topic string, kafka_partition int, kafka_offset long, value string"
# Made-up envelopes: two sound ones, a heartbeat, a tombstone, and five that are broken in different ways.
SOUND = ['{"op":"c","ts_ms":2,"source":{"db":"campus","table":"student","name":"s"},"after":{"s_id":1}}', '{"op":"r","ts_ms":1}']
BROKEN = ["", "oops", "[1]", '{"op":"c"} {"op":"d"}', '{"op":"c","ts_ms":']


@pytest.fixture
def messages(spark):
    rows = [("s.campus.student", 0, k, value) for k, value in enumerate(SOUND + BROKEN + [None])]
    return spark.createDataFrame(rows + rows[3:5] + [("__debezium-heartbeat.s", 0, 99, "oops")], COLUMNS)


def test_unwrapped_table(spark, messages, tmp_path):
    oracle = messages.filter("kafka_offset < 99").withColumn("topic", F.lit("o.SCHOOL.STUDENT"))
    rows, bad = unwrap_envelopes(messages, oracle, str(tmp_path / "out"))
    assert sorted(r.kafka_offset for r in rows.collect()) == [0, 0, 1, 1]
    assert sorted(r.bad_envelope for r in bad.collect()) == sorted(2 * BROKEN)


def test_captured_table(spark, messages, tmp_path):
    messages.write.parquet(str(tmp_path / "in"))
    stream = folder_stream(spark, str(tmp_path / "in"), messages.schema)
    table, bad = capture_students(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert [r.s_id for r in table.collect()] == [1]
    assert sorted((r.kafka_offset, r.bad_envelope) for r in bad.collect()) == list(enumerate(BROKEN, len(SOUND)))
