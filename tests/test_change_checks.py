"""Change checks find what was planted."""

import json

import pytest

from panefold.operators.structure import fields_of

COLUMNS = "topic string, kafka_partition int, kafka_offset long, value string"


def envelope(at, op, before, after, db="campus", table="student"):
    """A made-up change; its log position is its offset."""
    source = {"name": "s", "db": db, "table": table, "file": "f", "pos": at, "row": 0, "ts_ms": at}
    return f"s.{db}.{table}", 0, at, json.dumps({"before": before, "after": after, "source": source, "op": op, "ts_ms": at})


def test_structure_of_deep_documents():
    deep = {"": {"a.b": [[], {}, [1.5, None]]}, "t": True}
    assert sorted(fields_of(deep)) == [("", "object"), (".a.b", "array"), (".a.b[]", "array"), (".a.b[]", "array"), (".a.b[]", "object"),
                                       (".a.b[][]", "null"), (".a.b[][]", "number"), ("t", "boolean")]
