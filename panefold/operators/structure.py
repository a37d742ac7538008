"""Structure of schemaless documents: which fields occur, of which types and how often."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panefold.operators.documents import documents

#: Paths that a task counts before it passes them on; documents with ever new field names don't fill its memory.
HELD = 100_000
_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
_SCHEMA = pa.schema([("path", pa.string()), ("json_type", pa.string()), ("n_values", pa.int64()), ("n_lines", pa.int64()),
                     ("first_line_id", pa.int64())])


def fields_of(document: dict) -> Iterator[tuple[str, str]]:
    """Path and type of every field and list item at any depth. A path joins field names with dots; items add ``[]``."""
    waiting = [("", document)]
    while waiting:
        path, value = waiting.pop()
        inside = [(f"{path}.{k}" if path or value is not document else k, v) for k, v in value.items()] if isinstance(value, dict) \
            else [(f"{path}[]", v) for v in value]
        for at, item in inside:
            yield at, _TYPES[type(item)]
            if isinstance(item, (dict, list)):
                waiting.append((at, item))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], list[int]] = {}

    def held() -> pa.RecordBatch:
        columns = list(zip(*[(*key, n, lines, first) for key, (n, lines, first, _) in counts.items()])) or [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _SCHEMA.types)], schema=_SCHEMA)

    for batch in batches:
        for line, text in zip(batch.column("line_id").to_pylist(), batch.column("value").to_pylist()):
            # The texts are sound JSON; numbers stay text, as only their type matters and they may be of any size.
            document = json.loads(text, parse_int=lambda _: 0, parse_float=lambda _: 0)
            for key in fields_of(document):
                entry = counts.setdefault(key, [0, 0, line, None])
                entry[0] += 1
                entry[2] = min(entry[2], line)
                if entry[3] != line:
                    entry[1] += 1
                    entry[3] = line
            if len(counts) > HELD:
                yield held()
                counts.clear()
    yield held()


def document_structure(lines: DataFrame) -> DataFrame:
    """Per path and JSON type: ``n_values``, ``n_lines`` that have one and the smallest such ``line_id``.

    ``lines`` has ``line_id`` and ``value``; lines that are not JSON objects are left out.
    """
    found = documents(lines.select("line_id", "value")).select("line_id", "value")
    return found.mapInArrow(_count, "path string, json_type string, n_values long, n_lines long, first_line_id long").groupBy("path", "json_type").agg(
        F.sum("n_values").alias("n_values"), F.sum("n_lines").alias("n_lines"), F.min("first_line_id").alias("first_line_id"))
