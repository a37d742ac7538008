"""Database change envelopes captured into message topics.

An envelope is ``{before, after, source, op, ts_ms, transaction}`` where
``before`` and ``after`` are row images. Envelopes are read with explicit,
all-nullable schemas, one per connector; field names match case-sensitively,
so Oracle rows keep their upper-case names. A value that does not fit the
schema is kept in ``_corrupt`` and goes to the quarantine, not the output.

Heartbeat topics and tombstones (null values after deletes) carry no change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import (DataType, IntegerType, LongType, StringType, StructField, StructType)

from panefold.functions.json import is_object, parse

HEARTBEAT_PREFIX = "__debezium-heartbeat."
CORRUPT = "_corrupt"


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


MYSQL_ROW = _struct(("s_id", LongType()), ("s_name", StringType()), ("s_birth", IntegerType()),
                    ("s_sex", StringType()), ("c_id", LongType()), ("c_name", StringType()),
                    ("credit", IntegerType()))

ORACLE_ROW = _struct(("S_ID", LongType()), ("S_NAME", StringType()), ("S_BIRTH", LongType()),
                     ("S_SEX", StringType()), ("C_ID", LongType()), ("C_NAME", StringType()),
                     ("CREDIT", IntegerType()))

MYSQL_SOURCE = _struct(("version", StringType()), ("connector", StringType()), ("name", StringType()),
                       ("ts_ms", LongType()), ("snapshot", StringType()), ("db", StringType()),
                       ("sequence", StringType()), ("table", StringType()), ("server_id", LongType()),
                       ("gtid", StringType()), ("file", StringType()), ("pos", LongType()),
                       ("row", IntegerType()), ("thread", LongType()), ("query", StringType()))

ORACLE_SOURCE = _struct(("version", StringType()), ("connector", StringType()), ("name", StringType()),
                        ("ts_ms", LongType()), ("snapshot", StringType()), ("db", StringType()),
                        ("sequence", StringType()), ("schema", StringType()), ("table", StringType()),
                        ("txId", StringType()), ("scn", StringType()), ("commit_scn", StringType()),
                        ("lcr_position", StringType()))

TRANSACTION = _struct(("id", StringType()), ("total_order", LongType()), ("data_collection_order", LongType()))


def envelope_schema(row: StructType, source: StructType) -> StructType:
    """All-nullable envelope schema, with a column that keeps unparseable values."""
    return _struct(("before", row), ("after", row), ("source", source), ("op", StringType()),
                   ("ts_ms", LongType()), ("transaction", TRANSACTION), (CORRUPT, StringType()))


MYSQL_ENVELOPE = envelope_schema(MYSQL_ROW, MYSQL_SOURCE)
ORACLE_ENVELOPE = envelope_schema(ORACLE_ROW, ORACLE_SOURCE)


def is_heartbeat(topic: Column) -> Column:
    return topic.startswith(HEARTBEAT_PREFIX)


def parse_envelopes(messages: DataFrame, schema: StructType, value: str = "value") -> DataFrame:
    """Add ``env``, the parsed envelope, to change messages with a value on
    non-heartbeat topics. It is null, or has ``env._corrupt``, where the value is not one JSON object of this schema."""
    live = messages.filter(F.col(value).isNotNull() & ~is_heartbeat(F.col("topic")))
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    text = F.col(value)
    return live.withColumn("env", F.when(is_object(text, parse(text)), F.from_json(text, schema, opts)))


def good(parsed: DataFrame) -> DataFrame:
    """Envelopes that parsed."""
    return parsed.filter(F.col("env").isNotNull() & F.col(f"env.{CORRUPT}").isNull())


def quarantine(parsed: DataFrame) -> DataFrame:
    """Envelopes that did not parse, with their raw value, for inspection."""
    return parsed.filter(F.col("env").isNull() | F.col(f"env.{CORRUPT}").isNotNull()).drop("env")


def image(row_field: str, op: Column | None = None) -> Column:
    """The row image a change leaves: ``after``, or ``before`` for a delete."""
    o = F.col("env.op") if op is None else op
    return F.when(o == "d", F.col(f"env.before.{row_field}")).otherwise(F.col(f"env.after.{row_field}"))


def row_id(*fields: str) -> Column:
    """Key of a change: the first present id field of ``after``, else of ``before``."""
    after = [F.col(f"env.after.{f}") for f in fields]
    before = [F.col(f"env.before.{f}") for f in fields]
    return F.coalesce(*after, *before)
