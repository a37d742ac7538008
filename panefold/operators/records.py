"""Typed person records from captured message values.

Each message value should be a JSON object ``{name, age, sex, className,
money, ts}`` with ``ts`` the event time in epoch milliseconds. Values that are
not usable are kept as rejected rows with the first reason that applies:

* ``null_value``: the value is null;
* ``not_json``: empty or not parseable;
* ``not_object``: valid JSON that is not an object (JSON null included);
* ``no_ts``: ``ts`` missing, null or not an integer.

Accepted rows carry the fields with their JSON types respected: text fields
only when they are JSON strings (kept exactly), ``age`` and ``money`` when
they are JSON integers or strings of digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from panefold.functions import json as J
from panefold.functions.timefns import epoch_ms
from panefold.sources.tables import MESSAGE_KEYS, distinct_messages

# Arrival order of captured messages: broker time, then the message coordinates.
ARRIVAL_ORDER = ["broker_ts", "topic", "kafka_partition", "kafka_offset"]

PERSON_FIELDS = ["name", "age", "sex", "class_name", "money", "ts_ms"]

MAIN_TOPIC = "TRADE-STAT"
PROFILE_TOPIC = "profile-updates"


def whole_topic_pattern(base: str) -> str:
    """Java regex for a whole topic name: ``base`` with an optional prefix of
    ASCII letters (possibly none) and a dot."""
    quoted = "".join("\\" + ch if not ch.isalnum() else ch for ch in base)
    return r"^([A-Za-z]*\.)?" + quoted + r"\z"


def topic_matches(topic: Column, base: str) -> Column:
    """True when the whole topic name is ``base`` or ``letters.base``; case matters."""
    return topic.rlike(whole_topic_pattern(base))


def parse_people(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add ``status``, ``reason`` and the typed person fields to each message."""
    doc = "_doc"
    d = J.with_parsed(messages, value, doc)
    types = {f: J.field_type(F.col(doc), f) for f in ("name", "age", "sex", "className", "money", "ts")}
    d = d.select("*", *[t.alias(f"_t_{f}") for f, t in types.items()])
    v = F.col(value)
    is_obj = J.is_object(v, F.col(doc))
    ts_ok = F.coalesce(F.col("_t_ts") == "BIGINT", F.lit(False))
    reason = (F.when(v.isNull(), "null_value")
              .when(F.col(doc).isNull(), "not_json")
              .when(~is_obj, "not_object")
              .when(~ts_ok, "no_ts"))
    # The reason is computed once as a column; every field then tests it by reference.
    d = d.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    fields = {
        "name": J.string_field(F.col(doc), "name", F.col("_t_name")),
        "age": J.count_field(F.col(doc), "age", "int", F.col("_t_age")),
        "sex": J.string_field(F.col(doc), "sex", F.col("_t_sex")),
        "class_name": J.string_field(F.col(doc), "className", F.col("_t_className")),
        "money": J.count_field(F.col(doc), "money", "bigint", F.col("_t_money")),
        "ts_ms": J.integer_field(F.col(doc), "ts", F.col("_t_ts")),
    }
    out = d.select(*messages.columns,
                   F.when(ok, "ok").otherwise("rejected").alias("status"),
                   "reason",
                   *[F.when(ok, e).alias(k) for k, e in fields.items()])
    return out


def valid_people(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Accepted person records, one per message coordinate, with arrival columns.

    Parsing runs before de-duplication so that the shuffle carries only the
    typed fields, not raw values. The accept filter runs after it: a filter
    on an aggregate's output stays above the aggregate, so Catalyst cannot
    push the parse-dependent condition down into the scan, where it would
    parse every value once more in the scan task.
    """
    keep = [*MESSAGE_KEYS, "broker_ts", *(extra or [])]
    parsed = parse_people(messages.select(*dict.fromkeys([*keep, "value"])))
    unique = distinct_messages(parsed.select(*keep, "status", *PERSON_FIELDS))
    return unique.filter(F.col("status") == "ok").drop("status") \
        .withColumn("arrival_ms", epoch_ms(F.col("broker_ts")))


def main_people(messages: DataFrame, base: str = MAIN_TOPIC, extra: list[str] | None = None) -> DataFrame:
    """Valid records of the main topics: those whose whole name matches ``base``."""
    return valid_people(messages.filter(topic_matches(F.col("topic"), base)), extra)


def side_people(messages: DataFrame, topic: str = PROFILE_TOPIC) -> DataFrame:
    """Valid records of one side topic (exact name)."""
    return valid_people(messages.filter(F.col("topic") == topic))


# Session setting for the width, in ms, of the arrival-time buckets that
# bucketed scans split their order into.
BUCKET_CONF = "spark.panefold.scan.bucketMs"
DEFAULT_BUCKET_MS = 1_000


def arrival_bucket(arrival_ms: str = "arrival_ms", width_ms: int | None = None) -> Column:
    """Scan bucket for arrival order: arrival time in slices of ``width_ms``.

    One-second slices keep a window partition at one second of one key's
    arrivals (for a global scan, one second of the whole stream), while the
    table of slices stays small (about 600,000 rows per week). Set
    ``spark.panefold.scan.bucketMs`` to change it for a session.
    """
    if width_ms is None:
        from pyspark.sql import SparkSession

        active = SparkSession.getActiveSession()
        width_ms = int(active.conf.get(BUCKET_CONF, str(DEFAULT_BUCKET_MS))) if active else DEFAULT_BUCKET_MS
    return F.floor(F.col(arrival_ms) / F.lit(width_ms))
