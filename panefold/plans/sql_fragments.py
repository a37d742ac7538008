"""Shared pieces of the expected-result SQL that states what the jobs return.

The SQL runs on DuckDB over the same stored tables, registered as views
under their table names. It is written for clarity, not for scale: global
windows and self-joins are fine on test data.
"""

# Whole-name topic match: the base name, optionally after ASCII letters and a dot.
MAIN_TOPIC_SQL = r"regexp_full_match(topic, '([A-Za-z]*\.)?TRADE-STAT')"


def people_sql(source: str) -> str:
    """Typed person records (status, reason and fields) over ``source``, one row per message."""
    return f"""
    (WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM {source}),
    r AS (
      SELECT *,
        CASE WHEN value IS NULL THEN 'null_value'
             WHEN NOT json_valid(value) THEN 'not_json'
             WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
             WHEN coalesce(json_type(value, '$.ts') NOT IN ('BIGINT', 'UBIGINT'), true) THEN 'no_ts'
             WHEN TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) IS NULL THEN 'no_ts'
        END AS reason
      FROM m)
    SELECT topic, kafka_partition, kafka_offset, broker_ts, msg_key, value,
      CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason,
      CASE WHEN reason IS NULL AND json_type(value, '$.name') = 'VARCHAR'
           THEN json_extract_string(value, '$.name') END AS name,
      CASE WHEN reason IS NULL THEN
        CASE WHEN json_type(value, '$.age') IN ('BIGINT', 'UBIGINT')
               THEN TRY_CAST(json_extract_string(value, '$.age') AS INTEGER)
             WHEN json_type(value, '$.age') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(value, '$.age'), '[0-9]+')
               THEN TRY_CAST(json_extract_string(value, '$.age') AS INTEGER) END END AS age,
      CASE WHEN reason IS NULL AND json_type(value, '$.sex') = 'VARCHAR'
           THEN json_extract_string(value, '$.sex') END AS sex,
      CASE WHEN reason IS NULL AND json_type(value, '$.className') = 'VARCHAR'
           THEN json_extract_string(value, '$.className') END AS class_name,
      CASE WHEN reason IS NULL THEN
        CASE WHEN json_type(value, '$.money') IN ('BIGINT', 'UBIGINT')
               THEN TRY_CAST(json_extract_string(value, '$.money') AS BIGINT)
             WHEN json_type(value, '$.money') = 'VARCHAR'
                  AND regexp_full_match(json_extract_string(value, '$.money'), '[0-9]+')
               THEN TRY_CAST(json_extract_string(value, '$.money') AS BIGINT) END END AS money,
      CASE WHEN reason IS NULL THEN CAST(json_extract_string(value, '$.ts') AS BIGINT) END AS ts_ms,
      epoch_ms(broker_ts) AS arrival_ms
    FROM r)"""


PEOPLE = people_sql("trade_messages")

# Valid records of the main topics.
MAIN = f"(SELECT * FROM {PEOPLE} p WHERE status = 'ok' AND {MAIN_TOPIC_SQL})"

# Valid records of the side topic.
PROFILES = f"(SELECT * FROM {PEOPLE} p WHERE status = 'ok' AND topic = 'profile-updates')"

ARRIVAL = "broker_ts, topic, kafka_partition, kafka_offset"
ARRIVAL_DESC = "broker_ts DESC, topic DESC, kafka_partition DESC, kafka_offset DESC"

# Main records with the largest earlier event time over all records (M).
MAIN_WITH_PREV_MAX = f"""(SELECT *, max(ts_ms) OVER (ORDER BY {ARRIVAL}
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ts FROM {MAIN} x)"""
