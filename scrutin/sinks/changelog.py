"""Changelog records: running aggregates published as keyed JSON versions.

Each topic carries the group columns in the record key (JSON when the key
is composite) and upper-case field names in the value, with the group
columns copied in under a ``_V`` suffix. JSON is compact UTF-8 with
non-ASCII characters unescaped; codes stay strings and counts integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.functions.json import compact_json
from scrutin.operators.changelog import (
    CANDIDATE_TOPIC,
    CITY_MINUTE_TOPIC,
    DEPARTMENT_TOPIC,
    REASON_TOPIC,
)


def _records(df: DataFrame, topic: str, key, value, *kept: str) -> DataFrame:
    return df.select(F.lit(topic).alias("topic"), key.alias("key"), value.alias("value"), *kept)


def candidate_records(counts: DataFrame) -> DataFrame:
    c = F.col
    return _records(
        counts,
        CANDIDATE_TOPIC,
        c("candidate_id"),
        compact_json(("CANDIDATE_ID_V", c("candidate_id")), ("TOTAL_VOTES", c("total_votes"))),
    )


def reason_records(counts: DataFrame) -> DataFrame:
    c = F.col
    return _records(
        counts,
        REASON_TOPIC,
        c("error_reason"),
        compact_json(("ERROR_REASON_V", c("error_reason")), ("REJECTED_COUNT", c("rejected_count"))),
    )


def department_records(counts: DataFrame) -> DataFrame:
    c = F.col
    return _records(
        counts,
        DEPARTMENT_TOPIC,
        compact_json(("DEPARTMENT_CODE", c("department_code")), ("CANDIDATE_BLOCK", c("candidate_block"))),
        compact_json(
            ("DEPARTMENT_CODE_V", c("department_code")),
            ("BLOCK_V", c("candidate_block")),
            ("TOTAL_VOTES", c("total_votes")),
        ),
    )


def city_minute_records(counts: DataFrame, *kept: str) -> DataFrame:
    """Records of per-minute counts; columns named in ``kept`` stay beside them."""
    c = F.col
    return _records(
        counts,
        CITY_MINUTE_TOPIC,
        compact_json(("CITY_CODE", c("city_code")), ("CANDIDATE_ID", c("candidate_id"))),
        compact_json(
            ("CITY_CODE_V", c("city_code")),
            ("CANDIDATE_ID_V", c("candidate_id")),
            ("WINDOW_START", c("window_start")),
            ("WINDOW_END", c("window_end")),
            ("VOTES_IN_MINUTE", c("votes_in_minute")),
        ),
        *kept,
    )


def event_records(events: DataFrame, key: str = "city_code", unknown: str = "UNKNOWN") -> DataFrame:
    """Events as keyed JSON records: the key is the ``key`` column, or
    ``unknown`` when it is NULL or empty; the value holds every column,
    nulls included."""
    k = F.coalesce(F.nullif(F.col(key), F.lit("")), F.lit(unknown))
    value = F.to_json(F.struct(*[F.col(c) for c in events.columns]), {"ignoreNullFields": "false"})
    return events.select(k.alias("key"), value.alias("value"))


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Binary key/value columns (plus ``topic``) as Spark's Kafka sink expects."""
    return records.select(
        "topic",
        F.encode(F.col("key"), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )


def start_kafka_publish(records, bootstrap_servers: str, checkpoint: str, trigger: dict | None = None):
    """Publish a streaming frame of (topic, key, value) records to Kafka.

    Each row goes to the topic named in its ``topic`` column, so one query
    can feed several topics. Needs the ``spark-sql-kafka`` package; delivery
    is at least once, which the keyed readers of these topics tolerate since
    a repeated version replaces itself.
    """
    from scrutin.streaming import with_trigger

    writer = (
        to_kafka_rows(records)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()
