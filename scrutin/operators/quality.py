"""Vote validation: decode raw messages and route each one to exactly one of
three outcomes.

* ``quarantined`` - the payload is missing, not UTF-8, not JSON, or JSON that
  is not an object.
* ``rejected``    - the first failing rule, in order:
  ``INVALID_SIGNATURE`` unless ``signature_ok`` is JSON ``true``;
  ``MISSING_VOTE_ID`` when ``vote_id`` is absent or falsy (``null``, ``""``,
  ``false``, a zero number, ``[]``, ``{}``; ``" "`` and ``"0"`` pass);
  ``UNKNOWN_CANDIDATE`` unless ``candidate_id`` is a JSON string equal, case
  and spaces included, to a known candidate id.
* ``valid``       - everything else. Repeated vote ids or voter hashes are
  counted again: a re-sent payload is a new message.

A message is one (topic, partition, offset). Classification is row-local,
so copies of a message get the same outcome; ``distinct_messages`` keeps one.
The candidate lookup is a broadcast hash join against the small id set; no
other operator here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrutin.functions import json as J
from scrutin.schemas import MESSAGE_KEY, REJECT_FIELDS, VARIANT_FIELDS, VOTE_FIELDS, VOTE_SCHEMA, WIRE_SCHEMA

VALID = "valid"
REJECTED = "rejected"
QUARANTINED = "quarantined"

INVALID_SIGNATURE = "INVALID_SIGNATURE"
MISSING_VOTE_ID = "MISSING_VOTE_ID"
UNKNOWN_CANDIDATE = "UNKNOWN_CANDIDATE"

# Record key of a valid event without a usable commune code.
UNKNOWN_KEY = "UNKNOWN"

_KNOWN = "_known_candidate"


def parse_messages(records: DataFrame) -> DataFrame:
    """Add ``payload`` (UTF-8 text), ``object`` (whether it is a JSON object),
    ``fields`` (its top-level names), ``numbers`` (whether it holds any) and
    ``wire`` (the declared fields, typed) to each record.

    ``wire`` is only meaningful for an object. It is one parse of the payload
    against the declared schema, shared by every field a query reads; names are
    only read for queries that ask for them.
    """
    text = J.payload_text(F.col("value"))
    return (
        records.withColumn("payload", text)
        .withColumn("object", J.is_object(F.col("payload")))
        .withColumn("fields", J.object_fields(F.col("payload"), F.col("object")))
        .withColumn("numbers", J.has_numbers(F.col("payload")))
        .withColumn("wire", F.from_json(F.col("payload"), WIRE_SCHEMA))
    )


def wire_field(name: str) -> Column:
    """Declared event field as its declared type.

    A JSON string gives its text; any other JSON value in a string field
    gives its JSON text: numbers as received, containers compact.
    """
    c, payload, numbers = F.col(f"wire.{name}"), F.col("payload"), F.col("numbers")
    if name in VARIANT_FIELDS:
        present = c.isNotNull() & ~F.call_function("is_variant_null", c)
        number = F.when(numbers, J.top_level_number(payload, name))
        return F.when(J.is_json_string(c), J.variant_text(c)).when(present, F.coalesce(number, F.to_json(c)))
    return J.number_as_received(payload, name, c, numbers) if VOTE_SCHEMA[name].dataType == T.StringType() else c


def event_columns() -> list[Column]:
    """The sixteen declared event columns of a parsed message."""
    return [wire_field(f).alias(f) for f in VOTE_FIELDS]


def error_reason() -> Column:
    """First failing quality rule of a parsed message, NULL when all pass."""
    signature_true = F.coalesce(F.col("wire.signature_ok"), F.lit(False))
    return (
        F.when(~signature_true, F.lit(INVALID_SIGNATURE))
        .when(J.is_falsy(F.col("wire.vote_id")), F.lit(MISSING_VOTE_ID))
        .when(~F.coalesce(F.col(_KNOWN), F.lit(False)), F.lit(UNKNOWN_CANDIDATE))
    )


def classify_messages(records: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Parse every record and add ``outcome`` and ``error_reason``.

    ``known_ids`` holds the distinct ``candidate_id`` values; pass it through
    ``bounded_broadcast`` so the lookup stays a map-side hash join.
    """
    parsed = parse_messages(records)
    candidate_text = F.when(J.is_json_string(F.col("wire.candidate_id")), wire_field("candidate_id"))
    ids = known_ids.select(F.col("candidate_id").alias("_cid"), F.lit(True).alias(_KNOWN))
    joined = parsed.join(ids, candidate_text == F.col("_cid"), "left").drop("_cid")
    reason = F.when(F.col("object"), error_reason())
    outcome = (
        F.when(~F.col("object"), F.lit(QUARANTINED))
        .when(F.col("error_reason").isNull(), F.lit(VALID))
        .otherwise(F.lit(REJECTED))
    )
    return joined.withColumn("error_reason", reason).withColumn("outcome", outcome).drop(_KNOWN)


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): exact copies of a message once.

    Rows that share a message key are byte-for-byte copies, so every column
    derived from them is equal too and a plain ``distinct`` over the projected
    columns keeps one per key. That is a hash aggregate with map-side
    pre-aggregation (no sort, unlike ``dropDuplicates``, whose ``first``
    buffers force a sort-based aggregate). Project to the needed columns
    first so the shuffle carries only those; the key is near-unique, so
    partitions stay even under skew.
    """
    missing = [k for k in MESSAGE_KEY if k not in df.columns]
    if missing:
        raise ValueError(f"message key columns missing: {missing}")
    return df.distinct()


def outcomes(classified: DataFrame) -> DataFrame:
    return classified.select(*MESSAGE_KEY, "outcome", "error_reason")


def record_key() -> Column:
    """Commune code when it is a non-empty JSON string, else ``UNKNOWN``."""
    city = F.col("wire.city_code")
    text = wire_field("city_code")
    return F.when(J.is_json_string(city) & (text != ""), text).otherwise(F.lit(UNKNOWN_KEY))


def _feed_columns(outcome: str) -> list[Column]:
    """What the feed of an outcome holds of a classified message, next to its key."""
    if outcome == VALID:
        return [record_key().alias("key"), F.col("payload").alias("value")]
    if outcome == REJECTED:
        return [*[wire_field(f).alias(f) for f in REJECT_FIELDS], F.col("error_reason")]
    return [F.col("key"), F.col("value")]


def valid_feed(classified: DataFrame) -> DataFrame:
    """Valid messages re-keyed by commune, payload forwarded unchanged."""
    return classified.where(F.col("outcome") == VALID).select(*MESSAGE_KEY, *_feed_columns(VALID))


def rejected_feed(classified: DataFrame) -> DataFrame:
    """Rejected messages as the reject projection plus ``error_reason``."""
    return classified.where(F.col("outcome") == REJECTED).select(*MESSAGE_KEY, *_feed_columns(REJECTED))


def rejected_records(classified: DataFrame) -> DataFrame:
    """Rejected messages keyed by commune, the payload as received but for an
    ``error_reason`` before its closing brace. A payload that has such a field
    already is written anew with the reason in its place."""
    reason = F.concat(F.lit('"error_reason": "'), F.col("error_reason"), F.lit('"}$1'))
    added = F.when(F.size("fields") > 0, F.concat(F.lit(", "), reason)).otherwise(reason)
    value = F.when(J.has_field(F.col("fields"), "error_reason"), J.with_field(F.col("payload"), "error_reason", F.col("error_reason")))
    return classified.where(F.col("outcome") == REJECTED).select(
        *MESSAGE_KEY,
        record_key().alias("key"),
        F.coalesce(value, F.regexp_replace("payload", r"\}([ \t\r\n]*)\z", added)).alias("value"),
    )


def quarantined_feed(classified: DataFrame) -> DataFrame:
    """Malformed messages with their raw key and value bytes."""
    return classified.where(F.col("outcome") == QUARANTINED).select(*MESSAGE_KEY, *_feed_columns(QUARANTINED))


def routed_messages(classified: DataFrame) -> DataFrame:
    """Every message with its outcome and, in the column named after that outcome,
    its row of the feed. Holds each payload at most once and nothing parsed that no
    feed needs, so it can be stored and each feed be read from it by ``routed_feed``."""
    feeds = [F.when(F.col("outcome") == o, F.struct(*_feed_columns(o))).alias(o) for o in (VALID, REJECTED, QUARANTINED)]
    return classified.select(*MESSAGE_KEY, "outcome", "error_reason", *feeds)


def routed_feed(routed: DataFrame, outcome: str) -> DataFrame:
    """The feed of one outcome out of ``routed_messages``."""
    return routed.where(F.col("outcome") == outcome).select(*MESSAGE_KEY, f"{outcome}.*")


def valid_events(classified: DataFrame) -> DataFrame:
    """Valid messages decoded to the sixteen event columns, with their key,
    message time and the set of fields the payload carries."""
    return classified.where(F.col("outcome") == VALID).select(
        *MESSAGE_KEY, "timestamp", "fields", *event_columns()
    )


def decoded_outcomes(classified: DataFrame) -> DataFrame:
    """Every message decoded as by ``valid_events``, with its ``outcome`` and
    ``error_reason``. The event columns of quarantined messages mean nothing."""
    return classified.select(*MESSAGE_KEY, "timestamp", "fields", "outcome", "error_reason", *event_columns())


def judged_events(classified: DataFrame) -> DataFrame:
    """Valid and rejected messages decoded as by ``valid_events``, with the
    ``error_reason`` of the rejected."""
    return decoded_outcomes(classified.where(F.col("outcome") != QUARANTINED)).drop("outcome")


def decoded_events(parsed: DataFrame) -> DataFrame:
    """Every JSON-object message of ``parse_messages`` output decoded to the
    sixteen event columns; no quality rule applied."""
    return parsed.where(F.col("object")).select(*MESSAGE_KEY, *event_columns())


def validation_counts(outcome_rows: DataFrame) -> DataFrame:
    """Total, valid, rejected and quarantined messages (one row).

    Expects one row per message (see ``distinct_messages``).
    """
    return outcome_rows.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("outcome") == VALID).alias("valid"),
        F.count_if(F.col("outcome") == REJECTED).alias("rejected"),
        F.count_if(F.col("outcome") == QUARANTINED).alias("quarantined"),
    )


def rejection_kpis(counts: DataFrame) -> DataFrame:
    """Rejected total and rejected / (valid + rejected); NULL rate when both are 0.

    Quarantined messages are not votes and stay out of the rate.
    """
    denominator = F.col("valid") + F.col("rejected")
    return counts.select(
        F.col("valid").alias("valid_votes"),
        F.col("rejected").alias("rejected_votes"),
        F.when(denominator > 0, F.col("rejected").cast("double") / denominator).alias("rejection_rate"),
    )


def batch_metrics(classified: DataFrame) -> DataFrame:
    """One row: rows read and the counters of ``validation_counts``."""
    per_message = classified.groupBy(*MESSAGE_KEY, "outcome").agg(F.count(F.lit(1)).alias("_copies"))
    rows = F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("input_rows")
    counters = {o: F.count_if(F.col("outcome") == o).alias(o) for o in (VALID, REJECTED, QUARANTINED)}
    return per_message.agg(rows, F.count(F.lit(1)).alias("messages"), *counters.values())
