"""Validation jobs over the raw vote messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scrutin.operators import quality as Q
from scrutin.operators.lag import lag_quantiles
from scrutin.operators.profile import field_profile
from scrutin.plans.common import classified_votes, known_candidate_ids, valid_votes
from scrutin.schemas import MESSAGE_KEY, VOTE_FIELDS, VOTE_SCHEMA
from scrutin.session import ensure_utc, fresh_folder, spread_small_input
from scrutin.sinks.files import archive_events, read_event_archive
from scrutin.sinks.keyed import KeyedTable
from scrutin.sources.records import stream_table, vote_records
from scrutin.streaming import with_trigger
from scrutin.streaming.validation import MESSAGE_FIELDS, ValidationTables, start_validation


def run_validation(spark: SparkSession, data_dir: str, trigger: dict | None = None, folder: str | None = None) -> ValidationTables:
    """Run the validation stream over ``vote_records`` and return its outputs.
    Given the ``folder`` of an earlier run, it reads only what came since."""
    ensure_utc(spark)
    root = folder or fresh_folder(spark, "validation")
    tables = ValidationTables.at(spark, f"{root}/out")
    records = stream_table(spark, data_dir, "vote_records")
    ids = known_candidate_ids(spark, data_dir)
    start_validation(records, ids, tables, f"{root}/checkpoint", trigger).awaitTermination()
    return tables


def validation_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of every micro-batch of the validation job (rows read, messages,
    valid, rejected, quarantined), as its monitoring feed."""
    return run_validation(spark, data_dir).metrics.read().withColumnRenamed("batch", "batch_id")


def validate_vote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome (valid / rejected / quarantined) and reason of every message."""
    return run_validation(spark, data_dir).outcomes.read()


def valid_vote_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages keyed by commune, payload unchanged."""
    return run_validation(spark, data_dir).valid.read()


def rejected_vote_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages in the reject projection with their reason."""
    return run_validation(spark, data_dir).rejected.read()


def quarantine_malformed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload is missing or not a JSON object."""
    return run_validation(spark, data_dir).quarantined.read()


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every distinct message, classified by the same operator as
    the validation stream but over a batch read of the whole table."""
    return Q.distinct_messages(Q.outcomes(classified_votes(spark, data_dir)))


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, valid, rejected and quarantined message counts."""
    return Q.validation_counts(message_outcomes(spark, data_dir))


def rejection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected votes and rejection rate among validated (non-quarantined) votes."""
    return Q.rejection_kpis(Q.validation_counts(message_outcomes(spark, data_dir)))


def decode_vote_events(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Typed event stream: every JSON-object message decoded to the sixteen
    declared columns, no quality rule applied."""
    ensure_utc(spark)
    root = fresh_folder(spark, "decode")
    schema = T.StructType(MESSAGE_FIELDS + list(VOTE_SCHEMA.fields))
    table = KeyedTable(spark, f"{root}/events", schema, MESSAGE_KEY, identical_versions=True)
    decoded = Q.decoded_events(Q.parse_messages(stream_table(spark, data_dir, "vote_records")))
    writer = decoded.writeStream.foreachBatch(table.write_batch).option("checkpointLocation", f"{root}/checkpoint")
    with_trigger(writer, trigger).start().awaitTermination()
    return table.read()


def archive_votes_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid events as JSON Lines and read the archive back typed."""
    path = f"{fresh_folder(spark, 'archive')}/votes"
    archive_events(valid_votes(spark, data_dir, VOTE_FIELDS), path)
    return read_event_archive(spark, path).select(*VOTE_FIELDS)


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that the vote events really carry, by JSON type, and since when."""
    ensure_utc(spark)
    return field_profile(spread_small_input(vote_records(spark, data_dir)))


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of message time minus event time over valid votes."""
    return lag_quantiles(valid_votes(spark, data_dir, ["timestamp", "event_time"]))
