"""Inputs shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrutin.operators import quality as Q
from scrutin.schemas import MESSAGE_KEY
from scrutin.session import bounded_broadcast, ensure_utc, spread_small_input
from scrutin.sources.dimensions import (
    candidate_ids,
    candidates_table,
    communes_table,
    unique_candidates,
    usable_communes,
)
from scrutin.sources.records import vote_records


def known_candidate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounded_broadcast(candidate_ids(candidates_table(spark, data_dir)))


def candidate_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_candidates(candidates_table(spark, data_dir))


def commune_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_communes(communes_table(spark, data_dir))


def classified_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vote message of the table, parsed and classified (batch)."""
    ensure_utc(spark)
    records = spread_small_input(vote_records(spark, data_dir))
    return Q.classify_messages(records, known_candidate_ids(spark, data_dir))


def valid_votes(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Decoded valid votes, each message once (batch).

    Only ``columns`` (plus the message key) are decoded and shuffled by the
    de-duplication; all event columns when omitted.
    """
    events = Q.valid_events(classified_votes(spark, data_dir))
    if columns is not None:
        events = events.select(*MESSAGE_KEY, *[c for c in columns if c not in MESSAGE_KEY])
    return Q.distinct_messages(events)
