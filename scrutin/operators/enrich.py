"""Dimension lookups: complete events and counts with commune and candidate
attributes. Every lookup is an equi-join against a one-row-per-key dimension,
so a duplicate key in the source never multiplies rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.functions import json as J
from scrutin.schemas import MESSAGE_KEY
from scrutin.session import bounded_broadcast

# Event field -> (dimension column, default when no dimension row matches).
COMMUNE_FILLS = {
    "city_name": ("nom", ""),
    "department_code": ("codeDepartement", ""),
    "region_code": ("codeRegion", ""),
}
CANDIDATE_FILLS = {
    "candidate_name": ("candidate_name", ""),
    "candidate_party": ("party", ""),
    "candidate_block": ("political_block", "autre"),
}


def enrich_votes(events: DataFrame, communes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fill commune and candidate fields the payload lacks.

    ``events`` holds decoded valid events with ``fields`` (the names present
    in the payload). A field the payload carries is kept as is, even when it
    is null or ``""``; an absent one comes from the dimension row with the
    same code, or defaults to ``""`` (``autre`` for the block). ``communes``
    and ``candidates`` must hold one row per key.
    """
    com = bounded_broadcast(
        communes.select(
            F.col("code").alias("_code"),
            *[F.col(src).alias(f"_dim_{f}") for f, (src, _) in COMMUNE_FILLS.items()],
        )
    )
    cand = bounded_broadcast(
        candidates.select(
            F.col("candidate_id").alias("_cid"),
            *[F.col(src).alias(f"_dim_{f}") for f, (src, _) in CANDIDATE_FILLS.items()],
        )
    )
    joined = events.join(com, F.col("city_code") == F.col("_code"), "left").join(
        cand, F.col("candidate_id") == F.col("_cid"), "left"
    )
    fills = {**COMMUNE_FILLS, **CANDIDATE_FILLS}
    for field, (_, default) in fills.items():
        joined = joined.withColumn(
            field,
            F.when(J.has_field(F.col("fields"), field), F.col(field)).otherwise(
                F.coalesce(F.col(f"_dim_{field}"), F.lit(default))
            ),
        )
    return joined.drop("_code", "_cid", *[f"_dim_{f}" for f in fills])


def enriched_columns(enriched: DataFrame) -> DataFrame:
    """Projection of the enrichment result: key plus commune and candidate fields."""
    return enriched.select(
        *MESSAGE_KEY,
        "city_code",
        "city_name",
        "department_code",
        "region_code",
        "candidate_id",
        "candidate_name",
        "candidate_party",
        "candidate_block",
    )


def add_candidate_columns(counts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``candidate_name``, ``party`` and ``block`` to per-candidate rows.

    An id missing from the dimension gets block ``autre`` and its own id as
    party and name. Aggregate to one row per candidate before calling this so
    the join runs on the small side.
    """
    cand = bounded_broadcast(
        candidates.select(
            F.col("candidate_id").alias("_cid"),
            F.col("candidate_name").alias("_name"),
            F.col("party").alias("_party"),
            F.col("political_block").alias("_block"),
        )
    )
    return (
        counts.join(cand, F.col("candidate_id") == F.col("_cid"), "left")
        .withColumn("candidate_name", F.coalesce("_name", "candidate_id"))
        .withColumn("party", F.coalesce("_party", "candidate_id"))
        .withColumn("block", F.coalesce("_block", F.lit("autre")))
        .drop("_cid", "_name", "_party", "_block")
    )


def add_commune_names(counts: DataFrame, communes: DataFrame) -> DataFrame:
    """Add ``commune_name``: the commune's ``nom``, or its code when unknown."""
    com = bounded_broadcast(communes.select(F.col("code").alias("_code"), F.col("nom").alias("_nom")))
    return (
        counts.join(com, F.col("city_code") == F.col("_code"), "left")
        .withColumn("commune_name", F.coalesce("_nom", "city_code"))
        .drop("_code", "_nom")
    )
