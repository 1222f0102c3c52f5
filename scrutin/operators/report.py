"""Report panels over the serving tables.

Every panel aggregates first and looks names up afterwards, so joins run on
at most one row per candidate, commune or department. Ties are always broken
by the key, ascending, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.functions.counts import intensity, null_as_zero, share
from scrutin.functions.labels import block_color, block_label, normalize_block
from scrutin.functions.time import parse_bucket
from scrutin.operators.enrich import add_candidate_columns, add_commune_names
from scrutin.session import bounded_broadcast

# Share shown for a shape that has no leading block.
NO_LEADER_SHARE = 0.3


def _votes() -> F.Column:
    return F.sum(null_as_zero(F.col("votes_count"))).cast("long")


def total_valid_votes(city_minute: DataFrame) -> DataFrame:
    """Sum of every count, empty or unparsable minutes included; 0 when empty."""
    return city_minute.agg(F.coalesce(_votes(), F.lit(0).cast("long")).alias("total_votes"))


def candidate_totals(city_minute: DataFrame) -> DataFrame:
    return city_minute.groupBy("candidate_id").agg(_votes().alias("votes"))


def commune_totals(city_minute: DataFrame) -> DataFrame:
    return city_minute.groupBy("city_code").agg(_votes().alias("votes"))


# ``grouping_id`` of each grouping set of ``serving_rollup`` (a set bit marks
# a rolled-up column, in the order candidate_id, city_code, minute_bucket).
BY_CANDIDATE, BY_COMMUNE, BY_MINUTE_BUCKET, OVERALL = 3, 5, 6, 7


def serving_rollup(city_minute: DataFrame, rows: Column | None = None) -> DataFrame:
    """Vote sums and row counts per candidate, per commune, per minute bucket
    and overall, in one scan and one shuffle (``GROUPING SETS``). ``grain``
    tells the sets apart. Reference it once per plan: branches that use
    different columns of it are pruned differently, and each would then run
    its own scan. ``rows`` counts rows in another way than one by one."""
    return city_minute.groupingSets(
        [["candidate_id"], ["city_code"], ["minute_bucket"], []], "candidate_id", "city_code", "minute_bucket"
    ).agg(_votes().alias("votes"), (F.count(F.lit(1)) if rows is None else rows).alias("rows"), F.grouping_id().alias("grain"))


def votes_by_block(city_minute: DataFrame, candidates: DataFrame) -> DataFrame:
    """Votes per political block with display labels, largest first."""
    return blocks_from_totals(candidate_totals(city_minute), candidates)


def blocks_from_totals(per_candidate: DataFrame, candidates: DataFrame) -> DataFrame:
    per_candidate = add_candidate_columns(per_candidate, candidates)
    return (
        per_candidate.withColumn("block", normalize_block(F.col("block")))
        .groupBy("block")
        .agg(F.sum("votes").cast("long").alias("votes"))
        .select("block", block_label(F.col("block")).alias("label"), "votes")
        .orderBy(F.desc("votes"), F.asc("block"))
    )


def votes_by_party(city_minute: DataFrame, candidates: DataFrame) -> DataFrame:
    """Votes per party (an unknown candidate is its own party), largest first."""
    return parties_from_totals(candidate_totals(city_minute), candidates)


def parties_from_totals(per_candidate: DataFrame, candidates: DataFrame) -> DataFrame:
    per_candidate = add_candidate_columns(per_candidate, candidates)
    return (
        per_candidate.groupBy("party")
        .agg(F.sum("votes").cast("long").alias("votes"))
        .orderBy(F.desc("votes"), F.asc("party"))
    )


def votes_per_minute(city_minute: DataFrame) -> DataFrame:
    """Votes per minute instant; epoch-ms and ISO spellings of one minute merge,
    unparsable buckets are left out, gaps are not filled."""
    per_bucket = city_minute.groupBy("minute_bucket").agg(_votes().alias("votes"))
    return minutes_from_buckets(per_bucket)


def minutes_from_buckets(per_bucket: DataFrame) -> DataFrame:
    """Merge per-bucket sums into per-instant sums (buckets are few: one per
    minute and spelling, so parsing after the aggregation is cheap)."""
    return (
        per_bucket.select(parse_bucket(F.col("minute_bucket")).alias("minute"), "votes")
        .where(F.col("minute").isNotNull())
        .groupBy("minute")
        .agg(F.sum("votes").cast("long").alias("votes"))
        .orderBy("minute")
    )


def top_candidate(city_minute: DataFrame, candidates: DataFrame) -> DataFrame:
    """The candidate with the most votes (ties: smallest id) as one row; an
    empty table gives (NULL, 'N/A', 0)."""
    return top_candidate_from_totals(candidate_totals(city_minute), candidates)


def top_candidate_from_totals(per_candidate: DataFrame, candidates: DataFrame) -> DataFrame:
    best = per_candidate.agg(
        F.min_by(F.col("candidate_id"), F.struct(-F.col("votes"), F.col("candidate_id"))).alias(
            "candidate_id"
        ),
        F.coalesce(F.max("votes"), F.lit(0).cast("long")).alias("votes"),
    )
    named = add_candidate_columns(best, candidates)
    return named.select(
        "candidate_id",
        F.coalesce(F.col("candidate_name"), F.lit("N/A")).alias("candidate_name"),
        "votes",
    )


def candidate_ranking(city_minute: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every candidate present in the table by descending votes."""
    return ranking_from_totals(candidate_totals(city_minute), candidates)


def ranking_from_totals(per_candidate: DataFrame, candidates: DataFrame) -> DataFrame:
    return (
        add_candidate_columns(per_candidate, candidates)
        .select("candidate_id", "candidate_name", "votes")
        .orderBy(F.desc("votes"), F.asc("candidate_id"))
    )


def top_communes(city_minute: DataFrame, communes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` communes with the most votes, named after the cut-off."""
    return top_communes_from_totals(commune_totals(city_minute), communes, k)


def top_communes_from_totals(per_commune: DataFrame, communes: DataFrame, k: int = 10) -> DataFrame:
    top = per_commune.orderBy(F.desc("votes"), F.asc("city_code")).limit(k)
    return (
        add_commune_names(top, communes)
        .select("city_code", "commune_name", "votes")
        .orderBy(F.desc("votes"), F.asc("city_code"))
    )


def map_fallback_communes(
    city_minute: DataFrame, department_blocks: DataFrame, communes: DataFrame, k: int = 15
) -> DataFrame:
    """Top communes shown in place of the map, only when the department table
    is empty; otherwise no rows. The emptiness test reads at most one row."""
    top = top_communes(city_minute, communes, k)
    return top if department_blocks.isEmpty() else top.limit(0)


def department_totals(department_blocks: DataFrame) -> DataFrame:
    return department_blocks.groupBy("department_code").agg(_votes().alias("total"))


def department_leaders(department_blocks: DataFrame) -> DataFrame:
    """Leading block, its votes and the department total, one aggregation.

    The leader has the largest count, ties going to the smallest block code;
    a department of zeros is led by its smallest block with share 0.
    """
    votes = null_as_zero(F.col("votes_count"))
    leader = F.min_by(F.struct(F.col("block"), votes.alias("votes")), F.struct(-votes, F.col("block")))
    return (
        department_blocks.groupBy("department_code")
        .agg(leader.alias("_lead"), F.sum(votes).cast("long").alias("total"))
        .select(
            "department_code",
            F.col("_lead.block").alias("block"),
            F.col("_lead.votes").alias("votes"),
            "total",
            share(F.col("_lead.votes"), F.col("total")).alias("share"),
        )
    )


def dominant_block(department_blocks: DataFrame) -> DataFrame:
    return department_leaders(department_blocks).select(
        "department_code", "block", F.col("votes").alias("votes_count")
    )


def department_summary(department_blocks: DataFrame) -> DataFrame:
    return (
        department_leaders(department_blocks)
        .select("department_code", block_label(F.col("block")).alias("leader_label"), "votes")
        .orderBy(F.desc("votes"), F.asc("department_code"))
    )


def department_map_layer(shapes: DataFrame, department_blocks: DataFrame) -> DataFrame:
    """One styled row per shape. Shapes without counts are grey at share 0.3;
    departments without a shape produce no row."""
    leaders = bounded_broadcast(
        department_leaders(department_blocks).select(
            F.col("department_code").alias("_dep"), "block", "share"
        )
    )
    s = F.when(F.col("block").isNull(), F.lit(NO_LEADER_SHARE)).otherwise(F.col("share"))
    return (
        shapes.join(leaders, F.col("code") == F.col("_dep"), "left")
        .select(
            "code",
            "nom",
            "block",
            s.alias("share"),
            block_color(F.col("block")).alias("color"),
            intensity(s).alias("intensity"),
        )
    )


def commune_leaders(city_minute: DataFrame) -> DataFrame:
    """Leading candidate of each commune with its share of the commune's votes."""
    per_pair = city_minute.groupBy("city_code", "candidate_id").agg(_votes().alias("votes"))
    lead = F.min_by(
        F.struct(F.col("candidate_id"), F.col("votes")), F.struct(-F.col("votes"), F.col("candidate_id"))
    )
    return (
        per_pair.groupBy("city_code")
        .agg(lead.alias("_lead"), F.sum("votes").cast("long").alias("total"))
        .select(
            "city_code",
            F.col("_lead.candidate_id").alias("candidate_id"),
            F.col("_lead.votes").alias("votes"),
            "total",
            share(F.col("_lead.votes"), F.col("total")).alias("share"),
        )
    )


def commune_turnout(city_minute: DataFrame, communes: DataFrame) -> DataFrame:
    """Valid votes per commune over its population (communes with population > 0)."""
    populated = communes.where(F.col("population") > 0).select(
        F.col("code").alias("city_code"), F.col("nom").alias("commune_name"), "population"
    )
    totals = commune_totals(city_minute)
    return (
        populated.join(totals, "city_code", "left")
        .select(
            "city_code",
            "commune_name",
            "population",
            null_as_zero(F.col("votes")).alias("votes"),
            (null_as_zero(F.col("votes")).cast("double") / F.col("population")).alias("turnout"),
        )
    )


def department_turnout(city_minute: DataFrame, communes: DataFrame) -> DataFrame:
    """Valid votes per department over the population of its communes.

    Votes reach a department through the commune that cast them, so communes
    are joined after aggregating votes per commune; communes without a
    department or population stay out of both sums.
    """
    located = communes.where(F.col("codeDepartement").isNotNull() & (F.col("population") > 0)).select(
        F.col("code").alias("city_code"), F.col("codeDepartement").alias("department_code"), "population"
    )
    per_commune = commune_totals(city_minute)
    return (
        located.join(per_commune, "city_code", "left")
        .groupBy("department_code")
        .agg(
            F.sum(null_as_zero(F.col("votes"))).cast("long").alias("votes"),
            F.sum("population").cast("long").alias("population"),
        )
        .select(
            "department_code",
            "votes",
            "population",
            (F.col("votes").cast("double") / F.col("population")).alias("turnout"),
        )
    )
