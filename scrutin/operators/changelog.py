"""Aggregate changelogs: clean, route and normalise keyed count versions, and
collapse them to current state.

A changelog row is one version of a cumulative count. Versions replace each
other - they are never summed - and tombstones delete nothing. Field names
vary between producers, so each output column takes the first of an ordered
alias list holding a non-empty value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrutin.functions import json as J
from scrutin.functions.counts import to_count
from scrutin.functions.keys import CANDIDATE_ID_IN_KEY, CITY_CODE_IN_KEY, code_from_key

DEPARTMENT_TOPIC = "VOTE_COUNT_BY_DEPT_BLOCK"
CITY_MINUTE_TOPIC = "VOTE_COUNT_BY_CITY_MINUTE"
CANDIDATE_TOPIC = "VOTE_COUNT_BY_CANDIDATE"
REASON_TOPIC = "REJECTED_BY_REASON"

# Alias lists, first non-empty value wins.
DEPARTMENT_ALIASES = ["DEPARTMENT_CODE_V", "department_code_v", "DEPARTMENT_CODE", "department_code"]
BLOCK_ALIASES = ["BLOCK_V", "block_v", "CANDIDATE_BLOCK", "candidate_block"]
CITY_ALIASES = ["CITY_CODE_V", "city_code_v", "CITY_CODE", "city_code"]
CANDIDATE_ALIASES = ["CANDIDATE_ID_V", "candidate_id_v", "CANDIDATE_ID", "candidate_id"]
WINDOW_START_ALIASES = ["WINDOWSTART", "WINDOW_START", "window_start"]
DEPARTMENT_COUNT_ALIASES = ["TOTAL_VOTES", "total_votes"]
CITY_COUNT_ALIASES = ["VOTES_IN_MINUTE", "votes_in_minute"]

# Order of versions of one key: the latest message wins.
VERSION_ORDER = ["timestamp", "partition", "offset"]


def merge_changelogs(*records: DataFrame) -> DataFrame:
    """Bag union of several topics; each row keeps its ``topic``."""
    out = records[0]
    for r in records[1:]:
        out = out.unionByName(r)
    return out


def clean_changelog(records: DataFrame) -> DataFrame:
    """Drop tombstones and payloads that are not UTF-8 JSON objects; expose the
    payload as ``payload`` and as ``fields_map`` (field -> text)."""
    return (
        records.withColumn("payload", J.payload_text(F.col("value")))
        .where(J.is_object(F.col("payload")))
        .withColumn("fields_map", F.from_json(F.col("payload"), "map<string,string>"))
    )


def department_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("topic") == DEPARTMENT_TOPIC)


def city_records(records: DataFrame) -> DataFrame:
    """Every topic other than the department one feeds the commune tables."""
    return records.where(~F.col("topic").eqNullSafe(DEPARTMENT_TOPIC))


def _department_columns() -> dict[str, Column]:
    m = F.col("fields_map")
    return {
        "department_code": J.first_present(m, DEPARTMENT_ALIASES, F.lit("")),
        "block": J.first_present(m, BLOCK_ALIASES, F.lit("autre")),
        "votes_count": to_count(J.first_present(m, DEPARTMENT_COUNT_ALIASES)),
    }


def normalize_department_updates(cleaned: DataFrame) -> DataFrame:
    """Department versions: (department_code, block, votes_count) + version order."""
    columns = [c.alias(name) for name, c in _department_columns().items()]
    return cleaned.select(*columns, *VERSION_ORDER).where(F.col("department_code") != "")


def window_start(m: Column, payload: Column) -> Column:
    """Start of a version's window as text. A number that parsing wrote with an
    exponent is spelled out (``17735581800000.0``); text stays as it is."""
    text = J.first_present(m, WINDOW_START_ALIASES, F.lit(""))
    typed = F.from_json(payload, "map<string,variant>")
    kind = F.coalesce(*[F.when(F.nullif(F.try_element_at(m, F.lit(a)), F.lit("")).isNotNull(), J.json_type(F.try_element_at(typed, F.lit(a)))) for a in WINDOW_START_ALIASES])
    plain = F.call_function("format_number", text.try_cast("double"), F.lit("0.0" + "#" * 330))
    return F.when(text.rlike(r"\A-?[0-9]\.[0-9]+E-?[0-9]+\z") & (kind != "STRING"), plain).otherwise(text)


def _city_columns() -> dict[str, Column]:
    m = F.col("fields_map")
    return {
        "city_code": F.coalesce(J.first_present(m, CITY_ALIASES), code_from_key(F.col("key"), CITY_CODE_IN_KEY)),
        "minute_bucket": window_start(m, F.col("payload")),
        "candidate_id": F.coalesce(
            J.first_present(m, CANDIDATE_ALIASES), code_from_key(F.col("key"), CANDIDATE_ID_IN_KEY)
        ),
        "votes_count": to_count(J.first_present(m, CITY_COUNT_ALIASES)),
    }


def normalize_city_updates(cleaned: DataFrame) -> DataFrame:
    """Commune-minute versions: (city_code, minute_bucket, candidate_id,
    votes_count) + version order. Ids missing from the value are recovered from
    the record key; rows still lacking one are dropped."""
    columns = [c.alias(name) for name, c in _city_columns().items()]
    return cleaned.select(*columns, *VERSION_ORDER).where(F.col("city_code").isNotNull() & F.col("candidate_id").isNotNull())


def normalize_updates(cleaned: DataFrame) -> DataFrame:
    """Versions of both kinds out of one pass over the records: the key columns
    of the other kind are null."""
    of_department = F.col("topic").eqNullSafe(DEPARTMENT_TOPIC)
    department, city = _department_columns(), _city_columns()
    votes = F.when(of_department, department.pop("votes_count")).otherwise(city.pop("votes_count"))
    return cleaned.select(
        *[F.when(of_department, c).alias(name) for name, c in department.items()],
        *[F.when(~of_department, c).alias(name) for name, c in city.items()],
        votes.alias("votes_count"),
        *VERSION_ORDER,
    ).where((F.col("department_code") != "") | (F.col("city_code").isNotNull() & F.col("candidate_id").isNotNull()))


def latest_per_key(
    updates: DataFrame, keys: list[str], order: list[str] | None = None, keep_order: bool = False
) -> DataFrame:
    """Current state of a versioned table: per key, the row whose ``order``
    columns are largest (the order columns are kept with ``keep_order``).
    Map-side partial maxima shrink the shuffle when one key holds many versions.
    One number ordered by one column needs no sort: it is a hash aggregate."""
    order = order or VERSION_ORDER
    values = [c for c in updates.columns if c not in keys and (keep_order or c not in order)]
    if len(order) == 1 and len(values) == 1 and updates.schema[values[0]].dataType in (T.LongType(), T.IntegerType()):
        return updates.groupBy(*keys).agg(F.max_by(values[0], order[0]).alias(values[0]))
    latest = F.max_by(F.struct(*values), F.struct(*order)).alias("_v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def newly_latest(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The versions on a stream that become the latest of their key, each written
    once; use with output mode ``update``.

    The latest version of every key stays in Spark's state, so an older one that
    arrives in a later micro-batch, or a copy of the latest, is not passed on. All
    rows of a micro-batch share its time, which tells whether the latest version
    came with it. Of copies, the first to arrive counts."""
    now = F.unix_micros(F.current_timestamp())
    values = [c for c in updates.columns if c not in keys and c not in VERSION_ORDER]
    version = F.struct(*VERSION_ORDER, "_arrived", *values)
    return (
        updates.withColumn("_arrived", -now)
        .groupBy(*keys)
        .agg(F.max(version).alias("_v"))
        .where(F.col("_v._arrived") == -now)
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values + VERSION_ORDER])
    )
