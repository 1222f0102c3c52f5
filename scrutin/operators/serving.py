"""Access paths of the serving tables: one commune, one candidate, one
department, previews and row counts. Filters on key columns reach the
Parquet scan as pushed predicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def busiest_city(city_minute: DataFrame) -> DataFrame:
    """One-row frame: the commune with the most rows (ties: smallest code)."""
    return (
        city_minute.groupBy("city_code")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .agg(F.min_by(F.col("city_code"), F.struct(-F.col("_rows"), F.col("city_code"))).alias("city_code"))
    )


def city_history(city_minute: DataFrame, city: str | None = None, n: int = 100) -> DataFrame:
    """One commune's rows, newest minute first, then by candidate.

    Without ``city`` the busiest commune is chosen inside the plan (a join
    with a one-row frame), so nothing is collected to the driver.
    """
    if city is None:
        rows = city_minute.join(F.broadcast(busiest_city(city_minute)), "city_code", "left_semi")
    else:
        rows = city_minute.where(F.col("city_code") == F.lit(city))
    return (
        rows.orderBy(F.desc("minute_bucket"), F.asc("candidate_id"))
        .limit(n)
        .select("city_code", "minute_bucket", "candidate_id", "votes_count")
    )


def candidate_breakdown(city_minute: DataFrame, candidate: str = "C04", n: int = 100) -> DataFrame:
    """One candidate's rows by commune, then newest minute."""
    return (
        city_minute.where(F.col("candidate_id") == F.lit(candidate))
        .orderBy(F.asc("city_code"), F.desc("minute_bucket"))
        .limit(n)
        .select("candidate_id", "city_code", "minute_bucket", "votes_count")
    )


def department_blocks(department_block: DataFrame, department: str = "13") -> DataFrame:
    """Every block count of one department, by block."""
    return (
        department_block.where(F.col("department_code") == F.lit(department))
        .orderBy("block")
        .select("department_code", "block", "votes_count")
    )


def preview(table: DataFrame, keys: list[str], n: int = 20) -> DataFrame:
    """First ``n`` rows in key order (a top-k, not a full sort)."""
    return table.orderBy(*[F.asc(k) for k in keys]).limit(n)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
