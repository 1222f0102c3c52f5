"""Serving-table loading jobs over the aggregate changelog topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrutin.session import ensure_utc, fresh_folder
from scrutin.sources.records import count_changelog, split_into_files, stream_records, stream_table
from scrutin.streaming.loading import ServingTables, start_serving_load


def run_serving_load(
    spark: SparkSession, data_dir: str, trigger: dict | None = None, folder: str | None = None, most_messages: int | None = None
) -> ServingTables:
    """Stream ``count_changelog`` into the three serving tables. Given the
    ``folder`` of an earlier run, it loads only what came since. With
    ``most_messages`` the table, as it is at the first run, is loaded in
    micro-batches of at most that many, however large its files are."""
    ensure_utc(spark)
    root = folder or fresh_folder(spark, "serving-load")
    tables = ServingTables.at(spark, f"{root}/serving")
    if most_messages:
        split_into_files(count_changelog(spark, data_dir), f"{root}/messages", most_messages)
        records = stream_records(spark, f"{root}/messages", max_files_per_trigger=1)
    else:
        records = stream_table(spark, data_dir, "count_changelog")
    query = start_serving_load(records, tables, f"{root}/checkpoint", trigger)
    query.awaitTermination()
    return tables


def load_city_minute_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune-minute serving table after loading the per-minute changelog."""
    return run_serving_load(spark, data_dir).city_minute.read()


def load_department_block_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department-block serving table after loading the department changelog."""
    return run_serving_load(spark, data_dir).department_block.read()


def compact_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the changelog, then fold each serving table's version log into a
    key-clustered snapshot; report stored versions before and rows after.

    Compaction bounds what every later read scans while loading runs all
    day; the served state must be the same before and after.
    """
    tables = run_serving_load(spark, data_dir)
    parts = []
    for name, table in (
        ("votes_by_city_minute", tables.city_minute),
        ("votes_by_candidate_city", tables.candidate_city),
        ("votes_by_department_block", tables.department_block),
    ):
        before = table.versions().count()
        table.compact()
        parts.append((name, before, table.versions().count(), table.read().count()))
    return spark.createDataFrame(
        parts, "table_name string, versions_before long, versions_after long, rows long"
    )
