"""Scans of the serving tables the report reads.

The serving tables are read whole: the report aggregates them, so a scan cap
would silently change totals. Column pruning and filter pushdown reach the
Parquet reader because the schemas are declared.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scrutin.schemas import CITY_MINUTE_SCHEMA, DEPARTMENT_BLOCK_SCHEMA
from scrutin.session import table_path


def city_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune x minute x candidate serving table."""
    return spark.read.schema(CITY_MINUTE_SCHEMA).parquet(table_path(data_dir, "city_minute_counts"))


def department_block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department x block serving table."""
    return spark.read.schema(DEPARTMENT_BLOCK_SCHEMA).parquet(
        table_path(data_dir, "department_block_counts")
    )


@contextmanager
def answered_from_footers(spark: SparkSession) -> Iterator[None]:
    """Parquet tables opened inside the ``with`` block count their rows from the
    files' footers, without reading a column. Spark does so only for tables of its
    second data source interface, which others in the session need not use."""
    name = "spark.sql.sources.useV1SourceList"
    before = spark.conf.get(name)
    spark.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    spark.conf.set(name, ",".join(s for s in before.split(",") if s != "parquet"))
    try:
        yield
    finally:
        spark.conf.set(name, before)
