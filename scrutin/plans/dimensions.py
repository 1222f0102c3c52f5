"""Dimension jobs: load, flatten and snapshot the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrutin.schemas import CANDIDATE_SCHEMA, COMMUNE_COLUMNS
from scrutin.session import fresh_folder
from scrutin.sinks.files import same_multiset, write_csv, write_json_lines
from scrutin.sources.dimensions import (
    candidates_table,
    communes_table,
    departments_table,
    flatten_departments,
    read_candidates_csv,
    read_communes_json,
    unique_candidates,
    usable_communes,
)


def read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate dimension, one row per candidate id."""
    return unique_candidates(candidates_table(spark, data_dir))


def read_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable communes (code and name present), one row per code; fails when
    no commune qualifies."""
    return usable_communes(communes_table(spark, data_dir), require_rows=True)


def read_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department shapes, one row per shape, geometry kept as text."""
    return flatten_departments(departments_table(spark, data_dir))


def export_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot candidates as header CSV and JSON Lines, verify both read back
    as the same multiset of rows, and return the CSV read back."""
    source = candidates_table(spark, data_dir).select(*CANDIDATE_SCHEMA.fieldNames())
    root = fresh_folder(spark, "export-candidates")
    write_csv(source, f"{root}/csv")
    write_json_lines(source, f"{root}/json")
    from_csv = read_candidates_csv(spark, f"{root}/csv")
    from_json = spark.read.schema(CANDIDATE_SCHEMA).json(f"{root}/json")
    for name, back in (("CSV", from_csv), ("JSON Lines", from_json)):
        if not same_multiset(source, back):
            raise RuntimeError(f"candidate {name} snapshot does not read back unchanged")
    return from_csv


def export_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the usable communes as JSON files and read them back."""
    usable = usable_communes(communes_table(spark, data_dir), require_rows=True)
    path = f"{fresh_folder(spark, 'export-communes')}/communes"
    write_json_lines(usable, path)
    return read_communes_json(spark, path).select(*COMMUNE_COLUMNS)
