"""Dimension readers: candidates, communes and department shapes.

Dimensions are dictionaries in spirit: one row per key. Where the source holds
several rows for one key, a single whole row survives, chosen by value order
so that repeated runs agree (files carry no order on a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.schemas import (
    CANDIDATE_SCHEMA,
    COMMUNE_COLUMNS,
    COMMUNE_SCHEMA,
    COMMUNE_SOURCE_SCHEMA,
    DEPARTMENT_SOURCE_SCHEMA,
)
from scrutin.session import table_path

# Options that make a header CSV round-trip text exactly: padding is kept,
# a NULL is written as \N so that an empty string stays an empty string.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
}


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one whole row per non-null ``key``: the smallest by value order."""
    others = [c for c in df.columns if c != key]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*others)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def candidates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the candidate table, as stored."""
    return spark.read.schema(CANDIDATE_SCHEMA).parquet(table_path(data_dir, "candidates"))


def read_candidates_csv(spark: SparkSession, path: str) -> DataFrame:
    """Candidate header CSV, every column as text."""
    return spark.read.schema(CANDIDATE_SCHEMA).options(**CSV_OPTIONS).csv(path)


def unique_candidates(candidates: DataFrame) -> DataFrame:
    """One row per candidate id; ids are case-sensitive and never trimmed."""
    return one_row_per_key(candidates.select(*CANDIDATE_SCHEMA.fieldNames()), "candidate_id")


def candidate_ids(candidates: DataFrame) -> DataFrame:
    """Distinct known candidate ids, the membership set of the third rule."""
    return candidates.where(F.col("candidate_id").isNotNull()).select("candidate_id").distinct()


def communes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(COMMUNE_SOURCE_SCHEMA).parquet(table_path(data_dir, "communes"))


def read_communes_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Commune JSON: JSON Lines, or one array per file with ``multi_line``."""
    return spark.read.schema(COMMUNE_SCHEMA).option("multiLine", multi_line).json(path)


def read_communes_file(
    spark: SparkSession, path: str, fallback: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Commune JSON from ``path`` when it exists, else from ``fallback`` (for
    example a small sample shipped with the code)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    exists = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
    if not exists and fallback is None:
        raise FileNotFoundError(path)
    return read_communes_json(spark, path if exists else fallback, multi_line)


def usable_communes(communes: DataFrame, require_rows: bool = False) -> DataFrame:
    """Communes with a non-empty code and name, one row per code, centre dropped.

    With ``require_rows`` an empty result raises instead of returning nothing:
    every later enrichment would silently fall back to defaults otherwise.
    """
    kept = communes.where(
        F.col("code").isNotNull()
        & (F.col("code") != "")
        & F.col("nom").isNotNull()
        & (F.col("nom") != "")
    ).select(*COMMUNE_SCHEMA.fieldNames())
    out = one_row_per_key(kept, "code").select(*COMMUNE_COLUMNS)
    if require_rows and kept.isEmpty():
        raise ValueError("no commune has both a code and a name")
    return out


def departments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DEPARTMENT_SOURCE_SCHEMA).parquet(table_path(data_dir, "departments"))


def flatten_departments(features: DataFrame) -> DataFrame:
    """One row per shape: code, name and the GeoJSON geometry kept as text."""
    return features.select(
        F.col("properties.code").alias("code"),
        F.col("properties.nom").alias("nom"),
        F.col("geometry"),
    )


def read_department_collection(spark: SparkSession, path: str) -> DataFrame:
    """GeoJSON FeatureCollection file(s) -> one row per feature."""
    schema = "features array<struct<type string, properties struct<code string, nom string>, geometry string>>"
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .json(path)
        .select(F.inline("features"))
    )
