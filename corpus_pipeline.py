"""From raw documents to packed training sequences, one stage at a time.

Each stage takes ``(spark, docs, data_dir)``; its result is written as Parquet
and read again as the next stage's ``docs``. Stages that filter return the
columns of ``docs`` as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.llm import packing, quality, simhash, toxicity
from scrutin.llm.queries import quality_model, toxicity_model, vocabulary
from scrutin.llm.tables import documents, ship_package, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    ship_package(spark)
    return docs.filter(toxicity.toxicity(F.col("text"), toxicity_model(spark, docs, data_dir)) < 0.5)


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of good quality; the threshold errs towards keeping."""
    ship_package(spark)
    return docs.filter(quality.quality(F.col("text"), quality_model(spark, docs, data_dir)) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    ship_package(spark)
    return simhash.without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every remaining document in sequences of 2048 tokens."""
    ship_package(spark)
    return packing.pack(packing.token_pieces(docs, vocabulary("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
