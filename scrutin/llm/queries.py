"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.llm import language, licenses, packing, phrases, pieces, quality, rules, scoring, search, sharding, simhash, toxicity
from scrutin.llm.tables import documents, fold_of, labelled_sample, ship_package
from scrutin.session import table_path


def vocabulary(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity.fit_toxicity(labelled_sample(docs, labels, "toxic", toxicity.SAMPLE_ROWS, 5, 0))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.QualityModel:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality.fit_quality(docs, labelled_sample(docs, labels, "quality", quality.SAMPLE_ROWS, 5, 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled documents outside
    the held-out fifth."""
    docs = documents(spark, data_dir)
    model = toxicity_model(spark, docs, data_dir)
    held_out = (fold_of(F.col("doc_id"), 5) == 0).alias("held_out")
    scored = docs.select("doc_id", held_out, toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from labelled
    documents outside the held-out fifth."""
    docs = documents(spark, data_dir)
    model = quality_model(spark, docs, data_dir)
    held_out = (fold_of(F.col("doc_id"), 5) == 0).alias("held_out")
    scored = docs.select("doc_id", held_out, quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of each document and its group of near-copies."""
    return simhash.near_duplicates(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(documents(spark, data_dir), vocabulary("word_bpe_49k.json")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    docs = documents(spark, data_dir)
    return licenses.license_notices(docs, licenses.prepare(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the languages recorded for
    documents outside the held-out third."""
    docs = documents(spark, data_dir)
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = language.fit_language(docs.filter(~held_out))
    told = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), model).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score", "told.accepted")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document. Of documents
    that were labelled good, up to 50,000 are the trusted text."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    good = labels.filter("quality = 1 and doc_id is not null").select("doc_id").distinct()
    trusted = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rules.TRUSTED_ROWS).withColumn("trusted", F.lit(True))
    return rules.quality_rules(docs, rules.fit_ratio(docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left")))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document and what they decode to, as digests."""
    docs = documents(spark, data_dir)
    found = pieces.encoded(F.col("text"), vocabulary("piece_bpe_32k.model"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    ship_package(spark)
    return search.nearest(spark.read.parquet(table_path(data_dir, "embeddings")), "vec_id % 20 = 0")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a word model of the documents outside
    the held-out fifth."""
    held_out = fold_of(F.col("doc_id"), 5) == 1
    scored = scoring.score_texts(documents(spark, data_dir).withColumn("train", ~held_out))
    return scored.withColumn("train", ~F.col("train")).withColumnRenamed("train", "held_out")


def phrase_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return phrases.collocations(documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in 24 shards of equal row counts."""
    placed = sharding.shard_documents(documents(spark, data_dir), 24)
    none = F.lit(None).cast("int")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", none.alias("grown_shard"))
