"""The text operators applied to whole tables: what held-out documents may not
influence, and what the stages of the corpus pipeline keep. All texts, the toxic
ones too, are made up of syllables for these tests."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scrutin.llm import queries

DOCS = "doc_id long, text string, lang string, source string"


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def corpus():
    """(documents, labels): every third text is toxic, every fourth is poor; one
    language has syllables of its own."""
    draw = np.random.default_rng(8)
    docs, labels = [], []
    for i in range(300):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(draw.choice(["ka", "lo", "mi"] if i % 2 else ["ru", "te", "su"], 3)) for _ in range(60)]
        if i % 3 == 0:
            words[10:13] = ["vexum"] * 3
        if i % 4 == 0:
            words[20:40:2] = ["$$$"] * 10
        docs.append((i, " ".join(words), lang, "web"))
        labels.append((i, int(i % 3 == 0), int(i % 4 != 0)))
    return docs, labels


def written(spark, folder, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The corpus, and the same with everything that may not be learned changed."""
    docs, labels = corpus()
    plain = written(spark, tmp_path_factory.mktemp("plain"), docs, labels)
    other_langs = [(i, t, "zz" if fold(i, 3) == 1 else lang, s) for i, t, lang, s in docs]
    other_labels = [(i, 1 - t, 1 - q) if fold(i, 5) == 0 else (i, t, q) for i, t, q in labels]
    return plain, written(spark, tmp_path_factory.mktemp("changed"), other_langs, other_labels)


@pytest.mark.parametrize("query, folds, rest", [("toxicity_scores", 5, 0), ("quality_scores", 5, 0), ("document_languages", 3, 1)])
def test_nothing_is_learned_from_held_out_documents(spark, folders, query, folds, rest):
    plain, changed = ({r.doc_id: r for r in getattr(queries, query)(spark, folder).collect()} for folder in folders)
    assert len(plain) == 300 and all(r.held_out == (fold(i, folds) == rest) for i, r in plain.items())
    for i, r in plain.items():
        assert r.score == pytest.approx(changed[i].score, abs=1e-6)
    if query == "document_languages":
        assert {r.lang_pred for r in changed.values()} == {"aa", "bb"}


def test_word_model_counts_only_training_texts(spark, folders):
    rows = queries.document_probabilities(spark, folders[0]).collect()
    texts = {i: t for i, t, _, _ in corpus()[0]}
    assert {r.train_tokens for r in rows} == {sum(len(t.split()) + 1 for i, t in texts.items() if fold(i, 5) != 1)}
    assert all(r.held_out == (fold(r.doc_id, 5) == 1) for r in rows)


def test_pipeline_stages(spark, folders):
    docs = spark.read.parquet(f"{folders[0]}/documents.parquet")
    odd = [(900, None, None, None), (901, "", "aa", None)]
    docs = docs.union(spark.createDataFrame(odd, DOCS)).union(docs.where("doc_id = 1").withColumn("doc_id", F.lit(1001)))
    docs = docs.withColumn("score", F.lit("mine")).withColumn("length", F.lit(0))
    stages = dict(corpus_pipeline.STAGES)

    def ids(frame):
        return {r.doc_id for r in frame.select("doc_id").collect()}

    harmless = stages["toxicity"](spark, docs, folders[0])
    assert harmless.columns == docs.columns
    assert ids(harmless) - {900, 901} == {i for i in range(300) if i % 3} | {1001}
    good = stages["quality"](spark, docs, folders[0])
    assert good.columns == docs.columns
    assert ids(good) - {900, 901} == {i for i in range(300) if i % 4} | {1001}
    single = stages["near_duplicates"](spark, docs, folders[0])
    assert single.columns == docs.columns
    assert len(ids(single) & {1, 1001}) == 1 and len(ids(single) & {900, 901}) == 1 and set(range(2, 300)) <= ids(single)
    packed = stages["packing"](spark, docs, folders[0])
    assert ids(packed) == ids(docs)
    for name, stage in stages.items():
        assert stage(spark, docs.limit(0), folders[0]).count() == 0, name
