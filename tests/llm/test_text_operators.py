"""Text operators against brute force, on rows made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from scrutin.llm import language, licenses, packing, pieces, quality, rules, scoring, search, simhash, toxicity
from scrutin.llm import text as tx
from scrutin.llm.tables import labelled_sample, ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [
    None, "", " \n\t ", "one", "Two words", "don't STOP  now.", "a b   c", "É é Ünïcode ß 漢字 🙂🙂", "\x00 nul", "x" * 5000,
    "the same line\nthe same line\n\n the end", "a b c a b c a b c", "<|endoftext|> <|ENDOFTEXT|> x.<|endoftext|>", "  two  spaces  ", "tab\tand\nline ",
    "low ▁ ▂ high", "▁", "▁ ▁  ▁▁ a▁ b ▁c ▁", " after ▁ ",
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, one of them twice under one id, beside columns that have the
    names of results."""
    ship_package(spark)
    rows = [(i, t, 0.5, "mine") for i, t in enumerate(ODD)] + [(3, "one", 0.5, "mine"), (None, "no id here", 0.5, "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, print string")


@pytest.fixture(scope="module")
def no_docs(odd_docs):
    return odd_docs.limit(0)


def test_blocks_and_hashes_match_plain_splitting():
    for most in (8, 1 << 20):
        found = []
        for block in tx.blocks(pa.array(ODD), most):
            words = tx.split(block, tx.NOT_BLANK)
            found += [[bytes(block.data[a:b]) for a, b in zip(words.starts[i:j], words.ends[i:j])] for i, j in zip(words.of_text, words.of_text[1:])]
        assert found == [(t or "").encode().split() for t in ODD]
    (block,) = tx.blocks(pa.array(["Same same other", "same"]))
    words = tx.split(block, tx.NOT_BLANK)
    a, b, c, d = tx.hashes(block.data, words.starts, words.ends, fold=True)[0]
    assert a == b == d != c
    assert len(set(tx.hashes(block.data, words.starts, words.ends)[0])) == 3


def brute_fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashed = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def test_fingerprints():
    for text in [*ODD, " ".join(str(i % 97) for i in range(60_000))]:
        assert simhash.fingerprint_of(text) == brute_fingerprint(text)


@pytest.mark.parametrize("most_rows", [20_000, 6])
def test_links_join_all_that_are_near(spark, odd_docs, most_rows):
    # Fingerprints in chains of up to three changed bits, and unrelated ones.
    draw = np.random.default_rng(5)
    prints = {0, -1}
    for _ in range(30):
        one = int(draw.integers(-(2**63), 2**63))
        for _ in range(int(draw.integers(1, 15))):
            prints.add(one)
            for bit in draw.integers(0, 64, int(draw.integers(1, 5))):
                one ^= -(1 << 63) if bit == 63 else 1 << int(bit)
    values = sorted(prints)
    frame = spark.createDataFrame([(p,) for p in values], "print long")

    def groups(pairs):
        root = {v: v for v in values}

        def top(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in pairs:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return {v: top(v) for v in values}

    near = [(a, b) for a in values for b in values if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 3]
    found = simhash.links(frame, 3, most_rows)
    assert groups((r.a, r.b) for r in found.collect()) == groups(near)
    smallest = simhash.smallest_of_group(frame.withColumn("value", F.col("print")))
    assert {r.print: r.smallest for r in smallest.collect()} == groups(near)


def test_near_duplicates_and_their_removal(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].component_id == by_id[1].component_id == by_id[2].component_id == 0
    assert by_id[1].fingerprint == "0" * 16
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({r.component_id for r in rows if r.component_id is not None})
    assert simhash.near_duplicates(no_docs).count() == simhash.without_near_duplicates(no_docs).count() == 0


def test_packed_tokens_are_those_of_the_library(odd_docs, no_docs, vocabularies):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(odd_docs, path, 64), 64).collect()
    whole = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], np.uint32) for i, t in enumerate(ODD)}
    for r in rows:
        if r.doc_id is not None:
            assert r.ids_crc32 == zlib.crc32(whole[r.doc_id][r.start : r.start + r.length].tobytes())
    assert Counter({i: len(w) for i, w in whole.items()}) + Counter({3: len(whole[3])}) == sum((Counter({r.doc_id: r.length}) for r in rows if r.doc_id is not None), Counter())
    bins = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert bins.get(r.sequence_id, 0) == r.offset
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 64 and len(bins) <= -(-sum(bins.values()) // 64) + 1
    assert packing.pack(packing.token_pieces(no_docs, path)).count() == 0


def test_best_fit_closes_the_fullest_bin():
    assert list(packing.best_fit([6, 5, 4, 5], 10, 2)) == [(0, 0), (1, 0), (0, 6), (1, 5)]
    assert list(packing.best_fit([6, 7, 8, 4], 10, 2)) == [(0, 0), (1, 0), (2, 0), (0, 6)]


def test_pieces_are_those_of_the_library(odd_docs, vocabularies):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=path)
    rows = odd_docs.select("doc_id", pieces.encoded(F.col("text"), path).alias("f")).select("doc_id", "f.*").where("doc_id is not null")
    for r in rows.collect():
        ids = processor.encode(ODD[r.doc_id] or "")
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), processor.decode(ids))]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]


def test_letters_of_any_plane_have_a_language(spark):
    texts = spark.createDataFrame([("plain words", "en"), ("\U00020020\U00020021", "zh")], "text string, lang string")
    model = language.fit_language(texts, None)
    rows = texts.union(spark.createDataFrame([("12 \U0001F642", None)], texts.schema)).select(language.language(F.col("text"), model)["lang"]).collect()
    assert [r[0] for r in rows] == ["en", "zh", "und"]


def test_merging_by_score():
    assert pieces.merged(list("abcab"), {"ab": -1.0, "bc": -0.5, "abc": -2.0}) == ["abc", "ab"]
    assert pieces.merged(list("aaa"), {"aa": 0.0}) == ["aa", "a"]


def test_text_counts_match_brute_force():
    for text in ODD:
        words, runs = WORD.findall(text or ""), {}
        for i in range(len(words) - 2):
            runs.setdefault(tuple(words[i : i + 3]), []).append(i)
        again = {i + k for places in runs.values() if len(places) > 1 for i in places for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", " ".join(words))), len(lines) - len(set(lines)), len(again)
        assert rules.text_counts(text) == want


def test_rules_keep_what_reads_like_trusted_text(spark, odd_docs, no_docs):
    good, bad = "all of this is plain and useful prose".split(), "$$$ buy ||| cheap ### now *** offer".split()
    draw = np.random.default_rng(3)
    texts = [(i, " ".join(f"{w} {k}" for k, w in enumerate(draw.choice((good, bad)[i % 2], 60))), i % 4 == 0) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, trusted boolean")
    rows = rules.quality_rules(docs, rules.fit_ratio(docs)).collect()
    assert all(r.kept == (r.doc_id % 2 == 0) for r in rows)
    assert not any(r.base_failed for r in rows)
    untrusted = rules.fit_ratio(odd_docs.withColumn("trusted", F.lit(None).cast("boolean")))
    assert not untrusted.any() and rules.quality_rules(odd_docs, untrusted).count() == odd_docs.count()
    assert rules.quality_rules(no_docs, untrusted).count() == 0


def test_license_lines(spark, odd_docs, no_docs):
    texts = [
        "Text first.\nLicensed under the Apache License, Version 2.0.\nMIT license; mit LICENSE",
        "Permission is granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "an apache\nlicense", "the mit and a license", "licensed under the version",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.license_notices(docs, licenses.prepare(docs)).collect()}
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels, rows[0].labels) == (3, 5, 12, "apache,mit", "Apache-2.0,apache,mit")
    assert (rows[1].labels, rows[1].base_labels, rows[1].first_word) == ("MIT", "", None) and 0.8 <= rows[1].score < 1
    assert [rows[i].labels for i in (2, 3, 4)] == ["apache", "", ""]
    notices = licenses.prepare(no_docs)
    assert licenses.license_notices(odd_docs, notices).count() == odd_docs.count()
    # Every window against every template, without any filter: the best is the label.
    vocabulary = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    templates = [(k, vocabulary.findall(lower(t))) for k, t in licenses.TEMPLATES]
    for i, text in enumerate(texts):
        words = vocabulary.findall(lower(text))
        shares = [(len(set(t) & set(words[a : a + ceil(len(t) / 0.8)])), len(set(t)), k) for k, t in templates for a in range(len(words))]
        near = max(((2 * n - size, k) for n, size, k in shares if n >= 0.8 * size), default=(0, None))[1]
        assert {near} - {None} == {x for x in rows[i].labels.split(",") if x in dict(templates)}


# The openings of three licenses in their usual layout.
WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal""",
    "BSD-3-Clause": """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:""",
    "MPL-2.0": """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this""",
}


def test_wrapped_license_notices(spark):
    scattered = " ".join(f"{w} " + "word " * 9 for w in dict(licenses.TEMPLATES)["MIT"].split())
    texts = [*WRAPPED.values(), "\n\n".join(WRAPPED.values()), scattered]
    # Split between two texts, a notice is in neither.
    texts += WRAPPED["MIT"].split("\n")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.labels for r in licenses.license_notices(docs, licenses.prepare(docs)).collect()}
    assert [found[i] for i in range(len(texts))] == [*WRAPPED, "BSD-3-Clause,MIT,MPL-2.0", "", "", ""]


def test_neighbouring_licenses_are_told_apart(spark):
    gnu = "This work is licensed under the GNU {} Public License, version {}."
    commons = "This work is licensed under a Creative Commons {} License."
    texts = {
        "Licensed under CC BY 4.0": "CC-BY-4.0,cc-by",
        "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0.": "CC-BY-4.0,CC-BY-NC-4.0,cc-by",
        "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0,cc-by",
        gnu.format("General", 2): "GPL-2.0,gpl",
        gnu.format("General", 3): "GPL-3.0,gpl",
        gnu.format("General", 9): "gpl",  # no such version
        gnu.format("Lesser General", 2.1): "LGPL-2.1",
        gnu.format("General", 2) + " " + gnu.format("General", 3): "GPL-2.0,GPL-3.0,gpl",
        commons.format("Attribution 4.0 International"): "CC-BY-4.0",
        commons.format("Attribution-NonCommercial 4.0 International"): "CC-BY-NC-4.0",
        commons.format("Attribution-ShareAlike 3.0 Unported"): "CC-BY-SA-3.0",
    }
    texts |= {text: label for label, text in licenses.TEMPLATES if label.startswith(("BSD", "BSL", "M"))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.license_notices(docs, licenses.prepare(docs)).collect()}
    assert {text: found[i] for i, text in enumerate(texts)} == texts


def test_languages(spark, odd_docs, no_docs):
    words = {"aa": "lom tolum malo tulom", "bb": "shrik krish skirr hrisk"}
    draw = np.random.default_rng(1)
    texts = [(i, " ".join(draw.choice(words[k].split(), 30)), k) for i, k in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.fit_language(docs)
    told = docs.select("lang", language.language(F.col("text"), model).alias("t")).select(F.col("lang").alias("want"), "t.*").collect()
    assert all(r.want == r.lang and r.accepted and r.score > 0.9 for r in told)
    # Probabilities of all next characters add up to one.
    context = np.uint64(ord("l") << 32 | ord("o") << 16 | ord("m"))
    following = (context << np.uint64(16)) | np.arange(1 << 16, dtype=np.uint64)
    assert language.probability(model.orders[0], following).sum() == pytest.approx(1)
    odd = {r.doc_id: r.t for r in odd_docs.select("doc_id", language.language(F.col("text"), model).alias("t")).collect()}
    assert [odd[i].lang for i in range(3)] == ["und"] * 3 and odd[3].lang in words
    empty = language.fit_language(no_docs.withColumn("lang", F.lit("aa")))
    assert odd_docs.select(language.language(F.col("text"), empty).alias("t")).where("t.lang <> 'und'").count() == 0


def test_a_rare_language_keeps_its_model(spark):
    draw = np.random.default_rng(8)
    letters = {"aa": list("abcdefghijklm"), "bb": list("nopqrstuvwxyz")}
    texts = [("".join(draw.choice(letters["aa"], 400)), "aa") for _ in range(200)] + [("".join(draw.choice(letters["bb"], 40)), "bb")]
    docs = spark.createDataFrame(texts, "text string, lang string")
    whole, pruned = language.fit_language(docs), language.fit_language(docs, 1000)
    assert whole.names == pruned.names == ["aa", "bb"]
    assert len(pruned.orders[0][0].keys) <= 1000 < len(whole.orders[0][0].keys)
    for one, other in zip(whole.orders, pruned.orders):
        # What is left out changes neither discounts nor sums, and no probability is lost.
        assert [c.discount for c in one] == [c.discount for c in other]
        same = np.isin(one[0].contexts, other[0].contexts)
        assert np.array_equal(one[0].sums[same], other[0].sums)
        following = (other[0].contexts[0] << np.uint64(16)) | np.arange(1 << 16, dtype=np.uint64)
        assert language.probability(other, following).sum() == pytest.approx(1)
    assert np.array_equal(whole.orders[1][0].keys, pruned.orders[1][0].keys)
    assert whole.usual[1] == pytest.approx(pruned.usual[1])
    told = docs.select("lang", language.language(F.col("text"), pruned).alias("t")).where("lang <> t.lang")
    assert told.count() == 0


def labelled(spark, marks, label):
    """Texts of random syllables; those with label 1 hold one of the marks."""
    draw = np.random.default_rng(2)
    docs, labels = [], []
    for i in range(600):
        words = ["".join(draw.choice(["ka", "lo", "mi", "ru", "te"], 3)) for _ in range(40)]
        if i % 3 == 0:
            words[int(draw.integers(40))] = str(draw.choice(marks))
            words += [str(draw.choice(marks))] * 2
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    return docs, labelled_sample(docs, spark.createDataFrame(labels, f"doc_id long, {label} int"), label, 500, 5, 0)


def test_toxicity_on_held_out_rows(spark, odd_docs, no_docs):
    docs, sample = labelled(spark, ["vexum", "vexor", "blarg"], "toxic")  # invented insults
    model = toxicity.fit_toxicity(sample)
    rows = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == (r.doc_id % 3 == 0) for r in rows]) > 0.97
    assert len(model.slots) < 5000
    unfitted = toxicity.fit_toxicity(sample.limit(0))
    assert {r[0] for r in odd_docs.select(toxicity.toxicity(F.col("text"), unfitted)).collect()} == {0.5}
    assert no_docs.select(toxicity.toxicity(F.col("text"), model)).count() == 0


def test_calibrated_scores_are_log_odds():
    draw = np.random.default_rng(6)
    scores = draw.normal(0, 2, 20_000)
    labels = (draw.random(20_000) < 1 / (1 + np.exp(-(1.5 * scores - 1)))).astype(float)
    assert toxicity.calibration(scores, labels) == pytest.approx((1.5, -1), abs=0.1)
    # Told apart without fault, but all below 0: the border moves between them.
    scale, shift = toxicity.calibration(np.array([-5.0] * 50 + [-1.0] * 50), np.repeat([0.0, 1.0], 50))
    assert -4 < -shift / scale < -2
    assert toxicity.calibration(scores, np.zeros(20_000)) == (1.0, 0.0)
    assert toxicity.calibration(np.zeros(0), np.zeros(0)) == (1.0, 0.0)


def test_quality_on_held_out_rows(spark, odd_docs):
    docs, sample = labelled(spark, ["$$$", "###"], "quality")
    model = quality.fit_quality(docs, sample)
    rows = docs.select("doc_id", quality.quality(F.col("text"), model).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == (r.doc_id % 3 == 0) for r in rows]) > 0.95
    unfitted = quality.fit_quality(odd_docs, sample.limit(0))
    assert {r[0] for r in odd_docs.select(quality.quality(F.col("text"), unfitted)).collect()} == {0.5}


def automaton(texts, single, prior, order):
    """Arcs and failure prices of each state, from the words of training texts."""
    follow = defaultdict(Counter)
    for words in texts:
        path = ["\n", *words]
        for i in range(1, len(path)):
            for state in {(path[i - 1],), tuple(path[max(i - order + 1, 0) : i])}:
                follow[state][path[i]] += 1
    arcs, fail = {}, {}
    for state in sorted(follow, key=len):
        total = follow[state].total()
        fail[state] = prior / (total + prior)
        for word, n in follow[state].items():
            shorter = arcs[state[1:]][word] if len(state) > 1 else single(word)
            arcs.setdefault(state, {})[word] = n / (total + prior) + fail[state] * shorter
    return arcs, fail


def traversed(words, arcs, fail, single):
    """The log10 probability of a text in one pass from left to right."""
    state, total = ("\n",), 0.0
    for word in words:
        at = state if state in arcs else ()
        while at and word not in arcs[at]:
            total += log10(fail[at])
            at = at[1:]
        total += log10(arcs[at][word] if at else single(word))
        state = (*state, word)[-2:]
        while state and state not in arcs:
            state = state[1:]
    return total


def test_probabilities(spark, odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null").withColumn("train", F.col("doc_id") % 4 != 1)
    # One more text to score, of known and unknown successions of words.
    more = spark.createDataFrame([(101, "b c a b x b c one two a b c a", False), (102, "a b c b c a", True)], "doc_id long, text string, train boolean")
    texts = [*enumerate(ODD), (3, "one"), *((r.doc_id, r.text) for r in more.collect())]
    tokens = [(i, WORD.findall(lower(t)) + ["\n"]) for i, t in texts]
    training = [ws for i, ws in tokens if i % 4 != 1]
    counts = Counter(w for ws in training for w in ws)
    n, v = sum(counts.values()), len(counts)

    def single(w):
        return (counts[w] + 0.5) / (n + 0.5 * (v + 1))

    docs = docs.unionByName(more, allowMissingColumns=True)
    for order in (2, 3):
        rows = {r.doc_id: r for r in scoring.score_texts(docs, prior=20.0, order=order).collect()}
        arcs, fail = automaton(training, single, 20, order)
        for i, words in tokens:
            r = rows[i]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
            assert r.base_score == pytest.approx(sum(log10(single(w)) for w in words))
            assert r.score == pytest.approx(traversed(words, arcs, fail, single))
    assert scoring.score_texts(no_docs.withColumn("train", F.lit(True))).count() == 0


def test_nearest_vectors(spark, monkeypatch):
    draw = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in draw.normal(0, 0.3, 5).round(1)]) for i in range(150)]
    odd = [(150, None), (151, [1.0, None, 0.0, 0.0, 0.0]), (152, [float("nan")] * 5), (153, [float("inf")] * 5), (154, [1.0])]
    frame = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>")
    whole = np.floor(64 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int)
    want = set()
    for q in range(0, 150, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(150), -scores)) if i != q][:7]
        want |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(order)}
    assert {tuple(r) for r in search.nearest(frame, "vec_id % 10 = 0", 7).collect()} == want
    # The same over several blocks, with fewer lanes than tasks, beside columns named like results.
    monkeypatch.setattr(search, "BLOCK_ROWS", 40)
    clashing = frame.withColumn("score", F.lit("x")).withColumn("row", F.lit(1)).withColumn("v", F.lit(2))
    assert {tuple(r) for r in search.nearest(clashing, "vec_id % 10 = 0", 7).collect()} == want
    twice = search.nearest(frame.where("vec_id < 2").union(frame.where("vec_id = 0")), "vec_id = 0", 7).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in twice) == [(0, 0), (0, 0), (0, 1), (0, 1)]
    few = search.nearest(frame.where("vec_id < 3"), "vec_id = 0", 7).collect()
    assert sorted(r["rank"] for r in few) == [1, 2]
    assert search.nearest(frame.limit(0), "vec_id = 0").count() == 0
