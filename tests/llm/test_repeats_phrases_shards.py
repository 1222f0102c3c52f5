"""Periodic runs, collocations and shards against brute force, on rows made up
for the tests."""

import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scrutin.llm import phrases, repeats, sharding
from scrutin.llm.tables import ship_package

ODD = [
    None, "", " \n\t ", "one", "a a a a a a", "a a a a a", "a b a b a b a b", "A a A a  a\ta a a", "x y z " * 9 + "x y q",
    "to be, to be. to be\nto be to be", "\x00 nul " * 6, "漢 字 " * 5, "🙂 " * 70, "b " * 3000 + "c " + "b c " * 500, "in. the! end;",
]


def rows_of(spark, texts, langs=("en",)):
    """Texts beside columns that have the names of results; one id comes twice and
    one is missing."""
    ship_package(spark)
    rows = [(i, t, langs[i % len(langs)], 0.5, "mine") for i, t in enumerate(texts)] + [(3, texts[3], None, 0.5, "mine"), (None, "a b " * 8, "en", 0.5, "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, slot double, runs string")


def brute_runs(words):
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                length = i - start + q
                if i > start and length >= max(6, 4 * q) and not any(s <= start and start + length <= s + m and q % p == 0 for s, p, m in found):
                    found.append((start, q, length))
                start = i + 1
    return sorted(found)


def test_runs_match_brute_force(spark):
    draw = random.Random(3)
    texts = [*ODD]
    for _ in range(150):
        letters = "abcdef"[: draw.randint(1, 6)]
        words = draw.choices(letters, k=draw.randint(0, 60))
        for _ in range(draw.randint(0, 3)):
            words += draw.choices(letters, k=draw.randint(1, 12)) * draw.randint(2, 6)
        texts.append(" ".join(words))
    docs = rows_of(spark, texts)
    want = Counter()
    for row in docs.collect():
        words = (row.text or "").split()
        runs = brute_runs(words)
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        want[row.doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    for tile_words in (repeats.TILE_WORDS, 100):
        found = repeats.periodic_runs(docs, tile_words).collect()
        assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in found) == want
    assert repeats.periodic_runs(docs.limit(0)).count() == 0


def test_a_long_period_over_many_tiles(spark):
    draw = random.Random(4)
    passage = [str(draw.random()) for _ in range(700)]
    words = ["first", "words"] + passage * 5 + passage[:99] + ["last"]
    docs = rows_of(spark, ["one"] * 4 + [" ".join(words)])
    (row,) = repeats.periodic_runs(docs, 500).filter("doc_id = 4").collect()
    assert [tuple(r) for r in row.runs] == [(2, 700, 3599)]
    assert row.collapsed.split() == words[:702] + ["last"]


def brute_collocations(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for row in rows:
        lang = row.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for length in range(1, 6):
                counts[lang].update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and own[p[i:j]] <= a}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, most", [(3, 2000), (2, 15)])
def test_collocations_match_brute_force(spark, least, most):
    draw = random.Random(5)
    words = ["the", "The", "of", "new", "york", "times", "é", "É", "漢", "a-b", "und"]
    texts = [*ODD] + ["".join(w + draw.choice([" ", " ", "  ", "\t", ", ", "\n"]) for w in draw.choices(words, k=draw.randint(0, 80))) for _ in range(60)]
    docs = rows_of(spark, texts, ("en", "fr", None, "und"))
    assert sorted(map(tuple, phrases.collocations(docs, least, most).collect())) == brute_collocations(docs.collect(), least, most)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_states_take_little_more_memory_than_their_text():
    texts = [" ".join(f"word{i}" for i in range(k, k + 20_000)) for k in range(0, 100_000, 20_000)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 5, "text": texts})
    (words,) = phrases.read_words(iter([batch]))
    states = phrases.Automaton()
    tracemalloc.start()
    try:
        states.add(words, words.codes, np.arange(len(words.codes)), 1)
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(states) == 100_000 and held < 80 * len(states)
    sent = pa.Table.from_batches(states.rows())
    assert sorted(sent["phrase"].to_pylist()) == sorted(" ".join(texts).split()) and set(sent["n"].to_pylist()) == {1}


def test_a_word_is_sent_in_one_pair_and_one_passage():
    draw = random.Random(6)
    texts = [" ".join(draw.choices([f"word{i}" for i in range(50)], k=4000)) for _ in range(5)]
    (words,) = phrases.read_words(iter([pa.RecordBatch.from_pydict({"lang": ["en"] * 5, "text": texts})]))
    codes = np.unique(words.codes)
    passages = phrases._passages(words, phrases.Vocabulary(codes, np.arange(1, len(codes) + 1, dtype=np.uint32)))
    sent = phrases._by_range(passages, 7)
    assert len(set(sent["range"].to_pylist())) == sent.num_rows <= 7
    *found, n = np.concatenate([phrases._unpacked(part.as_py(), phrases.LONGEST + 1) for part in sent["passages"]], axis=1)
    # All phrases of up to five words are frequent here: about 100,000 occurrences.
    assert len(n) <= 2 * len(words.codes)
    assert n[found[2] == 0].sum() == 5 * 3999 and n[found[2] > 0].sum() == 5 * 3998


def test_scores_beyond_64_bits(spark, monkeypatch):
    big = 3 * 10**12
    states = [("en", "", 0, 10 * big), ("en", "a", 1, big), ("en", "b", 1, big + 1), ("en", "a b", 2, big - 1)]
    frame = spark.createDataFrame(states, "lang string, phrase string, length int, n long")
    monkeypatch.setattr(phrases, "phrase_automaton", lambda docs, least: frame)
    (row,) = phrases.collocations(frame).collect()
    assert row.score == 1000 * (big - 1) * 10 * big // (big * (big + 1))


@pytest.mark.parametrize("part_rows", [sharding.PART_ROWS, 7])
def test_shards_are_even_and_numbered_without_gaps(spark, part_rows):
    texts = [*ODD] + [f"text {i}" for i in range(300)]
    docs = rows_of(spark, texts).unionByName(rows_of(spark, ["copy"] * 4).filter("doc_id = 3").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(100)))).drop("n"))
    for shards in (7, 1000):
        found = sharding.shard_documents(docs, shards, part_rows=part_rows).collect()
        want = Counter((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in docs.collect())
        assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == want
        slots = defaultdict(list)
        for r in found:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        counts = [len(slots[s]) for s in range(shards)]
        assert sum(counts) == len(found) and max(counts) - min(counts) <= 1
    assert sharding.shard_documents(docs.limit(0), 3).count() == 0


def test_few_documents_move():
    parts = [(cell, 0, 3) for cell in range(0, sharding.CELLS, 4)]

    def shard_of(parts, shards, slack=0.0):
        room = sharding.loads(sum(n for *_, n in parts), shards, slack)
        return {(cell, i): shard for cell, _, first, last, shard, _ in sharding.deal(parts, room) for i in range(first, last)}

    now = shard_of(parts, 24)
    grown, fewer, loose = shard_of(parts, 25), shard_of(parts[: len(parts) * 19 // 20], 24), shard_of(parts, 24, 0.1)
    assert sum(now[k] != s for k, s in grown.items()) < 0.15 * len(now)
    assert sum(now[k] != s for k, s in fewer.items()) < 0.10 * len(now)
    assert max(Counter(loose.values()).values()) <= 1.1 * len(now) / 24 + 1
