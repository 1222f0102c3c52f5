"""Phrases whose words stand together far more often than by chance.

The counts of all frequent phrases form a weighted acyclic automaton: a state is
the words read so far, and its weight is how often they follow each other in the
corpus. To weigh the parts of a phrase, each part is read through the automaton from
the start.

Words are counted first, since a phrase can only be frequent if its words are. Then
every word begins a passage of up to five frequent words. Passages meet by their first
words, where those that begin alike add up to the weight of a state. A word is sent
in one passage and in one pair at most, however many phrases are frequent.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrutin.llm import text as tx
from scrutin.llm.tables import stored

LONGEST = 5
LEAST = 100
TASK_KEYS = 2_000_000
BLOCK_WORDS = 1_000_000  # passages are sent once a task has read so many words
RANGE_WORDS = 2_000_000  # words whose passages are counted at once
SENT_ROWS = 50_000  # a task hands its results on in pieces of this size

_STOPS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_CLASSES = np.where(_STOPS | np.isin(np.arange(256), list(b" \t")), 0, 1).astype(np.uint8)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """The words of a block of texts, in order."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray  # the same for words that are equal but for the case of A-Z, in one language
    piece: np.ndarray  # number of the piece between two stops that holds the word
    langs: np.ndarray  # number of its language
    names: list[str]


def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        names = langs.dictionary.to_pylist()
        seeds = np.array([xxhash.xxh64_intdigest(name) for name in names], np.uint64)
        of_row = langs.indices.to_numpy(zero_copy_only=False)
        for block in tx.blocks(batch.column("text")):
            words = tx.split(block, _CLASSES)
            (hashed,) = tx.hashes(block.data, words.starts, words.ends, fold=True)
            text = np.repeat(np.arange(block.texts), words.counts)
            lang = of_row[block.first : block.first + block.texts][text]
            piece = np.cumsum(_STOPS[block.data])[words.starts] + text if len(text) else text
            yield Words(block.data.tobytes(), words.starts, words.ends, tx.joined(hashed, seeds[lang]), piece, lang, names)


class Counts:
    """Sums by 64-bit code, kept sorted."""

    def __init__(self) -> None:
        self.codes, self.sums = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count ``codes``; returns those not met before, and where in ``codes``."""
        own, first, n = np.unique(codes, return_index=True, return_counts=True)
        at = np.searchsorted(self.codes, own)
        old = np.zeros(len(own), bool)
        inside = at < len(self.codes)
        old[inside] = self.codes[at[inside]] == own[inside]
        self.sums[at[old]] += n[old]
        self.codes = np.insert(self.codes, at[~old], own[~old])
        self.sums = np.insert(self.sums, at[~old], n[~old])
        return own[~old], first[~old]


def _spelled(words: Words, at: np.ndarray, length: int) -> tuple[bytes, np.ndarray]:
    """The phrases of ``length`` words that begin at ``at``, one after another, and
    where each ends. One blank stands between words, and A-Z are lower case."""
    of_phrase = (at[:, None] + np.arange(length)).ravel()
    starts, sizes = words.starts[of_phrase], words.ends[of_phrase] - words.starts[of_phrase]
    blank = np.arange(len(of_phrase)) % length > 0  # before all words but the first
    ends = np.cumsum(sizes + blank)
    text = np.full(ends[-1] if len(ends) else 0, ord(" "), np.uint8)
    begin = ends - sizes
    source = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    target = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
    text[target] = _LOWER[np.frombuffer(words.data, np.uint8)[source]]
    return text.tobytes(), ends[length - 1 :: length]


class Automaton:
    """The states of one task and how they are spelled. The phrases lie one after
    another in one buffer, since an object for each would take several times the
    memory of its text."""

    def __init__(self) -> None:
        self.counts = Counts()
        self.langs: list[str] = []
        self._text, self._ends, self._codes, self._of_lang, self._lengths = bytearray(), array("q", [0]), array("Q"), array("i"), array("b")

    def __len__(self) -> int:
        return len(self._codes)

    def add(self, words: Words, paths: np.ndarray, at: np.ndarray, length: int) -> None:
        """Count ``paths``, the phrases of ``length`` words that begin at ``at``."""
        new, first = self.counts.add(paths)
        at = at[first]
        text, ends = _spelled(words, at, length)
        self._ends.frombytes((ends + len(self._text)).tobytes())
        self._text += text
        self.langs += [name for name in words.names if name not in self.langs]
        places = np.array([self.langs.index(name) for name in words.names], np.int32)
        self._codes.frombytes(new.tobytes())
        self._of_lang.frombytes(places[words.langs[at]].astype(np.int32).tobytes())
        self._lengths.frombytes(np.full(len(new), length, np.int8).tobytes())

    def rows(self) -> Iterator[pa.RecordBatch]:
        """``(lang, phrase, length, n)`` of every state, in pieces."""
        for first in range(0, len(self), SENT_ROWS):
            piece = slice(first, first + SENT_ROWS)
            ends = np.array(self._ends[first : first + SENT_ROWS + 1])
            text = pa.py_buffer(bytes(self._text[ends[0] : ends[-1]]))
            phrases = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends - ends[0]), text).cast(pa.string())
            langs = pa.array(self.langs, pa.string()).take(pa.array(np.array(self._of_lang[piece])))
            n = self.counts.sums[np.searchsorted(self.counts.codes, np.array(self._codes[piece]))]
            lengths = np.array(self._lengths[piece], np.int32)
            yield pa.RecordBatch.from_arrays([langs, phrases, pa.array(lengths), pa.array(n)], ["lang", "phrase", "length", "n"])


class Vocabulary(NamedTuple):
    """The frequent words, numbered from 1 by how often they stand."""

    codes: np.ndarray  # sorted
    numbers: np.ndarray

    def numbered(self, codes: np.ndarray) -> np.ndarray:
        """The number of each word, or 0 if it is not frequent."""
        if not len(self.codes):
            return np.zeros(len(codes), np.uint32)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.numbers[at], 0).astype(np.uint32)


def _frequent_words(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, n, code)`` of each word that stands at least ``least`` times
    in a language. The empty phrase, where reading starts, has the number of all words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = Automaton()
        total: dict[str, int] = {}
        for words in read_words(batches):
            for name, n in zip(words.names, np.bincount(words.langs, minlength=len(words.names)).tolist()):
                total[name] = total.get(name, 0) + n
            states.add(words, words.codes, np.arange(len(words.codes)), 1)
            if len(states) > TASK_KEYS:
                yield from (rows.select(["lang", "phrase", "n"]) for rows in states.rows())
                states = Automaton()
        yield from (rows.select(["lang", "phrase", "n"]) for rows in states.rows())
        start = [pa.array(total, pa.string()), pa.array([""] * len(total), pa.string()), pa.array(total.values(), pa.int64())]
        yield pa.RecordBatch.from_arrays(start, ["lang", "phrase", "n"])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros(batch.num_rows, np.uint64)
            texts = pa.RecordBatch.from_arrays([batch["lang"], batch["phrase"]], ["lang", "text"])
            found = [words.codes for words in read_words(iter([texts]))]
            codes[pc.not_equal(batch["phrase"], "").to_numpy(zero_copy_only=False)] = np.concatenate([codes[:0], *found])
            yield batch.append_column("code", pa.array(codes.view(np.int64)))

    sums = docs.mapInArrow(counted, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return stored(sums.filter(F.col("n") >= least).mapInArrow(coded, "lang string, phrase string, n long, code long"), "words")


def _passages(words: Words, vocabulary: Vocabulary) -> np.ndarray:
    """For each word a column with the numbers of the frequent words that follow each
    other from there within its piece, up to five; the rest is 0."""
    n = len(words.codes)
    number = np.append(vocabulary.numbered(words.codes), np.zeros(LONGEST, np.uint32))
    piece = np.append(words.piece, np.full(LONGEST, -1))
    out = np.zeros((LONGEST, n), np.uint32)
    out[0] = number[:n]
    for k in range(1, LONGEST):
        out[k] = np.where((out[k - 1] > 0) & (piece[k : k + n] == piece[:n]), number[k : k + n], 0)
    return out


def _paths(passages: np.ndarray) -> np.ndarray:
    """One code for all the words of each passage."""
    path = passages[0].astype(np.uint64)
    for word in passages[1:]:
        path = tx.joined(path, word.astype(np.uint64))
    return path


def _packed(numbers: np.ndarray) -> bytes:
    """Rows of numbers, compressed byte by byte, which makes little of small ones.
    Their number of bytes comes first."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(*numbers.shape, 4).transpose(0, 2, 1).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, rows: int) -> np.ndarray:
    planes = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(rows, 4, -1).transpose(0, 2, 1)).view(np.uint32)[..., 0]


def _by_range(passages: np.ndarray, ranges: int) -> pa.RecordBatch:
    """``(range, passages)``: the distinct passages and how often each stands, dealt by
    their first three words. Pairs come on their own, so that those of a common pair
    need not all meet."""
    pairs = passages[:, passages[1] > 0]
    longer = pairs[:, pairs[2] > 0]
    pairs[2:] = 0
    both = np.concatenate([pairs, longer], axis=1)
    _, first, n = np.unique(_paths(both), return_index=True, return_counts=True)
    both = np.concatenate([both[:, first], n[None].astype(np.uint32)])
    # Neighbours that begin alike take little room.
    both = both[:, np.argsort(both[0].astype(np.uint64) << np.uint64(32) | both[1])]
    of_range = ((_paths(both[:3]) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.min_scalar_type(ranges))
    order = np.argsort(of_range, kind="stable")
    own, begin = np.unique(of_range[order], return_index=True)
    parts = [_packed(both[:, order[a:b]]) for a, b in zip(begin, np.append(begin[1:], len(order)))]
    return pa.RecordBatch.from_arrays([pa.array(own.astype(np.int64)), pa.array(parts, pa.binary())], ["range", "passages"])


def _frequent_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``(codes, n)`` of each phrase of two to five words that stands at least
    ``least`` times, by the codes of its words."""
    found = words.filter("phrase != ''").select("code", "n").toArrow()
    codes = found["code"].to_numpy().view(np.uint64)[np.argsort(-found["n"].to_numpy(), kind="stable")]
    order = np.argsort(codes)
    vocabulary = Vocabulary(codes[order], (order + 1).astype(np.uint32))
    total = words.filter("phrase = ''").agg(F.sum("n")).first()[0] or 0
    ranges = max(16, total // RANGE_WORDS + 1)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for block in read_words(batches):
            passages = _passages(block, vocabulary)
            held.append(passages[:, passages[1] > 0])
            size += len(block.codes)
            if size > BLOCK_WORDS:
                yield _by_range(np.concatenate(held, axis=1), ranges)
                held, size = [], 0
        if held:
            yield _by_range(np.concatenate(held, axis=1), ranges)

    def counted(table: pa.Table) -> pa.Table:
        *passages, n = np.concatenate([_unpacked(part.as_py(), LONGEST + 1) for part in table["passages"]], axis=1)
        passages = np.array(passages)
        spelling = np.empty(len(codes), np.int64)
        spelling[vocabulary.numbers - 1] = vocabulary.codes.view(np.int64)
        phrases, sums = [], []
        for length in range(2, LONGEST + 1):
            # Pairs have been sent on their own.
            here = passages[length - 1] > 0 if length > 2 else passages[2] == 0
            _, first, which = np.unique(_paths(passages[:length, here]), return_index=True, return_inverse=True)
            often = np.bincount(which, n[here], len(first)).astype(np.int64)
            frequent = often >= least
            phrases += spelling[passages[:length, here][:, first[frequent]].T - 1].tolist()
            sums += often[frequent].tolist()
            if length > 2:  # what begins with a rare phrase is rare
                on = np.flatnonzero(here)[frequent[which]]
                passages, n = passages[:, on], n[on]
        return pa.table({"codes": pa.array(phrases, pa.list_(pa.int64())), "n": pa.array(sums, pa.int64())})

    return docs.mapInArrow(sent, "range long, passages binary").groupBy("range").applyInArrow(counted, "codes array<long>, n long")


def phrase_automaton(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``(lang, phrase, length, n)`` for each phrase of up to five words that
    stands at least ``least`` times in the texts of a language. The empty phrase
    has the number of all words. Each task holds the codes of all frequent words,
    12 bytes for each."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = _frequent_words(docs, least)
    found = _frequent_phrases(docs, words, least).select("codes", "n", F.posexplode("codes").alias("place", "code"))
    spelled = found.join(words.filter("phrase != ''").select("code", "lang", F.col("phrase").alias("word")), "code")
    in_order = F.array_sort(F.collect_list(F.struct("place", "word")))["word"]
    longer = spelled.groupBy("lang", "codes", "n").agg(F.array_join(in_order, " ").alias("phrase"), F.count("*").cast("int").alias("length"))
    single = words.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(1).alias("length"), "n")
    return stored(single.unionByName(longer.select("lang", "phrase", "length", "n")), "phrases")


def collocations(docs: DataFrame, least: int = LEAST, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to five words of each language, as
    ``(lang, rank, phrase, a, l, r, n, score)``, from ``docs(lang, text)``.

    A phrase stands ``a`` times in ``n`` words, at least ``least`` times. Cut after
    one of its words, its parts stand ``l`` and ``r`` times, and the score is a
    thousand times a * n / (l * r), rounded down. The cut with the lowest score
    counts, of equal ones the earliest. A phrase that only stands inside a longer
    one is left out. Equal scores go by ``a``, then by the phrase.

    No phrase crosses one of ``.,;:!?`` or a line's end. Case of A-Z is ignored,
    null texts are empty, and texts of no language are of language "und". Every
    occurrence counts, in repeated texts too. Other columns are ignored, and an
    empty table gives no rows."""
    states = phrase_automaton(docs, least)
    sizes = states.filter("length = 0").select("lang", "n")
    phrases = states.filter("length > 1").withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))

    # What only stands inside a phrase of one more word.
    shorter = F.array(*(F.array_join(F.slice("words", start, F.col("length") - 1), " ") for start in (1, 2)))
    inside = phrases.filter("length > 2").select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("k")), " "))
    cuts = cuts.withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.col("length")), " "))
    left = states.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = states.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    weighed = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(sizes, "lang")
    score = F.expr("cast(1000 * cast(a as decimal(17, 0)) as decimal(20, 0)) * cast(n as decimal(18, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = weighed.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    kept = best.join(inside, ["lang", "phrase"], "left").filter("longer is null or longer < a")
    ranked = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = ranked.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
