"""Rule-based quality: counts of symbols and repetitions, and how much a text
reads like trusted text.

The last is a log-likelihood ratio. Words and pairs of words are hashed to slots,
and the slots' frequencies among trusted texts and among all texts make two
multinomials. A text's score is the mean logarithm of their ratio over its
n-grams, so it does not depend on its length. One fixed threshold decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.llm import text as tx

SLOTS = 1 << 18
TRUSTED_ROWS = 50_000
LEAST_SCORE = -0.5
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in _SYMBOLS)
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a character after its first


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, their characters, symbols, lines with a word that repeat an
    earlier line, words in a run of three that occurs again in the text)."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return 0, 0, 0, 0, 0
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    repeated = 0
    if len(ids) > 2:
        # Two words have one number, then that and the third: no overflow.
        _, pairs = np.unique(ids[:-1] * len(seen) + ids[1:], return_inverse=True)
        _, runs, times = np.unique(pairs[:-1] * len(seen) + ids[2:], return_inverse=True, return_counts=True)
        first = np.append(times[runs] > 1, [False, False])  # of a repeated run
        again = first.copy()
        again[1:] |= first[:-1]
        again[2:] |= first[:-2]
        repeated = int(again.sum())
    joined = b"".join(words)
    return (
        len(words),
        len(joined.translate(None, _CONTINUED)),
        len(joined.translate(None, _NOT_SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


def counted(text: Column) -> Column:
    """``text_counts`` of a text column as a struct."""

    @F.arrow_udf(COUNTS)
    def count(texts: pa.Array) -> pa.Array:
        found = np.array([text_counts(t.as_py()) for t in texts], np.int64).reshape(-1, 5)
        return pa.StructArray.from_arrays([pa.array(found[:, i]) for i in range(5)], [part.split()[0] for part in COUNTS.split(", ")])

    return count(text)


def ngram_slots(block: tx.Block) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of each word and of each pair of neighbours."""
    words = tx.split(block, tx.WORD_OR_SYMBOL)
    (word,) = tx.hashes(block.data, words.starts, words.ends)
    of_word = np.repeat(np.arange(block.texts), words.counts)
    inside = tx.pairs_within(words, 1)
    pairs = tx.joined(word[: len(inside)][inside], word[1:][inside])
    slots = (np.concatenate([word, pairs]) % np.uint64(SLOTS)).astype(np.int64)
    return np.concatenate([of_word, of_word[: len(inside)][inside]]), slots


def fit_ratio(texts: DataFrame) -> np.ndarray:
    """For each slot the log of its frequency in trusted texts over that in all
    texts, from every row of ``texts(text, trusted)``. Each task sends one row a
    slot. Slots that no text has, and all without trusted texts, have ratio 0."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            for block in tx.blocks(batch.column("text")):
                of_text, slots = ngram_slots(block)
                total[0] += np.bincount(slots, minlength=SLOTS)
                total[1] += np.bincount(slots[trusted[block.first + of_text]], minlength=SLOTS)
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0, seen]), pa.array(total[1, seen])], ["slot", "everywhere", "trusted"])

    rows = (
        texts.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(summed, "slot long, everywhere long, trusted long")
        .groupBy("slot")
        .agg(F.sum("everywhere").alias("everywhere"), F.sum("trusted").alias("trusted"))
        .toPandas()
    )
    ratio = np.zeros(SLOTS)
    if rows["trusted"].sum():
        everywhere = rows["everywhere"].to_numpy(float) / rows["everywhere"].sum()
        trusted = rows["trusted"].to_numpy(float) / rows["trusted"].sum()
        # A hundredth of all texts is mixed into the trusted ones, so a slot that
        # they lack counts as much in a small corpus as in a large one.
        ratio[rows["slot"].to_numpy(np.int64)] = np.log(0.99 * trusted / everywhere + 0.01)
    return ratio


def target_likeness(text: Column, ratio: np.ndarray) -> Column:
    """The mean log ratio of a text's n-grams; 0 for a text without words."""
    ratio = ratio.astype(np.float32)

    @F.arrow_udf("double")
    def likeness(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for block in tx.blocks(texts):
            of_text, slots = ngram_slots(block)
            sums = np.bincount(of_text, ratio[slots], minlength=block.texts)
            out[block.first : block.first + block.texts] = sums / np.maximum(np.bincount(of_text, minlength=block.texts), 1)
        return pa.array(out)

    return likeness(text)


def quality_rules(docs: DataFrame, ratio: np.ndarray, least_score: float = LEAST_SCORE) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, likeness)`` for each row of ``docs``. A text fails with
    under 50 words or with over half of its words in repeated runs of three; of
    the others, those at least as close to trusted text as ``least_score`` stay."""
    found = docs.select("doc_id", counted(F.col("text")).alias("c"), target_likeness(F.col("text"), ratio).alias("likeness"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        found.select("doc_id", "c.*", "likeness")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("likeness") >= least_score))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")
    )
