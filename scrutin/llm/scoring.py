"""Log-probability of texts under a word model of the whole corpus.

The model is a weighted automaton. Its states are the empty context, every word
and every pair of words of the training texts. An arc from a state to a next word
that followed it there carries a smoothed probability, and a failure arc leads to
the state without the first word, at a price that grows with how well the state is
known. One pass over a text from left to right carries the state and adds up the
weights.

The automaton grows with the corpus, so no machine holds it. Texts are kept in
blocks, each with its distinct words, pairs and triples as sorted hashes (64 bits
for words, 56 for the others). The blocks' hashes meet by range, are counted there, and each block gets back the
counts of its own: the part of the automaton that its texts can reach. These come
as one small row for each range, behind the block they belong to, and no task ever
holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from scrutin.llm import text as tx
from scrutin.llm.tables import row_by_row, stored

BLOCK_BYTES = 4 << 20
RANGE_NGRAMS = 2 << 20
ORDER = 3
PRIOR = 20.0
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
NGRAM_BITS = np.uint64(0xFFFFFFFFFFFFFF00)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed byte by byte, all lowest bytes first, which makes
    little of small ones. Their number of bytes comes first."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _values(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd")
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).ravel()


class Ngrams(NamedTuple):
    """The words, pairs and triples that end at each token of a block."""

    keys: np.ndarray  # the distinct hashes of all, sorted
    of_token: list[np.ndarray]  # which key each has: words, pairs, triples
    third: np.ndarray  # the tokens that end a triple


def _ngrams(tokens: np.ndarray, of_text: np.ndarray, order: int) -> Ngrams:
    """A text starts as if after one end, so its first token ends no triple."""
    before = np.roll(tokens, 1)
    before[of_text[:-1]] = END
    pairs = tx.joined(before, tokens) & NGRAM_BITS
    third = np.delete(np.arange(len(tokens)), of_text[:-1])
    levels = [tokens, pairs, tx.joined(pairs[third - 1], tokens[third]) & NGRAM_BITS][:order]
    keys, which = np.unique(np.concatenate(levels), return_inverse=True)
    return Ngrams(keys, np.split(which, np.cumsum([len(level) for level in levels])[:-1]), third)


def _blocks(docs: DataFrame) -> DataFrame:
    """One row for about ``BLOCK_BYTES`` of text: its documents and tokens."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tx.blocks(batch.column("text"), BLOCK_BYTES):
                words = tx.split(block, tx.NOT_BLANK)
                (hashed,) = tx.hashes(block.data, words.starts, words.ends, fold=True)
                tokens = np.insert(hashed, words.of_text[1:], END)
                known, which, often = np.unique(tokens, return_inverse=True, return_counts=True)
                # Frequent words get small numbers.
                by_count = np.argsort(-often, kind="stable")
                number = np.empty(len(known), np.uint32)
                number[by_count] = np.arange(len(known))
                rows = slice(block.first, block.first + block.texts)
                train = batch.column("train").to_pylist()[rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("doc_id").to_pylist()[rows]], pa.list_(batch.schema.field("doc_id").type)),
                        pa.array([train], pa.list_(pa.bool_())),
                        pa.array([_packed(words.counts + 1)], pa.binary()),
                        pa.array([_packed(known[by_count])], pa.binary()),
                        pa.array([_packed(number[which])], pa.binary()),
                        pa.array([len(tokens)]),
                    ],
                    ["doc_ids", "train", "sizes", "words", "tokens", "n_tokens"],
                )

    schema = f"doc_ids array<{kind}>, train array<boolean>, sizes binary, words binary, tokens binary, n_tokens long"
    return stored(docs.select("doc_id", "text", "train").mapInArrow(read, schema).withColumn("block", F.monotonically_increasing_id()), "tokens")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
    """Each block with the counts of its keys. Its own row comes first and one row
    for each range of keys follows, so that no more than one block is held."""
    block, parts = None, []
    for row in _rows(batches):
        if row["tokens"] is not None:
            if block:
                yield block, np.concatenate(parts)
            block, parts = row, []
        else:
            parts.append(_values(row["counts"], np.uint64))
    if block:
        yield block, np.concatenate(parts)


def _unpacked(row: dict, order: int) -> tuple[Ngrams, np.ndarray]:
    """The n-grams of a block, and where its texts begin."""
    tokens = _values(row["words"], np.uint64)[_values(row["tokens"], np.uint32)]
    of_text = np.append(0, np.cumsum(_values(row["sizes"], np.int64)))
    return _ngrams(tokens, of_text, order), of_text


def _by_range(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, list[slice]]:
    """The equal ranges of hashes that sorted keys fall in, and the keys of each.
    Ranges without a key are left out, so a block never has more than its keys."""
    own, begin = np.unique((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), return_index=True)
    return own.astype(np.int64), [slice(a, b) for a, b in zip(begin, np.append(begin[1:], len(keys)))]


def score_texts(docs: DataFrame, prior: float = PRIOR, order: int = ORDER) -> DataFrame:
    """``(doc_id, train, n_tokens, n_known, train_tokens, base_score, score)`` for
    each row of ``docs(doc_id, text, train)``. Tokens are words without case of
    A-Z and one end a text; null is read as an empty text. ``base_score`` uses
    single tokens with half a count added, ``score`` the automaton; both are
    log10 probabilities. A next word counts as if it had followed a state ``prior``
    more times, in proportion to its probability in the next shorter one. States hold
    one word with ``order`` 2, and up to two with 3."""
    blocks = _blocks(docs)
    total = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    ranges = max(16, order * total // RANGE_NGRAMS + 1)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            (keys, of_token, third), of_text = _unpacked(row, order)
            learned = np.repeat(np.array(row["train"], bool), np.diff(of_text))
            single = np.zeros(len(keys), bool)
            single[of_token[0]] = True
            counts = np.zeros(len(keys), np.int64)
            for which, of_training in zip(of_token, (learned, learned, learned[third])):
                counts += np.bincount(which[of_training], minlength=len(keys))
            found, parts = _by_range(keys, ranges)
            steps = [_packed(np.diff(keys[part], prepend=np.uint64(0))) for part in parts]
            # The lowest bit tells words from longer n-grams.
            held = [_packed((counts[part] * 2 + single[part]).astype(np.uint32)) for part in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"]] * len(found)), pa.array(found), pa.array(steps, pa.binary()), pa.array(held, pa.binary())],
                ["block", "range", "keys", "counts"],
            )

    def counted(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_values(k.as_py(), np.uint64), dtype=np.uint64) for k in table["keys"]]
        held = [_values(c.as_py(), np.uint32) for c in table["counts"]]
        known, which = np.unique(np.concatenate(keys), return_inverse=True)
        flat = np.concatenate(held)
        sums = np.bincount(which, flat >> 1).astype(np.int64)
        single = np.zeros(len(known), bool)
        single[which[flat & 1 == 1]] = True
        answers = np.split(sums[which].astype(np.uint64), np.cumsum([len(k) for k in keys])[:-1])
        # The sums over all words are told once a range.
        once = np.append(1, np.zeros(len(keys) - 1, np.int64))
        return pa.table({
            "block": table["block"], "range": table["range"], "counts": pa.array([_packed(a) for a in answers], pa.binary()),
            "n": once * sums[single].sum(), "v": once * (sums[single] > 0).sum(),
        })

    asks = blocks.mapInArrow(asked, "block long, range long, keys binary, counts binary")
    with row_by_row(docs.sparkSession):
        answers = stored(asks.groupBy("range").applyInArrow(counted, "block long, range long, counts binary, n long, v long"), "counts")
    train_tokens, distinct = (int(x or 0) for x in answers.agg(F.sum("n"), F.sum("v")).first())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, counts in _answered(batches):
            (keys, of_token, third), of_text = _unpacked(row, order)
            own, pair, *triple = (counts[which].astype(float) for which in of_token)
            single = (own + 0.5) / (train_tokens + 0.5 * (distinct + 1))
            word = np.roll(own, 1)  # how often the word before is known
            word[of_text[:-1]] = counts[np.searchsorted(keys, END)]
            # An arc that was never seen has count 0: what is left is the price of the
            # failure arc times the probability in the shorter state.
            weight = (pair + prior * single) / (word + prior)
            for arc in triple:
                weight[third] = (arc + prior * weight[third]) / (pair[third - 1] + prior)
            texts = np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))
            n = len(of_text) - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], id_type), pa.array(row["train"], pa.bool_()),
                    pa.array(np.diff(of_text)), pa.array(np.bincount(texts, own > 0, n).astype(np.int64)), pa.array(np.full(n, train_tokens)),
                    pa.array(np.bincount(texts, np.log10(single), n)), pa.array(np.bincount(texts, np.log10(weight), n)),
                ],
                ["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    # A block's own row sorts before those of its ranges, which begin at 0.
    both = blocks.withColumn("range", F.lit(-1).cast("long")).unionByName(answers.select("block", "range", "counts"), allowMissingColumns=True)
    with row_by_row(docs.sparkSession):
        return stored(both.repartition("block").sortWithinPartitions("block", "range").mapInArrow(scored, schema), "scores")
