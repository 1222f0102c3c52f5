"""Text quality from word vectors and a small neural network.

Random indexing gives each word slot a fixed sparse vector of +1 and -1; the
context vector of a slot is the sum of those of all its neighbours in the whole
corpus. It needs one pass, no matrix factorisation, and adds up over tasks. A
text is the mean of its words' vectors, with two things a mean hides: how many
words it has and how many repeat the word before. A two-layer network turns that
into a probability, calibrated by a temperature on rows it was not fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.llm import text as tx

SLOTS = 4096
DIMS = 32
SAMPLE_ROWS = 20_000
_BLOCK = 1 << 20


class QualityModel(NamedTuple):
    vectors: np.ndarray  # SLOTS x 2 * DIMS: own index vector, context vector
    layers: tuple[np.ndarray, ...]  # weights and biases of both layers
    centre: np.ndarray
    scale: np.ndarray
    temperature: float


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each slot the four dimensions that its index vector uses, and their signs."""
    draw = np.random.default_rng(11)
    return draw.integers(0, DIMS, (SLOTS, 4)), draw.choice([-1.0, 1.0], (SLOTS, 4))


def word_slots(block: tx.Block) -> tuple[tx.Words, np.ndarray]:
    words = tx.split(block, tx.WORD_OR_SYMBOL)
    return words, (tx.hashes(block.data, words.starts, words.ends)[0] % np.uint64(SLOTS)).astype(np.int64)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Unit context vectors of all slots, from every text of ``docs``. Each task
    sends one row a slot, so the shuffle does not depend on the text's length."""
    columns = [f"d{i}" for i in range(DIMS)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dims, signs = index_vectors()
        total = np.zeros(SLOTS * DIMS)
        for batch in batches:
            for block in tx.blocks(batch.column("text")):
                words, slots = word_slots(block)
                inside = tx.pairs_within(words, 1)
                left, right = slots[: len(inside)][inside], slots[1:][inside]
                for word, other in ((left, right), (right, left)):
                    for k in range(4):
                        total += np.bincount(word * DIMS + dims[other, k], signs[other, k], SLOTS * DIMS)
        table = total.reshape(SLOTS, DIMS)
        seen = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(table[seen, i]) for i in range(DIMS))], ["slot", *columns])

    rows = (
        docs.select("text")
        .mapInArrow(summed, "slot long, " + ", ".join(f"{c} double" for c in columns))
        .groupBy("slot")
        .agg(*(F.sum(c).alias(c) for c in columns))
        .toPandas()
    )
    out = np.zeros((SLOTS, DIMS))
    out[rows["slot"].to_numpy(np.int64)] = rows[columns].to_numpy(float)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words, the share of words equal to the one
    before and the logarithm of their number; zeros for a text without words."""
    width = vectors.shape[1]
    out = np.zeros((len(column), width + 2), np.float32)
    for block in tx.blocks(column, _BLOCK):
        words, slots = word_slots(block)
        some = np.flatnonzero(words.counts)
        again = np.zeros(len(slots), bool)
        inside = tx.pairs_within(words, 1)
        again[: len(inside)] = inside & (slots[1:] == slots[:-1]) if len(slots) else False
        repeats = np.diff(np.append(0, np.cumsum(again))[words.of_text])
        out[block.first + some, width] = repeats[some] / words.counts[some]
        out[block.first + some, width + 1] = np.log1p(words.counts[some])
        for part in np.split(some, np.flatnonzero(np.diff(words.of_text[some] // 200_000)) + 1) if len(some) else []:
            first, last = words.of_text[part[0]], words.of_text[part[-1] + 1]
            sums = np.add.reduceat(vectors[slots[first:last]], words.of_text[part] - first, axis=0)
            out[block.first + part, :width] = sums / words.counts[part, None]
    return out


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 400, rate: float = 0.01) -> tuple[tuple[np.ndarray, ...], float]:
    """Fit the two layers with Adam on four fifths of the rows, and on the rest
    the temperature that gives the lowest log loss."""
    draw = np.random.default_rng(3)
    layers = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    rest = np.arange(len(x)) % 5 == 4
    fit = ~rest
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        h, out = _forward(x[fit], tuple(layers))
        error = (_sigmoid(out) - y[fit]) / fit.sum()
        back = np.outer(error, layers[2]) * (h > 0)
        slopes = [x[fit].T @ back + 1e-4 * layers[0], back.sum(0), h.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if not rest.any():
        return tuple(layers), 1.0
    out = _forward(x[rest], tuple(layers))[1]

    def loss(temperature: float) -> float:
        return -np.mean(np.log(np.where(y[rest] == 1, _sigmoid(out / temperature), _sigmoid(-out / temperature))))

    return tuple(layers), float(min(np.geomspace(0.5, 8, 49), key=loss))


def fit_quality(docs: DataFrame, sample: DataFrame, most_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Word vectors from all of ``docs``, and the network from
    ``sample(place, text, label)``, whose first ``most_rows`` by place count.
    Without labels every text scores 0.5."""
    dims, signs = index_vectors()
    own = np.zeros((SLOTS, DIMS))
    np.add.at(own, (np.arange(SLOTS)[:, None], dims), signs / 2)
    vectors = np.hstack([own, context_vectors(docs)]).astype(np.float32)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in pooled(texts, vectors)], pa.binary())

    rows = sample.select("place", "label", packed("text").alias("x")).orderBy("place", "x").limit(most_rows).toPandas()
    width = vectors.shape[1] + 2
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, width).astype(float)
    if not len(x):
        none = (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1))
        return QualityModel(vectors, none, np.zeros(width), np.ones(width), 1.0)
    centre, scale = x.mean(0), x.std(0) + 1e-3
    layers, temperature = fit_network((x - centre) / scale, rows["label"].to_numpy(float))
    return QualityModel(vectors, layers, centre, scale, temperature)


def quality_of(column: pa.Array, model: QualityModel) -> np.ndarray:
    """The probability that each text is of good quality; a null or empty text
    is scored as the zero vector."""
    x = (pooled(column, model.vectors) - model.centre) / model.scale
    return _sigmoid(_forward(x, model.layers)[1] / model.temperature)


def quality(text: Column, model: QualityModel) -> Column:
    """Quality of a text column as a double from 0 to 1; see ``quality_of``."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(quality_of(texts, model).astype(float))

    return score(text)
