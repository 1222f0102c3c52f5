"""Toxic texts, found by logistic regression over hashed word n-grams.

Features of a text are its words, their first 4 and 6 bytes (so that inflected
forms share evidence), pairs of neighbours and pairs with one word between, all
hashed to a fixed number of slots and counted once a text. FTRL-proximal fits
one weight a slot with a rate of its own; its L1 term leaves most of them at
exactly zero, so the model that is sent to the executors stays small. That term
also holds scores down, so they are calibrated on rows left out of a first fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.llm import text as tx

SLOT_BITS = 20
SAMPLE_ROWS = 12_000


class ToxicityModel(NamedTuple):
    slots: np.ndarray  # sorted; every other slot weighs nothing
    weights: np.ndarray
    bias: float


def features(block: tx.Block) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every feature in a block; repeats are kept."""
    words = tx.split(block, tx.ALPHANUMERIC)
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word, stem4, stem6 = tx.hashes(
        block.data, words.starts, words.ends,
        np.minimum(words.ends, words.starts + 4), np.minimum(words.ends, words.starts + 6), fold=True,
    )
    of_word = np.repeat(np.arange(block.texts), words.counts)
    texts, found = [of_word] * 3, [word, tx.joined(stem4, np.uint64(4)), tx.joined(stem6, np.uint64(6))]
    for gap in (1, 2):
        inside = tx.pairs_within(words, gap)
        texts.append(of_word[: len(inside)][inside])
        found.append(tx.joined(word[: len(inside)][inside] + np.uint64(gap), word[gap:][inside]))
    return np.concatenate(texts), (np.concatenate(found) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, passes: int = 3, alpha: float = 0.3, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0) -> ToxicityModel:
    """FTRL-proximal over texts given as arrays of distinct slots. The last slot
    is the bias and is not penalised. No rows: a model that says 0.5 to all."""
    n = (1 << SLOT_BITS) + 1
    z, squares = np.zeros(n), np.zeros(n)
    penalty = np.full(n, l1)
    penalty[-1] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0.0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    for _ in range(passes):
        for slots, label in zip(rows, labels, strict=True):
            at = np.append(slots, n - 1)
            now = weights(at)
            error = 1.0 / (1.0 + np.exp(-np.clip(now.sum(), -35, 35))) - label
            grown = squares[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * now
            squares[at] = grown
    final = weights(slice(None))
    slots = np.flatnonzero(final[:-1])
    return ToxicityModel(slots, final[slots], float(final[-1]))


def calibration(scores: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """(scale, shift) that make log-odds of scores of rows that a model was not
    fitted on, by Newton's method. As in Platt's scaling, both labels are drawn in
    a little, so that it ends where scores tell them apart without fault."""
    some, none = (labels == 1).sum(), (labels == 0).sum()
    if not some or not none:
        return 1.0, 0.0
    wanted = np.where(labels == 1, (some + 1) / (some + 2), 1 / (none + 2))
    x, out = np.stack([scores, np.ones(len(scores))], 1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ out, -35, 35)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (p - wanted))
        out = out - step * min(1.0, 1.0 / (np.abs(step).max() + 1e-9))
    return (float(out[0]), float(out[1])) if out[0] > 0 else (1.0, 0.0)


def fit_calibrated(rows: list[np.ndarray], labels: np.ndarray) -> ToxicityModel:
    """``fit_ftrl`` on all rows, with the calibration that suits a fit on four
    fifths of them when it scores the rest."""
    dense = np.zeros(1 << SLOT_BITS)
    rest = np.arange(len(rows)) % 5 == 4
    part = fit_ftrl([r for r, out in zip(rows, rest) if not out], labels[~rest])
    dense[part.slots] = part.weights
    scores = np.array([dense[r].sum() + part.bias for r, out in zip(rows, rest) if out])
    scale, shift = calibration(scores, labels[rest])
    model = fit_ftrl(rows, labels)
    return ToxicityModel(model.slots, model.weights * scale, model.bias * scale + shift)


def fit_toxicity(sample: DataFrame, most_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on ``sample(place, text, label)``, of which the first ``most_rows`` by
    place count. Features are hashed where the texts lie; one task then runs the
    online updates, which have an order, and only weights reach the driver."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block in tx.blocks(batch.column("text")):
                texts, slots = features(block)
                keys = np.unique((texts << SLOT_BITS) | slots)
                cuts = np.searchsorted(keys, np.arange(1, block.texts) << SLOT_BITS)
                out += [(x & ((1 << SLOT_BITS) - 1)).astype(np.uint32).tobytes() for x in np.split(keys, cuts)]
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("label"), pa.array(out, pa.binary())], ["place", "label", "slots"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            for slots, label in zip(batch.column("slots"), batch.column("label").to_pylist(), strict=True):
                if len(rows) < most_rows:
                    rows.append(np.frombuffer(slots.as_buffer(), np.uint32).copy())
                    labels.append(label)
        model = fit_calibrated(rows, np.array(labels, float))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(model.slots, -1)), pa.array(np.append(model.weights, model.bias))], ["slot", "weight"]
        )

    ready = sample.mapInArrow(hashed, "place long, label int, slots binary")
    found = ready.repartition(1).sortWithinPartitions("place", "slots").mapInArrow(fitted, "slot long, weight double").toPandas()
    found = found.sort_values("slot")
    if found.empty:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return ToxicityModel(found["slot"].to_numpy()[1:], found["weight"].to_numpy()[1:], float(found["weight"].iloc[0]))


def toxicity_of(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic. A null or empty text has no
    features and gets the bias alone."""
    dense = np.zeros(1 << SLOT_BITS, np.float32)
    dense[model.slots] = model.weights
    out = np.zeros(len(column))
    for block in tx.blocks(column):
        texts, slots = features(block)
        weighted = dense[slots] != 0
        keys = np.unique((texts[weighted] << SLOT_BITS) | slots[weighted])
        out[block.first : block.first + block.texts] = np.bincount(
            keys >> SLOT_BITS, dense[keys & ((1 << SLOT_BITS) - 1)], minlength=block.texts
        )
    return 1.0 / (1.0 + np.exp(-np.clip(out + model.bias, -35, 35)))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of a text column as a double from 0 to 1; see ``toxicity_of``."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(toxicity_of(texts, model))

    return score(text)
