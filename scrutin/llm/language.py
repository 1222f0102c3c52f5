"""The language of a text, from character models with Kneser-Ney smoothing.

Every language has a model of four characters: a letter's probability after the
three before it, interpolated with shorter contexts, whose counts are numbers of
different contexts and not of places. Four 16-bit characters make one 64-bit
key, and sorted arrays of such keys hold the counts. A text gets the language
with the lowest cross-entropy a character.

All sums and discounts come from all n-grams of the corpus. Only then are the
rarest left out of a language that has very many, and their share of probability
goes to the shorter contexts. So no language loses n-grams to another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.llm import text as tx
from scrutin.llm.tables import stored

ORDER = 4
MOST_NGRAMS = 500_000  # of each length in each language
TABLE_CELLS = 8_000_000
_BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, text of each key, keys) in blocks: the last four characters
    up to each letter, and up to the end of each word. Case is ignored, and what
    is no letter counts as one space."""
    for block in tx.blocks(column, _BLOCK):
        cuts = block.offsets.tolist()
        data = block.data.tobytes()
        texts = ["   " + data[a:b].decode("utf-8", "replace").lower() + " " for a, b in zip(cuts, cuts[1:])]
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
        of_text = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
        letter = _letters()[chars]
        keep = letter.copy()
        keep[1:] |= letter[:-1]  # the first character after a word stands for all up to the next
        ends = np.cumsum([0, *map(len, texts)])[:-1]
        for k in range(3):
            keep[ends + k] = True
        # Letters beyond 16 bits share the codes of private characters, which are no letters.
        codes = np.where(chars < 0x10000, chars, 0xE000 + chars % 0x1900)
        chars, of_text = np.where(letter, codes, 32)[keep].astype(np.uint64), of_text[keep]
        keys = chars.copy()
        for back in range(1, ORDER):
            keys[back:] |= chars[:-back] << np.uint64(16 * back)
        starts = np.searchsorted(of_text, np.arange(len(texts)))
        real = np.ones(len(keys), bool)
        for k in range(3):
            real[starts + k] = False
        yield block.first, of_text[real], keys[real]


class Counts(NamedTuple):
    """Sorted n-grams of one length with their counts, and their contexts with
    the sum of all counts and the part of it that is left to shorter contexts."""

    keys: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    sums: np.ndarray
    left: np.ndarray
    discount: float


class LanguageModel(NamedTuple):
    names: list[str]
    orders: list[list[Counts]]  # for each language, longest first
    keys: np.ndarray  # the most frequent n-grams of full length, sorted
    logs: np.ndarray  # their log probability in each language, to look up
    usual: np.ndarray  # mean and deviation of a character's log probability


def _counts(keys: np.ndarray, counts: np.ndarray, sums: np.ndarray, discount: float) -> Counts:
    """``sums`` has the sum of all counts in the context of each key."""
    order = np.argsort(keys)
    keys, counts, sums = keys[order], counts[order], sums[order]
    contexts, first, which = np.unique(keys >> np.uint64(16), return_index=True, return_inverse=True)
    return Counts(keys, counts, contexts, sums[first], sums[first] - np.bincount(which, counts - discount, len(contexts)), discount)


def _look_up(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    if not len(keys):
        return [np.zeros(len(wanted)) for _ in values]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    hit = keys[at] == wanted
    return [np.where(hit, v[at], 0.0) for v in values]


def probability(orders: list[Counts], keys: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney probability of the last character of each key."""
    out = np.full(len(keys), 1.0 / 65536)
    for length in range(1, ORDER + 1):
        own, part = orders[ORDER - length], keys & np.uint64((1 << 16 * length) - 1)
        (count,) = _look_up(own.keys, part, own.counts)
        sums, left = _look_up(own.contexts, part >> np.uint64(16), own.sums, own.left)
        seen = np.maximum(sums, 1.0)
        mixed = (np.maximum(count - own.discount, 0) + left * out) / seen
        out = np.where(sums > 0, mixed, out)
    return out


def _ngrams(texts: DataFrame) -> DataFrame:
    """``(length, lang, key, n)``: every n-gram of every language. A shorter one
    counts once for each different character before it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list) -> tuple[np.ndarray, np.ndarray]:
            keys, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(which, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, of_text, keys in grams(batch.column("text")):
                own = langs[first + of_text] if len(of_text) else langs[:0]
                for lang in set(own):
                    parts = held.setdefault(lang, [])
                    parts.append(np.unique(keys[own == lang], return_counts=True))
                    if len(parts) > 16:
                        held[lang] = [merged(parts)]
        for lang, parts in held.items():
            keys, n = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "key", "n"])

    level = (
        texts.filter("lang is not null and text is not null")
        .select("text", "lang")
        .mapInArrow(counted, "lang string, key long, n long")
        .groupBy("lang", "key")
        .agg(F.sum("n").alias("n"))
    )
    level = stored(level, "ngrams")
    levels = [level.withColumn("length", F.lit(ORDER))]
    for length in range(ORDER - 1, 0, -1):
        shorter = F.col("key").bitwiseAND((1 << 16 * length) - 1).alias("key")
        level = level.select("lang", shorter).groupBy("lang", "key").agg(F.count("*").alias("n"))
        levels.append(level.withColumn("length", F.lit(length)))
    return stored(reduce(DataFrame.unionByName, levels), "ngrams")


def _usual(ngrams: DataFrame, names: list[str], orders: list[list[Counts]]) -> np.ndarray:
    """Mean and deviation of a character's log probability in its own language."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), 3))
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            keys, n = (np.asarray(batch.column(c)) for c in ("key", "n"))
            for lang in set(langs):
                own, i = langs == lang, names.index(lang)
                logs = np.log(probability(orders[i], keys[own].view(np.uint64)))
                total[i] += n[own].sum(), n[own] @ logs, n[own] @ logs**2
        yield pa.RecordBatch.from_arrays([pa.array(range(len(names)), pa.int64()), *map(pa.array, total.T)], ["i", "n", "one", "two"])

    rows = ngrams.filter(F.col("length") == ORDER).select("lang", "key", "n").mapInArrow(summed, "i long, n double, one double, two double")
    total = rows.groupBy("i").agg(F.sum("n"), F.sum("one"), F.sum("two")).orderBy("i").toPandas().to_numpy(float)
    mean = total[:, 2] / total[:, 1]
    return np.stack([mean, np.sqrt(np.maximum(total[:, 3] / total[:, 1] - mean**2, 0))], 1)


def fit_language(texts: DataFrame, most_ngrams: int | None = MOST_NGRAMS) -> LanguageModel:
    """One model for each value of ``lang`` in ``texts(text, lang)``, from all its
    rows. ``most_ngrams`` bounds what the executors are sent for each length and
    language; rarer n-grams are left to shorter contexts. With None all are kept."""
    spark, ngrams = texts.sparkSession, _ngrams(texts)
    # Counts in steps of one in 64, so that there are few of them in any corpus.
    step = F.floor(F.log("n") * 64)
    sizes = ngrams.groupBy("lang", "length", step.alias("step")).agg(F.count("*").alias("many")).toPandas()
    if not len(sizes):
        return LanguageModel([], [], np.zeros(0, np.uint64), np.zeros((0, 0), np.float32), np.zeros((0, 2)))
    discounts, least = {}, []
    for (lang, length), own in sizes.sort_values("step", ascending=False).groupby(["lang", "length"]):
        one, two = (int(own["many"][own["step"] == int(np.log(n) * 64)].sum()) for n in (1, 2))
        discounts[lang, length] = one / (one + 2 * two) if one and two else 0.5
        fits = own["step"][own["many"].cumsum() <= (most_ngrams or np.inf)]
        least.append((lang, int(length), int(fits.min() if len(fits) else own["step"].max())))
    bounds = F.broadcast(spark.createDataFrame(least, "lang string, length int, least long"))
    context = F.shiftrightunsigned("key", 16).alias("context")
    sums = ngrams.groupBy("lang", "length", context).agg(F.sum("n").alias("sum"))
    kept = ngrams.join(bounds, ["lang", "length"]).filter(step >= F.col("least")).select("lang", "length", "key", "n", context)
    rows = kept.join(sums, ["lang", "length", "context"]).select("lang", "length", "key", "n", "sum").toPandas()
    parts = dict(list(rows.groupby(["lang", "length"])))
    names = sorted({lang for lang, _ in discounts})
    orders = []
    for name in names:
        own = [(parts[name, length], discounts[name, length]) for length in range(ORDER, 0, -1)]
        orders.append([_counts(p["key"].to_numpy(np.int64).view(np.uint64), p["n"].to_numpy(float), p["sum"].to_numpy(float), d) for p, d in own])
    # The table only saves time: what it lacks is computed when it is met.
    each = TABLE_CELLS // len(names) ** 2 + 1
    keys = np.unique(np.concatenate([o[0].keys[np.argsort(-o[0].counts, kind="stable")[:each]] for o in orders]))
    logs = np.array([np.log(probability(o, keys)) for o in orders], np.float32).T
    return LanguageModel(names, orders, keys, logs, _usual(ngrams, names, orders))


def language(text: Column, model: LanguageModel, tolerance: float = 0.5) -> Column:
    """``(lang, score, accepted)`` of a text column as a struct. ``lang`` is "und"
    and the score 0 for null and for texts without a letter. The score is the
    language's posterior, with at most 50 characters of evidence. A text is not
    accepted if its mean log probability lies below the language's usual one by
    more than ``tolerance`` and four standard errors."""
    names = np.array([*model.names, "und"], object)

    @F.arrow_udf("lang string, score double, accepted boolean")
    def told(texts: pa.Array) -> pa.Array:
        which, score, accepted = np.full(len(texts), len(model.names)), np.zeros(len(texts)), np.zeros(len(texts), bool)
        for first, of_text, keys in grams(texts) if model.names else ():
            at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
            logs = model.logs[at]
            missed = np.flatnonzero(model.keys[at] != keys)
            if len(missed):
                unseen, back = np.unique(keys[missed], return_inverse=True)
                logs[missed] = np.array([np.log(probability(o, unseen)) for o in model.orders]).T[back]
            n = np.bincount(of_text)
            some = np.flatnonzero(n > np.bincount(of_text, keys & np.uint64(0xFFFF) == 32, len(n)))
            means = np.stack([np.bincount(of_text, logs[:, i], len(n))[some] for i in range(len(model.names))], 1) / n[some, None]
            best = means.argmax(1)
            row, top = np.arange(len(some)), means.max(1)
            which[first + some] = best
            score[first + some] = 1 / np.exp((means - top[:, None]) * np.minimum(n[some], 50)[:, None]).sum(1)
            usual, deviation = model.usual[best].T
            accepted[first + some] = means[row, best] >= usual - tolerance - 4 * deviation / np.sqrt(n[some])
        return pa.StructArray.from_arrays([pa.array(names[which], pa.string()), pa.array(score), pa.array(accepted)], ["lang", "score", "accepted"])

    return told(text)
