"""Passages that repeat with a period, such as looped output or menus.

Periods are searched by octave: those from P to before 2P. For each octave a text
is laid out in overlapping tiles, which are solved one by one. In a tile, a word at
every multiple of P is a boundary, and the Z-function there tells how far the text
agrees with itself some words later. Only periods at which at least 2P words agree
can belong to a run, so these are found first, by the hashes of all windows of 2P
words. A tile's runs are fragments of those of the text; fragments of one document
and period meet in a shuffle and are stitched where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrutin.llm import text as tx
from scrutin.llm.tables import stored

LEAST_REPEATS = 4
LEAST_WORDS = 6
TILE_WORDS = 1 << 20
_OVERLAP = 5  # times P: a piece of a run of this length is found whatever its period in the octave


def tiles(words: int, octaves: int, tile_words: int = TILE_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """``(begin, end, first octave, last octave)`` of each tile. Octaves whose
    overlap is small beside a tile share their tiles; longer periods get tiles of
    their own, which grow with the period."""
    shared = min(octaves, max(1, (tile_words // (4 * _OVERLAP)).bit_length()))
    for low, high in [(0, shared), *((k, k + 1) for k in range(shared, octaves))]:
        overlap = _OVERLAP << (high - 1)
        step = max(tile_words, 3 * overlap)
        for begin in range(0, max(words - overlap, 1), step):
            yield begin, min(begin + step + overlap, words), low, high


@lru_cache(maxsize=4096)
def _parts(period: int) -> tuple[int, ...]:
    """The period divided by each of its prime factors."""
    out, rest, factor = [], period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            out.append(period // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return tuple(out + [period // rest] if rest > 1 else out)


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many words agree from the start; looks no further than needed."""
    done, step = 0, 64
    while done < len(left):
        differs = left[done : done + step] != right[done : done + step]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + step, step * 4
    return len(left)


def fragments(words: np.ndarray, low: int, high: int, cut_left: bool = False, cut_right: bool = False) -> Iterator[tuple[int, int, int]]:
    """``(start, end, period)`` of the runs in one tile of word codes whose period
    lies in the octaves ``low`` to before ``high``. A run that is too short counts
    only where the tile cuts the text at that end."""
    names, n = words, len(words)
    for octave in range(high):
        p = 1 << octave
        if n < LEAST_REPEATS * p:
            return
        names = tx.joined(names[: n - 2 * p + 1], names[p : n - p + 1])  # of the 2p words from each place
        if octave < low:
            continue
        rows = -(-len(names) // p)
        table = np.append(names, np.zeros(rows * p - len(names), np.uint64)).reshape(rows, p)
        same = table[1:] == table[:-1, :1]
        found = np.flatnonzero(same.any(1))
        # 2p words cover a whole period, so only the nearest place where they
        # stand again can be one period away.
        begin, period = found * p, p + same[found].argmax(1)
        whole = begin + period + 2 * p <= n
        begin, period = begin[whole], period[whole]
        order = np.lexsort((begin, period))
        begin, period = begin[order], period[order]
        first = np.ones(len(begin), bool)
        first[1:] = (period[1:] != period[:-1]) | (begin[1:] > begin[:-1] + 2 * p)
        at = np.flatnonzero(first)
        last = np.append(at[1:], len(begin)) - 1 if len(at) else at
        for start, end, q in zip(begin[at].tolist(), (begin[last] + period[last] + 2 * p).tolist(), period[at].tolist()):
            if end - start + 2 * p < LEAST_REPEATS * q and start > 2 * p and end + 2 * p < n:
                continue
            if any(_agreement(words[start : start + q - d], words[start + d : start + q]) == q - d for d in _parts(q)):
                continue  # a shorter period holds too
            start -= _agreement(words[:start][::-1], words[q : start + q][::-1])
            end += _agreement(words[end:], words[end - q : n - q])
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * q) or (cut_left and start == 0) or (cut_right and end == n):
                yield start, end, q


def _scan(docs: DataFrame, tile_words: int) -> DataFrame:
    """``(row, doc_id, text, fragments)``: each text with one space between words,
    and the fragments of runs in it."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tx.blocks(batch.column("text")):
                words = tx.split(block, tx.NOT_BLANK)
                (hashed,) = tx.hashes(block.data, words.starts, words.ends)
                # A code of its own after each text keeps runs within it.
                codes = np.insert(hashed, words.of_text[1:], tx.mix(np.arange(1, block.texts + 1, dtype=np.uint64)))
                begin = words.of_text[:-1] + np.arange(block.texts)
                longest = int(words.counts.max(initial=0))
                octaves = max(longest // LEAST_REPEATS, 1).bit_length()
                found: list[list[dict]] = [[] for _ in range(block.texts)]
                for a, b, low, high in tiles(len(codes), octaves, tile_words):
                    for start, end, period in fragments(codes[a:b], low, high, a > 0, b < len(codes)):
                        text = int(np.searchsorted(begin, a + start, "right")) - 1
                        place = a + start - int(begin[text])
                        found[text].append({"start": place, "end": place + end - start, "period": period})
                data, at = block.data.tobytes(), words.of_text.tolist()
                spans = list(zip(words.starts.tolist(), words.ends.tolist()))
                texts = [b" ".join([data[s:e] for s, e in spans[i:j]]) for i, j in zip(at, at[1:])]
                ids = batch.column("doc_id").slice(block.first, block.texts)
                yield pa.RecordBatch.from_arrays([ids, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(found, fragment_type)], ["doc_id", "text", "fragments"])

    fragment_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("period", pa.int64())]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text string, fragments array<struct<start:bigint,end:bigint,period:bigint>>"
    return stored(docs.select("doc_id", "text").mapInArrow(scanned, schema).withColumn("row", F.monotonically_increasing_id()), "repeats")


def _stitched(found: DataFrame) -> DataFrame:
    """Runs from ``found(row, start, end, period)``. Different runs of one period
    share fewer words than the period has; fragments of one run share more."""
    before = Window.partitionBy("row", "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.col("start") + F.col("period") > F.coalesce(F.max("end").over(before), F.lit(-1))
    so_far = Window.partitionBy("row", "period").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    runs = found.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(so_far))
    length = (F.max("end") - F.min("start")).alias("length")
    runs = runs.groupBy("row", "period", "run").agg(F.min("start").alias("start"), length)
    return runs.filter(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_REPEATS * F.col("period"))).drop("run")


def collapsed(text: Column, runs: Column) -> Column:
    """The words of ``text`` but for those that a run repeats: of each run only its
    first period stays."""

    @F.arrow_udf("string")
    def kept(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts.to_pylist(), found.to_pylist()):
            words = text.split(" ") if text else []
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            out.append(" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]))
        return pa.array(out, pa.string())

    return kept(text, runs)


def periodic_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for each row of ``docs(doc_id, text)``.

    ``runs`` holds a struct ``(start, period, length)`` for every longest stretch
    of words that repeats at least four times, with its smallest period, by start
    and period; words are numbered from 0. ``collapsed`` is the text without the
    repeats and with one space between words. A null, empty or blank text has no
    runs and collapses to the empty text. Rows that share an id, or have none, are
    handled apart. Other columns of ``docs`` are ignored."""
    scanned = _scan(docs, tile_words)
    none = F.size("fragments") == 0
    runs_type = "array<struct<start:bigint,period:bigint,length:bigint>>"
    plain = scanned.filter(none).select("doc_id", F.array().cast(runs_type).alias("runs"), F.col("text").alias("collapsed"))
    some = scanned.filter(~none)
    runs = _stitched(some.select("row", F.explode("fragments").alias("f")).select("row", "f.*"))
    listed = runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    both = some.join(listed, "row", "left").withColumn("runs", F.coalesce("runs", F.array().cast(runs_type)))
    return plain.unionByName(both.select("doc_id", "runs", collapsed(F.col("text"), F.col("runs")).alias("collapsed")))
