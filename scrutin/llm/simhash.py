"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

Two fingerprints that differ in at most t of 64 bits differ in at most t // 2
bits of one of two 31-bit halves. In each half, the codewords of the perfect
[31,26] Hamming code serve as anchors: every value is within one bit of exactly
one of them. A fingerprint is copied to all anchors within 1 + t // 2 bits of
its half, so such a pair always meets at the anchor nearest to either of them,
and only fingerprints that share an anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.llm.graph import components
from scrutin.llm.tables import stored

SHINGLE_WORDS = 3
MOST_BITS = 3
GROUP_ROWS = 20_000
_HALF = (1 << 31) - 1


def fingerprint_of(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of the XXH64 of all word shingles, repeats
    included. A text with fewer words is one shingle; one without words is 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    ends = ends[words_each - 1 :] if len(words) > words_each else ends[-1:]
    digest, counts = xxhash.xxh64_digest, np.zeros(64, np.int64)
    spans = list(zip(starts.tolist(), ends.tolist()))
    for at in range(0, len(spans), 51_000):
        part = spans[at : at + 51_000]
        hashed = b"".join([digest(line[a:b], 42) for a, b in part])
        bits = np.unpackbits(np.frombuffer(hashed, np.uint8)).reshape(-1, 64)
        whole = len(bits) // 255 * 255
        # Sums of 255 rows fit in a byte, which adds up several times faster.
        counts += np.add.reduce(bits[:whole].reshape(-1, 255, 64), 1, np.uint8).sum(0, dtype=np.int64)
        counts += np.add.reduce(bits[whole:], 0, np.uint8)
    return int.from_bytes(np.packbits(2 * counts > len(spans)).tobytes(), "big")


def fingerprint(text: Column, words_each: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long with the same 64 bits."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint_of(t.as_py(), words_each) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


@lru_cache(maxsize=4)
def _flips(distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit masks leading to every codeword within ``distance``, by the syndrome
    of the value: (masks of all syndromes in a row, where each begins)."""
    found: list[list[int]] = [[] for _ in range(32)]
    for many in range(distance + 1):
        for places in combinations(range(1, 32), many):
            syndrome = 0
            for place in places:
                syndrome ^= place
            found[syndrome].append(sum(1 << (place - 1) for place in places))
    return np.array(sum(found, []), np.int64), np.cumsum([0, *map(len, found)])


def anchors(prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, position of the fingerprint) for all copies of ``prints``."""
    masks, begin = _flips(1 + most_bits // 2)
    keys, rows = [], []
    for half in (0, 1):
        value = (prints >> (31 * half)) & _HALF
        syndrome = np.zeros(len(value), np.int64)
        for bit in range(5):
            checked = sum(1 << (place - 1) for place in range(1, 32) if place >> bit & 1)
            syndrome |= (np.bitwise_count(value & checked).astype(np.int64) & 1) << bit
        many = begin[syndrome + 1] - begin[syndrome]
        row = np.repeat(np.arange(len(value)), many)
        mask = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(begin[syndrome], many)
        keys.append((value[row] ^ masks[mask]) | half << 31)
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _differing(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Number of differing bits; of signed numbers numpy would count those of
    the absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def spanning_links(prints: np.ndarray, most_bits: int) -> list[tuple[int, np.ndarray]]:
    """Links that join all fingerprints connected by steps of at most
    ``most_bits``: one fewer than there are fingerprints, not all pairs."""
    found = []
    while len(prints) > 1:
        reached, prints = [prints[0]], prints[1:]
        while reached and len(prints):
            one = reached.pop()
            near = _differing(prints, one) <= most_bits
            if near.any():
                found.append((one, prints[near]))
                reached.extend(prints[near])
                prints = prints[~near]
    return found


def _compared(most_bits: int, most_rows: int):
    """Links within each group of rows ``(anchor, part, print)`` that come sorted.
    A group of more than ``most_rows`` is passed on as it is, a row at a time,
    so no task holds an unbounded group."""

    def linked(key: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(cuts, len(key)))
        two = cuts[sizes == 2]
        near = two[_differing(prints[two], prints[two + 1]) <= most_bits]
        yield prints[near], prints[near + 1]
        for at, size in zip(cuts[sizes > 2], sizes[sizes > 2]):
            for one, others in spanning_links(prints[at : at + size], most_bits):
                yield np.full(len(others), one), others

    def batch(a, b, anchor=None) -> pa.RecordBatch:
        anchor = pa.nulls(len(a), pa.int64()) if anchor is None else pa.array(anchor)
        return pa.RecordBatch.from_arrays([anchor, pa.array(a), pa.array(b)], ["anchor", "a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, prints, large = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for rows in batches:
            key = np.append(key, rows.column("key").to_numpy())
            prints = np.append(prints, rows.column("print").to_numpy())
            if not len(key):
                continue
            done = int(np.searchsorted(key, key[-1]))  # the last group may go on
            if large is not None:
                more = int(np.searchsorted(key, large, "right"))
                yield batch(prints[:more], prints[:more], key[:more])
                key, prints, done = key[more:], prints[more:], max(done - more, 0)
                large = large if not len(key) else None
            cuts = np.flatnonzero(np.append(True, key[1:done] != key[: done - 1])) if done else np.zeros(0, int)
            over = np.diff(np.append(cuts, done)) > most_rows
            if over.any():
                out = np.repeat(over, np.diff(np.append(cuts, done)))
                yield batch(prints[:done][out], prints[:done][out], key[:done][out])
                parts = linked(key[:done][~out], prints[:done][~out])
            else:
                parts = linked(key[:done], prints[:done])
            if done:
                a, b = map(np.concatenate, zip(*parts))
                yield batch(a, b)
            key, prints = key[done:], prints[done:]
            if len(key) > most_rows:
                yield batch(prints, prints, key)
                large, key, prints = key[-1], key[:0], prints[:0]
        if len(key):
            a, b = map(np.concatenate, zip(*linked(key, prints)))
            yield batch(a, b)

    return compare


def links(prints: DataFrame, most_bits: int = MOST_BITS, most_rows: int = GROUP_ROWS) -> DataFrame:
    """``(a, b)``: enough links between the distinct longs of ``prints(print)``
    to connect all that are joined by steps of at most ``most_bits`` bits.

    Anchors with more than ``most_rows`` fingerprints are cut into parts, and
    every pair of parts is compared in a task of its own."""
    schema = "anchor long, a long, b long"

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy()
            key, rows = anchors(values, most_bits)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[rows])], ["key", "print"])

    near = prints.mapInArrow(placed, "key long, print long")
    found = stored(near.repartition("key").sortWithinPartitions("key").mapInArrow(_compared(most_bits, most_rows), schema), "near")
    large = found.filter("anchor is not null").select("anchor", F.col("a").alias("print"))
    sizes = large.groupBy("anchor").agg(F.ceil(F.count("*") * 2.5 / most_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    paired = (
        large.join(sizes, "anchor")
        .withColumn("own", own)
        .withColumn("other", other)
        .select(F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "print")
    )
    # Parts hold well under half of the limit each, so no pair passes it again.
    rest = paired.repartition("key").sortWithinPartitions("key").mapInArrow(_compared(most_bits, 2**62), schema)
    return found.filter("anchor is null").unionByName(rest if large.head(1) else rest.limit(0)).select("a", "b")


def smallest_of_group(first: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``(print, smallest)`` from ``first(print, value)``, one row a fingerprint:
    the smallest value of all fingerprints that are connected with it."""
    first = stored(first, "prints")
    roots = stored(components(links(first.select("print"), most_bits)), "roots")
    grouped = first.join(roots.withColumnRenamed("node", "print"), "print")
    least = grouped.groupBy("root").agg(F.min("value").alias("smallest"))
    groups = roots.join(least, "root").select(F.col("node").alias("print"), "smallest")
    return first.join(groups, "print", "left").select("print", F.coalesce("smallest", "value").alias("smallest"))


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``, with the
    smallest doc_id of the row's group. Null and empty texts have fingerprint 0.
    The id is null only where no row of the group has one."""
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), words_each).alias("print")), "prints")
    least = stored(smallest_of_group(prints.groupBy("print").agg(F.min("doc_id").alias("value")), most_bits), "groups")
    return prints.join(least, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("smallest").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the
    smallest doc_id, or if that repeats, its first row. All columns stay."""
    row = F.struct("*").alias("row")
    rows = stored(docs.select(row, fingerprint(F.col("text"), words_each).alias("print"), F.monotonically_increasing_id().alias("place")), "rows")
    order = F.struct(F.col("row.doc_id").isNull().alias("none"), F.col("row.doc_id").alias("doc_id"), "place")
    first = rows.groupBy("print").agg(F.min(order).alias("value"))
    kept = smallest_of_group(first, most_bits).select(F.col("smallest.place").alias("place")).distinct()
    return rows.join(kept, "place", "left_semi").select("row.*")
