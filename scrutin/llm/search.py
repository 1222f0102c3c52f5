"""Exact nearest neighbours by inner product, over a bit-sliced index.

The index keeps whole-number vectors as bitmaps: one for each bit of each
dimension, with a place for every row. A query adds the bitmaps, weighted by its
own components, with the carries of a binary adder, so a few bitmap operations
give the scores of all rows of a block at once, again as bit slices. The best
rows are then selected from the highest slice downward, and ties at the boundary
are settled by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrutin.llm.tables import stored

BLOCK_ROWS = 1 << 16
TASK_QUERIES = 1 << 18


def slices_of(values: np.ndarray, bits: int) -> np.ndarray:
    """Bitmaps [dimension, bit, word] of whole numbers from 0 to 2^bits - 1."""
    rows, dims = values.shape
    padded = np.zeros((dims, -(-rows // 64) * 64), np.int64)
    padded[:, :rows] = values.T
    planes = (padded[:, None, :] >> np.arange(bits)[:, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)


def weighted_sum(slices: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Slices of the sum over dimensions of |query| times the value, where
    dimensions with a negative component count from the top (bitwise not)."""
    bits = slices.shape[1]
    columns: list[list[np.ndarray]] = []
    size = np.abs(query)
    for shift in range(int(size.max(initial=0)).bit_length()):
        chosen = size >> shift & 1 == 1
        part = np.concatenate([slices[chosen & (query > 0)], ~slices[chosen & (query < 0)]])
        for bit in range(bits):
            while len(columns) <= shift + bit:
                columns.append([])
            columns[shift + bit].append(part[:, bit])
    out, at = [], 0
    while at < len(columns):
        rows = np.concatenate(columns[at])
        carried = []
        while len(rows) > 1:
            third = len(rows) // 3
            if third:  # full adders: three rows become a sum and a carry
                a, b, c = rows[:third], rows[third : 2 * third], rows[2 * third : 3 * third]
                either = a ^ b
                carried.append(a & b | either & c)
                rows = np.concatenate([either ^ c, rows[3 * third :]])
            else:
                carried.append(rows[:1] & rows[1:])
                rows = rows[:1] ^ rows[1:]
        out.append(rows[0] if len(rows) else np.zeros(slices.shape[2], np.uint64))
        if carried:
            if len(columns) == at + 1:
                columns.append([])
            columns[at + 1].extend(carried)
        at += 1
    return out


def top_rows(sums: list[np.ndarray], rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, sums) of the ``most`` highest of the ``rows`` in a bitmap; of
    equal ones the first places."""
    sure, tied = np.zeros_like(rows), rows
    for bit in reversed(sums):
        higher = sure | tied & bit
        if np.bitwise_count(higher).sum() > most:
            tied = tied & bit
        else:
            sure, tied = higher, tied & ~bit
    places = [np.flatnonzero(np.unpackbits(m.view(np.uint8), bitorder="little")) for m in (sure, tied)]
    chosen = np.concatenate([places[0], places[1][: most - len(places[0])]])
    found = sum((((s[chosen >> 6] >> (chosen & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << k for k, s in enumerate(sums)), np.zeros(len(chosen), np.int64))
    return chosen, found


class _Block:
    """A block of the index, ready for queries."""

    def __init__(self, low: int, bits: int, ids: bytes, places: bytes, slices: bytes) -> None:
        self.low, self.top = low, low + (1 << bits) - 1
        self.ids = np.frombuffer(ids, np.int64)
        self.slices = np.frombuffer(slices, np.uint64).reshape(-1, bits, -(-len(self.ids) // 64))
        self.everyone = np.packbits(np.arange(self.slices.shape[2] * 64) < len(self.ids), bitorder="little").view(np.uint64)
        self.at_place = {place: i for i, place in enumerate(np.frombuffer(places, np.int64).tolist())}

    def best(self, query: np.ndarray, place: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``most`` best rows other than the one at ``place``."""
        others = self.everyone
        if (own := self.at_place.get(place)) is not None:
            others = others.copy()
            others[own >> 6] &= ~np.uint64(1 << (own & 63))
        chosen, sums = top_rows(weighted_sum(self.slices, query), others, most)
        return self.ids[chosen], sums + query[query > 0].sum() * self.low + query[query < 0].sum() * self.top


def nearest(vectors: DataFrame, is_query: str, most: int = 20, scale: int = 64) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``vectors(vec_id,
    embedding)`` that satisfies the SQL condition ``is_query``, the ``most`` other
    rows with the largest inner product of components floor(scale * x); of equal
    ones those with the smaller vec_id. Vectors that are null, hold a null or
    non-finite component, or lack the usual length take no part. A repeated vec_id
    stands for rows of their own, each of which is found and asks. Other columns
    are ignored, and an empty table gives no rows.

    Each block of the index goes to as many tasks as keep the cluster busy, and the
    queries, which are small, come to it one after another. A task sends on its
    ``most`` best rows of each query."""
    whole = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    valid = vectors.select("vec_id", "embedding", F.expr(is_query).alias("asks")).filter("vec_id is not null").filter(whole).withColumn("dims", F.size("embedding"))
    usual = valid.agg(F.mode("dims", True)).first()[0]
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = stored(valid.filter(F.col("dims") == F.lit(usual)).select("vec_id", numbers.alias("v"), "asks", F.monotonically_increasing_id().alias("row")), "vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(1, -(-total // BLOCK_ROWS))
    lanes = max(1, -(-vectors.sparkSession.sparkContext.defaultParallelism // blocks), -(-asking // TASK_QUERIES))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches).sort_by([("vec_id", "ascending"), ("row", "ascending")]).combine_chunks()
            values = table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
            low = int(values.min(initial=0))
            bits = max(1, int(values.max(initial=0) - low).bit_length())
            data = [table["vec_id"].to_numpy().tobytes(), table["row"].to_numpy().tobytes(), slices_of(values - low, bits).tobytes()]
            block = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_arrays([*(pa.array([n]) for n in (block, low, bits)), *(pa.array([d], pa.binary()) for d in data)], ["block", "low", "bits", "ids", "places", "slices"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None  # comes first in its task, before all queries
        for batch in batches:
            queries = batch.column("v").flatten().to_numpy().reshape(-1, usual)
            asked = zip(*(batch.column(c).drop_null().to_numpy() for c in ("vec_id", "row")), queries)
            out = []
            for index in batch.column("index"):
                if index.is_valid:
                    block = _Block(**index.as_py())
                    continue
                query_id, place, query = next(asked)
                if block:
                    ids, scores = block.best(query, place, most)
                    out.append((np.full(len(ids), place), np.full(len(ids), query_id), ids, scores))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["place", "query_id", "vec_id", "score"])

    index = stored(rows.repartition(blocks).select("vec_id", "row", "v").mapInArrow(indexed, "block long, low long, bits long, ids binary, places binary, slices binary"), "index")
    every_lane = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    held = index.select(F.struct("low", "bits", "ids", "places", "slices").alias("index"), "block", every_lane.alias("lane"))
    asked = rows.filter("asks").select("vec_id", "row", "v", every_block.alias("block"), F.pmod(F.xxhash64("row"), F.lit(lanes)).alias("lane"))
    task = (F.col("block") * lanes + F.col("lane")).cast("int")
    met = held.unionByName(asked, allowMissingColumns=True).repartitionById(blocks * lanes, task)
    found = met.sortWithinPartitions(F.col("vec_id").asc_nulls_first()).select("index", "vec_id", "row", "v").mapInArrow(searched, "place long, query_id long, vec_id long, score long")
    best = Window.partitionBy("place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
