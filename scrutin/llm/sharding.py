"""Documents dealt to shards by consistent hashing with bounded loads.

The ring has equal cells, and a document's id decides its cell. Every shard
stands at many places of the ring. A cell's documents go to the first shard
clockwise; where that is full, what is left goes on to the next one with room.
So no shard exceeds its load, while most documents stay where they are when
documents come or a shard is added.

Only the number of documents in each cell reaches the driver. It fills the
shards from these numbers, and documents find their place by their number within
the cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scrutin.llm import text as tx
from scrutin.llm.tables import stored

CELLS = 1 << 16
PLACES = 128  # of each shard on the ring
PART_ROWS = 1_000_000


def loads(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """How many rows each shard may take. Without slack the loads add up to all
    rows, so that every shard gets filled and counts differ by one at most."""
    if slack:
        return [int(np.ceil(rows * (1 + slack) / shards))] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def deal(parts: Iterable[tuple[int, int, int]], room: list[int], cells: int = CELLS, places: int = PLACES) -> Iterator[tuple[int, int, int, int, int, int]]:
    """``(cell, part, first, last, shard, slot)`` for ``parts(cell, part, rows)``:
    rows ``first`` to before ``last`` of the part take the shard's slots from
    ``slot``. Cells have their turn in an order that no other cell changes, which
    keeps most of them in place when others grow."""
    shards, room = len(room), list(room)
    node = np.arange(shards * places, dtype=np.uint64)
    where = tx.joined(node // np.uint64(places), node) % np.uint64(cells)
    order = np.lexsort((node, where))
    where, owner = where[order], (order // places).tolist()
    following = list(range(1, len(owner))) + [0]  # the next place that may have room
    taken = [0] * shards

    def with_room(at: int) -> int:
        passed = []
        while taken[owner[at]] >= room[owner[at]]:
            passed.append(at)
            at = following[at]
        for one in passed:
            following[one] = at
        return at

    parts = [p for p in parts if p[2]]
    cell = np.array([p[0] for p in parts], np.uint64)
    begin = np.searchsorted(where, cell) % len(owner)
    turn = np.lexsort(([p[1] for p in parts], cell, tx.mix(cell + np.uint64(1))))
    for i in turn.tolist():
        (cell_id, part, rows), at, first = parts[i], int(begin[i]), 0
        while first < rows:
            at = with_room(at)
            shard = owner[at]
            last = min(rows, first + room[shard] - taken[shard])
            yield cell_id, part, first, last, shard, taken[shard]
            taken[shard] += last - first
            first = last


def shard_documents(docs: DataFrame, shards: int, slack: float = 0.0, part_rows: int = PART_ROWS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for each row of
    ``docs(doc_id, text)``.

    ``size`` is the text's length in bytes and 8 more. ``slot`` numbers a shard's
    documents from 0 without a gap. Null is read as an empty text. Rows with one
    id, or none, share a cell; however many they are, they are numbered in parts
    of about ``part_rows``, and those beyond a shard's load go on to the next.
    Other columns of ``docs`` are ignored, and an empty table gives no rows."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), cell.alias("cell"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "ring")

    large = [(r["cell"], -(-r["n"] // part_rows)) for r in rows.groupBy("cell").agg(F.count("*").alias("n")).filter(F.col("n") > part_rows).collect()]
    cuts = F.broadcast(rows.sparkSession.createDataFrame(large, "cell int, parts long"))
    part = F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")), F.lit(0)).alias("part")
    rows = rows.join(cuts, "cell", "left").select("doc_id", "size", "text_crc32", "cell", part, "row")

    # At most one number for each cell and for each part_rows rows.
    counts = [tuple(r) for r in rows.groupBy("cell", "part").agg(F.count("*").alias("n")).collect()]
    dealt = deal(counts, loads(sum(n for _, _, n in counts), shards, slack))
    plan = rows.sparkSession.createDataFrame(list(dealt), "cell int, part long, first long, last long, shard int, slot long")
    own = Window.partitionBy("cell", "part").orderBy(F.xxhash64("doc_id", "text_crc32"), "row")
    numbered = rows.withColumn("number", F.row_number().over(own).cast("long") - 1)
    here = (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last"))
    placed = numbered.join(F.broadcast(plan), ["cell", "part"]).filter(here)
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("number") - F.col("first")).alias("slot"))
