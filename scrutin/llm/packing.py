"""Documents packed into training sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.llm import text as tx
from scrutin.llm.tables import stored
from scrutin.llm.tokens import WordTokens, lower_case_words, word_encoder

SEQUENCE_TOKENS = 2048
OPEN_BINS = 1 << 14
TASK_TOKENS = 32_000_000


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's token ids
    and one ``end_id``, cut only where they exceed ``size``. A null or empty
    text is the end id alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = WordTokens(word_encoder(vocabulary))
        for batch in batches:
            rows, starts, lengths, sums = [], [], [], []
            for block in tx.blocks(batch.column("text")):
                words, hashed = lower_case_words(block)
                ids, sizes = store.of_words(block, words, hashed)
                # Ids up to the end of each text, then room for its end id.
                ends = np.append(0, np.cumsum(sizes))[words.of_text[1:]] + np.arange(1, block.texts + 1)
                full = np.full(len(ids) + block.texts, end_id, np.uint32)
                inner = np.ones(len(full), bool)
                inner[ends - 1] = False
                full[inner] = ids
                for text, (a, b) in enumerate(zip(np.append(0, ends[:-1]).tolist(), ends.tolist())):
                    for at in range(a, b, size):
                        piece = full[at : min(at + size, b)]
                        rows.append(block.first + text)
                        starts.append(at - a)
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece))
            start = np.array(starts, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array((start // size).astype(np.int32)), pa.array(start), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: Iterable[int], size: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS) -> Iterator[tuple[int, int]]:
    """(bin, offset) for each length in turn. A piece goes to the open bin with
    the least free space that holds it. Bit f of a bitset tells that some open
    bin has f free places, so this bin is found without a search. If none holds
    the piece and ``open_bins`` are open, the fullest closes."""
    free, bins, opened, made = 0, [[] for _ in range(size + 1)], 0, 0
    for length in lengths:
        fitting = free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            one = bins[room].pop()
            if not bins[room]:
                free ^= 1 << room
        else:
            if opened == open_bins:
                fullest = (free & -free).bit_length() - 1
                bins[fullest].pop()
                opened -= 1
                if not bins[fullest]:
                    free ^= 1 << fullest
            one, room = made, size
            made += 1
            opened += 1
        yield one, size - room
        if room > length:
            bins[room - length].append(one)
            free |= 1 << (room - length)
        else:
            opened -= 1


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS, task_tokens: int = TASK_TOKENS) -> DataFrame:
    """``pieces`` with the sequence that holds each and its offset there.

    Tasks pack about ``task_tokens`` each, the longest pieces first, so that
    short ones fill what is left; few bins stay partly empty at a task's end."""
    pieces = stored(pieces, "pieces")
    total = pieces.agg(F.sum("length")).first()[0] or 0

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first, waiting = TaskContext.get().partitionId() << 40, deque()
        places = best_fit(iter(waiting.popleft, None), size, open_bins)
        for batch in batches:
            waiting.extend(batch.column("length").to_pylist())
            found = np.array([next(places) for _ in range(batch.num_rows)], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[:, 0] + first), pa.array(found[:, 1])], [*batch.schema.names, "sequence_id", "offset"])

    dealt = pieces.repartition(max(1, -(-total // task_tokens)), F.xxhash64("doc_id", "piece", "ids_crc32"))
    dealt = dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(packed, f"{schema}, sequence_id long, offset long")
