"""Whole texts as flat byte arrays: words are split and hashed for a block of
texts at once, without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_BITS = 1 << 64

# Classes of bytes. Bytes from 0x80 on belong to letters beyond ASCII, so the
# classes can be told from UTF-8 without decoding it.
BLANKS = frozenset(b" \t\n\x0b\x0c\r")
NOT_BLANK = np.array([b not in BLANKS for b in range(256)], np.uint8)
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)
# Words and runs of symbols apart: "spam$$$" is "spam" and "$$$".
WORD_OR_SYMBOL = np.where(ALPHANUMERIC == 1, 1, NOT_BLANK * 2).astype(np.uint8)


class Block(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 1`` of a column."""

    first: int
    data: np.ndarray  # their bytes, one after another
    offsets: np.ndarray  # where each begins, and the end of the last

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    of_text: np.ndarray  # words of text i: of_text[i] to of_text[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.of_text)


def blocks(column: pa.Array | pa.ChunkedArray, most_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts (null: empty) in blocks of at most ``most_bytes``; a
    longer text is a block of its own, never cut."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield Block(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def split(block: Block, classes: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes of one class; class 0 separates. No run crosses
    from one text to the next, or any of the positions in ``cuts``."""
    kinds = classes[block.data]
    if not len(kinds):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(block.texts + 1, np.int64))
    change = np.empty(len(kinds) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
    change[block.offsets] = True
    if cuts is not None:
        change[cuts] = True
    edges = np.flatnonzero(change)
    inside = kinds[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


@lru_cache(maxsize=2)
def _codes(fold: bool) -> np.ndarray:
    """A random odd 64-bit code per byte; with ``fold``, A-Z share those of a-z."""
    codes = np.random.default_rng(7).integers(0, _WORD_BITS, 256, np.uint64) | np.uint64(1)
    if fold:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the multiplier and of its inverse, modulo 2^64."""
    out = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, _WORD_BITS)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit codes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray, fold: bool = False) -> list[np.ndarray]:
    """64-bit hashes of the spans from ``starts`` to each array of ``ends`` (the
    first holds the longest spans). Equal bytes give equal hashes in every
    process; ``fold`` ignores the case of A-Z."""
    out = [np.empty(len(starts), np.uint64) for _ in ends]
    codes, at = _codes(fold), 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends[0], base + BLOCK_BYTES // 2, "right")))
        n = int(ends[0][to - 1] - base)
        power, inverse = _powers(max(BLOCK_BYTES // 2, 1 << n.bit_length()))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data[base : base + n]] * power[:n], out=total[1:])
        begin = starts[at:to] - base
        for one, end in zip(out, ends, strict=True):
            one[at:to] = mix((total[end[at:to] - base] - total[begin]) * inverse[begin])
        at = to
    return out


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of an ordered pair of hashes."""
    return mix(first * np.uint64(0xA24BAED4963EE407) + second)


def pairs_within(words: Words, gap: int) -> np.ndarray:
    """Which words have another word of the same text ``gap`` places on; a mask
    over all words but the last ``gap``."""
    n = len(words.starts)
    inside = np.ones(max(n - gap, 0), bool)
    for back in range(1, gap + 1):
        cut = words.of_text[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    return inside
