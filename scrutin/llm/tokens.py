"""Token ids of whole texts, encoding each distinct word once."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np

from scrutin.llm import text as tx

KEPT_WORDS = 1_000_000

Encoder = Callable[[list[str]], Sequence[Sequence[int]]]


class WordTokens:
    """Token ids of words, found by hash for a whole block of texts at a time.

    Right for words at whose ends the tokenizer always splits. At most about ``most_words`` words stay; then the store starts over."""

    def __init__(self, encode: Encoder, most_words: int = KEPT_WORDS):
        self.encode, self.most_words = encode, most_words
        self._clear()

    def _clear(self) -> None:
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begin, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        if len(self.keys) > self.most_words:
            self._clear()
        found = self.encode(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        at = np.searchsorted(self.keys, keys)
        self.places = np.insert(self.places, at, np.arange(len(keys)) + len(self.begin) - 1)
        self.keys = np.insert(self.keys, at, keys)
        self.begin = np.append(self.begin, self.begin[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, flat)

    def of_words(self, block: tx.Block, words: tx.Words, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words one after another, number of ids of each word).
        Words with equal hashes must have equal ids."""
        keys, first, which = np.unique(hashed, return_index=True, return_inverse=True)
        for attempt in (0, 1):  # learning may start over, and then all are new
            at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
            new = self.keys[at] != keys if len(self.keys) else np.ones(len(keys), bool)
            if not new.any():
                break
            data = block.data.tobytes()
            if attempt == 0 and len(self.keys) + new.sum() > self.most_words:
                self._clear()
                new[:] = True
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            self._learn(keys[new], [data[a:b].decode("utf-8", "replace") for a, b in spans])
        at = np.searchsorted(self.keys, keys)
        begin, size = self.begin[self.places[at]], np.diff(self.begin)[self.places[at]]
        sizes = size[which]
        ends = np.cumsum(sizes)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin[which] - (ends - sizes), sizes)
        return self.ids[source], sizes


_LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_STOPS = np.isin(np.arange(256), list(b".,!?;:"))


def lower_case_words(block: tx.Block) -> tuple[tx.Words, np.ndarray]:
    """Words and hashes for vocabularies that ignore case and white space and
    keep letters apart from symbols: a stop after an ASCII letter begins a new
    word, and case does not count, save in words with "<", which may be the name
    of a special token."""
    stop = np.flatnonzero(_LETTERS[block.data[:-1]] & _STOPS[block.data[1:]]) + 1
    words = tx.split(block, tx.NOT_BLANK, stop)
    (hashed,) = tx.hashes(block.data, words.starts, words.ends, fold=True)
    named = np.unique(np.searchsorted(words.starts, np.flatnonzero(block.data == ord("<")), "right") - 1)
    (hashed[named],) = tx.hashes(block.data, words.starts[named], words.ends[named])
    return words, hashed


def word_encoder(path: str) -> Encoder:
    """Encode words with a lower-casing vocabulary file of the tokenizers
    library. Words of ASCII letters need no normalising beyond lower case, so
    they go straight to its merge model, in less than half the time."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merge = tokenizer.model.tokenize

    def encode(words: list[str]) -> list[list[int]]:
        plain = [w.isascii() and w.isalpha() for w in words]
        others = iter(tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        return [[t.id for t in merge(w.lower())] if p else next(others).ids for w, p in zip(words, plain)]

    return encode
