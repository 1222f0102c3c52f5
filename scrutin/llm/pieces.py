"""SentencePiece encoding for merge-type vocabularies.

A text's characters are symbols in a row. An agenda holds all adjacent pairs that
make a piece, the best score first and then the leftmost; the best pair merges,
and its new neighbours enter the agenda, until no pair is left. Pieces never go
on after a word, unless it ends like a space, so each distinct word is merged once, checked against the
sentencepiece library, and kept.
"""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from scrutin.llm import text as tx
from scrutin.llm.tokens import Encoder, WordTokens

SPACE = "▁"  # how pieces write a space


def merged(symbols: list[str], scores: dict[str, float]) -> list[str]:
    """The pieces that merging by score leaves of ``symbols``."""
    symbols, n = list(symbols), len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    agenda = [(-scores[pair], i, pair) for i in range(n - 1) if (pair := symbols[i] + symbols[i + 1]) in scores]
    heapify(agenda)
    while agenda:
        _, left, pair = heappop(agenda)
        right = after[left]
        if not symbols[left] or right >= n or symbols[left] + symbols[right] != pair:
            continue  # one of the two has merged since
        symbols[left], symbols[right] = pair, ""
        after[left] = end = after[right]
        if end < n:
            before[end] = left
            if (new := pair + symbols[end]) in scores:
                heappush(agenda, (-scores[new], left, new))
        start = before[left]
        if start >= 0 and (new := symbols[start] + pair) in scores:
            heappush(agenda, (-scores[new], start, new))
    return [s for s in symbols if s]


def piece_encoder(processor) -> Encoder:
    """Encode words that begin with a space by ``merged``. The library encodes
    the same words in one batch; where it differs (a vocabulary with rules of
    its own for some characters), its ids count."""
    size = processor.get_piece_size()
    plain = [i for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
    ids = {processor.id_to_piece(i): i for i in plain}
    scores = {piece: processor.get_score(i) for piece, i in ids.items()}
    in_bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    def encode(words: list[str]) -> list[list[int]]:
        out = []
        for word, checked in zip(words, processor.encode([w[1:] for w in words], num_threads=1)):
            found: list[int] = []
            for piece in merged(word.replace(" ", SPACE), scores):
                if piece in ids:
                    found.append(ids[piece])
                else:
                    found.extend(in_bytes[b] for b in piece.encode())
            out.append(found if found == checked or len(word) == 1 else checked)
        return out

    return encode


def encoded(text: Column, model_file: str) -> Column:
    """``(n_tokens, ids_sha256, decoded_sha256)`` of a text column as a struct:
    digests of the ids, joined by commas, and of the text that the library
    decodes from them. Null is read as an empty text."""
    made: dict = {}

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        if not made:
            from sentencepiece import SentencePieceProcessor

            made["processor"] = SentencePieceProcessor(model_file=model_file)
            made["store"] = WordTokens(piece_encoder(made["processor"]))
            made["names"] = [str(i) for i in range(made["processor"].get_piece_size())]
        decode, name = made["processor"].decode, made["names"].__getitem__
        sizes, ids_digests, text_digests = [], [], []
        # The library puts a space before every text but an empty one.
        filled = pc.fill_null(texts.cast(pa.large_string()), "")
        spaced = pc.replace_substring_regex(filled, r"\A(?s:(.))", r" \1")
        for block in tx.blocks(spaced):
            space = block.data == 32
            cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
            # A literal SPACE character merges with the spaces after it.
            written = [block.data[np.maximum(cuts - back, 0)] == byte for back, byte in zip((3, 2, 1), SPACE.encode())]
            words = tx.split(block, np.ones(256, np.uint8), cuts[~np.logical_and.reduce(written)])
            (hashed,) = tx.hashes(block.data, words.starts, words.ends)
            ids, many = made["store"].of_words(block, words, hashed)
            ends = np.append(0, np.cumsum(many))[words.of_text].tolist()
            for a, b in zip(ends, ends[1:]):
                own = ids[a:b].tolist()
                sizes.append(b - a)
                ids_digests.append(hashlib.sha256(",".join(map(name, own)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(decode(own).encode()).hexdigest())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
