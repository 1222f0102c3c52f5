"""License notices: exact phrases, and passages that hold most of a known notice.

The second is a set-similarity join of all windows of consecutive words with a
few templates. A window runs across line breaks, since notices are wrapped, and
is a little longer than its template. The words of the templates are put in the
order of their frequency in the whole corpus. A window that holds the wanted
share of a template must hold one of its rarest words (prefix filter), and within
a window's length of that word enough words of the template (length and
positional filter). Only around such words are windows compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.llm import text as tx

# Consecutive words that name a license by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"""
_BSD_2 = f"""{_BSD}: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by"
_BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."


def _creative_commons() -> Iterator[tuple[str, str]]:
    parts = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(parts[part] for part in kind.split("-"))
        for version, area in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            yield f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {name} {version} {area} License"
            yield f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}"


def _gnu() -> Iterator[tuple[str, str]]:
    kinds = {"GPL": ("General", "1 2 3"), "LGPL": ("Lesser General", "2.1 3"), "AGPL": ("Affero General", "3")}
    for short, (name, versions) in kinds.items():
        for version in versions.split():
            label = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            yield label, f"This work is licensed under the GNU {name} Public License, version {version}"
            yield label, f"under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version"
    yield "LGPL-2.0", "This work is licensed under the GNU Library General Public License, version 2"


# Notices as their licenses recommend them, by SPDX name, with those of the
# versions and variants that share most of their words. The opening that all BSD
# licenses share counts as the one with three clauses if no more of it is there.
TEMPLATES = (
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", f"{_BSD_2} {_BSD_NAMES}"),
    ("BSD-4-Clause", f"{_BSD_2} {_BSD_ADVERTISING} {_BSD_NAMES}"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *_creative_commons(),
    *_gnu(),
)
LEAST_SHARE = 0.8
FIELDS = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def _hashed(text: str) -> np.ndarray:
    (block,) = tx.blocks(pa.array([text]))
    words = tx.split(block, tx.ALPHANUMERIC)
    return tx.hashes(block.data, words.starts, words.ends, fold=True)[0]


class Template(NamedTuple):
    label: str
    size: int  # different words
    least: int  # how many of them a window must hold
    width: int  # words in a window
    own: np.ndarray  # for each rank, whether the template has the word
    rare: np.ndarray  # the same for its rarest words, one of which a window must hold
    apart: list[frozenset[int]]  # words that set it apart from each neighbour
    opening: int  # its first word


class Notices(NamedTuple):
    """Templates over ranks of words, rarest first; ``words`` are their hashes in
    ascending order and ``ranks`` belong to them."""

    words: np.ndarray
    ranks: np.ndarray
    templates: list[Template]


def word_counts(docs: DataFrame, words: np.ndarray) -> dict[int, int]:
    """How often each of the few ``words`` (sorted hashes) occurs in all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for block in tx.blocks(batch.column("text")):
                runs = tx.split(block, tx.ALPHANUMERIC)
                (found,) = tx.hashes(block.data, runs.starts, runs.ends, fold=True)
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                total += np.bincount(at[words[at] == found], minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r["word"]: r["n"] for r in rows}


def prepare(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least_share: float = LEAST_SHARE) -> Notices:
    """Order the templates' words by their frequency in ``docs``."""
    hashed = [(label, _hashed(text)) for label, text in templates]
    words = np.unique(np.concatenate([own for _, own in hashed]))
    counts = word_counts(docs, words)
    ranks = np.empty(len(words), np.int64)
    ranks[sorted(range(len(words)), key=lambda i: (counts.get(i, 0), i))] = np.arange(len(words))
    sets = [(label, frozenset(ranks[np.searchsorted(words, text)].tolist())) for label, text in hashed]
    ready = []
    for (label, text), (_, mine) in zip(hashed, sets):
        order = np.array(sorted(mine))
        least = int(np.ceil(least_share * len(order) - 1e-9))
        own, rare = np.zeros((2, len(words)), bool)
        own[order] = rare[order[: len(order) - least + 1]] = True
        apart = {mine - other for name, other in sets if name != label and least <= len(mine & other) < len(mine)}
        ready.append(Template(label, len(order), least, int(np.ceil(len(text) / least_share)), own, rare, list(apart), int(ranks[np.searchsorted(words, text[0])])))
    return Notices(words, ranks, ready)


class Passage(NamedTuple):
    """Words ``first`` to ``last`` of a block hold the words ``held`` of a template."""

    first: int
    last: int
    template: Template
    held: frozenset[int]
    opens: bool  # it begins as the template does


def _passages(words: tx.Words, hashed: np.ndarray, notices: Notices) -> Iterator[Passage]:
    """For each template the windows that hold enough of it, and no less of it
    than the windows that begin one template word before and after."""
    at = np.minimum(np.searchsorted(notices.words, hashed), len(notices.words) - 1)
    known = np.flatnonzero(notices.words[at] == hashed)
    known_ranks = notices.ranks[at[known]]
    for template in notices.templates:
        rare, own, width = known[template.rare[known_ranks]], template.own[known_ranks], template.width
        places, ranks = known[own], known_ranks[own]
        rare = rare[np.searchsorted(places, rare + width) - np.searchsorted(places, rare - width, "right") >= template.least]
        if not len(rare):
            continue
        near = np.searchsorted(rare, places + width) > np.searchsorted(rare, places - width, "right")
        places, ranks = places[near], ranks[near]
        # A word counts for the windows that begin after the same word's last place.
        order = np.argsort(ranks, kind="stable")
        before = np.full(len(places), -1)
        again = ranks[order[1:]] == ranks[order[:-1]]
        before[order[1:][again]] = places[order[:-1][again]]
        text = np.searchsorted(words.of_text, places, "right") - 1
        begin = np.searchsorted(places, np.maximum(np.maximum(before, places - width) + 1, words.of_text[text]))
        held = np.cumsum(np.bincount(begin, minlength=len(places)) - np.append(0, np.ones(len(places) - 1, np.int64)))
        best = (held >= template.least) & (held >= np.append(held[1:], 0)) & (held >= np.append(0, held[:-1]))
        ends = np.searchsorted(places, np.minimum(places + width, words.of_text[text + 1]))
        for i in np.flatnonzero(best).tolist():
            found, first = np.unique(ranks[i : ends[i]], return_index=True)
            yield Passage(int(places[i]), int(places[i + first.max()]), template, frozenset(found.tolist()), bool(ranks[i] == template.opening))


def _closeness(passage: Passage) -> tuple[int, int, int, bool]:
    """Two templates differ in this only by the words that one of them lacks.
    Where notices follow each other, whole ones come before an end and a beginning."""
    held = len(passage.held)
    return 2 * held - passage.template.size, held, passage.first - passage.last, passage.opens


def _similar_passages(words: tx.Words, hashed: np.ndarray, notices: Notices) -> dict[int, dict[str, float]]:
    """For each text with a similar passage, the labels of the best matches and
    the share of the template that they hold. A passage
    counts if enough of its words are in no better one."""
    of_text: dict[int, list[Passage]] = {}
    for passage in _passages(words, hashed, notices):
        if all(passage.held & some for some in passage.template.apart):
            of_text.setdefault(int(np.searchsorted(words.of_text, passage.first, "right")) - 1, []).append(passage)
    found: dict[int, dict[str, float]] = {}
    for text, passages in of_text.items():
        best = found[text] = {}
        taken = np.zeros(words.of_text[text + 1] - words.of_text[text], bool)
        for passage in sorted(passages, key=_closeness, reverse=True):
            span = taken[passage.first - words.of_text[text] : passage.last + 1 - words.of_text[text]]
            if len(span) - np.count_nonzero(span) >= passage.template.least:
                span[:] = True
                label = passage.template.label
                best[label] = max(best.get(label, 0.0), len(passage.held) / passage.template.size)
    return found


def scan(text: Column, notices: Notices) -> Column:
    """A struct of ``FIELDS`` for a text column: places of exact phrases, and the
    labels of both kinds. The score is 1 where a phrase stands, else the largest
    share of a template that one passage holds. Null is read as an empty text."""
    phrases = [(_hashed(phrase), label) for phrase, label in PHRASES.items()]

    @F.arrow_udf(FIELDS)
    def scanned(texts: pa.Array) -> pa.Array:
        rows = []
        for block in tx.blocks(texts):
            words = tx.split(block, tx.ALPHANUMERIC)
            (hashed,) = tx.hashes(block.data, words.starts, words.ends, fold=True)
            places: dict[int, list[tuple[int, str]]] = {}
            for phrase, label in phrases:
                for at in np.flatnonzero(hashed == phrase[0]).tolist():
                    if np.array_equal(hashed[at : at + len(phrase)], phrase):
                        text = int(np.searchsorted(words.of_text, at, "right")) - 1
                        if at + len(phrase) <= words.of_text[text + 1]:
                            places.setdefault(text, []).append((at - int(words.of_text[text]), label))
            similar = _similar_passages(words, hashed, notices)
            for text, n in enumerate(words.counts.tolist()):
                own, near = places.get(text, []), similar.get(text, {})
                base = {label for _, label in own}
                rows.append({
                    "n_words": n,
                    "n_base": len(own),
                    "first_word": min(own)[0] if own else None,
                    "last_word": max(own)[0] if own else None,
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted(base | set(near))),
                    "score": 1.0 if own else max(near.values(), default=0.0),
                })
        kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
        return pa.array(rows, pa.struct([(n, kinds[k]) for n, k in (f.split() for f in FIELDS.split(", "))]))

    return scanned(text)


def license_notices(docs: DataFrame, notices: Notices) -> DataFrame:
    """``doc_id`` and the fields of ``scan`` for each row of ``docs``."""
    return docs.select("doc_id", scan(F.col("text"), notices).alias("found")).select("doc_id", "found.*")
