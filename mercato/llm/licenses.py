"""Licence scan: an exact set-similarity join of text blocks with licence notices.

A block is a run of words, across line breaks, of about the length of a notice.  It
matches when it holds at least ``threshold`` of the notice's distinct words.  Words
are ordered from rare to frequent over the whole corpus.  A match must then share
one of the notice's first few (rarest) words: only the surroundings of such words
are looked at (prefix filter).  Fixed phrases are found beside it, at exact word positions.
"""

from __future__ import annotations

import math
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrays import LOWER, hash_word, prefix_hashes, slices, span_hashes, utf8_buffer, word_bounds
from mercato.llm.frames import document_texts, map_batches

THRESHOLD = 0.8

# Phrases that name a licence, with its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices by which works usually state their licence, with a label for each.  A match
# must hold the words between asterisks, which tell the licence from others.
NOTICES = {
    "Released under the *MIT* License": "mit-notice",
    "Released under the *BSD* License": "bsd-notice",
    "Permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-grant",
    "Licensed under the *Apache* License Version 2.0": "apache-2.0",
    "Licensed under the *Eclipse* Public License Version 2.0": "epl-2.0",
    "This work is licensed under the *GNU* General Public License version 3": "gpl-3.0",
    "This work is licensed under the GNU *Affero* General Public License version 3": "agpl-3.0",
    "This work is licensed under the GNU *Lesser* General Public License version 3": "lgpl-3.0",
    "This program is free software you can redistribute it and or modify it under the terms of the "
    "*GNU* General Public License": "gpl-grant",
    "This program is free software you can redistribute it and or modify it under the terms of the "
    "GNU *Affero* General Public License": "agpl-grant",
    "This library is free software you can redistribute it and or modify it under the terms of the "
    "GNU *Lesser* General Public License": "lgpl-grant",
    "Redistribution and use in source and binary forms with or without modification are permitted": "bsd-grant",
    "Licensed under *CC BY* 4.0": "cc-by-4.0",
    "Licensed under CC BY *SA* 4.0": "cc-by-sa-4.0",
    "Licensed under CC BY *NC* 4.0": "cc-by-nc-4.0",
    "Licensed under CC BY *ND* 4.0": "cc-by-nd-4.0",
    "Licensed under CC BY *NC SA* 4.0": "cc-by-nc-sa-4.0",
    "Licensed under CC BY *NC ND* 4.0": "cc-by-nc-nd-4.0",
    "This Source Code Form is subject to the terms of the *Mozilla* Public License v 2.0": "mpl-2.0",
}


def _hashes(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    return [int(h) for h in span_hashes(prefix_hashes(LOWER[data]), starts, ends)]


def word_frequencies(documents: DataFrame, words: np.ndarray) -> dict[int, int]:
    """How often each of ``words`` (sorted hashes) occurs in all documents."""

    def count(batch):
        data, offsets = utf8_buffer(batch.column(1))
        total = np.zeros(len(words), dtype=np.int64)
        for a, b in slices(offsets):
            part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            starts, ends, _ = word_bounds(part, own)
            found = span_hashes(prefix_hashes(LOWER[part]), starts, ends)
            at = np.searchsorted(words, found).clip(max=len(words) - 1)
            total += np.bincount(at[words[at] == found], minlength=len(words))
        return {"word": np.arange(len(words)), "n": total}

    rows = map_batches(document_texts(documents), count, "word int, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {int(words[r["word"]]): r["n"] for r in rows.collect()}


class NoticeIndex:
    """Notices found by their rarest words."""

    def __init__(self, notices: dict[str, str], frequency: dict[int, int], threshold: float) -> None:
        self.notices = []
        for text, label in notices.items():
            words = _hashes(text)
            own = np.array(sorted(set(words), key=lambda h: (frequency.get(h, 0), h)), dtype=np.uint64)
            least = max(1, math.ceil(threshold * len(own) - 1e-9))
            names = np.array([h for part in text.split("*")[1::2] for h in _hashes(part)], dtype=np.uint64)
            self.notices.append((label, own, own[:len(own) - least + 1], least, int(len(words) / threshold), names))
        self.prefix = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64)] + [n[2] for n in self.notices]))
        self.longest = max([n[4] for n in self.notices], default=0)

    def matches(self, words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, str, float]]:
        """Start, end, label and share of words of every notice in the texts that begin at ``first``.

        A match inside that of a notice with more words in common is none of its
        own (a "CC BY NC" notice also contains the words of "CC BY").
        """
        rare, found = np.flatnonzero(np.isin(words, self.prefix)), []
        for label, own, prefix, least, width, names in self.notices:
            near = rare[np.isin(words[rare], prefix)]
            at = np.unique((near[:, None] + np.arange(1 - width, width)).clip(0, len(words) - 1))
            at = at[np.isin(words[at], own)]
            if not len(at):
                continue
            order = np.lexsort((at, words[at]))
            same = words[at[order[1:]]] == words[at[order[:-1]]]
            before, row = np.full(len(at), -1), np.arange(len(at))[:, None]
            before[order[1:][same]] = order[:-1][same]  # the last place of the same word
            stop = np.minimum(at + width, first[np.searchsorted(first, at, side="right")])
            window = row + np.arange(width)
            inside, window = window < len(at), window.clip(max=len(at) - 1)
            inside &= (at[window] < stop[:, None]) & (before[window] < row)
            shared, end = inside.sum(axis=1), at[(window * inside).max(axis=1)] + 1
            matching = shared >= least
            for name in names:
                here = at[words[at] == name]
                matching &= np.searchsorted(here, end) > np.searchsorted(here, at)
            enough, taken = np.flatnonzero(matching), np.zeros(len(words), dtype=bool)
            for i in enough[np.lexsort((at[enough], (end - at)[enough], -shared[enough]))].tolist():
                if not taken[at[i]:end[i]].any():
                    taken[at[i]:end[i]] = True
                    found.append((int(shared[i]), int(shared[i]) / len(own), int(at[i]), int(end[i]), label))
        kept, reach = [], np.zeros(len(words), dtype=np.int64)
        for _, equal in groupby(sorted(found, reverse=True), key=lambda m: m[:2]):
            apart = [m for m in equal if reach[max(0, m[3] - self.longest):m[2] + 1].max() < m[3]]
            for _, share, start, end, label in apart:
                reach[start] = max(reach[start], end)
                kept.append((start, end, label, share))
        return sorted(kept)


def license_places(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                   threshold: float = THRESHOLD) -> DataFrame:
    """Licence phrases and notices in each document: ``doc_id, n_words, phrases, blocks``.

    ``phrases`` lists every place of a phrase (label and first word, from 0);
    ``blocks`` every run of words that contains a notice (its label, first word,
    number of words, share of the notice's words).  Words of a notice between asterisks
    must be in the run.  ``documents`` needs ``doc_id`` and
    ``text``; other columns are ignored.  A null or empty text has no words and
    no places; repeated documents each get their row.
    """
    wanted = {text: _hashes(text) for text in notices}
    words = np.array(sorted({h for found in wanted.values() for h in found}), dtype=np.uint64)
    index = NoticeIndex(notices, word_frequencies(documents, words), threshold)
    named = [(label, np.array([hash_word(w) for w in phrase.split()], dtype=np.uint64))
             for phrase, label in phrases.items()]

    def scan(batch):
        data, offsets = utf8_buffer(batch.column(1))
        counts, places, blocks = [], [[] for _ in range(len(batch))], [[] for _ in range(len(batch))]
        for a, b in slices(offsets):
            part, own = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            starts, ends, first = word_bounds(part, own)
            found = span_hashes(prefix_hashes(LOWER[part]), starts, ends)
            counts += np.diff(first).tolist()
            for label, phrase in named:
                if len(found) < len(phrase):
                    continue
                here = np.flatnonzero(found[:len(found) - len(phrase) + 1] == phrase[0])
                for i, h in enumerate(phrase[1:], 1):
                    here = here[found[here + i] == h]
                doc = np.searchsorted(first, here, side="right") - 1
                inside = here + len(phrase) <= first[doc + 1]
                for d, at in zip(doc[inside].tolist(), here[inside].tolist(), strict=True):
                    places[a + d].append({"label": label, "word": at - int(first[d])})
            if not len(found) or not len(index.prefix):
                continue
            for begin, end, label, share in index.matches(found, first):
                doc = int(np.searchsorted(first, begin, side="right")) - 1
                blocks[a + doc].append({"label": label, "word": begin - int(first[doc]), "n_words": end - begin, "share": share})
        return {"doc_id": batch.column(0), "n_words": counts, "phrases": places, "blocks": blocks}

    return map_batches(
        document_texts(documents), scan,
        "doc_id bigint, n_words bigint, phrases array<struct<label: string, word: bigint>>, "
        "blocks array<struct<label: string, word: bigint, n_words: bigint, share: double>>")
