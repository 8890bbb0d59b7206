"""Benchmark decontamination by Wu-Manber multi-pattern search.

Every run of ``window`` consecutive words of a benchmark item (or all words of a
shorter item) is a pattern.  Texts are reduced to their words, joined by single
spaces, and scanned with a block shift table: the last bytes of the current
position tell how far the next possible occurrence is, so most of a text is
skipped.  Where the shift is zero, the bucket of that block names the patterns
to compare byte by byte.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrays import IS_WORD, LOWER
from mercato.llm.frames import document_texts, map_batches
from mercato.session import materialize

WINDOW = 13
PART_BYTES = 16 << 20  # patterns searched, and so broadcast, at once

_WORDS_ONLY = bytes(int(LOWER[b]) if IS_WORD[b] else 32 for b in range(256))


def text_words(text: bytes | None) -> list[bytes]:
    """The case-folded words of a UTF-8 text; none for a null."""
    return text.translate(_WORDS_ONLY).split() if text else []


def windows(words: list[bytes], size: int) -> set[bytes]:
    """All runs of ``size`` words, each between spaces; all words if there are fewer."""
    if not words:
        return set()
    return {b" " + b" ".join(words[i:i + size]) + b" " for i in range(max(1, len(words) - size + 1))}


class WuManber:
    """Finds every occurrence of patterns that share a minimum length."""

    def __init__(self, patterns: list[bytes]) -> None:
        self.length = min(map(len, patterns))
        self.block = max(1, min(12, self.length // 3))
        self.far = self.length - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for head in {p[:self.length] for p in patterns}:
            for end in range(self.block, self.length + 1):
                key = head[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.far), self.length - end)
        for p in patterns:
            self.buckets[p[self.far - 1:self.length]].append(p)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Start and pattern of every occurrence in ``text``."""
        at, end, block, far, shift = self.length, len(text), self.block, self.far, self.shift.get
        while at <= end:
            key = text[at - block:at]
            step = shift(key, far)
            if not step:
                start = at - self.length
                for pattern in self.buckets[key]:
                    if text.startswith(pattern, start):
                        yield start, pattern
            at += step or 1


def searchers(patterns: list[bytes]) -> list[WuManber]:
    """One searcher for each doubling of the pattern length, so that a short
    pattern doesn't shorten the skips of the long ones."""
    groups = defaultdict(list)
    for p in patterns:
        groups[len(p).bit_length()].append(p)
    return [WuManber(group) for _, group in sorted(groups.items())]


def _pattern_table(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct pattern with the ids of the items that hold it."""

    def cut(batch):
        items, patterns = [], []
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            found = windows(text_words(text), window)
            items += [item] * len(found)
            patterns += found
        return {"item_id": items, "pattern": patterns}

    source = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary").alias("text"))
    return map_batches(source, cut, "item_id string, pattern binary").groupBy("pattern").agg(
        F.collect_set("item_id").alias("items"))


def _scan(documents: DataFrame, table: dict[bytes, list[str]]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast((searchers(list(table)), table))

    def scan(batch):
        search, items_of = shared.value
        counts, hits, items = [], [], []
        for text in batch.column(1).to_pylist():
            words = text_words(text)
            line = b" " + b" ".join(words) + b" " if words else b""
            hit, found, spaces = None, set(), None
            for searcher in search:
                for start, pattern in searcher.find(line):
                    if spaces is None:
                        spaces = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
                        hit = np.zeros(len(words), dtype=bool)
                    first = int(np.searchsorted(spaces, start))
                    hit[first:first + pattern.count(b" ") - 1] = True
                    found.update(items_of[pattern])
            counts.append(len(words))
            hits.append([] if hit is None else np.flatnonzero(hit))
            items.append(sorted(found))
        return {"row": batch.column(2), "doc_id": batch.column(0), "n_words": counts, "hit_words": hits, "items": items}

    source = documents.select("doc_id", F.col("text").cast("binary"), "row")
    return map_batches(source, scan, "row bigint, doc_id bigint, n_words bigint, hit_words array<int>, items array<string>")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  part_bytes: int = PART_BYTES) -> DataFrame:
    """Benchmark words in each document: ``doc_id, n_words, hit_words, items``.

    ``hit_words`` lists the positions (from 0) of the words inside any
    occurrence of a pattern, ``items`` the ids of the items found, sorted.
    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; further columns are ignored.  A null or empty text has no words;
    an item without words has no patterns; one without id marks words but is
    not listed.  Repeated documents each get their row.

    A benchmark of more than ``part_bytes`` is searched for in parts of about
    that size, so no task holds more than one part.
    """
    patterns = materialize(_pattern_table(benchmark, window))
    size = patterns.agg(F.sum(F.length("pattern"))).first()[0] or 0
    parts = size // part_bytes + 1
    texts, scans = document_texts(documents).withColumn("row", F.monotonically_increasing_id()), []
    if parts > 1:  # the numbers must be the same in every scan
        texts = materialize(texts)
    for part in range(parts):
        rows = patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(parts)) == part).collect()
        scans.append(_scan(texts, {bytes(r["pattern"]): r["items"] for r in rows}))
    if len(scans) == 1:
        return scans[0].drop("row")
    every = scans[0]
    for scan in scans[1:]:
        every = every.unionByName(scan)
    return every.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).drop("row")


def is_contaminated(n_hit, n_words):
    """At least one word in twenty stands in a benchmark passage."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)
