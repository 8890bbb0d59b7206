"""Repeated passages, found with longest previous factors.

A byte is removed when a string of ``length`` bytes around it also starts in an
earlier document.  The suffixes of the texts are put in order; for each, the nearest
ones before and after it that stand in an earlier document share the most with it.
Where that longest previous factor reaches ``length``, the string is a repeat.

Few suffixes can have a match.  In every string the 24 bytes with the smallest
hash are its anchor, so equal strings have equal anchors.  Three steps narrow down
what is put in order:

1. The anchors of all documents are compared as hashes.
2. Neighbouring strings around one anchor form a run.  Runs whose anchor occurs in several
   documents are compared as hashes.  A run that stands in an earlier document is a
   repeat as a whole.
3. The text of each different run is sent once, by the block that has its earliest
   document, and put in order with the others around its anchor.

Where an anchor is very frequent, its strings are runs of their own, dealt out by their own hash,
so that no task receives all text around a passage that many documents share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrays import gather, mix, pack, powers, prefix_hashes, slices, span_hashes, unpack, utf8_buffer
from mercato.llm.frames import document_texts

LENGTH = 50  # bytes of a passage that counts as repeated
ANCHOR = 24  # bytes
FREQUENT = 64  # an anchor is, from more places in a block or more blocks than this
BLOCK_BYTES = 8 << 20  # text handled at once, about
PARTS = 4  # of a bucket, put in order one after the other to save memory
_LAST = np.iinfo(np.int64).max  # stands for a missing id: such a document is later than all others
_PLACE = np.uint64((1 << 31) - 1)  # longer than any text


@dataclass
class Runs:
    """Neighbouring strings with a common anchor, for some documents."""

    data: np.ndarray
    first: np.ndarray  # start of the first string
    count: np.ndarray  # strings in the run
    anchor: np.ndarray  # hash of the anchor
    content: np.ndarray  # hash of all bytes of the run's strings
    doc: np.ndarray  # row of the document


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """The runs of all strings of ``length`` bytes within the documents."""
    if len(data) < length:
        none = np.zeros(0, dtype=np.int64)
        return Runs(data, none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    prefix = prefix_hashes(data)
    hashes = mix((prefix[ANCHOR:] - prefix[:-ANCHOR]) * powers(len(data))[1][:len(data) - ANCHOR + 1])
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, step = length - ANCHOR + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[:len(least) - (width - step)], least[width - step:])
    least &= _PLACE
    new = np.concatenate([[True], least[1:] != least[:-1]])
    for edges in (offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])):
        new[edges[edges < len(new)]] = True
    first = np.flatnonzero(new)
    count, doc = np.diff(np.append(first, len(new))), np.searchsorted(offsets, first, side="right") - 1
    whole = first + length <= offsets[doc + 1]  # not across the end of a document
    first, count, doc = first[whole], count[whole], doc[whole]
    return Runs(data, first, count, hashes[least[first].astype(np.int64)],
                span_hashes(prefix, first, first + count + length - 1), doc)


def _select(runs: Runs, own: np.ndarray) -> Runs:
    return Runs(runs.data, *(x[own] for x in (runs.first, runs.count, runs.anchor, runs.content, runs.doc)))


def _split_frequent(runs: Runs, frequent: np.ndarray, length: int, keep: int) -> Runs:
    """``runs`` with those around ``frequent`` anchors as single strings, each its own anchor."""
    if not len(frequent):
        return runs
    split = np.isin(runs.anchor >> np.uint64(64 - keep), frequent)
    rest, long = _select(runs, ~split), _select(runs, split)
    first = gather(long.first, long.count)
    content = span_hashes(prefix_hashes(runs.data), first, first + length)
    return Runs(runs.data, *(np.concatenate(pair) for pair in (
        (rest.first, first), (rest.count, np.ones_like(first)), (rest.anchor, content), (rest.content, content),
        (rest.doc, np.repeat(long.doc, long.count)))))


def _texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, UTF-8 bytes and offsets of a block's documents."""
    data, offsets = utf8_buffer(table["text"].combine_chunks())
    return np.asarray(table["doc_id"].combine_chunks().fill_null(_LAST)), data, offsets


def _each_part(table: pa.Table, length: int):
    ids, data, offsets = _texts(table)
    for a, b in slices(offsets):
        yield ids[a:b], _runs(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)


def _by_bucket(hashes: np.ndarray, buckets: int) -> list[np.ndarray]:
    """Rows of each bucket."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    return np.split(np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])


def _least(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the row of one occurrence of each, and the smallest of its values."""
    order = np.lexsort((values, keys))
    new = order[np.concatenate([[True], np.diff(keys[order]) != 0])] if len(keys) else order
    return keys[new], new, values[new]


def _anchor_hashes(length: int, buckets: int, keep: int):
    """Anchors of a block, for each bucket: those of one document, then those of several."""

    def hashes(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found, places = [], [np.zeros(0, dtype=np.uint64)]
        for ids, runs in _each_part(table, length):
            places.append(runs.anchor >> np.uint64(64 - keep))
            pairs = np.unique(np.stack([places[-1], ids[runs.doc].view(np.uint64)], axis=1), axis=0)
            found.append(pairs)
        pairs = np.concatenate(found) if found else np.zeros((0, 2), dtype=np.uint64)
        values, low, = _least(pairs[:, 0], pairs[:, 1])[::2]
        high = ~_least(pairs[:, 0], ~pairs[:, 1])[2]
        count = np.unique(np.concatenate(places), return_counts=True)[1]
        rows = {"block": [], "bucket": [], "once": [], "often": [], "frequent": []}
        for i, at in enumerate(_by_bucket(values, buckets)):
            if len(at):
                several = low[at] != high[at]
                rows["block"].append(key[0].as_py())
                rows["bucket"].append(i)
                rows["once"].append(_pack_sorted(values[at][~several]))
                rows["often"].append(_pack_sorted(values[at][several]))
                rows["frequent"].append(_pack_sorted(values[at][count[at] > FREQUENT]))
        return pa.table(rows, schema=pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("once", pa.binary()),
                                                ("often", pa.binary()), ("frequent", pa.binary())]))

    return hashes


def _pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(np.sort(values), prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each block, those of its anchors that occur in several documents, and the frequent ones of them."""
    rows = table.to_pylist()
    once, often = ([_unpack_sorted(r[c]) for r in rows] for c in ("once", "often"))
    values, count = np.unique(np.concatenate(once + often), return_counts=True)
    shared, frequent = count > 1, count > FREQUENT
    shared[np.searchsorted(values, np.concatenate(often))] = True
    frequent[np.searchsorted(values, np.concatenate([_unpack_sorted(r["frequent"]) for r in rows]))] = True
    # Each anchor is looked up: comparing every block with all anchors would take the number of blocks times as long.
    held = [np.concatenate(pair) for pair in zip(once, often, strict=True)]
    at = [np.searchsorted(values, x) for x in held]
    return pa.table({"block": pa.array([r["block"] for r in rows], pa.int64())} | {
        name: pa.array([_pack_sorted(x[wanted[i]]) for x, i in zip(held, at, strict=True)], pa.binary())
        for name, wanted in (("anchors", shared), ("frequent", shared & frequent))})


def _rows(block: int, hashes: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.Table:
    """The ``columns`` of a block packed into one row for each bucket of ``hashes``."""
    rows = [(i, at) for i, at in enumerate(_by_bucket(hashes, buckets)) if len(at)]
    return pa.table({"block": pa.array([block] * len(rows), pa.int64()), "bucket": pa.array([i for i, _ in rows], pa.int32())} | {
        name: pa.array([(_pack_sorted if name == "content" else pack)(values[at]) for _, at in rows], pa.binary())
        for name, values in columns.items()})


def _column(table: pa.Table, name: str, kind: type = np.uint64) -> list[np.ndarray]:
    """The unpacked values of a column, row by row; a null is empty."""
    read = _unpack_sorted if name in ("content", "anchors", "frequent") else lambda packed: unpack(packed, kind)
    return [read(x) if x is not None else np.zeros(0, dtype=kind) for x in table[name].to_pylist()]


def _joined(parts: list[np.ndarray], kind: type = np.uint64) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=kind), *parts])


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``values``, and where."""
    if not len(values):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at = np.searchsorted(values, wanted).clip(max=len(values) - 1)
    known = np.flatnonzero(values[at] == wanted)
    return known, at[known]


def _shared_runs(length: int, buckets: int, keep: int):
    """Hashes of a block's distinct runs around shared anchors, each with its earliest document.

    ``open`` tells whether more must be known of a run that no other block has.
    """

    def shared_runs(documents: pa.Table, anchors: pa.Table) -> pa.Table:
        shared, frequent = (np.sort(_joined(_column(anchors, c))) for c in ("anchors", "frequent"))
        parts = []
        for ids, runs in _each_part(documents, length) if len(shared) else ():
            runs = _select(runs, _find(shared, runs.anchor >> np.uint64(64 - keep))[0])
            runs = _split_frequent(runs, frequent, length, keep)
            content, at, low = _least(runs.content, ids[runs.doc])
            high = ~_least(runs.content, ~ids[runs.doc])[2]
            parts.append((content, low, high, runs.anchor[at] != content))
        content, low, high, several = (_joined([p[i] for p in parts], k) for i, k in enumerate(
            (np.uint64, np.int64, np.int64, bool)))
        distinct, at, least = _least(content, low)
        most = ~_least(content, ~high)[2]
        table = _rows(documents["block"][0].as_py() if len(documents) else 0, distinct, buckets,
                      content=distinct, doc=least, open=several[at] | (least != most))
        first = [_pack_sorted(frequent)] + [None] * (len(table) - 1)  # once for the block
        return table.append_column("frequent", pa.array(first[:len(table)], pa.binary()))

    return shared_runs


def _earliest_runs(table: pa.Table) -> pa.Table:
    """For the runs of each block the earliest document of all blocks; without those found in one document only."""
    contents, docs, still = _column(table, "content"), _column(table, "doc", np.int64), _column(table, "open", bool)
    distinct, _, least = _least(np.concatenate(contents), np.concatenate(docs))
    blocks = np.zeros(len(distinct), dtype=np.int64)
    at = [np.searchsorted(distinct, content) for content in contents]
    for own in at:
        blocks[own] += 1
    kept = [still[i] | (blocks[own] > 1) for i, own in enumerate(at)]
    return pa.table({
        "block": table["block"], "frequent": table["frequent"],
        "content": pa.array([_pack_sorted(c[k]) for c, k in zip(contents, kept, strict=True)], pa.binary()),
        "doc": pa.array([pack(least[own[k]]) for own, k in zip(at, kept, strict=True)], pa.binary())})


def _known_runs(found: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`_earliest_runs` tells a block: runs in order, their earliest documents, and frequent anchors."""
    content, doc = _joined(_column(found, "content")), _joined(_column(found, "doc", np.int64), np.int64)
    order = np.argsort(content)
    return content[order], doc[order], np.sort(_joined(_column(found, "frequent")))


def _first_texts(length: int, buckets: int, keep: int):
    """The text of those runs whose earliest document is in this block."""

    def texts(documents: pa.Table, found: pa.Table) -> pa.Table:
        content, doc, frequent = _known_runs(found)
        sent, parts = np.zeros(len(content), dtype=bool), []
        for ids, runs in _each_part(documents, length) if len(content) else ():
            runs = _split_frequent(runs, frequent, length, keep)
            own, at = _find(content, runs.content)
            new = (ids[runs.doc[own]] == doc[at]) & (runs.anchor[own] != runs.content[own]) & ~sent[at]
            at, first = np.unique(at[new], return_index=True)
            own = own[new][first]
            sent[at] = True
            size = runs.count[own] + length - 1
            parts.append((runs.anchor[own], content[at], doc[at], size, runs.data[gather(runs.first[own], size)]))
        anchor, content, doc, size, data = (_joined([p[i] for p in parts], k) for i, k in enumerate(
            (np.uint64, np.uint64, np.int64, np.int64, np.uint8)))
        part = (anchor // np.uint64(buckets) % np.uint64(PARTS)).astype(np.uint8)
        order, start = np.argsort(content), np.cumsum(size) - size
        rows = [(i, order[at]) for i, at in enumerate(_by_bucket(anchor[order], buckets)) if len(at)]
        block = documents["block"][0].as_py() if rows else 0
        return pa.table({
            "block": pa.array([block] * len(rows), pa.int64()), "bucket": pa.array([i for i, _ in rows], pa.int32()),
            "content": pa.array([_pack_sorted(content[at]) for _, at in rows], pa.binary()),
            "part": pa.array([pack(part[at]) for _, at in rows], pa.binary()),
            "doc": pa.array([pack(doc[at]) for _, at in rows], pa.binary()),
            "size": pa.array([pack(size[at].astype(np.uint32)) for _, at in rows], pa.binary()),
            "text": pa.array([pack(data[gather(start[at], size[at])]) for _, at in rows], pa.binary())})

    return texts


def _nearest_earlier(docs: np.ndarray, common: np.ndarray, length: int) -> np.ndarray:
    """Bytes that each suffix has in common with the nearest one before it, in order, of an earlier document.

    ``common`` holds what neighbours share.  Every suffix steps back over those of later
    documents by the steps these have taken themselves, and gives up, with 0, where
    fewer than ``length`` bytes are left in common.
    """
    at, shared = np.arange(len(docs)) - 1, common.copy()
    going = np.flatnonzero(shared >= length)
    while True:
        going = going[docs[at[going]] >= docs[going]]
        if not len(going):
            return np.where(shared >= length, shared, 0)
        before = at[going]
        shared[going], at[going] = np.minimum(shared[going], shared[before]), at[before]
        going = going[shared[going] >= length]


def previous_factors(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each suffix the length of the longest factor that also starts in an earlier document.

    Suffixes are compared for ``length`` bytes; a shorter factor counts as 0.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    steps = [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]
    words = np.lib.stride_tricks.as_strided(data, (len(data) - 7, 8), (1, 1))
    keys = [words[starts + s].copy().view(">u8").ravel().astype(np.uint64) for s in steps]
    order = np.lexsort(keys[::-1])
    common = np.full(len(order), length)
    common[0] = 0
    for step, key in zip(reversed(steps), reversed(keys), strict=True):
        unlike = key[order[1:]] ^ key[order[:-1]]
        at = np.flatnonzero(unlike)
        common[at + 1] = step + sum((unlike[at] < np.uint64(1 << 8 * i)).astype(np.int64) for i in range(1, 8))
    docs = docs[order]
    before = _nearest_earlier(docs, common, length)
    after = _nearest_earlier(docs[::-1], np.append(0, common[:0:-1]), length)[::-1]
    longest = np.empty(len(order), dtype=np.int64)
    longest[order] = np.maximum(before, after)
    return longest


def _factors(length: int):
    """The runs sent by each block that hold repeats, with a bit for each of their strings."""

    def factors(table: pa.Table) -> pa.Table:
        contents, sizes = _column(table, "content"), _column(table, "size", np.uint32)
        size, doc, part = np.concatenate(sizes).astype(np.int64), np.concatenate(_column(table, "doc", np.int64)), np.concatenate(
            _column(table, "part", np.uint8))
        data = np.concatenate(_column(table, "text", np.uint8))
        start, count = np.cumsum(size) - size, size - length + 1
        begin = np.cumsum(count) - count
        repeated = np.zeros(int(count.sum()), dtype=bool)
        for i in range(PARTS):
            own = np.flatnonzero(part == i)
            repeated[gather(begin[own], count[own])] = previous_factors(
                data, gather(start[own], count[own]), np.repeat(doc[own], count[own]), length) >= length
        some = np.add.reduceat(repeated, begin, dtype=np.int64) > 0
        rows, done = {"content": [], "count": [], "repeated": []}, 0
        for content in contents:
            own = np.flatnonzero(some[done:done + len(content)])
            rows["content"].append(_pack_sorted(content[own]))
            rows["count"].append(pack(count[own + done].astype(np.uint32)))
            rows["repeated"].append(pack(np.packbits(repeated[gather(begin[own + done], count[own + done])])))
            done += len(content)
        return pa.table({"block": table["block"]} | {k: pa.array(v, pa.binary()) for k, v in rows.items()})

    return factors


_RESULT = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def _remove(length: int, keep: int):
    def remove(documents: pa.Table, found: pa.Table) -> pa.Table:
        is_factor = pc.is_valid(found["repeated"])
        content, earliest, frequent = _known_runs(found.filter(pc.invert(is_factor)))
        found = found.filter(is_factor)
        partly, counts = _column(found, "content"), _column(found, "count", np.uint32)
        repeated = _joined([np.unpackbits(bits)[:int(n.sum())] for bits, n in zip(
            _column(found, "repeated", np.uint8), counts, strict=True)], np.uint8).astype(bool)
        partly, count = _joined(partly), _joined(counts, np.int64).astype(np.int64)
        order = np.argsort(partly)
        partly, begin = partly[order], (np.cumsum(count) - count)[order]
        ids, data, offsets = _texts(documents)
        removed = np.zeros(len(data) + 1, dtype=np.int32)
        done = 0
        for own, runs in _each_part(documents, length) if len(content) else ():
            runs = _split_frequent(runs, frequent, length, keep)
            known, at = _find(content, runs.content)
            later = own[runs.doc[known]] > earliest[at]
            whole, first = known[later], _select(runs, known[~later])
            some, at = _find(partly, first.content)
            hit = gather(first.first[some], first.count[some])[repeated[gather(begin[at], first.count[some])]]
            size = len(runs.data) + 1
            removed[done:done + size] += (
                np.bincount(np.append(hit, runs.first[whole]), minlength=size)
                - np.bincount(np.append(hit + length, runs.first[whole] + runs.count[whole] + length - 1), minlength=size)
            ).astype(np.int32)
            done += len(runs.data)
        gone = np.cumsum(removed[:-1]) > 0
        texts = {"doc_id": documents["doc_id"].combine_chunks(), "n_bytes": np.diff(offsets), "removed": [], "kept": []}
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            edges = np.flatnonzero(np.diff(gone[a:b].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            texts["removed"].append([{"start": s, "end": e} for s, e in edges.tolist()])
            texts["kept"].append(data[a:b][~gone[a:b]].tobytes())
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({k: pa.array(v, t) if k != "doc_id" else v for (k, v), t in zip(
            texts.items(), (None, pa.int64(), span, pa.binary()), strict=True)})

    return remove


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without the passages that stand in an earlier one: ``doc_id, n_bytes, removed, kept``.

    Texts are compared as UTF-8 bytes.  Every byte inside a string of ``length``
    bytes (at least 32) that also starts in a document with a smaller id is
    removed; matches are judged on the input.  ``removed`` lists the longest
    runs of removed bytes, ``kept`` holds the other bytes, which may cut a
    character.  ``documents`` needs ``doc_id`` and ``text``; other columns are
    ignored.  A null text is empty.  Repeated rows are one document and each get
    their row.  A document without id counts as the last.
    """
    texts = document_texts(documents)
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    keep = min(64, total.bit_length() + 16)
    placed = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)))
    by_block = placed.groupBy("block")
    hashes = by_block.applyInArrow(
        _anchor_hashes(length, blocks, keep), "block bigint, bucket int, once binary, often binary, frequent binary")
    anchors = hashes.groupBy("bucket").applyInArrow(_shared_anchors, "block bigint, anchors binary, frequent binary")
    runs = by_block.cogroup(anchors.groupBy("block")).applyInArrow(
        _shared_runs(length, blocks, keep), "block bigint, bucket int, content binary, doc binary, open binary, frequent binary")
    earliest = runs.groupBy("bucket").applyInArrow(
        _earliest_runs, "block bigint, frequent binary, content binary, doc binary")
    first = by_block.cogroup(earliest.groupBy("block")).applyInArrow(
        _first_texts(length, blocks, keep),
        "block bigint, bucket int, content binary, part binary, doc binary, size binary, text binary")
    factors = first.groupBy("bucket").applyInArrow(
        _factors(length), "block bigint, content binary, count binary, repeated binary")
    found = earliest.unionByName(factors, allowMissingColumns=True)
    return by_block.cogroup(found.groupBy("block")).applyInArrow(_remove(length, keep), _RESULT)
