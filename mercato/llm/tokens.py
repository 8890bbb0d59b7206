"""Byte-level BPE encoding and decoding over a global table of distinct words.

Each text is cut into words: white space with the other characters after it.  The split pattern of byte-level BPE never joins characters
across such a cut, so a text's ids are those of its words in order.  Texts are
handled in blocks.  A block notes its distinct words and, for every position,
which of them stands there.  The words are shuffled so that equal ones meet and
are encoded once per partition; their ids go back to the blocks and are put in
place by position.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.arrays import gather, pack, prefix_hashes, slices, span_hashes, unpack, utf8_buffer
from mercato.llm.frames import document_texts, map_batches, map_rows

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 4 << 20  # text of a block, unless a single text is longer
KNOWN_WORDS = 1 << 17  # words whose ids a task remembers at most

# Characters of Unicode white space beyond ASCII, in UTF-8
_WIDE_SPACES = [c.encode() for c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                "\u2028\u2029\u202f\u205f\u3000"]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The token bytes and ids of a rank file: a base64 token and its rank in each line."""
    lines = (r[0].split() for r in spark.read.text(path).collect())
    return {base64.b64decode(line[0]): int(line[1]) for line in lines if line}


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at the start of a text, or at ASCII white space after another character."""
    space = _IS_SPACE[data]
    cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    wide = np.zeros(len(cuts), dtype=bool)
    for code in _WIDE_SPACES:
        same = cuts >= len(code)
        for i, byte in enumerate(reversed(code), 1):
            same &= data[cuts - i] == byte
        wide |= same
    return np.union1d(cuts[~wide], offsets[:-1][np.diff(offsets) > 0])


@dataclass
class Block:
    """Some texts as distinct words and the word that stands at each position."""

    key: bytes
    texts: slice
    words: pa.Array
    places: np.ndarray
    n_words: np.ndarray


def _blocks(column: pa.Array) -> Iterator[Block]:
    data, offsets = utf8_buffer(column)
    for a, b in slices(offsets, BLOCK_BYTES):
        hashes, starts, firsts = [], [], []
        key = blake2b(np.diff(offsets[a:b + 1]).tobytes(), digest_size=16)
        for c, d in slices(offsets[a:b + 1]):
            low, high = offsets[a + c], offsets[a + d]
            part, own = data[low:high], offsets[a + c:a + d + 1] - offsets[a + c]
            key.update(part)
            begin = _word_starts(part, own) if len(part) else np.zeros(0, dtype=np.int64)
            hashes.append(span_hashes(prefix_hashes(part), begin, np.append(begin[1:], len(part))[:len(begin)]))
            starts.append(begin + low)
            firsts.append(np.diff(np.searchsorted(begin, own)))
        coded = pa.array(np.concatenate(hashes)).dictionary_encode()
        places = np.asarray(coded.indices, dtype=np.uint32)
        starts = np.append(np.concatenate(starts), offsets[b])
        _, at = np.unique(places, return_index=True)
        yield Block(key.digest(), slice(a, b), _spans(data, starts[at], starts[at + 1]), places, np.concatenate(firsts))


def _spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte strings [start, end) of ``data``."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[gather(starts, ends - starts)])])


def encode_texts(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The token ids of each whole text: ``doc_id, ids``.

    ``ids`` holds little-endian 32-bit integers, as training shards do.

    ``ranks`` is the vocabulary (see :func:`read_ranks`); special tokens are
    ordinary text.  ``documents`` needs ``doc_id`` and ``text``; other columns
    are ignored.  A null or empty text has no ids; repeated documents each get
    their row.  ``documents`` is read twice and must give the same rows in the
    same order, as a table does.
    """
    spark, texts = documents.sparkSession, document_texts(documents)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = spark.sparkContext.broadcast(ranks)

    def words(batch):
        for block in _blocks(batch.column(1)):
            bucket = _buckets(block.words, buckets)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for i in np.flatnonzero(np.diff(edges)).tolist():
                offsets, own = _binary_parts(block.words.take(pa.array(order[edges[i]:edges[i + 1]])))
                yield block.key, i, pack(np.diff(offsets).astype(np.uint32)), pack(own)

    def encode(batches):
        import tiktoken

        encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            sizes, ids = [], []
            for lengths, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                raw, end, found = unpack(text).tobytes(), 0, []
                for n in unpack(lengths, np.uint32).tolist():
                    word = raw[end:end + n]
                    end += n
                    if word not in known:
                        if len(known) >= KNOWN_WORDS:
                            known.clear()
                        known[word] = encoding.encode_ordinary(word.decode())
                    found.append(known[word])
                sizes.append(pack(np.fromiter(map(len, found), np.uint32, len(found))))
                ids.append(pack(np.fromiter(chain.from_iterable(found), np.uint32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.binary()),
                                              pa.array(ids, pa.binary())], names=["block", "bucket", "sizes", "ids"])

    def positions(batch):
        for block in _blocks(batch.column(1)):
            yield (block.key, batch.column(0)[block.texts].to_pylist(), block.n_words,
                   pack(_buckets(block.words, buckets).astype(np.uint32)), pack(block.places))

    encoded = (map_rows(texts, words, "block binary, bucket int, lengths binary, words binary")
               .repartition(F.col("bucket")).mapInArrow(encode, "block binary, bucket int, sizes binary, ids binary"))
    placed = map_rows(texts, positions,
                      "block binary, doc_ids array<bigint>, n_words array<int>, buckets binary, places binary")
    return placed.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(_assemble, "doc_id bigint, ids binary")


def _binary_parts(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[words.offset:words.offset + len(words) + 1]
    return offsets, np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]


def _buckets(words: pa.Array, buckets: int) -> np.ndarray:
    """A bucket for each word, by its bytes alone."""
    if not len(words):
        return np.zeros(0, dtype=np.int64)
    offsets, data = _binary_parts(words)
    hashes = np.empty(len(words), dtype=np.uint64)
    for a, b in slices(offsets):
        own = offsets[a:b + 1] - offsets[a]
        hashes[a:b] = span_hashes(prefix_hashes(data[offsets[a]:offsets[b]]), own[:-1], own[1:])
    return (hashes % np.uint64(buckets)).astype(np.int64)


def _assemble(placed: pa.Table, encoded: pa.Table) -> pa.Table:
    """Put the ids of a block's words in place of the words."""
    doc_ids, found = [], []
    rows = sorted(zip(*(encoded[c].to_pylist() for c in ("bucket", "sizes", "ids")), strict=True))
    for row in placed.to_pylist():
        bucket = unpack(row["buckets"], np.uint32)
        own = {i: (sizes, ids) for i, sizes, ids in rows}  # equal blocks send equal rows
        if len(own) != len(np.unique(bucket)):
            raise ValueError("the documents changed between two reads")
        none = [np.zeros(0, dtype=np.uint32)]
        ids = np.concatenate([unpack(x, np.uint32) for _, x in own.values()] or none)
        size = np.zeros(len(bucket), dtype=np.int64)
        start = np.zeros(len(bucket), dtype=np.int64)
        order = np.argsort(bucket, kind="stable")
        size[order] = np.concatenate([unpack(x, np.uint32) for x, _ in own.values()] or none)
        start[order] = np.cumsum(size[order]) - size[order]
        places = unpack(row["places"], np.uint32)
        ends = np.concatenate([[0], np.cumsum(size[places])])
        edges = ends[np.concatenate([[0], np.cumsum(row["n_words"])]).astype(np.int64)]
        doc_ids += row["doc_ids"]
        own = ids[gather(start[places], size[places])].astype("<u4")
        found += [own[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(found, pa.binary())})


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The bytes that the ids stand for: ``doc_id, ids, decoded``.

    Every id is looked up in the table of token bytes, whose size is that of the
    vocabulary.  Null ids, and none at all, give no bytes; an unknown id is an
    error.
    """
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    size = np.array([len(t) for t in tokens], dtype=np.int64)
    shared = encoded.sparkSession.sparkContext.broadcast(
        (np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(size) - size, size))

    def decode(batch):
        data, starts, sizes = shared.value
        texts = []
        for row in batch.column(1).to_pylist():
            ids = np.frombuffer(row or b"", dtype="<u4")
            texts.append(data[gather(starts[ids], sizes[ids])].tobytes())
        return {"doc_id": batch.column(0), "ids": batch.column(1), "decoded": texts}

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id bigint, ids binary, decoded binary")
