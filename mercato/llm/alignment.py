"""Alignment of two tokenizers: which tokens of one stand on the same bytes as which of the other.

Both token sequences of a text become incidence matrices, tokens by bytes, in
compressed sparse rows.  The product of one with the transpose of the other holds
an entry for every pair of tokens that share bytes (a *link*); the product of the
groups' matrix with either transpose lists the tokens of each *group*, the
shortest stretches at whose ends tokens of both sides end.  How often two ids are
linked in the whole corpus shows which ids stand for each other.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.arrays import gather, pack, slices, unpack, utf8_buffer
from mercato.llm.frames import document_texts
from mercato.llm.tokens import SPLIT
from mercato.session import new_run_folder

BLOCK_BYTES = 4 << 20  # text whose links are counted together, unless a single text is longer
PIECE_CHARS = 1 << 20  # longer texts are given to the piece tokenizer in parts, which bounds its memory

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

_ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
            "block bigint, pairs array<struct<a: int, b: int, n: bigint>>, links binary")


@dataclass
class Matrix:
    """Incidences in compressed sparse rows: row i holds ``columns[starts[i]:starts[i + 1]]``, in ascending order."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_spans(cls, ends: np.ndarray, cuts: np.ndarray) -> Matrix:
        """Consecutive spans by the bytes they hold; span i ends at byte ``ends[i]``.

        Bytes between two neighbouring ``cuts`` lie in the same spans, so one column
        stands for all of them.
        """
        starts = np.concatenate([[0], np.searchsorted(cuts, ends, side="right")])
        return cls(starts, np.arange(len(cuts)), len(cuts))

    def row_ids(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transpose(self) -> Matrix:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))])
        return Matrix(starts, self.row_ids()[order], len(self.starts) - 1)

    def times(self, other: Matrix) -> Matrix:
        """The incidences of the product, row by row: every entry selects a row of ``other``, and their union is kept."""
        sizes = np.diff(other.starts)[self.columns]
        rows = np.repeat(self.row_ids(), sizes)
        columns = other.columns[gather(other.starts[self.columns], sizes)]
        keys = rows * max(other.width, 1) + columns
        if np.any(keys[1:] < keys[:-1]):
            order = np.argsort(keys, kind="stable")
            keys, rows, columns = keys[order], rows[order], columns[order]
        first = np.ones(len(keys), dtype=bool)
        first[1:] = keys[1:] != keys[:-1]
        return Matrix(np.searchsorted(rows[first], np.arange(len(self.starts))), columns[first], other.width)


@dataclass
class Vocabularies:
    """What tasks need to load both tokenizers; see :func:`read_vocabularies`."""

    ranks: dict[bytes, int]
    pieces: bytes


def read_vocabularies(spark: SparkSession, ranks: str, pieces: str) -> Vocabularies:
    """The byte-level BPE in the rank file at ``ranks`` and the sentence-piece model at ``pieces``."""
    from mercato.llm.tokens import read_ranks

    model = spark.read.format("binaryFile").load(pieces).select("content").first()[0]
    return Vocabularies(read_ranks(spark, ranks), bytes(model))


class _Tokenizers:
    """Both tokenizers, loaded once in a task."""

    def __init__(self, vocabularies: Vocabularies):
        import sentencepiece
        import tiktoken

        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=vocabularies.ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.pieces)
        self.a_sizes = np.zeros(max(vocabularies.ranks.values()) + 1, dtype=np.int64)
        for token, rank in vocabularies.ranks.items():
            self.a_sizes[rank] = len(token)
        self.b_bytes = [self._piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_sizes = np.array([len(b) for b in self.b_bytes])

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def _b_parts(self, text: str) -> Iterator[str]:
        """``text`` cut before single spaces; the tokenizer puts a space before each part by itself.

        No piece goes on after a space inside it, so the parts' ids are the text's.
        """
        start = 0
        while len(text) - start > PIECE_CHARS and (cut := _BETWEEN_WORDS.search(text, start + PIECE_CHARS)):
            yield text[start:cut.start()]
            start = cut.end()
        yield text[start:]

    def ids(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a space and ``text``; none if the pieces don't give back its bytes.

        The tokens of a byte-level BPE always do.
        """
        none = np.zeros(0, dtype=np.uint32)
        if not text:
            return none, none
        b = [i for part in self._b_parts(text) for i in self.b.encode(part)]
        if b"".join(map(self.b_bytes.__getitem__, b)) != f" {text}".encode():
            return none, none
        return self.a.encode_to_numpy(f" {text}", disallowed_special=()), np.array(b, dtype=np.uint32)


def _write_groups(members: tuple[Matrix, Matrix], ids: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, such as ``1,2|7;3|8,9;``, and where each begins (n + 1 entries)."""
    n = [np.diff(side.starts) for side in members]
    firsts = np.cumsum(n[0] + n[1]) - n[0] - n[1]
    order = np.empty(len(members[0].columns) + len(members[1].columns), dtype=np.uint32)
    order[gather(firsts, n[0])] = ids[0][members[0].columns]
    order[gather(firsts + n[0], n[1])] = ids[1][members[1].columns]

    numbers, places = np.unique(order, return_inverse=True)
    digits = np.frombuffer("".join(f"{i}," for i in numbers.tolist()).encode(), dtype=np.uint8)
    edges = np.concatenate([[0], np.flatnonzero(digits == ord(",")) + 1])
    sizes = np.diff(edges)[places]
    text = digits[gather(edges[places], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    text[ends[firsts + n[0]] - 1] = ord("|")
    text[ends[firsts + n[0] + n[1]] - 1] = ord(";")
    return text, ends[np.append(firsts, len(order))]


def _align(found: list[tuple[np.ndarray, np.ndarray]], tokenizers: _Tokenizers) -> tuple:
    """Per text: numbers of tokens, groups and links, and its groups; and the linked ids of all texts in order."""
    firsts = [np.concatenate([[0], np.cumsum([len(pair[side]) for pair in found])]) for side in (0, 1)]
    ids = tuple(np.concatenate([pair[side] for pair in found]) for side in (0, 1))
    ends_a, ends_b = np.cumsum(tokenizers.a_sizes[ids[0]]), np.cumsum(tokenizers.b_sizes[ids[1]])
    ended = np.zeros((2, int(ends_a[-1]) + 1 if len(ends_a) else 1), dtype=bool)
    ended[0, ends_a] = ended[1, ends_b] = True
    cuts, common = np.flatnonzero(ended[0] | ended[1]), np.flatnonzero(ended[0] & ended[1])

    tokens_a, by_byte = Matrix.of_spans(ends_a, cuts), Matrix.of_spans(ends_b, cuts).transpose()
    links, groups = tokens_a.times(by_byte), Matrix.of_spans(common, cuts)
    text, begins = _write_groups((groups.times(tokens_a.transpose()), groups.times(by_byte)), ids)

    last = np.searchsorted(common, np.concatenate([[0], ends_a])[firsts[0]], side="right")
    written = [text[a:max(a, b - 1)].tobytes().decode() for a, b in zip(begins[last[:-1]], begins[last[1:]], strict=True)]
    linked = ids[0][links.row_ids()].astype(np.int64) << 32 | ids[1][links.columns]
    return np.diff(firsts[0]), np.diff(firsts[1]), np.diff(last), np.diff(links.starts[firsts[0]]), written, linked


def _block(doc_ids: pa.Array, texts: pa.Array, tokenizers: _Tokenizers) -> pa.RecordBatch:
    """One block of documents in the columns of ``_ALIGNED``."""
    _, offsets = utf8_buffer(texts)
    parts = [_align([tokenizers.ids(text.as_py()) for text in texts[a:b]], tokenizers) for a, b in slices(offsets)]
    n_a, n_b, n_groups, n_links = (np.concatenate([part[i] for part in parts]) for i in range(4))
    linked = pa.array(np.concatenate([part[5] for part in parts])).dictionary_encode()
    ids, places = linked.dictionary.to_numpy(), linked.indices.to_numpy().astype(np.uint32)
    pairs = pa.StructArray.from_arrays([pa.array((ids >> 32).astype(np.int32)), pa.array(ids.astype(np.int32)),
                                        pa.array(np.bincount(places, minlength=len(ids)))], names=["a", "b", "n"])
    first_only = np.full(len(texts) + 1, len(ids), dtype=np.int32)
    first_only[0] = 0
    ends = np.cumsum(n_links)
    columns = [doc_ids, *map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array([g for part in parts for g in part[4]]),
               pa.array(np.full(len(texts), secrets.randbits(63))), pa.ListArray.from_arrays(first_only, pairs),
               pa.array([pack(places[a:b]) for a, b in zip(ends - n_links, ends, strict=True)])]
    return pa.RecordBatch.from_arrays(columns, names=[
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "pairs", "links"])


def align_tokens(documents: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Both tokenizers' ids of every whole text, aligned on its bytes.

    Returns one row per document: ``doc_id``; the numbers of tokens ``n_a`` and
    ``n_b``, of groups and of links; and ``groups``, which lists for each stretch
    between two common token ends the ids on both sides, as in ``1,2|7;3|8,9``.
    All tokens before the bar belong with all tokens after it; these pairs
    are left in this form because their number grows with the square of a group's length.

    ``block``, ``pairs`` and ``links`` are for :func:`score_links`: documents are handled in
    blocks, the first row of a block lists its distinct linked id pairs, and
    ``links`` holds the place of every link in that list.

    A space is put before each text.  A null or empty text has no tokens, nor has
    one that a tokenizer doesn't reproduce byte by byte.  Special tokens in texts
    are ordinary text.  Repeated rows each get their row; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabularies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _Tokenizers(shared.value)
        for batch in batches:
            _, offsets = utf8_buffer(batch.column(1))
            for a, b in slices(offsets, BLOCK_BYTES):
                yield _block(batch.column(0)[a:b], batch.column(1)[a:b], tokenizers)

    return document_texts(documents).mapInArrow(run, _ALIGNED)


def score_links(aligned: DataFrame) -> DataFrame:
    """Add to aligned documents how common their links are in all of ``aligned``.

    ``count_sum`` adds up, over a document's links, how many links of the corpus
    join the same two ids.  ``n_best`` counts the links that join an id of the second
    tokenizer with its most frequent partner; partners may tie.  ``block``,
    ``pairs`` and ``links`` (see :func:`align_tokens`) are used up; other columns stay.

    ``aligned`` is written to the shared folder first, because it is read twice
    and its blocks are named at random.
    """
    spark = aligned.sparkSession
    folder = new_run_folder(spark, "alignment")
    aligned.write.option("compression", "zstd").parquet(folder)
    written, documents = spark.read.parquet(folder), spark.read.parquet(folder)

    pairs = written.where(F.size("pairs") > 0).select("block", F.posexplode("pairs").alias("place", "pair"))
    pairs = pairs.select("block", "place", "pair.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("n").alias("total"))
    best = totals.groupBy("b").agg(F.max("total").alias("most"))
    known = totals.join(best, "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("is_best"))
    answers = pairs.join(known, ["a", "b"]).select("block", "place", "total", "is_best")

    kept = [c for c in documents.columns if c not in ("block", "pairs", "links")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(kept).schema)

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found["place"].to_numpy())
        total, is_best = found["total"].to_numpy()[order], found["is_best"].to_numpy()[order]
        places = [unpack(packed, np.uint32) for packed in rows["links"].to_pylist()]
        return (rows.select(kept).append_column("n_best", pa.array([int(is_best[p].sum()) for p in places], pa.int64()))
                .append_column("count_sum", pa.array([int(total[p].sum()) for p in places], pa.int64())))

    return documents.drop("pairs").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"{schema}, n_best bigint, count_sum bigint")
