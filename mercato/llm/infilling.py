"""Fill-in-the-middle training texts: cut a text in three and move its middle to the end.

Cuts fall between tokens (a word with the white space before it).  Where a cut
stands in the text is found in an indexable skip list: its lanes hold, for every
node, how many tokens and how many code points the node spans, so a descent that
adds up widths reaches any rank in logarithmic time and knows its place in the text.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.arrays import slices, utf8_buffer
from mercato.llm.frames import document_texts, map_rows

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
FANOUT = 8  # nodes that a node of the next lane spans

_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass
class SkipList:
    """Lanes from the widest to the single tokens; each holds the widths of its nodes in both measures."""

    lanes: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, lengths: np.ndarray) -> SkipList:
        """The list over tokens of the given ``lengths`` in code points."""
        lanes = [(np.ones(len(lengths), dtype=np.int64), lengths)]
        while len(lanes[-1][0]) > FANOUT:
            heads = np.arange(0, len(lanes[-1][0]), FANOUT)
            lanes.append(tuple(np.add.reduceat(widths, heads) for widths in lanes[-1]))
        return cls(lanes[::-1])

    def offset(self, rank: int) -> int:
        """Code points in the first ``rank`` tokens."""
        node = tokens = points = 0
        for units, widths in self.lanes:
            node *= FANOUT
            while node < len(units) and tokens + units[node] <= rank:
                tokens += int(units[node])
                points += int(widths[node])
                node += 1
        return points


def token_lengths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all tokens, and for each text the index of its first token (n + 1 entries).

    A token starts at the start of a text and wherever white space follows
    another character.  ``data`` and ``offsets`` are the texts in UTF-8.
    """
    space = _IS_SPACE[data]
    starts = np.union1d(np.flatnonzero(space[1:] & ~space[:-1]) + 1, offsets[:-1][np.diff(offsets) > 0])
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return np.diff(points[np.append(starts, len(data))]), np.searchsorted(starts, offsets)


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers that depend on the seed and the document alone."""
    text = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(text[i:i + 8], 16) for i in range(0, 32, 8)]


def infill(documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Each whole text rearranged for infilling: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the tokens.  ``percent`` of the texts are rearranged, and of these
    ``suffix_first_percent`` have form ``spm`` (suffix, prefix, middle), the others
    ``psm``; the rest are ``plain`` and stay as they are, with null lengths.  All
    choices follow from ``seed`` and ``doc_id``, so a repeated run, or a repeated
    row, gives the same output.

    A null text counts as empty.  Empty texts, and texts that hold one of the
    markers themselves, stay plain.  A null ``doc_id`` draws as an empty one.
    Other columns are ignored.
    """
    def rows(batch: pa.RecordBatch):
        data, offsets = utf8_buffer(batch.column(1))
        for a, b in slices(offsets):
            own = offsets[a:b + 1] - offsets[a]
            lengths, first = token_lengths(data[offsets[a]:offsets[b]], own)
            texts = batch.column(1)[a:b].to_pylist()
            for i, doc_id in enumerate(batch.column(0)[a:b].to_pylist()):
                text, n = texts[i] or "", int(first[i + 1] - first[i])
                one, two, chance, order = _draws(seed, doc_id)
                if not text or chance % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    yield doc_id, n, PLAIN, None, None, text
                    continue
                tokens = SkipList.of(lengths[first[i]:first[i + 1]])
                start, end = (tokens.offset(rank) for rank in sorted((one % (n + 1), two % (n + 1))))
                prefix, middle, suffix = text[:start], text[start:end], text[end:]
                if order % 100 < suffix_first_percent:
                    yield doc_id, n, SUFFIX_FIRST, start, end - start, "".join(
                        (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
                else:
                    yield doc_id, n, PREFIX_FIRST, start, end - start, "".join(
                        (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))

    return map_rows(document_texts(documents), rows, "doc_id bigint, n bigint, form string, prefix_chars bigint, "
                    "middle_chars bigint, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`infill` rearranged, from its output and form alone."""
    between = lambda left, right: F.substring_index(F.substring_index(output, right, 1), left, -1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == PREFIX_FIRST, F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == SUFFIX_FIRST, F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))
