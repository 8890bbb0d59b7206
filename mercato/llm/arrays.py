"""Vectorised views of text columns inside Spark tasks: UTF-8 buffers, words, rolling hashes.

Texts arrive as Arrow batches.  Their UTF-8 buffer is read in place as a NumPy
array, so word boundaries and hashes cost a few array passes per batch rather
than Python work per word.  A *word* is a maximal run of bytes that are ASCII
digits, letters (upper case folded to lower) or part of a non-ASCII character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # text handled at once by the array passes; bounds a worker's memory

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[48:58] = IS_WORD[65:91] = IS_WORD[97:123] = IS_WORD[128:] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its values; a null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of values holding at most ``limit`` bytes, or a single longer value."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end
        start = end


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_POWERS = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n`` of the hash base and of its inverse, modulo 2**64."""
    if len(_POWERS["up"]) <= n:
        size = max(n + 1, SLICE_BYTES + 2)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _POWERS[key] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n + 1], _POWERS["down"][:n + 1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    up, _ = powers(len(data))
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[data] * up[:-1], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end), equal for equal bytes wherever they stand."""
    _, down = powers(len(prefix) - 1)
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                in_word: np.ndarray = IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each value the index of its first word (n + 1 entries).

    ``in_word`` tells for each of the 256 bytes whether words are made of it.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, case folded, and for each value the index of its first word."""
    starts, ends, first = word_bounds(data, offsets)
    return span_hashes(prefix_hashes(LOWER[data]), starts, ends), first


def hash_word(word: str) -> int:
    """The hash :func:`word_hashes` gives ``word``."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    return int(word_hashes(data, np.array([0, len(data)]))[0][0])


def pack(values: np.ndarray) -> bytes:
    """A compressed copy of ``values``, whose bytes of equal weight stand together to pack well."""
    raw = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=1).compress(raw, asbytes=True)


def unpack(packed: bytes, kind: type = np.uint8) -> np.ndarray:
    """The array that :func:`pack` was given, of type ``kind``."""
    size = int.from_bytes(packed[:8], "little")
    raw = np.frombuffer(pa.Codec("zstd").decompress(packed[8:], size, asbytes=True), dtype=np.uint8)
    return raw.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all runs [start, start + size), one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(total)
