"""Vectorised scans over the UTF-8 bytes of an Arrow text column: words, hashes, shingles.

All functions work on one buffer that holds the texts of a batch back to back, with the offsets of
the texts in it, so that a scan costs a few numpy passes whatever the number of texts. Hashes are
64 bits wide and the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
#: Texts are cut into sets of runs in blocks of about so many bytes, whose arrays stay in a core's cache.
SET_BLOCK = 1 << 17
BASE = 0x9E3779B97F4A7C15 | 1

ASCII_WHITESPACE = b"\t\n\x0b\x0c\r "


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; text i is bytes[offsets[i]:offsets[i + 1]], null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def byte_class(members: bytes) -> np.ndarray:
    """A table of 256 flags, set for the bytes in `members`."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, and the powers of BASE and of its inverse."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    powers = np.full(BLOCK + 1, BASE, np.uint64)
    inverse = np.full(BLOCK + 1, pow(BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    return values, np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[starts[i]:ends[i]] for every i. Both arrays ascend; a span may have any length.

    Spans are hashed by differences of a running polynomial sum, block by block, so memory stays
    at a few arrays of BLOCK values; a span longer than half a block is hashed from its pieces.
    """
    values, powers, inverse = _tables()
    out = np.zeros(len(starts), np.uint64)
    lengths = ends - starts
    i, half = 0, BLOCK // 2
    while i < len(starts):
        begin = starts[i]
        if lengths[i] > half:
            cuts = np.append(np.arange(begin, ends[i], half), ends[i])
            parts = span_hashes(data, cuts[:-1], cuts[1:])
            total = 0
            for part in parts.tolist():
                total = (total * BASE + part) & 0xFFFFFFFFFFFFFFFF
            out[i] = total
            i += 1
            continue
        last = np.searchsorted(starts, begin + half, "left")
        long = np.flatnonzero(lengths[i:last] > half)
        last = i + long[0] if len(long) else last
        block = data[begin : ends[i:last].max()]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values[block] * powers[: len(block)], out=sums[1:])
        a, b = starts[i:last] - begin, ends[i:last] - begin
        out[i:last] = (sums[b] - sums[a]) * inverse[a]
        i = last
    return mix(out + lengths.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def word_spans(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first) of all words; words first[i]:first[i + 1] belong to text i."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edge = inside != before
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & before[cuts]]
    starts = np.flatnonzero(edge & inside)
    ends = np.flatnonzero(edge & before)
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return starts, ends, np.searchsorted(starts, offsets, "left")


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of every text's runs of `width` words; a shorter text is one run, if not empty."""
    counts = np.diff(first)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], n)
    full = np.repeat(np.minimum(counts, width), n)
    out = np.zeros(len(at), np.uint64)
    for k in range(width):
        live = k < full if (counts < width).any() else slice(None)
        out[live] = out[live] * np.uint64(BASE) + words[at[live] + k]
    return mix(out + full.astype(np.uint64)), begin


def shingle_sets(column: pa.Array, in_word: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, first) of the distinct runs of `width` words of every text, A to Z in lower case, in blocks of texts."""
    data, offsets = text_bytes(column)
    i = 0
    while i < len(column):
        last = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SET_BLOCK, "right")) - 1)
        block = lower_ascii(data[offsets[i] : offsets[last]])
        starts, ends, first = word_spans(block, offsets[i : last + 1] - offsets[i], in_word)
        runs, begin = shingle_hashes(span_hashes(block, starts, ends), first, width)
        cuts = begin.tolist()
        for start, end in zip(cuts, cuts[1:]):
            runs[start:end].sort()
        new = np.ones(len(runs) + 1, bool)
        new[1:-1] = runs[1:] != runs[:-1]
        new[begin] = True
        yield runs[new[:-1]], np.concatenate([[0], np.cumsum(new[:-1])])[begin]
        i = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]
