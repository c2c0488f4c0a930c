"""Document fingerprints by consistent weighted sampling.

A document is a weighted set: its words in lower case, each weighted by the bytes it takes up in the
text. For each of K samples, gamma-distributed values drawn from a word's hash give every (word,
weight) a rank, and the lowest rank wins. Two documents win with the same sample with a probability
equal to their generalised Jaccard similarity, so the share of equal samples estimates it.

- A null, empty or blank text has the fingerprint of no words, which is like that of other such texts.
- Whole texts are read, in blocks of bounded size; equal texts have equal fingerprints.
- Rows keep their other columns, whatever their names, except those that are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cartwheel.llm.bytescan import ASCII_WHITESPACE, byte_class, lower_ascii, span_hashes, text_bytes, word_spans

SAMPLES = 64
#: Hexadecimal digits of one sample in a fingerprint.
DIGITS = 4
BLOCK_BYTES = 2 << 20

_WORD = ~byte_class(ASCII_WHITESPACE)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray]:
    """For each of 65536 equal steps of chance: -log of it, and the gamma(2, 1) value below it."""
    chance = (np.arange(1 << 16) + 0.5) / (1 << 16)
    grid = np.linspace(0, 20, 1 << 18)
    gamma = np.interp(chance, 1 - (1 + grid) * np.exp(-grid), grid)
    return -np.log(chance).astype(np.float32), gamma.astype(np.float32)


def _ranked_samples(words: np.ndarray, log_weights: np.ndarray, sample: int) -> np.ndarray:
    """For each word and weight: its rank in the upper 32 bits, what identifies the sample below."""
    exponential, gamma = _draws()
    bits = (words ^ np.uint64(0xD1B54A32D192ED03 * (sample + 1) % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> np.uint64(32)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(29)
    quarters = bits.view(np.uint16).reshape(-1, 4)
    rate = gamma[quarters[:, 0]]
    cut = exponential[quarters[:, 1]] + exponential[quarters[:, 2]]  # their sum is gamma(2, 1) too
    turn = quarters[:, 3] * np.float32(2.0**-16)
    step = np.floor(log_weights / rate + turn)
    rank = cut * np.exp(rate * (turn - step - 1))  # positive, so its bits are in the same order
    both = np.empty((len(words), 2), np.uint32)
    both[:, 1] = rank.view(np.uint32)
    both[:, 0] = (words >> np.uint64(32)).astype(np.uint32) + step.astype(np.int32).view(np.uint32) * np.uint32(40503)
    return both.view(np.uint64).reshape(-1)


def signatures(data: np.ndarray, offsets: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """One row of `samples` 16-bit values for each text of a buffer; zeros for a text without words."""
    data = lower_ascii(data)
    starts, ends, first = word_spans(data, offsets, _WORD)
    result = np.zeros((len(offsets) - 1, samples), np.uint16)
    if not len(starts):
        return result
    words, codes = np.unique(span_hashes(data, starts, ends), return_inverse=True)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    terms, at, counts = np.unique(doc * len(words) + codes, return_index=True, return_counts=True)
    weights = counts * (ends - starts)[at]
    pairs, which = np.unique(np.stack([terms % len(words), weights]), axis=1, return_inverse=True)
    which = which.reshape(-1)
    used, begins = np.unique(terms // len(words), return_index=True)
    log_weights, hashes = np.log(pairs[1]).astype(np.float32), words[pairs[0]]
    for k in range(samples):
        ranked = _ranked_samples(hashes, log_weights, k)
        result[used, k] = np.minimum.reduceat(ranked[which], begins).astype(np.uint16)
    return result


def fingerprint_texts(column: pa.Array, samples: int = SAMPLES) -> pa.Array:
    """The fingerprints of a text column, as hexadecimal strings."""
    data, offsets = text_bytes(column)
    out, i = [], 0
    while i < len(column):
        last = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1)
        block = signatures(data[offsets[i] : offsets[last]], offsets[i : last + 1] - offsets[i], samples)
        digits = block.astype(">u2").tobytes().hex()
        width = DIGITS * samples
        out += [digits[k : k + width] for k in range(0, len(digits), width)]
        i = last
    return pa.array(out, pa.string())


def with_fingerprints(docs: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """Replace text columns by their fingerprints: `columns` maps a text column to the new name."""
    kept = [c for c in docs.columns if c not in columns]
    schema = docs.select(*kept, *(F.col(old).cast("string").alias(new) for old, new in columns.items())).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept]
                + [fingerprint_texts(batch.column(old), samples) for old in columns], schema.names)

    return docs.mapInArrow(run, schema)


def likeness(one: Column, other: Column, samples: int = SAMPLES) -> Column:
    """The share of equal samples of two fingerprints: an estimate of their texts' similarity."""
    equal = [
        (F.substring(one, k * DIGITS + 1, DIGITS) == F.substring(other, k * DIGITS + 1, DIGITS)).cast("int")
        for k in range(samples)
    ]
    return sum(equal[1:], equal[0]) / samples
