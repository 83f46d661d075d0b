"""Packed text: many documents as one byte array, split into words with numpy.

The text operators read Arrow batches inside Spark tasks. Python objects per
word would dominate their cost, so a batch is cut into slices of a few million
bytes, and the words of a slice are arrays: where each begins and ends, which
document holds it, and its 64-bit hash. Documents are never cut; one that is
longer than a slice forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

# Bytes of runs separated by white space, and of letters, digits and everything
# beyond ASCII, after A-Z were lower-cased.
NOT_SPACE = ~WHITE
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = True
ALPHANUMERIC[97:123] = True
ALPHANUMERIC[128:] = True

_random = np.random.default_rng(7)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass
class Slice:
    """Consecutive documents of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a slice in text order; ``doc`` counts documents from the slice's first."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # index of each document's first word, and the number of words at the end

    def __len__(self) -> int:
        return len(self.start)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of whole documents; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0:
        return
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first : last + 1]
        yield Slice(first, data[own[0] : own[-1]], own - own[0])
        first = last


def words_of(lowered: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` inside each document."""
    inside = word_bytes[lowered]
    edge = np.zeros(len(lowered) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(lowered) + 1, dtype=bool)
    before[1:] = inside
    start = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
    after = np.zeros(len(lowered), dtype=bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(start, end, doc, first)


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser, so that every bit of a hash depends on all bits of its input."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def word_hashes(lowered: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    length = words.end - words.start
    begin = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(begin, length)
    powers = np.cumprod(np.full(int(length.max()), _STEP, dtype=np.uint64))
    values = _BYTE_VALUE[lowered[place + np.repeat(words.start, length)]] * powers[place]
    return mixed(np.add.reduceat(values, begin) + length.astype(np.uint64))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a sequence from those of its first part and of its last word; order counts."""
    return mixed(left * _STEP + right)


def sum_by_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of a per-word column over each document; 0 for one without words."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[first[1:]] - total[first[:-1]]
