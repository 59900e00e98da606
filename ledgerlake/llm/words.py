"""Words of many texts at once, as NumPy arrays over Arrow buffers.

A word is a run of characters other than the space and the ASCII controls tab
to carriage return.  All of these are single bytes in UTF-8, so words are found
and hashed on the raw bytes, a few million at a time, without a Python loop.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes handled in one vectorised step; a longer document is one step of its own.
STEP_BYTES = 1 << 20
HASH_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    pair = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        pair.append(np.multiply.accumulate(powers))
    return pair[0], pair[1]


@dataclass
class Words:
    """Words of consecutive texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray    # all texts' UTF-8 bytes
    starts: np.ndarray  # byte range of each word
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One 64-bit hash per word; ``fold_case`` reads A-Z as a-z."""
        codes, out, i = _FOLDED if fold_case else _CODES, np.empty(len(self.starts), np.uint64), 0
        while i < len(out):  # a megabyte at a time, which bounds the memory
            j = max(i + 1, int(np.searchsorted(self.ends, self.starts[i] + HASH_BYTES, "right")))
            at, to = self.starts[i], self.ends[j - 1]
            power, inverse = _powers(max(HASH_BYTES, int(to - at)))
            sums = np.zeros(to - at + 1, np.uint64)
            np.cumsum(codes[self.data[at:to]] * power[:to - at], out=sums[1:])
            start = self.starts[i:j] - at
            out[i:j] = mix((sums[self.ends[i:j] - at] - sums[start]) * inverse[start])
            i = j
        return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; NULL is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(column: pa.Array) -> Words:
    return split_words(*text_bytes(column))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts that lie one after the other in ``data``."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # where a text begins, a word cannot go on
    edge[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def steps(batches: Iterator[pa.RecordBatch], text: str = "text",
          size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def lists(flat: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column over ``flat``, one list per offset pair of ``first``."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(flat, kind))


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker outlives its task and may wait idle."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)
