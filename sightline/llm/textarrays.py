"""Words of whole Arrow text columns as numpy arrays.

A batch of documents is one UTF-8 buffer with offsets. Word boundaries, word hashes and hashes of
consecutive words are computed for the whole buffer at once, without a Python loop per word.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
PUNCTUATION = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_SLICE_BYTES = 4 << 20
_BLOCK = 1 << 18


class Words(NamedTuple):
    """One entry per word: its document's position in the slice, byte span and 64-bit hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with the classes it needs, so that workers can read it without this package."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def shared_value(shared: Broadcast) -> object:
    """What ``share`` was given."""
    return pickle.loads(shared.value)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; NULL counts as empty."""
    filled = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    rows = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    return np.frombuffer(data or b"", np.uint8), rows


def slices(offsets: np.ndarray, size: int = _SLICE_BYTES, most: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Ranges of ``most`` rows at most with about ``size`` bytes of text each, one row at least."""
    lo, rows = 0, len(offsets) - 1
    while lo < rows:
        hi = int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1
        hi = min(max(hi, lo + 1), lo + most, rows)
        yield lo, hi
        lo = hi


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chain64(hashes: np.ndarray, n: int) -> np.ndarray:
    """Order-dependent hashes of ``n`` consecutive entries, one for each start."""
    size = max(len(hashes) - n + 1, 0)
    total = np.full(size, n, np.uint64)
    for k in range(n):
        total = mix64(total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + size])
    return total


class WordHasher:
    """Splits text at separator bytes and hashes each word with A-Z taken as a-z.

    The hash is a polynomial over the word's bytes modulo 2**64, taken from running sums.
    """

    def __init__(self, separators: bytes) -> None:
        self.in_word = np.ones(256, np.bool_)
        self.in_word[list(separators)] = False
        self.values = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.values[65:91] = self.values[97:123]
        base = 0x5851F42D4C957F2D
        steps = np.full(_BLOCK, base, np.uint64)
        steps[0] = 1
        self.powers = np.multiply.accumulate(steps)
        steps[1:] = pow(base, -1, 1 << 64)
        self.inverses = np.multiply.accumulate(steps)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """The words of the rows that ``offsets`` delimit; spans are positions in ``data``."""
        first, last = int(offsets[0]), int(offsets[-1])
        inside = np.zeros(last - first + 2, np.bool_)
        inside[1:-1] = self.in_word[data[first:last]]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        edges = np.unique(offsets) - first
        edges = edges[(edges > 0) & (edges < last - first)]
        opens[edges] = inside[1:-1][edges]
        closes[edges - 1] = inside[1:-1][edges - 1]
        start = np.flatnonzero(opens) + first
        end = np.flatnonzero(closes) + first + 1
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
        return Words(doc, start, end, self._hash(data, start, end))

    def _hash(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = np.empty(len(start), np.uint64)
        lo = 0
        while lo < len(start):
            hi = int(np.searchsorted(end, start[lo] + _BLOCK, side="right"))
            if hi <= lo:  # a single word longer than a block
                word = data[start[lo] : end[lo]].tobytes().lower()
                out[lo] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                lo += 1
                continue
            a = int(start[lo])
            sums = np.zeros(int(end[hi - 1]) - a + 1, np.uint64)
            np.cumsum(self.values[data[a : a + len(sums) - 1]] * self.powers[: len(sums) - 1], out=sums[1:])
            s, e = start[lo:hi] - a, end[lo:hi] - a
            out[lo:hi] = mix64((sums[e] - sums[s]) * self.inverses[s] + (e - s).astype(np.uint64))
            lo = hi
        return out


_ROW_BITS = 12
SHINGLE_BITS = 64 - _ROW_BITS


def shingle_sets(column: pa.Array, n: int, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``n`` words: their values, sorted within each row, and the rows' offsets.

    A row with fewer words has its whole sequence as one shingle; one without words has none. Values
    are hashes of ``SHINGLE_BITS`` bits.
    """
    data, offsets = text_bytes(column)
    hasher, parts, sizes = WordHasher(separators), [], [np.zeros(1, np.int64)]
    for lo, hi in slices(offsets, most=1 << _ROW_BITS):
        words = hasher.words(data, offsets[lo : hi + 1])
        counts = np.bincount(words.doc, minlength=hi - lo)
        firsts = np.cumsum(counts) - counts
        hashes = chain64(words.hash, n)
        doc = words.doc[: len(hashes)]
        whole = doc == words.doc[n - 1 :]
        keys = [doc[whole].astype(np.uint64) << np.uint64(SHINGLE_BITS) | hashes[whole] >> np.uint64(_ROW_BITS)]
        for k in range(1, n):
            short = np.flatnonzero(counts == k)
            hashes = chain64(words.hash[firsts[short][:, None] + np.arange(k)].T, k)[0]
            keys.append(short.astype(np.uint64) << np.uint64(SHINGLE_BITS) | hashes >> np.uint64(_ROW_BITS))
        sets = np.sort(np.concatenate(keys))
        sets = sets[np.r_[True, sets[1:] != sets[:-1]][: len(sets)]]
        sizes.append(np.bincount((sets >> np.uint64(SHINGLE_BITS)).astype(np.int64), minlength=hi - lo))
        parts.append(sets & np.uint64((1 << SHINGLE_BITS) - 1))
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return values, np.cumsum(np.concatenate(sizes))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
