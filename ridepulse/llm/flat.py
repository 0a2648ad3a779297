"""Whole Arrow text columns as flat numpy arrays.

Spark hands a batch of texts to Python as one run of UTF-8 bytes with
offsets.  The helpers here cut that run into words and hash words and word
runs for all texts at once, so no Python string is built per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  None of these bytes occurs inside a longer UTF-8
character, so cutting bytes cuts characters correctly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# texts handled together; bounds the temporary arrays of one task
SLICE_BYTES = 4 << 20


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of text.

    A longer text forms a slice of its own.
    """
    if batch.num_rows == 0:
        return
    ends = np.cumsum(text_lengths(batch.column(column)))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_lengths(column: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; 0 for null."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array and the offsets between them; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a fixed bijection, so distinct stays distinct)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 1 << 64))
        more = min(done, n - done)
        out[done : done + more] = out[:more] * step
        done += more
    return out[:n]


@dataclass
class Words:
    """Words of several texts: byte bounds, and per text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i] .. bounds[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(flat: np.ndarray, offsets: np.ndarray) -> Words:
    """Find every word; a word never crosses from one text into the next."""
    if not len(flat):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    solid = ~((flat == 32) | ((flat >= 9) & (flat <= 13)))
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(flat))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def hash_words(flat: np.ndarray, words: Words, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; ``fold_case`` reads A-Z as a-z."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    codes = np.arange(256)
    if fold_case:
        codes[65:91] += 32
    table = mix(codes + 1)
    n = len(flat)
    # sum of code * base**position, then moved to position 0
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(table[flat] * _powers(_BASE, n), out=sums[1:])
    inverse = pow(_BASE, -1, 1 << 64)
    own = (sums[words.ends] - sums[words.starts]) * _powers(inverse, n)[words.starts]
    return mix(own)


def hash_runs(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, with each text's range.

    A text of fewer words (but at least one) has one run: all its words.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        inside = length > k
        if inside.all():
            total = mix(total + hashes[first + k])
        else:
            total[inside] = mix(total[inside] + hashes[first[inside] + k])
    return total, out_bounds


def sort_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, with each text's range."""
    hashes = hashes.copy()
    for a, b in zip(bounds[:-1], bounds[1:]):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles of ``size`` words, ascending, with ranges."""
    flat, offsets = text_bytes(column)
    words = split_words(flat, offsets)
    return sort_sets(*hash_runs(hash_words(flat, words), words.bounds, size))
