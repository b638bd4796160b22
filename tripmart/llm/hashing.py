"""Word and window hashes of whole batches of text, computed on UTF-8 bytes with numpy.

A word's hash is a polynomial over its bytes and a window's hash a polynomial over
its words, both modulo 2**64 and then mixed. Prefix sums give every window of a
batch in one pass, whatever its length.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once, in bytes; working arrays take about 30 times as much.
SLICE_BYTES = 1_000_000

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible function)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(step: int, n: int) -> np.ndarray:
    powers = np.full(n, step, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64."""

    def __init__(self, base: int, size: int = 1 << 12):
        self.size = size
        self.tables = [(_powers(step, size), pow(step, size, 2**64)) for step in (base, pow(base, -1, 2**64))]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``n`` powers of both, put together from short tables so that workers keep no long ones."""
        up, down = ((_powers(jump, -(-n // self.size))[:, None] * low).ravel()[:n] for low, jump in self.tables)
        return up, down


_bytes, _words = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def byte_table(separators: bytes, fold_case: bool) -> np.ndarray:
    """One 64-bit value per byte: 0 for separators, and equal values for A-Z and a-z if folded."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_WORD_BASE))
    if fold_case:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


WHITE_SPACE = b" \t\n\v\f\r"
#: ASCII characters other than letters and digits.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

CASED = byte_table(WHITE_SPACE, fold_case=False)
FOLDED = byte_table(WHITE_SPACE, fold_case=True)
ALPHANUMERIC = byte_table(NOT_ALPHANUMERIC, fold_case=True)
_ANY = byte_table(b"", fold_case=False)


@dataclass
class Words:
    """The words of a batch of texts: ``hashes`` in order, text ``i`` holding ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * _words.upto(len(self.hashes))[0], out=sums[1:])
        return sums

    def starts(self, size: int) -> np.ndarray:
        """Start positions of all windows of ``size`` words that lie within one text."""
        n = max(0, len(self.hashes) - size + 1)
        room = np.repeat(self.bounds[1:], self.counts())[:n] - np.arange(n)
        return np.flatnonzero(room >= size)

    def hash_at(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the windows of ``size`` words at ``starts``."""
        down = _words.upto(len(self.hashes))[1]
        return mix((self._sums[starts + size] - self._sums[starts]) * down[starts] + np.uint64(size))

    def rolling(self, size: int) -> np.ndarray:
        """Hash of the window of ``size`` words at every position, also across texts."""
        n = max(0, len(self.hashes) - size + 1)
        down = _words.upto(len(self.hashes))[1]
        return mix((self._sums[size:] - self._sums[:n]) * down[:n] + np.uint64(size)) if n else np.empty(0, np.uint64)


def words(texts: pa.Array, table: np.ndarray) -> Words:
    """Split texts at the table's separator bytes; a null text has no words."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or ends[-1] == ends[0]:
        return Words(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    values = table[raw]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][np.diff(ends) > 0]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, ends)
    if not len(starts):
        return Words(np.empty(0, np.uint64), bounds)
    up, down = _bytes.upto(len(raw))
    values *= up
    return Words(mix(np.add.reduceat(values, starts) * down[starts]), bounds)


def run_hashes(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the runs of bytes that begin at ``starts`` and reach to the next start."""
    up, down = _bytes.upto(len(raw))
    return mix(np.add.reduceat(_ANY[raw] * up, starts) * down[starts])


_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: 0)


def give_back_memory() -> None:
    """Return freed memory to the system: a worker lives on after its task, and would keep all it ever needed."""
    pa.default_memory_pool().release_unused()
    _trim(0)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``limit`` bytes; a longer text stands alone."""
    total = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)), dtype=np.int64)
    at = 0
    while at < len(total):
        used = total[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(total, used + limit, side="right")))
        yield texts.slice(at, stop - at)
        at = stop
    give_back_memory()
