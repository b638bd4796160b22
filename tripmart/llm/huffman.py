"""Canonical Huffman codes of bounded length, with encoding and decoding of whole arrays in numpy.

Codes follow from their lengths alone: shorter ones first, ties by symbol. A decoder therefore
needs one table, indexed by as many bits as the longest code has. Bit offsets of regular
checkpoints let it decode many stretches of a block at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Symbols between two checkpoints.
STRIDE = 256


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """The lengths of the best prefix code without codes over ``longest`` bits; 0 for symbols that never occur.

    Package-merge: at every length the cheapest symbols and pairs of the level below are paired again, and a
    symbol's code is as long as the number of levels on which it is needed.
    """
    order = np.argsort(counts, kind="stable")
    order = order[counts[order] > 0]
    weights, lengths = counts[order].astype(np.int64), np.zeros(len(counts), np.int64)
    if len(order) > 1 << longest:
        raise ValueError(f"{len(order)} symbols need codes of more than {longest} bits")
    if len(order) < 2:
        lengths[order] = 1
        return lengths
    levels, pairs = [], weights[:0]
    for _ in range(longest):
        merged = np.concatenate([weights, pairs])
        ranked = np.argsort(merged, kind="stable")
        levels.append(ranked < len(weights))
        merged = merged[ranked]
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    need = 2 * len(order) - 2
    for single in reversed(levels):
        symbols = int(single[:need].sum())
        lengths[order[:symbols]] += 1
        need = 2 * (need - symbols)
    return lengths


@dataclass
class Code:
    """A canonical code, given by the length of every symbol's code word."""

    lengths: np.ndarray

    @cached_property
    def longest(self) -> int:
        return max(1, int(self.lengths.max(initial=1)))

    @cached_property
    def _ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """Symbols in order of their code words, and how many table entries each fills."""
        symbols = np.lexsort((np.arange(len(self.lengths)), self.lengths))
        symbols = symbols[self.lengths[symbols] > 0]
        return symbols, 1 << (self.longest - self.lengths[symbols])

    @cached_property
    def words(self) -> np.ndarray:
        symbols, width = self._ranked
        words = np.zeros(len(self.lengths), np.uint64)
        words[symbols] = (np.cumsum(width) - width) >> (self.longest - self.lengths[symbols])
        return words

    @cached_property
    def table(self) -> np.ndarray:
        """For every possible run of ``longest`` bits the symbol that it starts with, and its length in the low 5 bits."""
        symbols, width = self._ranked
        table = np.zeros(1 << self.longest, np.uint32)
        table[:width.sum()] = np.repeat((symbols << 5 | self.lengths[symbols]).astype(np.uint32), width)
        return table

    def encode(self, symbols: np.ndarray) -> tuple[bytes, bytes]:
        """The code words in a row, and the bit offset of every ``STRIDE``-th one."""
        if not len(symbols):
            return b"", b""
        size, word = self.lengths[symbols], self.words[symbols]
        ends = np.cumsum(size)
        starts = ends - size
        cell, room = starts >> 6, 64 - (starts & 63) - size
        bits = np.zeros((int(ends[-1]) >> 6) + 2, np.uint64)
        over = room < 0
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        shifted = np.where(over, word >> np.where(over, -room, 0).astype(np.uint64), word << np.where(over, 0, room).astype(np.uint64))
        bits[cell[first]] = np.add.reduceat(shifted, first)
        bits[cell[over] + 1] += word[over] << (64 + room[over]).astype(np.uint64)
        return bits.astype(">u8").tobytes()[:-(-int(ends[-1]) // 8)], starts[::STRIDE].astype("<u8").tobytes()

    def decode(self, bits: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        """The ``n`` symbols of a block; all stretches between checkpoints advance together."""
        at = np.frombuffer(checkpoints, "<u8").astype(np.int64)
        raw = np.frombuffer(bits + bytes(STRIDE * self.longest // 8 + 8), np.uint8).astype(np.uint32)
        windows = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        found, mask = np.empty((STRIDE, len(at)), np.uint32), np.uint32((1 << self.longest) - 1)
        for step in range(STRIDE if len(at) else 0):
            entry = self.table[windows[at >> 3] >> (32 - self.longest - (at & 7)).astype(np.uint32) & mask]
            found[step] = entry >> 5
            at += entry & 31
        return found.T.ravel()[:n]
