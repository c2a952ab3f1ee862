"""Words and their hashes for whole Arrow columns of text, in numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
All texts of a block are split and hashed together, so the cost per word is a
few array operations and no Python call.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Texts are handled in blocks of about this many bytes; a longer text is a
# block of its own.
BLOCK_BYTES = 1 << 19
# Powers that a Python worker keeps for its next hashes, at most.
_KEPT_POWERS = (1 << 22) + 1

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
# For words without punctuation: letters, digits and all bytes beyond ASCII.
PLAIN_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def releasing(task: ArrowTask) -> ArrowTask:
    """``task``, but freed memory goes back to the system when it ends.

    Python workers live on after a task, and would otherwise hold on to the most
    memory that any of their tasks ever needed.
    """

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
            if trim:
                trim(0)

    return run


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BASE = 0x2545F4914F6CDD1D
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _base_powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, shared by all hashers."""
    global _powers
    if len(_powers[0]) >= n:
        return _powers
    tables = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, factor, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    if n <= _KEPT_POWERS:
        _powers = tables
    return tables


class RangeHasher:
    """Hashes of many ranges of one sequence from a single running sum.

    The running sum weighs item i by base**i; dividing a range's difference by
    base**start makes equal ranges equal wherever they stand.
    """

    def __init__(self, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.bytes = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._salt = rng.integers(0, 1 << 63, dtype=np.uint64)

    def running_sum(self, values: np.ndarray) -> np.ndarray:
        total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.multiply(values, _base_powers(len(values) + 1)[0][: len(values)], out=total[1:])
        return np.cumsum(total, out=total)

    def between(self, total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the values from each start to its end, from their running sum."""
        down = _base_powers(len(total))[1]
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64) + self._salt)

    def ranges(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of ``values[start:end]`` for each pair of bounds."""
        return self.between(self.running_sum(values), starts, ends) if len(starts) else np.zeros(0, dtype=np.uint64)


_BYTES = (RangeHasher(11), RangeHasher(12))
_WORDS = (RangeHasher(21), RangeHasher(22))


@dataclass
class Block:
    """The words of consecutive rows: ``starts`` and ``ends`` are byte positions
    in ``data``; row i has the words ``first[i]`` to ``first[i + 1]``."""

    row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def word_hashes(self, family: int = 0) -> np.ndarray:
        hasher = _BYTES[family]
        return hasher.ranges(hasher.bytes[self.data], self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """First words of all windows of ``width`` words that lie in one row."""
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))
        return np.flatnonzero(room >= width)


def window_hashes(words: np.ndarray, at: np.ndarray, width: int, family: int = 0) -> np.ndarray:
    """A 64-bit hash of the ``width`` words from each position ``at``."""
    return _WORDS[family].ranges(words, at, at + width)


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES, word_bytes: np.ndarray = _IS_WORD) -> Iterator[Block]:
    """Split a text column into word blocks, in order; null counts as empty.

    ``word_bytes`` says for each of the 256 byte values if it belongs to words.
    """
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = column.buffers()[2] if len(column) else None
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        stop = min(stop, len(column))
        bounds = offsets[row : stop + 1] - offsets[row]
        own = data[offsets[row] : offsets[stop]]
        inside = np.zeros(len(own) + 1, dtype=bool)
        inside[:-1] = word_bytes[own]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[bounds] |= inside[bounds]
        finishes = np.zeros(len(own) + 1, dtype=bool)
        finishes[1:] = inside[:-1] & ~inside[1:]
        cuts = bounds[bounds > 0]
        finishes[cuts] |= inside[cuts - 1]
        starts = np.flatnonzero(begins)
        yield Block(row, own, starts, np.flatnonzero(finishes), np.searchsorted(starts, bounds))
        row = stop
