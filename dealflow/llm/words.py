"""Words of many texts at once, as hashes in numpy arrays.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. These six are single bytes in UTF-8, so whole
columns of texts are cut into words on their bytes, without building a Python
object per word. Equal words (or sequences of words) have equal 64-bit hashes;
different ones collide with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
#: Texts are handled in slices of about so many bytes, which bounds the memory of a task.
SLICE_BYTES = 2 << 20

_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)

IN_WORD = np.ones(256, bool)
IN_WORD[list(SEPARATORS)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all 64 bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


@lru_cache(maxsize=4)
def _powers(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``step`` modulo 2**64 and of its inverse."""
    out = []
    for factor in (step, pow(step, -1, 1 << 64)):
        row = np.full(size, factor, np.uint64)
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, step: np.uint64) -> np.ndarray:
    """A hash for each run ``values[start:end]``, whatever its position."""
    size = 1 << max(16, int(len(values)).bit_length())
    up, down = _powers(int(step), size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Texts:
    """A slice of a text column: its bytes, and where each text begins and ends."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first = first
        self.data = data
        self.bounds = bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of true values, none reaching over two texts."""
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(inside))]
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1]
        start[edges] = inside[edges]
        end[:-1] &= ~inside[1:]
        end[edges - 1] = inside[edges - 1]
        return np.flatnonzero(start), np.flatnonzero(end) + 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text (counted from 0 in this slice) that each byte position is in."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A hash of the bytes of each run; ``fold_case`` takes A-Z as a-z."""
        return _run_hashes((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[self.data], starts, ends, _BYTE_STEP)

    def words(self, fold_case: bool = False) -> Words:
        starts, ends = self.runs(IN_WORD[self.data])
        bounds = np.searchsorted(starts, self.bounds)
        return Words(self.hashes(starts, ends, fold_case), bounds)


class Words:
    """The words of a slice of texts: their hashes, and each text's first and last word."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        self.hashes = hashes
        self.bounds = bounds

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, length: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows of ``length`` words in one text: first word, text and hash of each.

        With ``whole_if_shorter``, a text with fewer words (but some) is one window.
        """
        counts = self.counts
        owner = np.repeat(np.arange(len(counts)), counts)
        starts = np.arange(len(self.hashes))
        ends = starts + length
        last = self.bounds[1:][owner]
        fits = ends <= last
        if whole_if_shorter:
            short = (starts == self.bounds[:-1][owner]) & ~fits
            ends[short] = last[short]
            fits |= short
        starts, ends, owner = starts[fits], ends[fits], owner[fits]
        return starts, owner, _run_hashes(self.hashes, starts, ends, _WORD_STEP)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into slices of whole texts; null texts are empty ones.

    A text longer than ``size`` makes a slice of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield Texts(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last
