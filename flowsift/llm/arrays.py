"""NumPy helpers for the work inside one task. A ragged array is its flat values and the size of each row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ABSENT = -1


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each row begins, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def row_indices(sizes: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The runs ``start, start + 1, ...`` of the given sizes, one after another."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each row, in 64 bits; 0 for an empty row."""
    totals = np.zeros(len(sizes), np.float64 if values.dtype.kind == "f" else np.int64)
    totals[sizes > 0] = np.add.reduceat(
        values, offsets(sizes)[:-1][sizes > 0], dtype=totals.dtype
    )
    return totals


def padded_rows(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, padding: int
) -> np.ndarray:
    """The stretches ``values[start:end]``, none longer than ``width``, as the rows of a matrix."""
    extended = np.concatenate((values, np.full(width, padding, values.dtype)))
    rows = np.lib.stride_tricks.sliding_window_view(extended, width)[starts]
    short = np.flatnonzero(ends - starts < width)
    rows[short] = np.where(
        np.arange(width) < (ends - starts)[short, None], rows[short], padding
    )
    return rows


def batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to at most ``budget``; a larger row is a portion of its own."""
    bounds, first = offsets(sizes), 0
    while first < len(sizes):
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + budget, "right")) - 1
        )
        yield slice(first, last)
        first = last


def to_binary_column(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of each row as an Arrow column."""
    bounds = (offsets(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(values)]
    )


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one scrambling of unsigned 64-bit numbers."""
    keys = keys ^ (keys >> 30)
    keys *= 0xBF58476D1CE4E5B9
    keys ^= keys >> 27
    keys *= 0x94D049BB133111EB
    keys ^= keys >> 31
    return keys


class HashTable:
    """An open-addressing table from well-mixed, non-zero 64-bit keys to integers, used an array at a time."""

    def __init__(self, capacity: int, dtype: type):
        self.capacity = max(capacity, 1)
        n_slots = 1 << (2 * self.capacity - 1).bit_length()
        self.keys = np.zeros(n_slots, np.uint64)
        self.values = np.full(n_slots, ABSENT, dtype)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        """A table just large enough for these entries."""
        table = cls(len(keys), values.dtype)
        table.values[table.claim(keys)] = values
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or ``ABSENT``."""
        return self.values[self._probe(keys)]

    def claim(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, which is entered if it is new. The caller keeps within ``capacity``."""
        slots = self._probe(keys)
        waiting = np.flatnonzero(self.keys[slots] == 0)
        while len(waiting):
            self.keys[slots[waiting]] = keys[waiting]
            waiting = waiting[self.keys[slots[waiting]] != keys[waiting]]
            slots[waiting] = self._probe(keys[waiting])
        return slots

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        last = len(self.keys) - 1
        slots = (keys & last).view(np.int64)
        held = self.keys[slots]
        moving = np.flatnonzero((held != keys) & (held != 0))
        while len(moving):
            slots[moving] = (slots[moving] + 1) & last
            held = self.keys[slots[moving]]
            moving = moving[(held != keys[moving]) & (held != 0)]
        return slots
