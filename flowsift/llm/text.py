"""Vectorised word splitting and hashing on flat UTF-8 buffers, avoiding a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsift.llm.arrays import splitmix64, offsets, batch_slices, concat_ranges

CHUNK_BYTES = 2**20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_WHITE_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Spans:
    """Byte ranges within ``data``, in row order. ``counts`` holds the number of spans per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a 63-bit hash of each full span. The top bit is set, reserving small values for sentinels."""
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        sizes = self.ends - self.starts
        hashes = splitmix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_spans = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_spans] - 1) >> 3
        block_idx = concat_ranges(1, n_tail_blocks)
        pos = np.repeat(self.starts[long_spans], n_tail_blocks) + 8 * block_idx
        tail_hashes = splitmix64(
            blocks[pos]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(self.ends[long_spans], n_tail_blocks) - pos, 8)
            ]
        )
        prefix_sums = np.cumsum(
            splitmix64(tail_hashes + block_idx.view(np.uint64) * _GOLDEN_RATIO)
        )[offsets(n_tail_blocks)[1:] - 1]
        hashes[long_spans] += np.diff(prefix_sums, prepend=np.uint64(0))
        return splitmix64(hashes + sizes.view(np.uint64) * _GOLDEN_RATIO) | np.uint64(
            1 << 63
        )


def flatten_bytes(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, row_offsets, data = column.buffers()
    row_offsets = np.frombuffer(
        row_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        bytes(memoryview(data or b"")[row_offsets[0] : row_offsets[-1]]),
        row_offsets - row_offsets[0],
    )


def words(column: pa.Array) -> Spans:
    """Split each text on ASCII whitespace and return the word spans."""
    data, row_offsets = flatten_bytes(column)
    return find_byte_runs(
        data, row_offsets, np.frombuffer(data.translate(NOT_WHITE_SPACE), bool)
    )


def find_byte_runs(data: bytes, row_offsets: np.ndarray, mask: np.ndarray) -> Spans:
    """Return the maximal runs of bytes selected by ``mask``, without crossing row boundaries."""
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[row_offsets] = False
    starts = np.flatnonzero(mask & ~continues[:-1])
    return Spans(
        data,
        starts,
        np.flatnonzero(mask & ~continues[1:]) + 1,
        np.diff(np.searchsorted(starts, row_offsets)),
    )


def chunk_slices(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``max_bytes`` each, to bound the size of a task's temporary arrays."""
    return batch_slices(
        pc.binary_length(column).fill_null(0).to_numpy() + 256, max_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`chunk_slices` to its ``text`` column."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"], max_bytes):
            yield batch[chunk]
