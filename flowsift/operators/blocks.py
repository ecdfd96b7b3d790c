"""Bulk transfer of numeric rows between Spark and NumPy.

A *block* is a bounded sequence of fixed-size records stored in one binary value. Spark joins, groups and shuffles
blocks like any other rows, and a task reads a block as a NumPy record array without conversion.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from flowsift.runtime import parse_schema, task_count

Rows = Iterable[Sequence[Any]]

_BYTES_PER_BATCH = 16 * 2**20
_ROWS_PER_BATCH = 10_000
BYTES_PER_CHUNK = 32 * 2**20
# Maximum number of partial sums merged by a single task or by the driver.
MAX_FAN_IN = 16


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list column with ``width`` doubles per row to a matrix, mapping null elements to NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def make_records(dtype: np.dtype, **fields: Any) -> np.ndarray:
    """Build a record array with the length of the first given field. Omitted fields are zero-filled."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def compress(records: np.ndarray) -> bytes:
    """Compress records into a block that can be concatenated with other blocks.

    Bytes are grouped by their offset in the record (byte shuffling), since most offsets vary little across values.
    """
    byte_planes = (
        np.frombuffer(records.tobytes(), np.uint8)
        .reshape(len(records), records.itemsize)
        .T
    )
    payload = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
    return (
        np.array([len(records), len(payload)], np.uint32).tobytes() + payload
        if len(records)
        else b""
    )


def decompress(block: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress any number of concatenated :func:`compress` outputs into one record array."""
    byte_planes = [np.empty((dtype.itemsize, 0), np.uint8)]
    end = 0
    while end < len(block):
        header = np.frombuffer(block, np.uint32, 2, end)
        (n_records, n_bytes), start = header.tolist(), end + header.nbytes
        end = start + n_bytes
        payload = pa.decompress(
            block[start:end], n_records * dtype.itemsize, "zstd", asbytes=True
        )
        byte_planes.append(
            np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, n_records)
        )
    return np.hstack(byte_planes).T.flatten().view(dtype)


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a ``(key, indices)`` pair for each distinct integer in ``keys``."""
    order = np.argsort(keys, kind="stable")
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, group_starts[1:]))


def hash_keys(keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Deterministically hash the salted keys to uniform 64-bit integers using the SplitMix64 finaliser."""
    hashes = keys.astype(np.uint64) + np.array(salt, np.uint64, ndmin=1) * np.uint64(
        0x9E3779B97F4A7C15
    )
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def hash_to_unit_interval(keys: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash the keys to doubles in [0, 1) using :func:`hash_keys`."""
    return (hash_keys(keys, salt) >> np.uint64(11)).view(np.int64) / 2.0**53


def _binary_size(cell: Any) -> int:
    if isinstance(cell, (list, tuple)):
        return sum(map(_binary_size, cell))
    return len(cell) if isinstance(cell, bytes) else 0


def _to_record_batches(rows: Rows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(dict(zip(schema.names, row, strict=True)))
        n_bytes += _binary_size(row)
        if n_bytes >= _BYTES_PER_BATCH or len(buffer) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about ``BYTES_PER_CHUNK`` to amortise per-batch overhead."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= BYTES_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Rows], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields a few large rows as tuples in ``schema`` order."""
    spark_schema, arrow_schema = parse_schema(schema)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), spark_schema
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Rows], schema: str
) -> DataFrame:
    """Map each Arrow batch of ordinary rows to a few large rows, usually blocks."""
    return map_partitions(
        df, lambda batches: (row for batch in batches for row in func(batch)), schema
    )


def map_blocks(df: DataFrame, func: Callable[..., Rows], schema: str) -> DataFrame:
    """Call ``func`` on each row of a DataFrame of blocks, passing the columns as keyword arguments."""
    return map_batches(
        df,
        lambda batch: (result for row in batch.to_pylist() for result in func(**row)),
        schema,
    )


def reduce_blocks(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Rows],
    schema: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Call ``func`` on each bounded group with keyword arguments: scalars for keys and lists for other columns."""
    spark_schema, arrow_schema = parse_schema(schema)

    def reduce_group(group: pa.Table) -> pa.Table:
        columns = {
            name: values[0] if name in keys else values
            for name, values in group.to_pydict().items()
        }
        return pa.Table.from_batches(
            _to_record_batches(func(**columns), arrow_schema), arrow_schema
        )

    grouped = df.repartition(
        n_partitions or task_count(df.sparkSession), *keys
    ).groupBy(*keys)
    return grouped.applyInArrow(reduce_group, spark_schema)


def _sum_by_key(
    parts: Iterable[tuple[int, np.ndarray | tuple[bytes, int]]],
) -> dict[int, np.ndarray]:
    """Sum vectors of doubles by key. Each is an array or a tuple of compressed bytes and uncompressed size."""
    totals = {}
    for key, part in parts:
        vector = (
            np.frombuffer(pa.decompress(*part, "lz4", asbytes=True))
            if isinstance(part, tuple)
            else part
        )
        totals[key] = totals[key] + vector if key in totals else vector
    return totals


def add_up(
    blocks: RDD, func: Callable[[Any], Iterable[tuple[int, np.ndarray]]]
) -> dict[int, np.ndarray]:
    """Apply ``func`` to each block and sum the resulting fixed-size vectors of doubles by key."""

    def sum_partition(partition: Iterable[Any]) -> Iterator[dict]:
        totals = _sum_by_key(part for block in partition for part in func(block))
        yield {
            key: (pa.compress(total, "lz4", asbytes=True), total.nbytes)
            for key, total in totals.items()
        }

    def merge(left: dict, right: dict) -> dict:
        return _sum_by_key([*left.items(), *right.items()]) if left else right

    depth = math.ceil(math.log(max(blocks.getNumPartitions(), 2), MAX_FAN_IN))
    return _sum_by_key(
        blocks.mapPartitions(sum_partition)
        .treeAggregate({}, merge, merge, depth)
        .items()
    )
