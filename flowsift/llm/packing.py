"""Pack documents into training sequences, using Hilbert curve ordering to group similar documents.

Each text is tokenised once. Its hashed token counts are projected to a few dimensions and mapped to a Hilbert index.
Documents are range-sorted by that index, so only the per-range totals are summed in a single task. The concatenated
token ids are then split into fixed-length sequences, so only the last sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from flowsift.llm.arrays import to_binary_column, offsets
from flowsift.llm.frames import broadcast_by_value
from flowsift.llm.pretokens import PieceEncoder, load_encoder
from flowsift.llm.text import flatten_bytes, split_batches
from flowsift.operators.ordering import range_bucket, with_running_totals
from flowsift.runtime import stage

HASHED_FEATURES = 1024
_CURVE_BITS, _TIE_BITS = 40, 22
# Randomly sampled boundaries give uneven ranges, so each task needs many ranges to limit skew.
_DOCUMENTS_PER_RANGE = 10
_ID_BYTES, _PIECES_AT_ONCE = 4, 512


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates in ``[0, 2**bits)`` (Skilling, 2004)."""
    axes = coords.T.astype(np.int64)
    bit_masks = [1 << level for level in range(bits - 1, 0, -1)]
    for bit in bit_masks:
        for axis in axes:
            is_set = (axis & bit) > 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(is_set, bit - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(coords), np.int64)
    for bit in bit_masks:
        flip_mask ^= np.where(axes[-1] & bit, bit - 1, 0)
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes ^ flip_mask:
            keys = keys << 1 | axis >> level & 1
    return keys


def _curve_keys(
    ids: np.ndarray, lengths: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(lengths)) * HASHED_FEATURES, lengths)
    flat_indices += ids & (HASHED_FEATURES - 1)
    counts = np.bincount(
        flat_indices, minlength=len(lengths) * HASHED_FEATURES
    ).reshape(len(lengths), -1)
    # The square roots of the relative frequencies form a unit vector, whose random projections are standard normal.
    # The logistic function approximates the normal CDF, so it spreads them almost uniformly over the grid.
    projected = np.sqrt(counts / np.maximum(lengths, 1)[:, None]) @ projection
    bits = _CURVE_BITS // projection.shape[1]
    return hilbert_keys((2**bits - 1) / (1 + np.exp(-1.702 * projected)), bits)


def _tokenise_documents(
    docs: DataFrame, encoder: PieceEncoder, end_id: int, projection: np.ndarray
) -> DataFrame:
    encoder_bc = broadcast_by_value(docs.sparkSession, encoder)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, lengths = encoder_bc.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": _curve_keys(ids, lengths, projection),
                    "doc_tokens": lengths + 1,
                    "ids": to_binary_column(
                        np.insert(ids, offsets(lengths)[1:], end_id), lengths + 1
                    ),
                }
            )

    schema = "doc_id long, curve_key long, doc_tokens long, ids binary"
    return docs.select(col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        tokenise, schema
    )


def _upcast_token_ids(pieces: DataFrame, id_type: np.dtype) -> DataFrame:
    """Upcast token ids to uint32 from the narrower, vocabulary-dependent type used during the shuffle."""

    def upcast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PIECES_AT_ONCE):
                chunk = batch.slice(start, _PIECES_AT_ONCE)
                data, bounds = flatten_bytes(chunk["ids"])
                ids = to_binary_column(
                    np.frombuffer(data, id_type).astype("<u4"),
                    np.diff(bounds) // id_type.itemsize,
                )
                yield chunk.set_column(chunk.schema.get_field_index("ids"), "ids", ids)

    return pieces.mapInArrow(upcast, pieces.schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_tokens: int = 2048,
    n_dimensions: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. Each token is in exactly one piece.

    A document is its fully tokenised ``text`` followed by ``end_id``, ``doc_tokens`` tokens in total. A piece is the
    slice of ``length`` tokens beginning at ``start``, stored in ``ids`` as little-endian uint32. It is placed at
    ``offset`` in sequence ``sequence_id``. Sequences are numbered from 0 in ``curve_key`` order. The result does not
    depend on partitioning.

    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null ``doc_id`` are packed normally,
    and ``curve_key`` ties are broken by a hash of the id. Other columns are ignored. Empty input gives empty output.
    """
    if sequence_tokens < 1 or not 1 <= n_dimensions <= _CURVE_BITS:
        raise ValueError(
            f"A sequence needs a token, and the curve 1 to {_CURVE_BITS} dimensions"
        )
    encoder = load_encoder(tokenizer_path)
    if not 0 <= end_id <= np.iinfo(encoder.id_type).max:
        raise ValueError(
            f"end_id must fit the {8 * encoder.id_type.itemsize} bits of this tokenizer's ids"
        )
    projection = np.random.default_rng(seed).standard_normal(
        (HASHED_FEATURES, n_dimensions)
    )
    # Duplicate texts share a curve key, so salt it with a doc_id hash to spread them across ranges.
    sort_key = shiftleft("curve_key", _TIE_BITS) + pmod(
        xxhash64("doc_id"), lit(2**_TIE_BITS)
    )
    tokenised = stage(
        _tokenise_documents(docs, encoder, end_id, projection).withColumn(
            "place", sort_key
        )
    )
    keyed = tokenised.withColumn("order", struct("place", "doc_id", xxhash64("ids")))
    bucket = range_bucket(tokenised, "place", _DOCUMENTS_PER_RANGE)
    with_totals = with_running_totals(keyed, [], "order", ["doc_tokens"], bucket)

    seq_len = sequence_tokens
    id_bytes = encoder.id_type.itemsize
    pieces = (
        with_totals.selectExpr("*", "doc_tokens_upto - doc_tokens AS first")
        .selectExpr(
            "*",
            f"explode(sequence(first div {seq_len}, (doc_tokens_upto - 1) div {seq_len})) AS sequence_id",
        )
        .selectExpr("*", f"greatest(sequence_id * {seq_len} - first, 0) AS start")
        .selectExpr(
            "*",
            f"least((sequence_id + 1) * {seq_len} - first, doc_tokens) - start AS length",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            f"(first + start) % {seq_len} AS offset",
            "curve_key",
            f"substring(ids, int(start * {id_bytes} + 1), int(length * {id_bytes})) AS ids",
        )
    )
    return (
        pieces if id_bytes == _ID_BYTES else _upcast_token_ids(pieces, encoder.id_type)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, unpadded length ``n_tokens`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids, sequence_tokens * _ID_BYTES, lit(padding_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
