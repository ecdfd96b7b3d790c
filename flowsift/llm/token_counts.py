"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table of token lengths for the corpus's frequent pre-tokens. Misses fall back to a
per-worker cache, which encodes them on demand. Pre-tokens are never shuffled. The tiers affect only how often the
tokenizer runs, not the counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from flowsift.llm.arrays import ABSENT, HashTable, row_sums
from flowsift.llm.frames import (
    reduce_partitions,
    broadcast_by_value,
    unwrap_rows,
    wrap_rows,
)
from flowsift.llm.pretokens import MAX_CACHED_PIECES, load_encoder
from flowsift.llm.text import chunk_slices, split_batches

TABLE_ENTRIES = 2**18
_COUNT_BATCH_BYTES = 2**22

PieceCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


def _merge_top_counts(
    left: PieceCounts, right: PieceCounts, n_entries: int
) -> PieceCounts:
    """Merge two (fingerprints, counts, token lengths) tables, keeping the ``n_entries`` most frequent entries."""
    keys, counts, lengths = (np.concatenate(pair) for pair in zip(left, right))
    keys, first_indices, inverse = np.unique(
        keys, return_index=True, return_inverse=True
    )
    counts = np.bincount(inverse, counts)
    top_indices = np.sort(np.argsort(-counts, kind="stable")[:n_entries])
    return keys[top_indices], counts[top_indices], lengths[first_indices[top_indices]]


@dataclass(frozen=True)
class TokenCounter:
    """A tokenizer with a lookup table of frequent pre-tokens. Counts are exact whichever corpus it was fitted on."""

    encoder: Broadcast
    frequent: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        tokenizer_path: str,
        table_entries: int = TABLE_ENTRIES,
        cache_entries: int = MAX_CACHED_PIECES,
    ) -> "TokenCounter":
        """Build the table of frequent pre-tokens in ``text``. Each task returns at most ``table_entries`` entries."""
        encoder = broadcast_by_value(
            docs.sparkSession, load_encoder(tokenizer_path, cache_entries)
        )

        def merge(left: PieceCounts, right: PieceCounts) -> PieceCounts:
            return _merge_top_counts(left, right, table_entries)

        def count_pretokens(batches: Iterator[pa.RecordBatch]) -> PieceCounts:
            top_counts = np.empty(0, np.uint64), np.empty(0), np.empty(0, np.int32)
            for batch in split_batches(batches, _COUNT_BATCH_BYTES):
                pretokens = encoder.value.cut(batch["text"])
                keys = pretokens.fingerprints()
                order = np.argsort(keys)
                run_starts = np.flatnonzero(np.diff(keys[order], prepend=np.uint64(0)))
                counts = np.diff(run_starts, append=len(keys))
                repeated = order[run_starts[counts > 1]]
                lengths = encoder.value.lengths(pretokens, keys, repeated).astype(
                    np.int32
                )
                top_counts = merge(
                    top_counts, (keys[repeated], counts[counts > 1], lengths)
                )
            return top_counts

        keys, _, lengths = reduce_partitions(
            docs.select("text"), count_pretokens, merge
        )
        return cls(
            encoder, broadcast_by_value(docs.sparkSession, HashTable.of(keys, lengths))
        )

    def apply(self, docs: DataFrame, limit: int = 512) -> DataFrame:
        """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (whether the token count exceeds ``limit``).

        Every row is counted independently and without truncation, including duplicates and rows with null ids. Null
        text is treated as empty and has no tokens. Special tokens in the text are counted, but none are added.
        Empty input returns no rows.
        """
        encoder, lookup = self.encoder, self.frequent

        @arrow_udf("long")
        def token_count(texts: pa.Array) -> pa.Array:
            totals = np.zeros(len(texts), np.int64)
            for chunk in chunk_slices(texts):
                pretokens = encoder.value.cut(texts[chunk])
                keys = pretokens.fingerprints()
                lengths = lookup.value.get(keys)
                misses = np.flatnonzero(lengths == ABSENT)
                lengths[misses] = encoder.value.lengths(pretokens, keys, misses)
                totals[chunk] = row_sums(lengths, pretokens.counts)
            return pa.array(totals)

        return unwrap_rows(
            wrap_rows(docs, n_tokens=token_count("text")),
            n_bytes=coalesce(octet_length("row.text"), lit(0)).cast("long"),
            n_tokens=col("n_tokens"),
            over_limit=col("n_tokens") > limit,
        )
