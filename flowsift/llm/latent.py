"""TF-IDF passage vectors and latent semantic analysis (LSA) using a distributed randomised SVD.

Passages are 32-word sliding windows with a stride of 16, so any 17 consecutive words are fully contained in some
passage. Terms are hashed words with binary term frequency. The SVD (Halko, Martinsson and Tropp, 2011) never
materialises the passage-term matrix A: each task computes A'A Q for its own rows, and Spark sums the partial products.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowsift.llm.arrays import ABSENT, offsets, row_indices, padded_rows, concat_ranges
from flowsift.llm.frames import reduce_partitions, broadcast_by_value
from flowsift.llm.text import flatten_bytes, find_byte_runs, split_batches

PASSAGE_WORDS, STRIDE_WORDS = 32, 16
N_TERMS = 2**19
_OVERSAMPLING = 16
_GATHER_BATCH_ROWS = 2**11
_IS_WORD_BYTE = bytes(
    byte > 127 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)
# (UTF-8 prefix, character length in bytes) for the Latin-1, general and CJK punctuation blocks.
_PUNCTUATION_BLOCKS = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


def hash_normalised_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and per-text offsets into it, ignoring case, whitespace and punctuation."""
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    codes = np.frombuffer(data, np.uint8)
    word_mask = np.frombuffer(data.translate(_IS_WORD_BYTE), bool).copy()
    for prefix, n_bytes in _PUNCTUATION_BLOCKS:
        positions = np.flatnonzero(codes == prefix[0])
        positions = positions[codes[positions + len(prefix) - 1] == prefix[-1]]
        word_mask[positions[:, None] + np.arange(n_bytes)] = False
    word_spans = find_byte_runs(data, bounds, word_mask)
    return word_spans.fingerprints(), offsets(word_spans.counts)


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to term ids in ``[0, N_TERMS)``."""
    return (word_hashes & (N_TERMS - 1)).astype(np.int32)


@dataclass(frozen=True)
class Passages:
    """A batch of passages, each with its source ``text`` index, its span in ``words`` and its distinct ``terms``.

    ``bounds`` holds the per-text offsets into ``words``. Rows of ``terms`` are padded with ``N_TERMS``.
    """

    words: np.ndarray
    bounds: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_words: int = 1) -> "Passages":
        """Split each text of at least ``min_words`` words into passages, aligning the last with the end of the text."""
        words, bounds = hash_normalised_words(texts)
        last_start = np.maximum(np.diff(bounds) - PASSAGE_WORDS, 0)
        counts = np.where(
            np.diff(bounds) >= max(min_words, 1), -(-last_start // STRIDE_WORDS) + 1, 0
        )
        text_idx = row_indices(counts)
        starts = bounds[text_idx] + np.minimum(
            STRIDE_WORDS * concat_ranges(0, counts), last_start[text_idx]
        )
        ends = np.minimum(starts + PASSAGE_WORDS, bounds[text_idx + 1])
        terms = padded_rows(to_term_ids(words), starts, ends, PASSAGE_WORDS, N_TERMS)
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = N_TERMS
        return cls(words, bounds, text_idx, starts, ends, terms)


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the smoothed passage-level IDF of each term, with a trailing 0 for padding, and the passage count."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(N_TERMS + 1, np.int64)
        n_passages = 0
        for batch in split_batches(batches):
            terms = Passages.of(batch["text"]).terms
            np.add.at(counts, terms.ravel(), 1)
            n_passages += len(terms)
        counts[N_TERMS] = n_passages
        return counts

    counts = reduce_partitions(texts, count_terms, np.add)
    idf = 1 + np.log((1 + counts[N_TERMS]) / (1 + counts[:N_TERMS]))
    return np.append(idf, 0).astype(np.float32), int(counts[N_TERMS])


def _sum_rows(matrix: np.ndarray, indices: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the ``matrix`` rows selected by each row of the ragged ``indices`` (a sparse binary matrix product)."""
    sums = np.zeros((len(sizes), matrix.shape[1]), matrix.dtype)
    starts = offsets(sizes)
    size_order = np.argsort(sizes)
    for rows in np.split(
        size_order, np.flatnonzero(np.diff(sizes[size_order], prepend=0))
    )[1:]:
        size = sizes[rows[0]]
        batch_size = max(1, _GATHER_BATCH_ROWS // size)
        for start in range(0, len(rows), batch_size):
            batch = rows[start : start + batch_size]
            sums[batch] = matrix.take(
                indices[np.arange(size)[:, None] + starts[batch]], axis=0
            ).sum(axis=0)
    return sums


@dataclass(frozen=True)
class Vocabulary:
    """TF-IDF matrix columns, restricted to query terms because only these affect a dot product with a query.

    ``columns`` maps term ids to column indices and ``weights`` holds each column's IDF. Passage norms use all terms.
    """

    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, queries: Passages, idf: np.ndarray) -> "Vocabulary":
        """Build a vocabulary from the terms in ``queries``."""
        terms = np.setdiff1d(queries.terms, [N_TERMS])
        columns = np.full(N_TERMS + 1, ABSENT, np.int32)
        columns[terms] = np.arange(len(terms))
        return cls(idf, columns, idf[terms][:, None])

    def lengths(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        weights = self.idf.take(terms)
        return np.sqrt(np.einsum("ij,ij->i", weights, weights))

    def project(self, terms: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Project the passages' TF-IDF vectors onto ``basis``."""
        return _sum_rows(self.weights * basis, *self._entries(terms))

    def gram_product(self, terms: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Compute ``A'A @ basis``, where the rows of A are the passages' L2-normalised TF-IDF vectors."""
        columns, sizes = self._entries(terms)
        projections = _sum_rows(self.weights * basis, columns, sizes)
        projections /= self.lengths(terms)[:, None] ** 2
        rows = np.sort(columns.astype(np.int64) << 32 | row_indices(sizes)) & 0xFFFFFFFF
        return self.weights * _sum_rows(
            projections, rows, np.bincount(columns, minlength=len(basis))
        )

    def _entries(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        columns = self.columns.take(terms)
        in_vocabulary = columns != ABSENT
        return columns.ravel().compress(in_vocabulary.ravel()), np.count_nonzero(
            in_vocabulary, axis=1
        )


def fit_latent_basis(
    texts: DataFrame,
    n_passages: int,
    queries: Passages,
    vocabulary: Vocabulary,
    rank: int,
    n_scans: int,
    seed: int,
) -> np.ndarray:
    """Return the top right singular vectors of the corpus and query passages, with one row per vocabulary column.

    The queries get the same total weight as the corpus, so they stay represented regardless of corpus size. The
    random sketch is initialised in the span of the queries, and each corpus scan performs one power iteration.
    """
    vocabulary_bc = broadcast_by_value(texts.sparkSession, vocabulary)
    n_columns = len(vocabulary.weights)

    def compute_corpus_product(basis: np.ndarray) -> np.ndarray:
        basis_bc = broadcast_by_value(texts.sparkSession, basis)

        def compute_partition_product(
            batches: Iterator[pa.RecordBatch],
        ) -> np.ndarray | float:
            total = 0.0
            for batch in split_batches(batches):
                total += vocabulary_bc.value.gram_product(
                    Passages.of(batch["text"]).terms, basis_bc.value
                )
            return total

        return reduce_partitions(
            texts,
            compute_partition_product,
            lambda acc, x: np.add(acc, x, dtype=np.float64),
        )

    sketch = np.random.default_rng(seed).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns)), np.float32
    )
    product = vocabulary.gram_product(queries.terms, sketch)
    for _ in range(max(n_scans, 1)):
        basis = np.ascontiguousarray(np.linalg.qr(product)[0], np.float32)
        product = vocabulary.gram_product(queries.terms, basis).astype(
            np.float64
        ) / len(queries.terms)
        product += compute_corpus_product(basis) / max(n_passages, 1)
    # The Nystrom approximation recovers the singular vectors from the last product, avoiding an extra scan.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    factor = product @ (
        eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    )
    return np.ascontiguousarray(
        np.linalg.svd(factor, full_matrices=False)[0][:, :rank], np.float32
    )
