"""Detect verbatim and paraphrased benchmark contamination using latent semantic retrieval.

Every corpus passage is projected into a latent space and compared with the benchmark passages by cosine similarity.
Each candidate is then aligned with its item and verified using their word-level longest common subsequence (LCS) and
the presence of the item's answer. The benchmark is broadcast in bounded-size blocks, and the search shuffles no text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, pmod, xxhash64

from flowsift.llm.arrays import padded_rows
from flowsift.llm.frames import (
    digest,
    join_lookup,
    broadcast_by_value,
    unwrap_rows,
    wrap_rows,
)
from flowsift.llm.latent import (
    PASSAGE_WORDS,
    Passages,
    Vocabulary,
    compute_idf,
    fit_latent_basis,
    hash_normalised_words,
    to_term_ids,
)
from flowsift.llm.text import split_batches
from flowsift.runtime import create_small_table, stage, temporary_stages

EXCERPT_WORDS = 64
_SCORES_AT_ONCE = 2**18
_CANDIDATES_AT_ONCE = 2**11
_LEAK_SCHEMA = "doc_id long, text_key binary, item_id long, first_word long, cosine double, lcs_share double, has_answer boolean"


@dataclass(frozen=True)
class Settings:
    """Thresholds and retrieval settings for leak detection.

    A passage is a candidate if its latent cosine similarity to a benchmark passage is at least ``min_cosine_share``
    of the value it would have if it contained that whole passage. This gives short and long items the same recall.

    An item is verified on an excerpt of up to 64 words around the passage. It counts as leaked if the LCS covers
    ``copy_share`` of the excerpt or ``copy_words`` words, or if it covers ``paraphrase_share`` and the document also
    contains ``answer_share`` of the answer's words (IDF-weighted, in any order). If no answer is provided, the last
    quarter of the excerpt is used. Items shorter than ``min_item_words`` are inconclusive and never match.
    """

    rank: int = 112
    n_scans: int = 1
    min_cosine_share: float = 0.3
    copy_share: float = 0.75
    copy_words: int = 24
    paraphrase_share: float = 0.45
    answer_share: float = 0.5
    min_item_words: int = 5
    block_bytes: int = 2**20
    seed: int = 42


def lcs_lengths(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Compute the LCS length of each row pair (bit-parallel; Hyyrö, 2004). ``patterns`` must have 64 columns."""
    matches = np.packbits(
        texts.T[:, :, None] == patterns, axis=2, bitorder="little"
    ).view("<u8")[:, :, 0]
    unmatched = np.full(len(patterns), 2**64 - 1, np.uint64)
    for match in matches:
        hits = unmatched & match
        unmatched = (unmatched + hits) | (unmatched - hits)
    return np.bitwise_count(~unmatched).astype(np.int64)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark block.

    Multiplying a passage's latent vector by ``probes`` gives each cosine similarity relative to that of a full match.
    """

    item_ids: pa.Array
    items: Passages
    answers: tuple[np.ndarray, np.ndarray]
    vocabulary: Vocabulary
    basis: np.ndarray
    probes: np.ndarray
    settings: Settings

    def candidates(self, passages: Passages) -> Iterator[np.ndarray]:
        """Yield bounded batches of candidate pairs: corpus passage indices in row 0, benchmark indices in row 1."""
        latent = self.vocabulary.project(passages.terms, self.basis)
        n_probes = self.probes.shape[1]
        step = max(1, _SCORES_AT_ONCE // n_probes)
        pending = np.empty(0, np.int64)
        for start in range(0, len(latent), step):
            is_candidate = (
                latent[start : start + step] @ self.probes
                >= self.settings.min_cosine_share
            )
            pending = np.append(
                pending, start * n_probes + np.flatnonzero(is_candidate)
            )
            while len(pending) >= (
                _CANDIDATES_AT_ONCE if start + step < len(latent) else 1
            ):
                yield np.stack(np.divmod(pending[:_CANDIDATES_AT_ONCE], n_probes))
                pending = pending[_CANDIDATES_AT_ONCE:]

    def _align(
        self, passages: Passages, pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the pairs that pass the exact cosine check, their cosines and their best IDF-weighted word offsets."""
        items, vocabulary, (corpus_idx, bench_idx) = self.items, self.vocabulary, pairs
        terms = items.terms[bench_idx]
        is_shared = (terms[:, :, None] == passages.terms[corpus_idx][:, None, :]).any(
            axis=2
        )
        dot_products = (vocabulary.idf[terms] ** 2 * is_shared).sum(axis=1)
        norms = vocabulary.lengths(terms)
        is_similar = dot_products >= self.settings.min_cosine_share * norms**2
        corpus_idx, bench_idx = pairs = pairs[:, is_similar]
        cosines = (
            dot_products[is_similar]
            / norms[is_similar]
            / vocabulary.lengths(passages.terms[corpus_idx])
        )

        item_words = padded_rows(
            items.words,
            items.starts[bench_idx],
            items.ends[bench_idx],
            PASSAGE_WORDS,
            0,
        )
        words = padded_rows(
            passages.words,
            passages.starts[corpus_idx],
            passages.ends[corpus_idx],
            PASSAGE_WORDS,
            1,
        )
        pair, item_pos, doc_pos = np.nonzero(
            item_words[:, :, None] == words[:, None, :]
        )
        votes = np.zeros((len(corpus_idx), 2 * PASSAGE_WORDS))
        np.add.at(
            votes,
            (pair, doc_pos - item_pos + PASSAGE_WORDS),
            vocabulary.idf[to_term_ids(words[pair, doc_pos])],
        )
        return (
            pairs,
            cosines,
            passages.starts[corpus_idx]
            - items.starts[bench_idx]
            + votes.argmax(axis=1)
            - PASSAGE_WORDS,
        )

    def _has_answer(
        self,
        item: int,
        excerpt: np.ndarray,
        remaining_words: np.ndarray,
        n_aligned: int,
    ) -> bool:
        """Check whether the document contains the item's answer.

        An explicit answer may appear some distance after the aligned span; an inferred one must lie within it.
        """
        words, bounds = self.answers
        if len(answer := words[bounds[item] : bounds[item + 1]]):
            search_window = remaining_words[: n_aligned + EXCERPT_WORDS + len(answer)]
        else:
            answer = excerpt[-math.ceil(len(excerpt) / 4) :]
            search_window = remaining_words[:n_aligned]
        weights = self.vocabulary.idf[to_term_ids(answer)]
        return bool(
            weights @ np.isin(answer, search_window)
            >= self.settings.answer_share * weights.sum()
        )

    def confirmed(
        self, passages: Passages, pairs: np.ndarray
    ) -> Iterator[tuple[int, int, tuple]]:
        """Yield the text index, item index and evidence for each candidate confirmed as a leak."""
        items, settings = self.items, self.settings
        (corpus_idx, bench_idx), cosines, shifts = self._align(passages, pairs)
        text = passages.text[corpus_idx]
        item = items.text[bench_idx]
        sizes = np.minimum(np.diff(items.bounds)[item], EXCERPT_WORDS)
        centred_starts = items.starts[bench_idx] - (EXCERPT_WORDS - PASSAGE_WORDS) // 2
        excerpt_starts = np.clip(
            centred_starts, items.bounds[item], items.bounds[item + 1] - sizes
        )
        margins = 2 + sizes // 4
        low = passages.bounds[text]
        high = passages.bounds[text + 1]
        starts, ends = (
            np.clip(excerpt_starts + shifts + offset, low, high)
            for offset in (-margins, sizes + margins)
        )
        excerpts = padded_rows(
            items.words, excerpt_starts, excerpt_starts + sizes, EXCERPT_WORDS, 0
        )
        aligned = padded_rows(
            passages.words, starts, ends, (ends - starts).max(initial=1), 1
        )
        n_common = lcs_lengths(excerpts, aligned)
        is_copy = n_common >= np.minimum(
            settings.copy_share * sizes, settings.copy_words
        )
        for k in np.flatnonzero(
            is_copy | (n_common >= settings.paraphrase_share * sizes)
        ):
            remaining_words = passages.words[starts[k] : high[k]]
            has_answer = self._has_answer(
                item[k], excerpts[k, : sizes[k]], remaining_words, ends[k] - starts[k]
            )
            if is_copy[k] or has_answer:
                first_word = max(excerpt_starts[k] + shifts[k] - low[k], 0)
                yield text[k], item[k], (
                    n_common[k] / sizes[k],
                    has_answer,
                    float(cosines[k]),
                    first_word,
                )

    def search(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield a batch with the best confirmed match for each document and item, if there are any."""
        passages, best = Passages.of(batch["text"]), {}
        for pairs in self.candidates(passages):
            for text, item, evidence in self.confirmed(passages, pairs):
                best[text, item] = max(evidence, best.get((text, item), evidence))
        if best:
            (texts, items), (lcs_shares, has_answer, cosines, first_words) = np.array(
                list(best)
            ).T, zip(*best.values())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(texts),
                    "text_key": batch["text_key"].take(texts),
                    "item_id": self.item_ids.take(items),
                    "first_word": first_words,
                    "cosine": cosines,
                    "lcs_share": lcs_shares,
                    "has_answer": has_answer,
                }
            )


def _partition_benchmark(
    benchmark: DataFrame, answer: str | None, block_bytes: int
) -> Iterator[pa.Table]:
    """Deduplicate the benchmark items and hash-partition them into blocks of about ``block_bytes``."""
    texts = [coalesce(column, lit("")) for column in ("text", answer or lit(None))]
    items = stage(
        benchmark.select(col("item_id").cast("long"), *texts)
        .toDF("item_id", "text", "answer")
        .distinct()
    )
    n_bytes = (
        items.selectExpr("sum(octet_length(text) + octet_length(answer) + 16)").first()[
            0
        ]
        or 0
    )
    n_blocks = math.ceil(n_bytes / block_bytes)
    for block in range(n_blocks):
        rows = items.filter(
            pmod(xxhash64(*items.columns), lit(n_blocks)) == block
        ).toArrow()
        yield rows.sort_by([(name, "ascending") for name in items.columns])


@temporary_stages()
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns; ``answer`` optionally names its answer column.

    Each row has the leak's zero-based ``first_word``, the passages' TF-IDF ``cosine``, ``lcs_share`` and
    ``has_answer``; ``text_key`` is a digest of the document's text. The corpus is rescanned for each benchmark block.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    keyed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        digest("text").alias("text_key"),
        "text",
    )
    idf, n_passages = compute_idf(texts)

    def find_block_leaks(block: pa.Table, items: Passages) -> DataFrame:
        vocabulary = Vocabulary.of(items, idf)
        basis = fit_latent_basis(
            texts,
            n_passages,
            items,
            vocabulary,
            settings.rank,
            settings.n_scans,
            settings.seed,
        )
        latent = vocabulary.project(items.terms, basis)
        probes = np.ascontiguousarray(
            latent.T / np.maximum((latent**2).sum(axis=1), 1e-12)
        )
        item_ids = block["item_id"].combine_chunks()
        answers = hash_normalised_words(block["answer"].combine_chunks())
        index = broadcast_by_value(
            spark,
            _BenchmarkIndex(
                item_ids, items, answers, vocabulary, basis, probes, settings
            ),
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield from index.value.search(batch)

        return keyed_docs.mapInArrow(search_partition, _LEAK_SCHEMA)

    leaks = create_small_table(spark, [], _LEAK_SCHEMA)
    for block in _partition_benchmark(benchmark, answer, settings.block_bytes):
        items = Passages.of(block["text"].combine_chunks(), settings.min_item_words)
        if len(items.terms):
            leaks = leaks.union(find_block_leaks(block, items))
    return leaks


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (the number of leaked item ids) and their maximum ``lcs_share``.

    Texts are searched without truncation, and the result depends only on the text, including for duplicate rows and
    null ids. Null texts and texts without words are never flagged and, as benchmark items, match nothing. Duplicate
    items count once. An empty benchmark flags no rows, and empty input produces empty output.
    """
    by_item = find_leaks(docs, benchmark, answer, settings).groupBy(
        "text_key", "item_id"
    )
    by_text = by_item.agg(F.max("lcs_share").alias("lcs_share")).groupBy("text_key")
    leak_stats = by_text.agg(
        count("*").alias("n_items"), F.max("lcs_share").alias("lcs_share")
    )
    return unwrap_rows(
        join_lookup(
            wrap_rows(docs, text_key=digest("text")),
            leak_stats,
            "text_key",
            salt_by="row.doc_id",
        ),
        contaminated=isnotnull("n_items"),
        n_items=coalesce("n_items", lit(0)),
        lcs_share=coalesce("lcs_share", lit(0.0)),
    )
