"""Document quality classification using multiple-instance learning: each document is a labelled bag of passages.

The network is trained on a size-limited sample of the labelled documents. Scoring encodes every passage of every
document map-side and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from flowsift.llm.arrays import offsets, row_indices, concat_ranges
from flowsift.llm.attention import ForwardPass, fit_attention
from flowsift.llm.frames import unwrap_rows, wrap_rows
from flowsift.llm.learning import Weights, load_weights, save_weights
from flowsift.llm.text import chunk_slices, flatten_bytes, words
from flowsift.runtime import stage, temporary_stages

PASSAGE_BYTES = 512
THRESHOLD = 0.3
_WORD_BUCKETS, _LONGEST_WORD = 128, 23
N_FEATURES = 256 + _WORD_BUCKETS + _LONGEST_WORD + 1 + 2


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into one or more passages and return their features and the passage count per text.

    The features are histograms of bytes, hashed words and word lengths, the duplicate word ratio, and passage size.
    """
    word_spans = words(texts)
    n_bytes = np.diff(flatten_bytes(texts)[1])
    n_passages = np.maximum(1, -(-n_bytes // PASSAGE_BYTES))
    sizes = (
        np.repeat(n_bytes, n_passages) + concat_ranges(0, n_passages)
    ) // np.repeat(n_passages, n_passages)
    n_words = np.diff(np.searchsorted(word_spans.starts, offsets(sizes)))

    def encode_histogram(
        values: np.ndarray, n_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(totals)) * n_bins, totals)
        flat_indices += values
        histogram = np.bincount(flat_indices, minlength=len(totals) * n_bins).reshape(
            -1, n_bins
        )
        return np.sqrt(
            histogram.astype(np.float32)
            / np.maximum(totals, 1).astype(np.float32)[:, None]
        )

    hashes = (word_spans.fingerprints() & 0xFFFFFFFF).view(np.int64)
    sorted_keys = np.sort(row_indices(n_words) << 32 | hashes)
    n_duplicates = np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32, minlength=len(sizes)
    )
    features = (
        encode_histogram(np.frombuffer(word_spans.data, np.uint8), 256, sizes),
        0.5 * encode_histogram(hashes & (_WORD_BUCKETS - 1), _WORD_BUCKETS, n_words),
        encode_histogram(
            np.minimum(word_spans.ends - word_spans.starts, _LONGEST_WORD),
            _LONGEST_WORD + 1,
            n_words,
        ),
        np.column_stack(
            (
                n_duplicates / np.maximum(n_words, 1),
                np.log1p(sizes) / np.log1p(PASSAGE_BYTES),
            )
        ),
    )
    return np.hstack(features, dtype=np.float32), n_passages


@temporary_stages()
def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int, seed: int
) -> pa.Table:
    """Collect labelled documents in a seeded random order, up to the ``max_docs`` and ``max_bytes`` limits."""
    mean_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    candidates = (
        matched_labels.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_docs)
    )
    eligible = docs.selectExpr("doc_id", "coalesce(text, '') AS text").filter(
        octet_length("text") <= max_bytes
    )
    deduped = (
        eligible.join(broadcast(candidates), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    sample = stage(deduped.withColumn("size", octet_length("text")))
    running_totals = sample.select(
        "draw", F.sum("size").over(Window.orderBy("draw")).alias("total")
    )
    within_limit = broadcast(running_totals.filter(col("total") <= max_bytes))
    return sample.join(within_limit, "draw", "left_semi").toArrow().sort_by("draw")


@dataclass(frozen=True)
class QualityClassifier:
    """Trained neural classifier that predicts document quality from text alone."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        max_training_docs: int = 10_000,
        max_training_bytes: int = 20 * 2**20,
        n_hidden: int = 32,
        n_epochs: int = 8,
        seed: int = 42,
    ) -> "QualityClassifier":
        """Train on full document texts and the binary ``label_col`` column of ``labels``, joined on ``doc_id``.

        Uses a random sample of at most ``max_training_docs`` documents and ``max_training_bytes`` of text. Null ids
        and labels other than 0 or 1 are ignored. For duplicate ids, labels are averaged and the text that sorts last
        is used. If there are no labelled documents, every score is 0.5.
        """
        labels = labels.select("doc_id", col(label_col).cast("double").alias("label"))
        sample = _sample_training_docs(
            docs, labels, max_training_docs, max_training_bytes, seed
        )
        texts = sample["text"].combine_chunks()
        instances = [np.empty((0, N_FEATURES), np.float16)]
        bag_sizes = np.zeros(len(texts), np.int64)
        for chunk in chunk_slices(texts):
            features, bag_sizes[chunk] = extract_passage_features(texts[chunk])
            instances.append(features.astype(np.float16))
        targets = sample["label"].to_numpy().astype(np.float32)
        return cls(
            fit_attention(
                np.concatenate(instances), bag_sizes, targets, n_hidden, n_epochs, seed
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, using all passages. Null or empty text is scored as one empty passage."""
        weights = self.weights

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk in chunk_slices(texts):
                scores[chunk] = ForwardPass(
                    weights, *extract_passage_features(texts[chunk])
                ).probabilities
            return pa.array(scores)

        return quality(text)

    def apply(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add the :meth:`score` column and ``predicted``, which is 1 when the score is at least ``threshold``.

        Rows are scored independently without truncation, even duplicates and null ids. Empty input gives empty output.
        """
        scored = wrap_rows(docs, score=self.score())
        return unwrap_rows(
            scored,
            score=col("score"),
            predicted=(col("score") >= threshold).cast("int"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model weights to a new directory."""
        save_weights(spark, path, self.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityClassifier":
        """Load a classifier written by :meth:`save`."""
        return cls(load_weights(spark, path))
