"""Score whole documents by log-likelihood under a GRU language model trained on the corpus.

The network predicts symbols. The most frequent words each have a dedicated symbol, and all other words are hashed
into the remaining symbols by their two-byte suffix. Within a symbol, words are weighted by their smoothed counts in
the training corpus, with one extra pseudocount for unseen words. The vocabulary is therefore open and grows with the
corpus as a Spark table, while the network stays small. Words are compared by 63-bit fingerprints.

Training runs for one epoch, in rounds over increasingly large splits of the corpus. Each task trains a copy of the
current network on its own partition, and the weights are averaged after each round.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from flowsift.llm.arrays import ABSENT, HashTable, offsets, row_sums
from flowsift.llm.frames import reduce_partitions, broadcast_by_value
from flowsift.llm.gru import MAX_LANES, init_weights, log_likelihoods, train
from flowsift.llm.learning import Adam, Weights, load_weights, save_weights
from flowsift.llm.text import split_batches, words
from flowsift.operators.lookup import Lookup, join_lookups
from flowsift.runtime import stage
from flowsift.sources import files

SMOOTHING = 0.1
_END_TOKEN = np.uint64(1)
_MAX_COMBINER_WORDS = 2**20
_SCORING_CHUNK_TOKENS = 5_000_000
_MIN_LANES, _TOKENS_PER_LANE = 16, 1024


@dataclass(frozen=True)
class Settings:
    """Model and training settings.

    ``shares`` are the cumulative corpus fractions after which the tasks' weights are averaged. The counts of at most
    ``broadcast_words`` words are broadcast; the rest are looked up with a join.
    """

    n_classes: int = 32
    n_members: int = 32
    n_embedding: int = 16
    n_hidden: int = 24
    window_steps: int = 16
    learning_rate: float = 0.01
    shares: tuple[float, ...] = (1 / 32, 1 / 4, 1.0)
    broadcast_words: int = 2**19
    seed: int = 42

    @property
    def n_endings(self) -> int:
        """The number of symbols used as suffix buckets; each remaining symbol represents a single word."""
        return self.n_classes * self.n_members // 2


def _tokenise(
    texts: pa.Array, n_endings: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's fingerprint and suffix bucket, and each text's token count."""
    tokens = words(pc.ascii_lower(texts))
    data = np.frombuffer(tokens.data, np.uint8)
    text_ends = offsets(tokens.counts)[1:]
    suffixes = (
        data[np.maximum(tokens.ends - 2, tokens.starts)].astype(np.uint32) << 8
        | data[tokens.ends - 1]
    )
    endings = (suffixes * np.uint32(0x9E3779B1) >> 16) * n_endings >> 16
    keys = np.insert(tokens.fingerprints(), text_ends, _END_TOKEN)
    return keys, np.insert(endings.astype(np.int16), text_ends, 0), tokens.counts + 1


def _count_words(texts: DataFrame, n_endings: int) -> DataFrame:
    """Return each ``word`` with its ``ending`` and ``count``, using a bounded hash table for map-side aggregation."""

    def to_record_batch(table: HashTable, counts: np.ndarray) -> pa.RecordBatch:
        used_slots = np.flatnonzero(counts)
        columns = [
            table.keys[used_slots].view(np.int64),
            table.values[used_slots],
            counts[used_slots],
        ]
        return pa.record_batch(columns, ["word", "ending", "count"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HashTable(0, np.int16)
        counts = np.zeros(0, np.int64)
        for batch in split_batches(batches):
            keys, endings, _ = _tokenise(batch["text"], n_endings)
            if np.count_nonzero(table.values != ABSENT) + len(keys) >= table.capacity:
                yield to_record_batch(table, counts)
                table = HashTable(max(_MAX_COMBINER_WORDS, len(keys)), np.int16)
                counts = np.zeros(len(table.keys), np.int64)
            slots = table.claim(keys)
            table.values[slots] = endings
            np.add.at(counts, slots, 1)
        yield to_record_batch(table, counts)

    partial_counts = texts.mapInArrow(
        count_partition, "word long, ending short, count long"
    )
    return partial_counts.groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")
    )


def _is_frequent(counts: DataFrame, max_words: int) -> Column:
    """Build a predicate selecting at most ``max_words`` of the most frequent words, using a log-scale histogram."""
    histogram = (
        counts.groupBy(floor(8 * log2("count")))
        .agg(F.max("count"), count("*"))
        .collect()
    )
    for _, max_count, n_words in sorted(histogram, reverse=True):
        max_words -= n_words
        if max_words < 0:
            return col("count") > max_count
    return lit(True)


@dataclass(frozen=True)
class _Lexicon:
    """The ranks and log smoothed counts of the frequent words, and the smoothed count of each symbol."""

    ranks: HashTable
    log_counts: np.ndarray
    masses: np.ndarray
    n_endings: int

    @classmethod
    def of(
        cls, frequent: pa.Table, ending_masses: np.ndarray, n_symbols: int
    ) -> "_Lexicon":
        frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
        n_endings = len(ending_masses)
        smoothed = frequent["count"].to_numpy() + SMOOTHING
        top_k = smoothed[: n_symbols - n_endings]
        masses = np.full(n_symbols, SMOOTHING)
        masses[:n_endings] += ending_masses - np.bincount(
            frequent["ending"].to_numpy()[: len(top_k)], top_k, n_endings
        )
        masses[n_endings : n_endings + len(top_k)] = top_k
        ranks = HashTable.of(
            frequent["word"].to_numpy().view(np.uint64),
            np.arange(len(frequent), dtype=np.int32),
        )
        # The appended entry is the fallback for words whose rank is ABSENT.
        return cls(ranks, np.log10(np.append(smoothed, SMOOTHING)), masses, n_endings)

    def read(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's fingerprint, rank and symbol, and each text's token count."""
        keys, endings, lengths = _tokenise(texts, self.n_endings)
        ranks = self.ranks.get(keys)
        has_own_symbol = (ranks != ABSENT) & (ranks < len(self.masses) - self.n_endings)
        return (
            keys,
            ranks,
            np.where(has_own_symbol, ranks + self.n_endings, endings).astype(np.int16),
            lengths,
        )


def _train(
    texts: DataFrame, lexicon: Broadcast, weights: Weights, settings: Settings
) -> Weights:
    """Train for one epoch. Batch size grows with the tokens seen, stabilising training like learning rate decay."""
    n_steps, learning_rate, n_seen = settings.window_steps, settings.learning_rate, 0

    def train_partition(batches: Iterator[pa.RecordBatch]) -> tuple[Weights, int, int]:
        optimiser, n_tokens = (
            Adam({name: weight.copy() for name, weight in weights.items()}),
            0,
        )
        for batch in split_batches(batches):
            _, _, symbols, lengths = lexicon.value.read(batch["text"])
            n_lanes = min(
                max(_MIN_LANES, (n_seen + n_tokens) // _TOKENS_PER_LANE), MAX_LANES
            )
            train(optimiser, symbols, lengths, n_lanes, n_steps, learning_rate)
            n_tokens += len(symbols)
        return (
            {
                name: n_tokens * weight.astype(float)
                for name, weight in optimiser.weights.items()
            },
            n_tokens,
            n_tokens,
        )

    def merge(
        left: tuple[Weights, int, int], right: tuple[Weights, int, int]
    ) -> tuple[Weights, int, int]:
        return (
            {name: left[0][name] + right[0][name] for name in left[0]},
            left[1] + right[1],
            max(left[2], right[2]),
        )

    split_key = pmod(xxhash64(lit(settings.seed), "text"), lit(2**20)) / 2**20
    for low, high in zip((0.0, *settings.shares), settings.shares):
        sums, n_tokens, max_tokens = reduce_partitions(
            texts.filter((split_key >= low) & (split_key < high)),
            train_partition,
            merge,
        )
        if n_tokens:
            weights = {
                name: (total / n_tokens).astype(np.float32)
                for name, total in sums.items()
            }
            n_seen += max_tokens
    return weights


def _score_batches(
    batches: Iterator[pa.RecordBatch], lexicon: _Lexicon, weights: Weights
) -> Iterator[pa.RecordBatch]:
    """Encode incoming texts as symbols and score them in chunks large enough to fill the network's batches."""
    log_masses = np.log10(lexicon.masses)
    chunk = []
    n_tokens = 0
    for batch in split_batches(batches):
        keys, ranks, symbols, lengths = lexicon.read(batch["text"])
        sums = [
            row_sums(values, lengths)
            for values in (
                ranks == ABSENT,
                lexicon.log_counts[ranks],
                log_masses[symbols],
            )
        ]
        doc_ids = np.array(batch["doc_id"].to_pylist(), object)
        chunk.append(
            (doc_ids, symbols, lengths, keys[ranks == ABSENT].view(np.int64), *sums)
        )
        if (n_tokens := n_tokens + len(symbols)) >= _SCORING_CHUNK_TOKENS:
            yield _score_chunk(chunk, weights)
            chunk, n_tokens = [], 0
    if chunk:
        yield _score_chunk(chunk, weights)


def _score_chunk(
    chunk: list[tuple[np.ndarray, ...]], weights: Weights
) -> pa.RecordBatch:
    """Return each document's partial scores, treating ``rare`` words as unseen, along with the list of those words."""
    doc_ids, symbols, lengths, rare_words, n_rare, log_counts, log_mass = map(
        np.concatenate, zip(*chunk)
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "n_tokens": lengths,
            "n_frequent": lengths - n_rare,
            "log_counts": log_counts,
            "log_context": log_likelihoods(weights, symbols, lengths) / math.log(10)
            - log_mass,
            "rare": pa.ListArray.from_arrays(
                offsets(n_rare).astype(np.int32), rare_words
            ),
        }
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its word ``counts``, covering ``n_words`` distinct tokens and ``n_tokens`` in total."""

    settings: Settings
    weights: Weights
    counts: DataFrame
    lexicon: Broadcast
    rare_counts: DataFrame
    n_tokens: int
    n_words: int

    @classmethod
    def fit(cls, docs: DataFrame, settings: Settings = Settings()) -> "LanguageModel":
        """Count words and train on the full ``text`` of every row, including duplicates.

        With empty input, the model treats every token as unseen. The counts are exact, but the network weights also
        depend on row order and partitioning.
        """
        texts = docs.select("text")
        model = cls._untrained(stage(_count_words(texts, settings.n_endings)), settings)
        return replace(
            model, weights=_train(texts, model.lexicon, model.weights, settings)
        )

    @classmethod
    def _untrained(cls, counts: DataFrame, settings: Settings) -> "LanguageModel":
        """Build an untrained model that predicts smoothed unigram probabilities."""
        is_frequent = _is_frequent(counts, settings.broadcast_words)
        totals = np.zeros((2, settings.n_endings), np.int64)
        for ending, *sums in (
            counts.groupBy("ending").agg(F.sum("count"), count("*")).collect()
        ):
            totals[:, ending] = sums
        shape = settings.n_classes, settings.n_members
        lexicon = _Lexicon.of(
            counts.filter(is_frequent).toArrow(),
            totals[0] + SMOOTHING * totals[1],
            math.prod(shape),
        )
        priors = (lexicon.masses / lexicon.masses.sum()).reshape(shape)
        weights = init_weights(
            priors, settings.n_embedding, settings.n_hidden, settings.seed
        )
        lexicon_bc = broadcast_by_value(counts.sparkSession, lexicon)
        return cls(
            settings,
            weights,
            counts,
            lexicon_bc,
            counts.filter(~is_frequent),
            *totals.sum(axis=1).tolist(),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The counts grow with the corpus, so they are written as Parquet."""
        self.counts.write.parquet(f"{path}/counts")
        files.write_json(spark, f"{path}/settings.json", asdict(self.settings))
        save_weights(spark, path, self.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        weights = load_weights(spark, path)
        config = files.read_json(spark, f"{path}/settings.json")
        settings = Settings(**config | {"shares": tuple(config["shares"])})
        return replace(
            cls._untrained(spark.read.parquet(f"{path}/counts"), settings),
            weights=weights,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token; ``n_known`` counts the
        tokens seen in training. ``score`` is the model's log10 probability of the untruncated text, and
        ``base_score`` is the smoothed unigram baseline. A null or empty text has only the end token. Duplicate rows
        and null ids are scored normally. Other columns are ignored, and empty input produces empty output.
        """
        lexicon, weights = self.lexicon, self.weights

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _score_batches(batches, lexicon.value, weights)

        schema = "doc_id long, n_tokens long, n_frequent long, log_counts double, log_context double, rare array<long>"
        scored = docs.select(
            col("doc_id").cast("long").alias("doc_id"), "text"
        ).mapInArrow(score_batches, schema)
        scored = stage(scored.withColumn("row_no", monotonically_increasing_id()))
        # Salt hot keys: a word that was rare or absent in training may still dominate the scored corpus.
        rare_words = scored.select("row_no", explode("rare").alias("word"))
        count_lookup = Lookup.measure(self.rare_counts.select("word", "count"), "word")
        matched_words = join_lookups(rare_words, count_lookup, salt_by="row_no").filter(
            "count IS NOT NULL"
        )
        corrections = matched_words.groupBy("row_no").agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain"),
        )
        log_counts = col("log_counts") + coalesce("gain", lit(0.0))
        log_total = math.log10(self.n_tokens + SMOOTHING * (self.n_words + 1))
        return scored.join(corrections.hint("merge"), "row_no", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_frequent") + coalesce("n_rare", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_context")).alias("score"),
        )
