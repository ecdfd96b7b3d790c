"""Query entry points that run each corpus operator on a full table, given a Spark session and a data directory."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    split,
    split_part,
    substring_index,
    transform,
)

from flowsift.llm import chat, decontamination, language_model
from flowsift.llm.embedding_dedup import near_duplicate_vectors
from flowsift.llm.frames import prepare_text_scan
from flowsift.llm.language_model import LanguageModel
from flowsift.llm.line_dedup import remove_repeated_lines
from flowsift.llm.packing import assemble_sequences, pack_documents
from flowsift.llm.pretokens import resolve_tokenizer_path
from flowsift.llm.quality import THRESHOLD, QualityClassifier
from flowsift.llm.sharding import shard_documents, write_shards
from flowsift.llm.simhash import find_near_duplicate_clusters
from flowsift.llm.token_counts import TokenCounter
from flowsift.runtime import temporary_stages
from flowsift.sources.output import Output
from flowsift.sources.tables import read_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 1
QUALITY_FOLDS, LANGUAGE_MODEL_FOLDS = 5, 10

Model = TypeVar("Model", LanguageModel, QualityClassifier)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_text_scan(read_table(spark, data_dir, "documents"))


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` is in the holdout fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def _load_or_fit_model(
    spark: SparkSession,
    model_cls: type[Model],
    fit: Callable[[], Model],
    model_dir: str | None,
    output_dir: str | None,
) -> Model:
    """Load a previous run's model from ``model_dir`` if set. Otherwise fit one and save it to ``output_dir`` if set."""
    if model_dir:
        return model_cls.load(
            spark, Output(spark, model_dir).current(model_cls.__name__)[0]
        )
    model = fit()
    if output_dir:
        with Output(spark, output_dir).new_snapshot(model_cls.__name__) as path:
            model.save(spark, path)
    return model


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = COUNTING_TOKENIZER,
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents with more than ``limit`` tokens."""
    docs = _read_documents(spark, data_dir)
    counts = TokenCounter.fit(docs, resolve_tokenizer_path(tokenizer)).apply(
        docs, limit
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def formatted_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each turn in ``conversations`` as text segments with loss flags and a conversation validity flag."""
    return chat.format_turns(read_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and compute checksums from the output to verify the round trip and the loss mask.

    ``turns_sha256`` covers the roles and texts parsed back from the formatted text; ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text that contributes to the loss.
    """

    def parse_turn(turn: Column) -> Column:
        role, rest = (
            split_part(turn, lit(chat.ROLE_END), lit(part)) for part in (1, 2)
        )
        content = substring_index(rest, chat.TURN_END, 1)
        return concat(chat.unescape(role), lit("\n"), chat.unescape(content), lit("\n"))

    raw_turns = F.filter(
        split("text", f"\\Q{chat.TURN_START}\\E"), lambda _, index: index > 0
    )
    loss_texts = transform(
        F.filter("segments", lambda seg: seg["loss"]),
        lambda seg: chat.unescape(seg["text"]),
    )
    parsed = chat.build_transcripts(chat.format_turns(turns)).withColumns(
        {
            "turns": transform(raw_turns, parse_turn),
            "trained": array_join(loss_texts, ""),
        }
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join("turns", ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


@temporary_stages()
def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dimensions: tuple[str, ...] = ("lang", "source", "n_chars"),
    n_shards: int = 8,
) -> DataFrame:
    """Write documents to ``shards`` balanced by byte size and clustered by ``dimensions``, and return a manifest."""
    sharded = shard_documents(
        read_table(spark, data_dir, "documents"), dimensions, n_shards=n_shards
    )
    with Output(spark, output_dir).new_snapshot(
        "shards", schema=sharded.schema.jsonValue()
    ) as path:
        written = write_shards(sharded, path)
    return written.select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    *,
    answer: str | None = None,
    settings: decontamination.Settings = decontamination.Settings(),
) -> DataFrame:
    """Flag documents that contain an item from the ``benchmark`` table. ``answer`` names its optional answer column."""
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = decontamination.flag_contaminated(
        _read_documents(spark, data_dir), benchmark, answer, settings
    )
    return flagged.select("doc_id", "contaminated", "n_items", "lcs_share")


def embedding_duplicates(
    spark: SparkSession, data_dir: str, *, min_cosine: float = 0.95
) -> DataFrame:
    """Match and cluster near-duplicate ``embeddings`` rows with a cosine similarity of at least ``min_cosine``."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), min_cosine)


def simhash_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Compute the SimHash of each document's shingles and cluster hashes within Hamming distance ``max_distance``."""
    return find_near_duplicate_clusters(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    settings: language_model.Settings = language_model.Settings(),
) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on 90% of the documents.

    The model is saved to ``output_dir``. Pass that directory as ``model_dir`` in a later run to skip training.
    """
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)

    def fit() -> LanguageModel:
        return LanguageModel.fit(docs.filter(~held_out), settings)

    model = _load_or_fit_model(spark, LanguageModel, fit, model_dir, output_dir)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score each document's quality with a classifier trained on an 80% split of the ``labels`` table.

    The classifier is saved to ``output_dir``. Pass that directory as ``model_dir`` later to score without labels.
    """
    docs = _read_documents(spark, data_dir)
    held_out = is_held_out(QUALITY_FOLDS)

    def fit() -> QualityClassifier:
        return QualityClassifier.fit(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        )

    classifier = _load_or_fit_model(
        spark, QualityClassifier, fit, model_dir, output_dir
    )
    return classifier.apply(docs, threshold).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def piece_digests(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return each piece with its token ids and their CRC32 checksum."""
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        end_id=END_ID,
        sequence_tokens=2048,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return piece_digests(_read_documents(spark, data_dir)).drop("ids")


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = END_ID,
    padding_id: int = 0,
    sequence_tokens: int = 2048,
) -> DataFrame:
    """Tokenise and pack all documents into padded training sequences."""
    docs = _read_documents(spark, data_dir)
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path(tokenizer),
        end_id=end_id,
        sequence_tokens=sequence_tokens,
    )
    return assemble_sequences(pieces, sequence_tokens, padding_id)


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, window_lines: int = 3
) -> DataFrame:
    """Remove passages of ``window_lines`` lines that duplicate an earlier passage in the corpus."""
    deduped = remove_repeated_lines(_read_documents(spark, data_dir), window_lines)
    return deduped.select("doc_id", "text", "n_lines", "n_removed_lines")
