"""Turn raw documents into packed training sequences: filter by quality, deduplicate, decontaminate and pack.

Each stage takes a Spark session, the previous stage's output and the directory of the other input tables. All stages
except the last preserve the input columns, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from flowsift.llm.decontamination import flag_contaminated
from flowsift.llm.frames import prepare_text_scan, unwrap_rows, wrap_rows
from flowsift.llm.line_dedup import remove_repeated_lines
from flowsift.llm.quality import THRESHOLD, QualityClassifier
from flowsift.llm.queries import QUALITY_FOLDS, is_held_out, piece_digests
from flowsift.llm.simhash import drop_near_duplicates
from flowsift.runtime import RollingCheckpoint
from flowsift.sources.tables import read_table


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the full row in a struct so operators cannot overwrite its columns."""
    return wrap_rows(prepare_text_scan(docs), doc_id=col("doc_id"), text=col("text"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. Only the text is scored, with null treated as empty."""
    docs = prepare_text_scan(docs)
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out(QUALITY_FOLDS))
    return docs.filter(QualityClassifier.fit(docs, labels).score() >= THRESHOLD)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line passages, update ``n_chars``, and drop documents that become blank.

    Documents whose text was already null or blank are kept.
    """
    deduped_df = remove_repeated_lines(_wrap_documents(docs))
    is_modified = col("n_removed_lines") > 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_modified, length("text")).otherwise(
            col("row.n_chars")
        )
    return unwrap_rows(
        deduped_df.filter(~is_modified | col("text").rlike(r"\S")), **updates
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster. Duplicate rows share a cluster, as do all texts with no words."""
    return drop_near_duplicates(
        prepare_text_scan(docs), shingle_words=3, max_distance=3
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item. Null and empty texts are kept."""
    flagged_df = flag_contaminated(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unwrap_rows(flagged_df.filter("NOT contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the pieces with their ids. Null text is treated as empty."""
    return piece_digests(prepare_text_scan(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_passages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to shared storage for the next stage to read.

    Each checkpoint is deleted as soon as the next one is complete, so only the last remains.
    """
    checkpoint = RollingCheckpoint(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        checkpoint.advance(partial(stage, spark, sf_dir=sf_dir))
    return checkpoint.frame
