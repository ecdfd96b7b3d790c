"""Corpus-wide passage deduplication using sliding windows of consecutive lines.

Duplicate detection shuffles only digests and line numbers. To handle skew, such as a window found in a third of the
corpus, the first occurrence is aggregated map-side before the shuffle and joined back with a salted key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    flatten,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flowsift.llm.frames import digest, join_lookup, unwrap_rows, wrap_rows
from flowsift.runtime import stage, temporary_stages

WINDOW_LINES = 3


def _apply_to_lines(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the array of lines, splitting ``text`` only once even if ``func`` iterates over them."""
    return transform(array(split(text, "\n")), func)[0]


def _window_digests(lines: Column, width: int) -> Column:
    """Return the digest of each sliding window of ``width`` lines, with null for all-blank windows."""

    def hash_window(start: Column) -> Column:
        window = [lines[start + offset] for offset in range(width)]
        return when(
            exists(array(*window), lambda line: line.rlike(r"\S")), digest(*window)
        )

    return when(
        size(lines) >= width,
        transform(sequence(lit(0), size(lines) - width), hash_window),
    )


def _lines_outside_windows(lines: Column, starts: Column, width: int) -> Column:
    """Return the lines not covered by any window. ``starts`` must be sorted, and windows may overlap."""
    gap_starts = concat(array(lit(0)), transform(starts, lambda start: start + width))
    gap_ends = array_append(starts, size(lines))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: when(start < end, sequence(start, end - 1)),
    )
    return transform(flatten(array_compact(gaps)), lambda index: lines[index])


def _count_lines(text: Column) -> Column:
    return coalesce(array_size(split(text, "\n")), lit(0)).cast("long")


@temporary_stages()
def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove from ``text`` every window of ``window_lines`` lines that duplicates an earlier window.

    Adds ``n_lines`` (the original line count) and ``n_removed_lines``. Lines are split on line feeds and compared
    exactly. Occurrences are ordered by ``doc_id`` and line number, so duplicates within a document are removed too.
    Null ids sort last and ties are broken by text hash. Rows with the same id and hash are treated as one document
    and get the same result.

    All-blank windows are ignored. Null texts and texts shorter than a window are unchanged, and a text with all its
    lines removed becomes empty. Texts are never truncated and no rows are dropped. Empty input gives empty output.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    doc_key = struct(
        isnull("doc_id").alias("last"),
        coalesce("doc_id", lit(0)).alias("id"),
        xxhash64("text").alias("hash"),
    )
    digests = _apply_to_lines(
        col("text"), lambda lines: _window_digests(lines, window_lines)
    )
    keyed = docs.select(doc_key.alias("document"), "text")
    windows = stage(
        keyed.select("document", posexplode(digests).alias("line", "window")).filter(
            "window IS NOT NULL"
        )
    )

    position = struct("document", "line")
    first_seen = windows.groupBy("window").agg(
        F.min(position).alias("first"), count("*").alias("n_places")
    )
    joined = join_lookup(
        windows,
        first_seen.filter("n_places > 1").drop("n_places"),
        "window",
        salt_by="document, line",
    )
    duplicates_by_doc = joined.filter(position > col("first")).groupBy("document")
    duplicate_starts = duplicates_by_doc.agg(
        sort_array(collect_set("line")).alias("starts")
    )

    text = col("row.text")
    has_duplicates = isnotnull("starts")
    wrapped = join_lookup(
        wrap_rows(docs, document=doc_key),
        duplicate_starts,
        "document",
        salt_by="document",
    )
    deduped_lines = when(
        has_duplicates,
        _apply_to_lines(
            text,
            lambda lines: _lines_outside_windows(lines, col("starts"), window_lines),
        ),
    )
    return unwrap_rows(
        wrapped.withColumns({"kept": deduped_lines, "n_lines": _count_lines(text)}),
        text=when(has_duplicates, array_join("kept", "\n")).otherwise(text),
        n_lines=col("n_lines"),
        n_removed_lines=when(has_duplicates, col("n_lines") - size("kept")).otherwise(
            0
        ),
    )
