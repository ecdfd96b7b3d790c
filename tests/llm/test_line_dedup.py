"""Tests for deduplicating sliding windows of lines. All inline texts are synthetic."""

import random
from collections import Counter

import pytest

from flowsift.llm.line_dedup import remove_repeated_lines
from flowsift.llm.queries import deduplicated_lines
from flowsift.llm.queries_sql import LINE_DEDUP_SQL
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import collect_multiset, documents


def brute_force_line_dedup(rows, window_size=3) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, duplicate_indices = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            window = tuple(lines[start : start + window_size])
            if window in seen and "".join(window).strip():
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in duplicate_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduplicated_text,
            len(lines),
            len(duplicate_indices),
        )
    return Counter(results[row] for row in rows)


def run_line_dedup(docs_df, window_size=3) -> Counter:
    return collect_multiset(
        remove_repeated_lines(docs_df, window_size),
        "doc_id",
        "text",
        "n_lines",
        "n_removed_lines",
    )


def test_duplicate_windows_are_merged_and_removed(spark):
    texts = [
        "a|b|c|d",
        "x|a|b|c|d|y",
        "a|b|q",
        "b|c|d",
        "p|q|r|p|q|r|s",
        "||||",
        "ab|c|",
        "a|bc|",
    ]
    cleaned_df = remove_repeated_lines(
        documents(spark, enumerate(text.replace("|", "\n") for text in texts))
    )
    actual = [
        row.text.replace("\n", "|") for row in cleaned_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        "a|b|c|d",
        "x|y",
        "a|b|q",
        "",
        "p|q|r|s",
        "||||",
        "ab|c|",
        "a|bc|",
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_skewed_windows_match_brute_force(spark, as_if_large, width):
    choices = random.Random(1).choices
    rows = [
        (i, "\n".join(["h", "o", "t"] * (i % 2) + choices([*"abcdefg", ""], k=i % 9)))
        for i in range(300)
    ]
    assert run_line_dedup(documents(spark, rows), width) == brute_force_line_dedup(
        rows, width
    )


def test_edge_case_rows_match_brute_force(odd_docs, odd_rows):
    assert run_line_dedup(odd_docs) == brute_force_line_dedup(odd_rows)


def test_empty_input(no_docs):
    assert not run_line_dedup(no_docs)


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_table(
        deduplicated_lines(spark, data_dir).toArrow(), run_sql(LINE_DEDUP_SQL, data_dir)
    )
