"""Tests that each pipeline stage transforms the corpus as expected and handles edge-case and empty input."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from flowsift.llm.simhash import find_near_duplicate_clusters
from flowsift.runtime import stage
from flowsift.sources.tables import read_table
from tests.llm.corpora import collect_multiset


def test_pipeline_chains_stages_and_cleans_up_intermediate_tables(
    spark, data_dir, new_copies
):
    tables = [read_table(spark, data_dir, "documents")]
    for _, apply in STAGES[:-1]:
        tables.append(stage(apply(spark, tables[-1], data_dir)))
        assert tables[-1].dtypes == tables[0].dtypes
    raw, filtered, trimmed, deduplicated, clean = (
        dict(table.select("doc_id", "text").collect()) for table in tables
    )
    assert (
        raw.keys()
        > filtered.keys()
        > trimmed.keys()
        >= deduplicated.keys()
        > clean.keys()
    )

    labels = read_table(spark, data_dir, "labels").collect()
    assert sum((row.doc_id in filtered) == row.quality for row in labels) >= 0.95 * len(
        labels
    )
    assert (
        any(text != raw[i] for i, text in trimmed.items())
        and tables[2].filter("n_chars != length(text)").isEmpty()
    )
    assert deduplicated.keys() == {
        row.component_id for row in find_near_duplicate_clusters(tables[2]).collect()
    }
    items = [row.text for row in read_table(spark, data_dir, "benchmark").collect()]
    assert clean == {
        i: text
        for i, text in deduplicated.items()
        if not any(item in text for item in items)
    }
    staged_before = new_copies()
    assert collect_multiset(
        run(spark, data_dir).filter("start = 0"), "doc_id"
    ) == Counter(zip(clean))
    assert len(new_copies() - staged_before) == 1


@pytest.mark.parametrize("name, apply", STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_case_and_empty_input(
    spark, data_dir, odd_docs, no_docs, name, apply
):
    assert apply(spark, no_docs, data_dir).collect() == []
    result = apply(spark, odd_docs, data_dir)
    if name == "packing":
        assert collect_multiset(
            result.filter("start = 0"), "doc_id"
        ) == collect_multiset(odd_docs, "doc_id")
    else:
        input_cols = ("doc_id", "lang", "row", "score", "n_lines", "contaminated")
        rows = collect_multiset(result, *input_cols)
        assert (
            result.dtypes == odd_docs.dtypes
            and rows.total() > 30
            and rows <= collect_multiset(odd_docs, *input_cols)
        )
