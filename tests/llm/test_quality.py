"""Tests that attention identifies the passages that determine a quality label. The corrupted texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowsift.llm.attention import ForwardPass, init_weights
from flowsift.llm.quality import (
    QualityClassifier,
    _sample_training_docs,
    extract_passage_features,
)
from flowsift.llm.queries import quality_scores
from flowsift.runtime import create_small_table
from flowsift.sources.tables import read_table
from tests.llm.corpora import assert_gradients_match, collect_multiset, documents

JUNK = " @@@ ^^^ ~~~" * 60


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    weights = {
        name: rng.normal(size=weight.shape)
        for name, weight in init_weights(5, 4, labels, rng).items()
    }

    def loss(perturbed_weights):
        return -np.log(
            1
            - np.abs(
                labels - ForwardPass(perturbed_weights, instances, sizes).probabilities
            )
        ).mean()

    assert_gradients_match(
        loss, weights, ForwardPass(weights, instances, sizes).gradients(labels)
    )


def test_trailing_low_quality_passage_flips_prediction(spark, prose):
    texts = [text + JUNK * (i % 2) for i, text in enumerate(prose[:180])]
    labels_df = create_small_table(
        spark, [(i, 1 - i % 2) for i in range(180)], "doc_id long, quality int"
    )
    classifier = QualityClassifier.fit(documents(spark, enumerate(texts)), labels_df)
    long_text = " ".join(prose[180:186])
    scored_df = classifier.apply(
        documents(spark, [(1, long_text), (2, long_text + JUNK)])
    )
    assert collect_multiset(scored_df, "doc_id", "predicted") == {(1, 1): 1, (2, 0): 1}
    assert (
        ForwardPass(
            classifier.weights, *extract_passage_features(pa.array([long_text + JUNK]))
        )
        .attention[-2:]
        .sum()
        > 0.5
    )


def test_training_sample_respects_row_and_size_limits(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = docs_df.selectExpr("doc_id", "1.0D AS label")
    assert len(_sample_training_docs(docs_df, labels_df, 7, 10**9, seed=1)) == 7
    assert (
        0
        < sum(
            _sample_training_docs(docs_df, labels_df, 1000, 30_000, seed=1)[
                "size"
            ].to_pylist()
        )
        <= 30_000
    )


def test_edge_case_scores_depend_only_on_text(spark, odd_docs, odd_rows):
    labels = [*((i, i % 2) for i in range(48)), (1, 0), (5, None), (6, 7), (None, 1)]
    scored_df = QualityClassifier.fit(
        odd_docs, create_small_table(spark, labels, "doc_id long, quality int")
    ).apply(odd_docs)
    rows = scored_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(odd_rows)
    score_by_text = {row.text or "": row.score for row in rows}
    for row in rows:
        assert row.score == pytest.approx(score_by_text[row.text or ""], abs=1e-5)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)


def test_score_defaults_to_one_half_without_labels(spark, no_docs):
    classifier = QualityClassifier.fit(
        no_docs, create_small_table(spark, [], "doc_id long, quality int")
    )
    assert classifier.apply(documents(spark, [(1, "some text")])).first().score == 0.5
    assert classifier.apply(no_docs).collect() == []


def test_held_out_accuracy(spark, larger_data_dir):
    evaluation_df = quality_scores(spark, larger_data_dir).join(
        read_table(spark, larger_data_dir, "labels"), "doc_id"
    )
    assert (
        evaluation_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        >= 0.95
    )
