"""Tests for GRU computations, exact token counts, and score improvement on held-out text."""

import math
from collections import Counter

import numpy as np
import pytest

from flowsift.llm import gru
from flowsift.llm.language_model import LanguageModel, Settings
from flowsift.llm.learning import Adam
from flowsift.llm.queries import language_model_scores
from tests.llm.corpora import assert_gradients_match, documents, split_lowercase_words

START_SYMBOL = 12


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(np.full((3, 4), 1 / 12), 5, 6, seed=0)
    return {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in initial_weights.items()
    }


def reference_log_likelihood(weights, symbols) -> float:
    state = np.zeros(6)
    previous = START_SYMBOL
    total = 0.0
    for symbol in symbols:
        input_proj = (
            weights["input"] @ weights["embedding"][previous]
            + weights["gate_bias"][:, 0]
        )
        hidden_proj = weights["recurrent"] @ state
        update, reset = np.split(
            1 / (1 + np.exp(-input_proj[:12] - hidden_proj[:12])), 2
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[12:] + reset * hidden_proj[12:]
        )
        previous = symbol
        class_id, member_id = divmod(symbol, 4)
        class_scores = np.exp(weights["class"] @ state + weights["class_bias"][:, 0])
        member_scores = np.exp(
            weights["member"][class_id] @ state + weights["member_bias"][class_id, :, 0]
        )
        total += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / member_scores.sum()
        )
    return total


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    weights, monkeypatch
):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 16)
    monkeypatch.setattr(gru, "MAX_LANES", 3)
    sequences = [
        np.random.default_rng(size).integers(12, size=size)
        for size in (1, 200, 7, 7, 50)
    ]
    actual = gru.log_likelihoods(
        weights, np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    np.testing.assert_allclose(
        actual, [reference_log_likelihood(weights, symbols) for symbols in sequences]
    )


def test_backpropagation_matches_finite_differences(weights):
    rng = np.random.default_rng(1)
    (inputs, targets), state = rng.integers(12, size=(2, 7, 3)), rng.normal(size=(6, 3))
    inputs[3, 1], loss_weights = START_SYMBOL, rng.random((7, 3))

    def loss(perturbed_weights):
        return -(
            loss_weights
            * gru.WindowPass(
                perturbed_weights, inputs, targets, state
            ).log_probabilities
        ).sum()

    assert_gradients_match(
        loss,
        weights,
        gru.WindowPass(weights, inputs, targets, state).gradients(loss_weights),
    )


def test_training_learns_multi_step_dependencies():
    keys = np.random.default_rng(2).integers(1, 12, size=20_000)
    symbols = np.column_stack([keys, *[np.zeros_like(keys)] * 3, keys]).ravel()
    optimiser = Adam(gru.init_weights(np.full((3, 4), 1 / 12), 8, 16, seed=0))
    gru.train(
        optimiser, symbols, np.full(len(keys), 5), n_lanes=8, n_steps=16, rate=0.02
    )
    valid, invalid = gru.log_likelihoods(
        optimiser.weights, np.array([3, 0, 0, 0, 3, 3, 0, 0, 0, 9]), np.array([5, 5])
    )
    assert valid > math.log(1 / 11) - 1 and invalid < valid - 3


@pytest.mark.parametrize("broadcast_words", [2**19, 50])
def test_edge_case_counts_match_brute_force(odd_docs, odd_rows, broadcast_words):
    model = LanguageModel.fit(
        odd_docs.filter("doc_id < 45"),
        Settings(broadcast_words=broadcast_words, shares=(1.0,)),
    )
    train_texts = [text for i, text in odd_rows if i is not None and i < 45]
    counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for i, text in odd_rows:
        freqs = np.array(
            [counts[token] for token in [*split_lowercase_words(text), None]]
        )
        expected.append(
            (
                -1 if i is None else i,
                len(freqs),
                (freqs > 0).sum(),
                np.log10((freqs + 0.1) / total).sum(),
            )
        )
    actual = np.array(sorted(model.score(odd_docs).fillna(-1, "doc_id").collect()))
    np.testing.assert_allclose(actual[:, :4], sorted(expected), rtol=1e-11)
    assert np.isfinite(actual[:, 4]).all() and (actual[:, 4] < 0).all()


def test_scoring_salts_skewed_words_that_were_rare_in_training(spark, as_if_large):
    model = LanguageModel.fit(
        documents(spark, [(1, "usual " * 9 + "rare")]), Settings(broadcast_words=1)
    )
    scores_df = model.score(
        documents(spark, [(i, "rare unseen " * i) for i in range(60)])
    )
    assert "_salt" in scores_df._jdf.queryExecution().optimizedPlan().toString()
    singleton_log_prob = math.log10(1.1 / 11.4)
    unseen_log_prob = math.log10(0.1 / 11.4)
    expected = [
        (i, 2 * i + 1, i + 1, (i + 1) * singleton_log_prob + i * unseen_log_prob)
        for i in range(60)
    ]
    np.testing.assert_allclose(sorted(scores_df.drop("score").collect()), expected)


def test_short_text_probabilities_sum_to_nearly_one(spark):
    texts = [f"w{i % 700}" for i in range(20_000)]
    model = LanguageModel.fit(
        documents(spark, enumerate(texts)).coalesce(1),
        Settings(n_classes=4, n_members=4),
    )
    scores = model.score(documents(spark, enumerate(["", *set(texts)]))).collect()
    assert 0.95 < sum(10**row.score for row in scores) <= 1 + 1e-6


def test_all_tokens_are_unknown_with_empty_training_set(spark, no_docs):
    model = LanguageModel.fit(no_docs)
    row = model.score(documents(spark, [(1, "two words")])).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and row.score < 0
    assert model.score(no_docs).collect() == []


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = language_model_scores(spark, data_dir).filter("held_out")
    assert (
        held_out_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.02
    )
