"""Tests for running corpus jobs with command-line options and reusing models saved by earlier runs."""

import numpy as np
import pytest

from flowsift.llm.__main__ import main
from flowsift.sources.output import Output
from tests.builders import add_rows, collect_sorted_rows


def run(job: str, data_dir: str, output: Output, *options: str) -> int:
    return main(
        [
            job,
            "--data",
            data_dir,
            "--output",
            output.folder,
            *[f"--set={option}" for option in options],
        ]
    )


@pytest.mark.parametrize(
    "job, options",
    [
        ("quality_scores", ()),
        ("language_model_scores", ("settings.broadcast_words=800",)),
    ],
)
def test_saved_model_reproduces_scores_without_training_data(
    spark, data_dir, prose, tmp_path, job, options
):
    trained = Output(spark, str(tmp_path / "trained"))
    reused = Output(spark, str(tmp_path / "reused"))
    sample_dir = add_rows(
        tmp_path / "few", "documents", "doc_id long, text string", enumerate(prose[:5])
    )
    assert run(job, sample_dir, reused, f"model_dir={trained.folder}") == 1
    assert run(job, data_dir, trained, *options) == 0
    assert run(job, sample_dir, reused, f"model_dir={trained.folder}") == 0
    before, after = (
        collect_sorted_rows(output.read_table("result"), "doc_id", "score")
        for output in (trained, reused)
    )
    np.testing.assert_allclose(after, before[:5], rtol=1e-5, atol=1e-6)


def test_shards_are_written_as_output_table(data_dir, prose, output):
    assert (
        run("document_shards", data_dir, output, "n_shards=2", "dimensions=[source]")
        == 0
    )
    texts, shards = zip(
        *collect_sorted_rows(output.read_table("shards"), "text", "shard")
    )
    assert list(texts) == sorted(prose) and set(shards) == {0, 1}


def test_all_training_sequences_but_the_last_are_full(data_dir, output):
    assert run("training_sequences", data_dir, output, "sequence_tokens=256") == 0
    _, token_counts, ids = zip(
        *collect_sorted_rows(
            output.read_table("result"), "sequence_id", "n_tokens", "ids"
        )
    )
    assert set(token_counts[:-1]) == {256} and set(map(len, ids)) == {4 * 256}


def test_loss_applies_only_to_assistant_turns(data_dir, output):
    assert run("formatted_turns", data_dir, output) == 0
    loss_turns_df = output.read_table("result").filter(
        "array_contains(segments.loss, true)"
    )
    assert set(collect_sorted_rows(loss_turns_df, "role")) == {("assistant",)}
