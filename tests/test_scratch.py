"""Test that staged data is deleted as soon as it is no longer needed, and retained otherwise."""

import pytest
from flowsift.runtime import RollingCheckpoint, concurrently, stage, temporary_stages
from tests.builders import collect_sorted_rows


def test_temporary_stages_removes_only_data_staged_by_its_scope_and_threads(
    spark, new_copies
):
    retained_df = stage(spark.range(3))
    with temporary_stages():
        outer_df = stage(retained_df.filter("id > 0"))
        with temporary_stages():
            concurrently(spark, lambda: stage(outer_df), lambda: stage(retained_df))
            assert len(new_copies()) == 4
        assert len(new_copies()) == 2 and collect_sorted_rows(outer_df) == [(1,), (2,)]
    assert len(new_copies()) == 1 and retained_df.count() == 3


def test_temporary_stages_cleans_up_on_failure(spark, new_copies):
    with pytest.raises(Exception, match="broken"), temporary_stages():
        stage(
            stage(spark.range(3)).selectExpr(
                "if(id = 2, raise_error('broken'), id) AS id"
            )
        )
    assert not new_copies()


def test_rolling_checkpoint_retains_only_initial_and_latest_data(spark, new_copies):
    initial_df = stage(spark.range(2))
    checkpoint = RollingCheckpoint(initial_df)
    for _ in range(3):
        checkpoint.advance(
            lambda df: stage(df.selectExpr("id + 1 AS id")).selectExpr("2 * id AS id")
        )
        assert len(new_copies()) == 2
    assert collect_sorted_rows(checkpoint.frame) == [
        (14,),
        (22,),
    ] and collect_sorted_rows(initial_df) == [(0,), (1,)]
