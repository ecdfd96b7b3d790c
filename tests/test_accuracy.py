"""Tests that model-based and approximate jobs meet their accuracy guarantees on the real tables."""

import numpy as np
import pytest
from flowsift.plans import exploration
from flowsift.sources.tables import read_table


def test_approximate_profile_is_within_error_bounds(spark, larger_data_dir):
    flows_pdf = read_table(spark, larger_data_dir, "flows").toArrow().to_pandas()
    profile = exploration.approx_profile(spark, larger_data_dir).collect()
    assert len(profile) == 41
    for row in profile:
        values = flows_pdf[row.feature].to_numpy(float)
        values = values[np.isfinite(values)]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.approx_distinct == pytest.approx(
            len(np.unique(values)), rel=0.05, abs=2
        )
        for probability, estimate in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            assert (values < estimate).sum() <= (probability + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * row.n - 1
