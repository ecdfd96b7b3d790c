"""Test quantiles, moments, correlations and fingerprints on edge cases against NumPy and exact arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest
from flowsift.functions.sql import number, quoted, text
from flowsift.operators import distribution, profiling
from flowsift.operators.distribution import Distribution, column_moments
from flowsift.runtime import create_small_table
from tests.builders import INF, NAN, collect_sorted_rows


def make_df(spark, columns):
    schema = ", ".join(f"{quoted(name)} double" for name in columns)
    return create_small_table(spark, zip(*columns.values()), schema).repartition(5)


@pytest.fixture(scope="module")
def awkward():
    rng = np.random.default_rng(1)
    return {
        "narrow": (1.7e9 + rng.random(400) * 1e-3).tolist(),
        "wild": (
            rng.choice([-1, 1], 400) * 10.0 ** rng.uniform(-300, 300, 400)
        ).tolist(),
        "mostly zero": [0.0, -0.0, 0.0, 5.0] * 100,
        "gappy": [None, NAN, INF, -INF, *rng.normal(size=396).tolist()],
        "constant": [0.1] * 400,
        "single": [3.0] + [None] * 399,
        "empty": [NAN] * 400,
    }


@pytest.mark.parametrize("slices_per_pass", [1, distribution.SLICES_PER_PASS])
def test_quantiles_are_exact_regardless_of_pass_count(
    spark, awkward, monkeypatch, slices_per_pass
):
    monkeypatch.setattr(distribution, "SLICES_PER_PASS", slices_per_pass)
    probabilities = [Fraction(step, 5) for step in range(6)]
    actual = Distribution.of(make_df(spark, awkward), list(awkward)).quantiles(
        probabilities
    )
    assert list(actual) == [name for name in awkward if name != "empty"]
    for name, quantiles in actual.items():
        values = np.array(awkward[name], float)
        expected = np.quantile(
            values[np.isfinite(values)], np.array(probabilities, float)
        )
        np.testing.assert_allclose(
            quantiles, expected, rtol=1e-15 if name == "narrow" else 1e-11
        )


def test_moment_implementations_agree_and_constant_column_has_zero_std(spark, awkward):
    df = make_df(spark, awkward)
    columns = ["gappy", "constant", "single", "empty"]
    for moments in (
        column_moments(df, columns),
        Distribution.of(df, columns).moments(),
    ):
        assert moments["gappy"].sample_std == pytest.approx(
            np.std(awkward["gappy"][4:], ddof=1)
        )
        assert (moments["constant"].mean, moments["constant"].sample_std) == (0.1, 0.0)
        assert moments["single"].sample_std is None
        assert "empty" not in moments


def test_sketches_stay_within_error_bounds(spark):
    values = np.random.default_rng(2).lognormal(size=30_000).round(4)
    df = make_df(
        spark,
        {"x": values.tolist(), "zeros": [0.0, -0.0] * 15_000, "empty": [None] * 30_000},
    )
    empty_stats, x_stats, zeros_stats = collect_sorted_rows(
        profiling.sketch_columns(df, df.columns)
    )
    assert empty_stats == ("empty", 0, None, None, None, None, None, 0)
    assert zeros_stats[-1] == 1
    assert x_stats[1:4] == (30_000, values.min(), values.max())
    assert [np.mean(values <= quartile) for quartile in x_stats[4:7]] == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.001
    )
    assert x_stats[7] == pytest.approx(len(set(values)), rel=0.05)


def test_histograms_include_upper_edge_and_widen_constant_range(spark):
    df = make_df(
        spark, {"x": [0.0, 5.0, 10.0, 10.0], "constant": [2.0, 2.0, NAN, None]}
    )
    bins_df = profiling.histograms(
        Distribution.of(df, df.columns).counts, ["feature_no"], 2
    )
    assert collect_sorted_rows(bins_df) == [
        (0, 0, 0.0, 5.0, 1, 0.05),
        (0, 1, 5.0, 10.0, 3, 0.15),
        (1, 0, 1.5, 2.0, 0, 0.0),
        (1, 1, 2.0, 2.5, 2, 2.0),
    ]


def compute_exact_correlation(xs, ys):
    pairs = [
        (Fraction(x), Fraction(y))
        for x, y in zip(xs, ys)
        if math.isfinite(x) and math.isfinite(y)
    ]

    def co_moment(a, b):
        return len(pairs) * sum(p[a] * p[b] for p in pairs) - sum(
            p[a] for p in pairs
        ) * sum(p[b] for p in pairs)

    variance_product = co_moment(0, 0) * co_moment(1, 1)
    return len(pairs), (
        math.copysign(
            math.sqrt(co_moment(0, 1) ** 2 / variance_product), co_moment(0, 1)
        )
        if variance_product
        else None
    )


def test_fingerprint_ignores_row_order_and_detects_changes(spark):
    def compute_hash(rows, schema="a string, b string, c bigint", partitions=1):
        return profiling.fingerprint(
            create_small_table(spark, rows, schema).repartition(partitions)
        ).content_hash

    fixed_row, row = ("k", "k", 1), ("x", None, None)
    assert compute_hash([fixed_row, row]) == compute_hash(
        [row, fixed_row], partitions=3
    )
    variants = [
        ("X", None, None),
        ("x ", None, None),
        (None, "x", None),
        ("x", "", None),
        ("x", None, 0),
    ]
    tables = [
        [fixed_row, row],
        [fixed_row],
        [fixed_row, row, row],
        [fixed_row, row, row, row],
        *([fixed_row, variant] for variant in variants),
    ]
    hashes = [
        *map(compute_hash, tables),
        compute_hash([fixed_row, row], "a string, b string, d bigint"),
    ]
    assert len(set(hashes)) == len(hashes)


def test_sql_literals_round_trip(spark):
    strings = ["it's", "back\\slash", "${env:HOME}", "süd\n%_"]
    numbers = [-0.1, 5e-324, 1.7976931348623157e308, -INF, None]
    assert (
        list(
            spark.range(1)
            .selectExpr(*map(text, strings), *map(number, numbers))
            .first()
        )
        == strings + numbers
    )
