"""Isotonic calibration of class probabilities, for all models and classes at once.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Equal probabilities are
therefore aggregated before the shuffle, each probability range is pooled in its own task, and only the few
remaining pools from each range are merged again per model and class.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from flowsift.operators.ordering import range_bucket
from flowsift.runtime import checkpoint, collect_bounded

MAX_POOLS = 2_000_000
RELIABILITY_BINS = 10
_CURVE_KEYS = ("model_name", "class_index")
_POOL_SCHEMA = (
    "model_name string, class_index int, low double, high double, n bigint, hits bigint"
)


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge a curve's pools (``n`` rows with probabilities ``low`` to ``high``) until positive rates strictly increase."""
    sorted_pools = pools.sort_by("low")
    low, high, n, hits = (
        sorted_pools[name].to_numpy() for name in ("low", "high", "n", "hits")
    )
    while len(pool_starts := np.flatnonzero(np.diff(hits / n, prepend=-1) > 0)) < len(
        n
    ):
        low = low[pool_starts]
        high = np.maximum.reduceat(high, pool_starts)
        n, hits = np.add.reduceat(n, pool_starts), np.add.reduceat(hits, pool_starts)
    return pa.table(
        {name: pools[name][: len(n)] for name in _CURVE_KEYS}
        | {"low": low, "high": high, "n": n, "hits": hits}
    )


@dataclass(frozen=True)
class Calibrator:
    """Calibration curves per model and class, stored as knot probabilities and their calibrated values."""

    curves: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, scores_df: DataFrame, max_pools: int = MAX_POOLS) -> "Calibrator":
        """Fit a one-vs-rest isotonic regression on the predicted probabilities of each model and class."""
        labelled_df = scores_df.filter("true_class IS NOT NULL")
        exploded_df = labelled_df.selectExpr(
            "*", "posexplode(probabilities) AS (class_index, low)"
        )
        count_exprs = (
            expr("count(*) AS n"),
            expr("count_if(true_class = class_index) AS hits"),
        )
        counts_df = checkpoint(
            exploded_df.groupBy(*_CURVE_KEYS, "low").agg(*count_exprs)
        )
        pools_df = counts_df.withColumns(
            {"high": col("low"), "bucket": range_bucket(counts_df, "low")}
        )
        for keys in ([*_CURVE_KEYS, "bucket"], _CURVE_KEYS):
            pools_df = pools_df.groupBy(*keys).applyInArrow(
                _pool_adjacent_violators, _POOL_SCHEMA
            )
        knots = {}
        for model_name, class_index, low, high, n, hits in sorted(
            collect_bounded(pools_df, "pools", max_pools)
        ):
            knots.setdefault((model_name, class_index), {}).update(
                {low: hits / n, high: hits / n}
            )
        return cls(
            {
                key: (np.array(list(points)), np.array(list(points.values())))
                for key, points in knots.items()
            }
        )

    def apply(self, scores_df: DataFrame) -> DataFrame:
        """Add ``calibrated`` probabilities normalised to sum to 1, dropping rows with null probabilities.

        Curves are interpolated linearly between knots and clamped outside them. Models without a curve skip the
        mapping. If all classes map to 0, the result is a uniform distribution.
        """
        broadcast_curves = scores_df.sparkSession.sparkContext.broadcast(self.curves)

        def calibrate(model_names: pa.Array, vectors: pa.Array) -> pa.Array:
            lengths = vectors.value_lengths().to_numpy()
            model_names = model_names.dictionary_encode()
            offsets = np.append(0, lengths.cumsum())
            values = vectors.flatten().to_numpy().copy()
            for model_code, model_name in enumerate(model_names.dictionary.to_pylist()):
                model_rows = np.flatnonzero(
                    model_names.indices.to_numpy() == model_code
                )
                for class_index in range(lengths[model_rows].max()):
                    if curve := broadcast_curves.value.get((model_name, class_index)):
                        value_indices = (
                            offsets[model_rows[lengths[model_rows] > class_index]]
                            + class_index
                        )
                        values[value_indices] = np.interp(values[value_indices], *curve)
            row_indices = np.repeat(np.arange(len(lengths)), lengths)
            row_sums = np.bincount(row_indices, values)[row_indices]
            normalised = np.divide(
                values, row_sums, out=1 / lengths[row_indices], where=row_sums > 0
            )
            return pa.ListArray.from_arrays(offsets.astype(np.int32), normalised)

        calibrated_col = arrow_udf(calibrate, "array<double>")(
            "model_name", "probabilities"
        )
        return scores_df.filter("probabilities IS NOT NULL").withColumn(
            "calibrated", calibrated_col
        )


def _explode_predictions(calibrated_df: DataFrame) -> DataFrame:
    """Return the probability and outcome per labelled sample, class and ``stage`` (before or after calibration)."""
    stacked_df = calibrated_df.filter("true_class IS NOT NULL").selectExpr(
        "model_name",
        "true_class",
        "stack(2, 'before', probabilities, 'after', calibrated) AS (stage, shares)",
    )
    exploded_df = stacked_df.selectExpr(
        "*", "posexplode(shares) AS (class_index, probability)"
    )
    return exploded_df.selectExpr("*", "int(true_class = class_index) AS outcome")


def brier_scores(calibrated_df: DataFrame) -> DataFrame:
    """Compute the Brier score per model and stage: squared error summed over classes and averaged over samples."""
    return (
        _explode_predictions(calibrated_df)
        .groupBy("model_name", "stage")
        .agg(
            expr("count_if(class_index = 0) AS n"),
            expr(
                "sum(pow(probability - outcome, 2)) / count_if(class_index = 0) AS brier_score"
            ),
        )
    )


def reliability(calibrated_df: DataFrame, n_bins: int = RELIABILITY_BINS) -> DataFrame:
    """Compute mean probability and observed frequency per model, class, stage and non-empty equal-width bin."""
    bin_col = expr(f"least(int(probability * {n_bins}), {n_bins - 1}) AS bin_no")
    return (
        _explode_predictions(calibrated_df)
        .groupBy(*_CURVE_KEYS, "stage", bin_col)
        .agg(
            expr("count(*) AS n"),
            expr("avg(probability) AS mean_probability"),
            expr("avg(outcome) AS observed_frequency"),
        )
    )
