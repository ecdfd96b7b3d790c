"""Exact per-row Shapley values for a stored forest, computed without a shuffle.

The value of a feature coalition is the forest's expected output when splits on those features are followed and all
other splits are averaged by cover. For one leaf this is a product over the features on its path. The Shapley value
of a product is the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from flowsift.functions.sql import name_at, number
from flowsift.models.serving import ServingModel, Tree, mean_probabilities
from flowsift.operators.blocks import Rows, from_matrix, map_batches, to_matrix
from flowsift.operators.trees import LEAF
from flowsift.schema import FLOW_ID

_FLOAT_MAX = np.finfo(float).max


class _LeafPath(NamedTuple):
    """A root-to-leaf path, with the value interval and cover fraction for each feature it splits on."""

    features: np.ndarray
    above: np.ndarray
    at_most: np.ndarray
    cover_share: np.ndarray
    output: np.ndarray


def _iter_leaf_paths(trees: Sequence[Tree]) -> Iterator[_LeafPath]:
    for tree in trees:
        stack = [(0, {})]
        while stack:
            node_idx, conditions = stack.pop()
            feature, threshold, left, right, cover = tree.nodes[node_idx].item()
            if feature == LEAF:
                path_fields = np.array(list(conditions.values())).reshape(-1, 3).T
                yield _LeafPath(
                    np.array(list(conditions), int),
                    *path_fields,
                    tree.probabilities[node_idx] / len(trees),
                )
                continue
            lower, upper, fraction = conditions.get(feature, (-np.inf, np.inf, 1.0))
            for child, bounds in (
                (left, (lower, min(upper, threshold))),
                (right, (max(lower, threshold), upper)),
            ):
                stack.append(
                    (
                        child,
                        conditions
                        | {
                            feature: (
                                *bounds,
                                fraction * tree.nodes["cover"][child] / cover,
                            )
                        },
                    )
                )


def _leaf_shapley_weights(
    in_bounds: np.ndarray,
    cover_fraction: np.ndarray,
    quadrature: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Return a leaf's Shapley weights by row and feature. ``in_bounds`` marks the path conditions each row meets."""
    points = (quadrature[0] + 1) / 2
    weights = quadrature[1] / 2
    delta = in_bounds - cover_fraction
    factors = cover_fraction[:, None] + delta[:, :, None] * points
    return delta * ((factors.prod(axis=1, keepdims=True) / factors) @ weights)


def _compute_shapley_values(
    paths: Sequence[_LeafPath], scaled: np.ndarray, classes: slice
) -> np.ndarray:
    """Return Shapley values with shape (features, classes, rows)."""
    columns = np.ascontiguousarray(scaled.T).clip(-_FLOAT_MAX, _FLOAT_MAX)
    shap_values = np.zeros((len(columns), len(paths[0].output[classes]), len(scaled)))
    quadrature = np.polynomial.legendre.leggauss(
        max(len(path.features) for path in paths) // 2 + 1
    )
    for path in paths:
        path_columns = columns[path.features]
        in_bounds = (path_columns > path.above[:, None]) & (
            path_columns <= path.at_most[:, None]
        )
        if 2 ** len(path_columns) < len(scaled):
            bits = 1 << np.arange(len(path_columns))
            all_patterns = np.arange(2 ** len(path_columns))[:, None] & bits > 0
            weights = _leaf_shapley_weights(
                all_patterns, path.cover_share, quadrature
            ).T.take(bits @ in_bounds, axis=1)
        else:
            weights = _leaf_shapley_weights(in_bounds.T, path.cover_share, quadrature).T
        output = path.output[classes]
        for class_no in np.flatnonzero(output):
            shap_values[path.features, class_no] += output[class_no] * weights
    return shap_values


def _require_class(model: ServingModel, class_no: int) -> None:
    model.require_trees()
    if not 0 <= class_no < model.trees[0].probabilities.shape[1]:
        raise ValueError(f"Model {model.version} has no class {class_no}")


def explain(model: ServingModel, flows: DataFrame, class_no: int) -> DataFrame:
    """Return SHAP values per flow and feature. A flow's values plus the base value sum to its class probability."""
    _require_class(model, class_no)
    trees = model.trees
    paths = list(_iter_leaf_paths(model.trees))
    n_features = len(model.inputs)

    def explain_batch(vectors: pa.Array) -> pa.Array:
        scaled = to_matrix(vectors, n_features)
        shap_values = _compute_shapley_values(
            paths, scaled, slice(class_no, class_no + 1)
        )[:, 0].T
        columns = [
            from_matrix(shap_values),
            np.ascontiguousarray(mean_probabilities(trees, scaled)[:, class_no]),
        ]
        return pa.StructArray.from_arrays(columns, ["contributions", "probability"])

    base_value = sum(path.output[class_no] * path.cover_share.prod() for path in paths)
    explain_udf = arrow_udf(
        explain_batch, "contributions array<double>, probability double"
    )
    vectors_df = model.with_inputs(flows, model.from_columns(), [FLOW_ID])
    exploded_df = vectors_df.withColumn("why", explain_udf("scaled")).selectExpr(
        FLOW_ID,
        "x",
        "why.probability",
        "posexplode(why.contributions) AS (input_no, shap_value)",
    )
    return exploded_df.selectExpr(
        FLOW_ID,
        f"{name_at(model.features, 'input_no')} AS feature",
        "x[input_no] AS feature_value",
        "shap_value",
        f"{number(base_value)} AS base_value",
        "probability",
    )


def importances(model: ServingModel, flows: DataFrame, class_no: int) -> DataFrame:
    """Return each feature's mean absolute SHAP value for ``class_no`` and across all classes, ranked by the former."""
    _require_class(model, class_no)
    paths = list(_iter_leaf_paths(model.trees))
    n_features = len(model.inputs)

    def summarise_batch(batch: pa.RecordBatch) -> Rows:
        abs_sums = np.abs(
            _compute_shapley_values(
                paths, to_matrix(batch["scaled"], n_features), slice(None)
            )
        ).sum(axis=2)
        return (
            (i, batch.num_rows, by_class[class_no], by_class.mean())
            for i, by_class in enumerate(abs_sums)
        )

    scaled_df = model.with_inputs(flows, model.from_columns(), []).select("scaled")
    sums_df = map_batches(
        scaled_df,
        summarise_batch,
        "input_no int, n bigint, one_class double, all_classes double",
    )
    all_features_df = flows.sparkSession.range(n_features, numPartitions=1).selectExpr(
        "int(id)", "0L", "0D", "0D"
    )
    means_df = (
        sums_df.union(all_features_df)
        .groupBy("input_no")
        .agg(
            expr("sum(one_class) / greatest(sum(n), 1) AS importance"),
            expr("sum(all_classes) / greatest(sum(n), 1) AS importance_all"),
            expr("sum(n) AS n_rows"),
        )
    )
    return means_df.selectExpr(
        f"{name_at(model.features, 'input_no')} AS feature",
        "importance",
        "importance_all",
        "row_number() OVER (ORDER BY importance DESC, input_no) AS importance_rank",
        "n_rows",
    )
