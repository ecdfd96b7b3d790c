"""Permutation feature importance: the drop in a forest's macro F1 when one feature is permuted across all rows.

Joining two random orderings on rank gives a uniform permutation. Each repeat pairs every row with one donor row,
whose features a task substitutes one at a time, so rows are shuffled once per repeat rather than once per feature.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsift.functions.randomness import random_long
from flowsift.models.serving import ServingModel, mean_probabilities
from flowsift.operators import evaluation
from flowsift.operators.blocks import to_matrix
from flowsift.operators.classes import class_name, filter_labelled
from flowsift.operators.ordering import with_random_ranks, rank_by_draw
from flowsift.runtime import checkpoint, create_small_table, task_count
from flowsift.schema import FLOW_ID, TARGET

IMPORTANCE_SCHEMA = (
    "feature string, n_test bigint, baseline_f1 double, drops array<double>, importance double, "
    "importance_std double, importance_rank int"
)
_UNSHUFFLED = -1


def with_permuted_vectors(vectors_df: DataFrame, repeats: int, seed: int) -> DataFrame:
    """Pair each (flow_id, class, ``scaled``) input row with a random ``donor`` vector, once per ``repeat``."""
    ranked_df = checkpoint(with_random_ranks(vectors_df, [], seed, "receiver"))
    replicated_df = ranked_df.selectExpr(
        "*", f"explode(sequence(0, {repeats - 1})) AS repeat"
    )
    sort_key_expr = f"{random_long(seed, 'donor', 'repeat', FLOW_ID)} AS draw"
    donors_df = rank_by_draw(
        replicated_df.selectExpr("repeat", "scaled AS donor", sort_key_expr), ["repeat"]
    )
    join_sides = replicated_df.select(
        "repeat", "rank", TARGET, "scaled"
    ), donors_df.select("repeat", "rank", "donor")
    receivers_df, donors_df = (
        df.repartition(task_count(vectors_df.sparkSession), "repeat", "rank")
        for df in join_sides
    )
    return receivers_df.join(donors_df.hint("merge"), ["repeat", "rank"])


def _confusion_counts(model: ServingModel, pairs_df: DataFrame) -> DataFrame:
    """Return confusion matrix counts by class name for each permuted ``input_no`` and ``repeat``."""
    trees, n_features = model.trees, len(model.inputs)

    def count_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            original = to_matrix(batch["scaled"], n_features)
            donor = to_matrix(batch["donor"], n_features)
            baseline_predictions = mean_probabilities(trees, original).argmax(axis=1)
            for feature_idx in range(_UNSHUFFLED, n_features):
                predictions = baseline_predictions.copy()
                if feature_idx != _UNSHUFFLED:
                    changed_rows = np.flatnonzero(
                        original[:, feature_idx] != donor[:, feature_idx]
                    )
                    permuted = original[changed_rows]
                    permuted[:, feature_idx] = donor[changed_rows, feature_idx]
                    predictions[changed_rows] = mean_probabilities(
                        trees, permuted
                    ).argmax(axis=1)
                columns = {
                    "input_no": np.full(len(original), feature_idx),
                    "prediction": predictions,
                }
                table = pa.table(
                    {name: batch[name] for name in ("repeat", TARGET)} | columns
                )
                groups = table.group_by(table.column_names, use_threads=False)
                yield from groups.aggregate([([], "count_all")]).to_batches()

    counts_df = pairs_df.mapInArrow(
        count_predictions,
        f"repeat int, {TARGET} string, input_no long, prediction long, count_all long",
    )
    predicted_expr = (
        f"{class_name(model.class_names, 'int(prediction)')} AS predicted_class"
    )
    return counts_df.selectExpr(
        "input_no",
        "repeat",
        f"{TARGET} AS true_class",
        predicted_expr,
        "count_all AS n",
    )


def importances(
    model: ServingModel, flows: DataFrame, repeats: int, seed: int
) -> DataFrame:
    """Return each feature's macro F1 drop per repeat, with mean, std and rank. Empty if no rows are labelled."""
    model.require_trees()
    if repeats < 1:
        raise ValueError(f"At least one repeat is needed; got {repeats}")
    vectors_df = model.with_inputs(
        filter_labelled(flows), model.from_columns(), [FLOW_ID, TARGET]
    ).drop("x")
    metrics_df = evaluation.metrics_of_cells(
        _confusion_counts(model, with_permuted_vectors(vectors_df, repeats, seed)),
        ["input_no", "repeat"],
    )
    metrics = {(row.input_no, row.repeat): row for row in metrics_df.collect()}
    rows = []
    if baseline := metrics.get((_UNSHUFFLED, 0)):
        # Round off floating-point error from summation order so that a feature with no effect has a drop of exactly 0.
        drops = {
            name: [
                round(baseline.macro_f1 - metrics[i, repeat].macro_f1, 13) + 0.0
                for repeat in range(repeats)
            ]
            for i, name in enumerate(model.features)
        }
        for rank, (name, f1_drops) in enumerate(
            sorted(drops.items(), key=lambda item: -np.mean(item[1])), start=1
        ):
            rows.append(
                (
                    name,
                    baseline.n,
                    baseline.macro_f1,
                    f1_drops,
                    np.mean(f1_drops),
                    np.std(f1_drops),
                    rank,
                )
            )
    return create_small_table(flows.sparkSession, rows, IMPORTANCE_SCHEMA)
