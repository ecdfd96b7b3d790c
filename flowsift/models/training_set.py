"""Encode flows into the input format shared by all learners: a class index and an imputed feature vector."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowsift.errors import MissingTargetError
from flowsift.functions.sql import array, quoted, with_expressions
from flowsift.operators.classes import class_index, class_sizes, filter_labelled
from flowsift.operators.distribution import Distribution, column_quantiles
from flowsift.operators.imputation import fill_numeric_sql
from flowsift.operators.sampling import with_stratified_order, uniform_sample
from flowsift.runtime import (
    MAX_CONCURRENT_JOBS,
    apply_defaults,
    cache_bytes,
    checkpoint,
    concurrently,
    stage,
)
from flowsift.schema import FLOW_ID, SEED, TARGET, measure_columns

# For rows assigned to folds before resampling, these hold the fold assignment and whether the row is real or synthetic.
FOLD_COLUMNS = ("deal_no", "is_real")
SMALL_SET_PARTITIONS = 8
MIN_PARTITION_ROWS = 1000
MAX_PARTITION_CELLS = 2**22
# Overhead in bytes per row cached by a learner, on top of roughly one double per feature and per class.
CACHED_ROW_OVERHEAD = 64


def _partition_count(n_rows: int, n_features: int) -> int:
    """Derive the partition count from data size only, for reproducibility: Spark ML bootstraps per partition."""
    return max(
        min(SMALL_SET_PARTITIONS, n_rows // MIN_PARTITION_ROWS),
        math.ceil(n_rows * n_features / MAX_PARTITION_CELLS),
    )


@dataclass(frozen=True)
class Encoding:
    """The features, imputation values and class names used to encode flows for a model."""

    fills: dict[str, float]
    classes: list[str]

    @property
    def features(self) -> list[str]:
        """The feature names, in input order."""
        return list(self.fills)

    def apply(
        self, flows_df: DataFrame, keep: Sequence[str] = (FLOW_ID, TARGET)
    ) -> DataFrame:
        """Select ``keep``, feature vector ``x`` and, given a target, ``true_class``. Unseen classes share one index."""
        features_sql = array(
            fill_numeric_sql(name, fill_value)
            for name, fill_value in self.fills.items()
        )
        label_exprs = (
            [f"{class_index(self.classes)} AS true_class"]
            if TARGET in flows_df.columns
            else []
        )
        return flows_df.selectExpr(*keep, *label_exprs, f"{features_sql} AS x")


@dataclass(frozen=True)
class TrainingSet:
    """Encoded, labelled rows stored in a deterministic order, independent of input partitioning.

    ``rows`` contains flow_id, true_class and x. ``counted`` holds the feature value counts, if computed for imputation.
    """

    encoding: Encoding
    class_sizes: list[int]
    counted: Distribution | None
    rows: DataFrame
    seed: int

    @classmethod
    def prepare(
        cls,
        flows_df: DataFrame,
        *,
        fills: Mapping[str, float] | None = None,
        max_rows: int | None = None,
        seed: int = SEED,
    ) -> "TrainingSet":
        """Encode the labelled rows of ``flows_df``, or a uniform sample of ``max_rows`` of them.

        If ``fills`` is omitted, use all measure columns and impute missing values with the median, falling back to 0.
        """
        apply_defaults(flows_df.sparkSession)
        train_df = filter_labelled(flows_df)
        if max_rows is not None:
            train_df = stage(uniform_sample(train_df, max_rows, seed).drop("draw_no"))
        fold_cols = [name for name in FOLD_COLUMNS if name in train_df.columns]
        features = (
            measure_columns(train_df.drop(*fold_cols)) if fills is None else list(fills)
        )
        sizes, distribution = concurrently(
            flows_df.sparkSession,
            lambda: class_sizes(train_df),
            lambda: None if fills else Distribution.of(train_df, features),
        )
        if not sizes or not features:
            raise MissingTargetError(
                "Training needs at least one labelled row and one feature"
            )
        encoding = Encoding(
            dict(fills or dict.fromkeys(features, 0.0) | distribution.medians()),
            list(sizes),
        )
        encoded_df = encoding.apply(train_df, [FLOW_ID, *fold_cols])
        partitioned_df = encoded_df.repartition(
            _partition_count(sum(sizes.values()), len(features)), FLOW_ID
        )
        sorted_df = checkpoint(partitioned_df.sortWithinPartitions(FLOW_ID))
        return cls(
            encoding,
            list(sizes.values()),
            distribution and distribution.filled(encoding.fills),
            sorted_df,
            seed,
        )

    def quantiles(self, shares: Sequence[Fraction]) -> dict[str, list[float]]:
        """Return the exact quantiles of the imputed features."""
        if self.counted:
            return self.counted.quantiles(shares)
        feature_exprs = [
            f"x[{i}] AS {quoted(name)}" for i, name in enumerate(self.encoding.features)
        ]
        return column_quantiles(
            self.rows.selectExpr(*feature_exprs), self.encoding.features, shares
        )

    @cached_property
    def dealt(self) -> DataFrame:
        """The rows with :data:`FOLD_COLUMNS`, assigned lazily. With k folds, a row's fold is ``deal_no % k``."""
        if "deal_no" in self.rows.columns:
            return self.rows
        order_df = with_stratified_order(
            self.rows.selectExpr(FLOW_ID, f"true_class AS {TARGET}"), self.seed
        ).drop(TARGET)
        # Merge rows with their fold assignments by union and groupBy, since a join would impose its own partition count.
        union_df = self.rows.unionByName(order_df, allowMissingColumns=True)
        agg_exprs = [
            expr(f"any_value({name}, true) AS {name}")
            for name in union_df.columns
            if name != FLOW_ID
        ]
        partitioned_df = union_df.repartition(
            _partition_count(self.n_rows, len(self.encoding.features)), FLOW_ID
        )
        merged_df = (
            partitioned_df.groupBy(FLOW_ID)
            .agg(*agg_exprs)
            .selectExpr("*", "true AS is_real")
        )
        return checkpoint(merged_df.sortWithinPartitions(FLOW_ID))

    def without_fold(self, fold: int, folds: int) -> DataFrame:
        """Return the training rows when ``fold`` is held out."""
        return self.dealt.filter(f"deal_no % {folds} != {fold}")

    def held_out(self, fold: int, folds: int) -> DataFrame:
        """Return the validation rows for ``fold``, excluding synthetic rows."""
        return self.dealt.filter(f"is_real AND deal_no % {folds} = {fold}")

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return sum(self.class_sizes)

    def jobs_at_once(self, copies_per_job: int = 1) -> int:
        """Return the maximum number of concurrent jobs when each caches ``copies_per_job`` copies of the rows.

        A copy that overflows the executor cache is reread from disk on every training pass.
        """
        row_bytes = (
            8 * (len(self.encoding.features) + len(self.class_sizes))
            + CACHED_ROW_OVERHEAD
        )
        max_cached_jobs = cache_bytes(self.rows.sparkSession) // (
            copies_per_job * self.n_rows * row_bytes
        )
        return max(1, min(max_cached_jobs, MAX_CONCURRENT_JOBS))

    def only(self, features: Sequence[str]) -> "TrainingSet":
        """Return a copy of the training set restricted to ``features``."""
        features_sql = array(
            f"x[{self.encoding.features.index(name)}]" for name in features
        )
        encoding = Encoding(
            {name: self.encoding.fills[name] for name in features},
            self.encoding.classes,
        )
        return replace(
            self,
            encoding=encoding,
            rows=with_expressions(self.rows, {"x": features_sql}),
        )

    def check_class_indexes(self) -> None:
        """Raise if the stored class indices are not exactly 0 to n_classes - 1, e.g. if the input changed mid-read."""
        actual_indices = sorted(
            index for (index,) in self.rows.select("true_class").distinct().collect()
        )
        if actual_indices != list(range(len(self.class_sizes))):
            raise ValueError(
                f"Class indexes must run from 0 to {len(self.class_sizes) - 1}; found {actual_indices}"
            )
