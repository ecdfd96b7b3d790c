"""Exact percentile ranks relative to a training distribution."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from flowsift.functions.numeric import double_array
from flowsift.functions.sql import quoted
from flowsift.operators import lookup
from flowsift.operators.blocks import from_matrix, to_matrix
from flowsift.operators.distribution import Distribution, unpivot_values
from flowsift.operators.ordering import with_running_totals
from flowsift.runtime import checkpoint, stage

_BYTES_PER_VALUE = 16


@dataclass(frozen=True)
class PercentileRanker:
    """Computes a value's percentile as its rank in ``train``, with ties averaged, divided by the training count.

    Values not seen in training get the fraction of training values below them.
    """

    train: Distribution

    @property
    def names(self) -> list[str]:
        """Names of the columns added by :meth:`apply`."""
        return [f"{name}_percentile" for name in self.train.columns]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the percentile rank columns.

        Uses a single projection if the distinct training values can be broadcast, otherwise one join for all columns.
        """
        if not self.names:
            return df
        return self._joined(df) if self._sorted_values is None else self._searched(df)

    @cached_property
    def _sorted_values(self) -> Broadcast | None:
        """Broadcast of each column's sorted distinct values and the count below each, or None if too large."""
        counts = self.train.finite_counts
        if counts.count() * _BYTES_PER_VALUE > lookup.MAX_BROADCAST_BYTES:
            return None
        table = counts.toArrow().sort_by("value")
        feature_nos, values, weights = (
            table[name].to_numpy() for name in ("feature_no", "value", "n")
        )
        masks = (feature_nos == feature_no for feature_no in range(len(self.names)))
        return counts.sparkSession.sparkContext.broadcast(
            [(values[mask], np.append(0, weights[mask].cumsum())) for mask in masks]
        )

    def _searched(self, df: DataFrame) -> DataFrame:
        train_broadcast = self._sorted_values

        def compute_percentiles(vectors: pa.Array) -> pa.Array:
            percentiles = []
            for x, (values, cum_counts) in zip(
                to_matrix(vectors, len(train_broadcast.value)).T, train_broadcast.value
            ):
                n_below, n_at_or_below = (
                    cum_counts[np.searchsorted(values, x, side)]
                    for side in ("left", "right")
                )
                percentile = (
                    (n_below + n_at_or_below + (n_at_or_below > n_below))
                    / 2
                    / (cum_counts[-1] or np.nan)
                )
                percentiles.append(np.where(np.isfinite(x), percentile, np.nan))
            return from_matrix(np.column_stack(percentiles))

        ranked_df = df.withColumn(
            "_shares",
            arrow_udf(compute_percentiles, "array<double>")(
                expr(double_array(self.train.columns))
            ),
        )
        percentile_exprs = [
            f"nanvl(_shares[{i}], double(NULL)) AS {quoted(name)}"
            for i, name in enumerate(self.names)
        ]
        return ranked_df.selectExpr(*map(quoted, df.columns), *percentile_exprs)

    def _joined(self, df: DataFrame) -> DataFrame:
        """Union the input values into the training counts with weight 0, so ranks can be looked up by equi-join."""
        indexed_df = stage(
            df.selectExpr("*", "monotonically_increasing_id() AS _row_no")
        )
        unpivoted_df = unpivot_values(
            indexed_df, self.train.columns, ["_row_no"]
        ).filter("value IS NOT NULL")
        weights = self.train.finite_counts.union(
            unpivoted_df.selectExpr("feature_no", "value", "0L AS n")
        )
        weights = checkpoint(
            weights.groupBy("feature_no", "value").agg(expr("sum(n) AS n"))
        )
        key_expr = "struct(feature_no, value) AS cell"
        rank_expr = "if(n > 0, n_upto - n + (n + 1) / 2, n_upto)"
        totals_df = with_running_totals(weights, ["feature_no"], "value", ["n"])
        rank_lookup = lookup.Lookup.of(
            totals_df.selectExpr(
                key_expr, f"try_divide({rank_expr}, n_total) AS share"
            ),
            "cell",
        )
        by_row = lookup.join_lookups(
            unpivoted_df.selectExpr("_row_no", key_expr), rank_lookup, salt_by="_row_no"
        ).groupBy("_row_no")
        pivot_exprs = [
            f"max(if(cell.feature_no = {i}, share, NULL)) AS {quoted(name)}"
            for i, name in enumerate(self.names)
        ]
        return indexed_df.join(
            by_row.agg(*map(expr, pivot_exprs)).hint("merge"), "_row_no", "left"
        ).drop("_row_no")
