"""Numeric encoding of categorical columns.

The cardinality of a column such as a host address grows with the data, so categories are stored in a lookup table
and joined. Spark ML's StringIndexer would hold them all in one process.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from flowsift.functions.sql import array, number, quoted, text, with_expressions
from flowsift.operators.lookup import Lookup, join_lookups
from flowsift.operators.ordering import ranks
from flowsift.runtime import checkpoint, concurrently
from flowsift.schema import FLOW_ID
from flowsift.sources import files

MAX_ONEHOT_CATEGORIES = 10
# Placeholder category for nulls in an indexed column.
NULL_CATEGORY = "nan"


@dataclass(frozen=True)
class CategoryEncoder:
    """One-hot encodes columns with low training cardinality and indexes the others in sorted order.

    ``flagged`` holds each one-hot column's sorted categories except the first, which is encoded as all zeros.
    ``indexed`` holds each other column's lookup table and cardinality, which is also the index for unseen values.
    """

    flagged: dict[str, list[str]]
    indexed: dict[str, tuple[Lookup, int]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        max_onehot: int = MAX_ONEHOT_CATEGORIES,
    ) -> "CategoryEncoder":
        """Learn the categories of all ``columns`` in one scan."""
        long_df = train_df.selectExpr(
            f"posexplode({array(map(quoted, columns))}) AS (position, category)"
        )
        categories = checkpoint(long_df.distinct())
        cardinality = dict(
            categories.groupBy("position").agg(count("category")).collect()
        )
        onehot_categories, index_tasks = {}, {}
        for position, name in enumerate(columns):
            column_categories = categories.filter(f"position = {position}").select(
                "category"
            )
            if cardinality.get(position, 0) <= max_onehot:
                onehot_categories[name] = sorted(
                    category for (category,) in column_categories.dropna().collect()
                )[1:]
            else:
                index_tasks[name] = partial(
                    _build_index_lookup, column_categories, name
                )
        return cls(
            onehot_categories,
            dict(
                zip(
                    index_tasks,
                    concurrently(train_df.sparkSession, *index_tasks.values()),
                )
            ),
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each one-hot column with an array of flags and each indexed column with its index."""
        keyed_df = with_expressions(
            df,
            {
                name: f"coalesce({quoted(name)}, {text(NULL_CATEGORY)})"
                for name in self.indexed
            },
        )
        joined_df = join_lookups(
            keyed_df, *(lookup for lookup, _ in self.indexed.values()), salt_by=FLOW_ID
        )
        encoding_exprs = {
            name: f"coalesce({quoted(f'_{name}_index')}, {unseen_idx}L)"
            for name, (_, unseen_idx) in self.indexed.items()
        }
        for name, categories in self.flagged.items():
            flags = array(
                f"int({quoted(name)} <=> {text(category)})" for category in categories
            )
            encoding_exprs[name] = f"CAST({flags} AS array<int>)"
        return with_expressions(joined_df, encoding_exprs).drop(
            *[f"_{name}_index" for name in self.indexed]
        )

    def apply_as_columns(self, df: DataFrame) -> DataFrame:
        """Like :meth:`apply`, but with one ``<name>_<number>`` column per flag. These columns are fixed at fit time."""
        flags = {
            f"{name}_{position + 1}": f"{quoted(name)}[{position}]"
            for name, categories in self.flagged.items()
            for position in range(len(categories))
        }
        return with_expressions(self.apply(df), flags).drop(*self.flagged)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the index lookups as tables, since they grow with the training data, and the rest as JSON."""
        for position, (lookup, _) in enumerate(self.indexed.values()):
            lookup.save(spark, f"{path}/indexes/{position}")
        cardinality = {
            name: n_categories for name, (_, n_categories) in self.indexed.items()
        }
        files.write_json(
            spark,
            f"{path}/categories.json",
            {"flagged": self.flagged, "indexed": cardinality},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryEncoder":
        """Load an encoder written by :meth:`save`."""
        metadata = files.read_json(spark, f"{path}/categories.json")
        indexed = {
            name: (Lookup.load(spark, f"{path}/indexes/{position}"), n_categories)
            for position, (name, n_categories) in enumerate(metadata["indexed"].items())
        }
        return cls(metadata["flagged"], indexed)


def _build_index_lookup(categories: DataFrame, name: str) -> tuple[Lookup, int]:
    distinct_df = categories.selectExpr(
        f"coalesce(category, {text(NULL_CATEGORY)}) AS category"
    ).distinct()
    ranked_df = ranks(checkpoint(distinct_df), [], "category")
    index_df = ranked_df.selectExpr(
        f"category AS {quoted(name)}", f"rank - 1 AS {quoted(f'_{name}_index')}"
    )
    lookup = Lookup.of(index_df, name)
    return lookup, lookup.table.count()


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each category as its target mean, computed both out-of-fold and over all training rows.

    Training rows use out-of-fold means to prevent target leakage. Categories with no such mean fall back to
    ``overall``, which holds the same means across all categories.
    """

    folds: int
    lookups: dict[str, Lookup]
    overall: list[float | None]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        column_map: Mapping[str, str],
        target: str,
        folds: int = 5,
    ) -> "TargetEncoder":
        """Fit the target means. ``column_map`` maps each output column to the categorical column it encodes."""
        labelled_df = train_df.filter(f"{quoted(target)} IS NOT NULL")
        # No row is in the fold numbered ``folds``, so the last mean is over all rows.
        means_expr = array(
            f"avg({quoted(target)}) FILTER (WHERE pmod({FLOW_ID}, {folds}) != {fold})"
            for fold in range(folds + 1)
        )

        def build_lookup(name: str) -> Lookup:
            return Lookup.of(
                labelled_df.groupBy(column_map[name]).agg(expr(means_expr).alias(name)),
                column_map[name],
            )

        overall_row, *lookups = concurrently(
            train_df.sparkSession,
            labelled_df.selectExpr(means_expr).first,
            *[partial(build_lookup, name) for name in column_map],
        )
        return cls(folds, dict(zip(column_map, lookups)), overall_row[0])

    def apply(self, df: DataFrame, is_train: str) -> DataFrame:
        """Add the encoded columns. ``is_train`` is a SQL predicate matching the rows used for fitting."""
        fold = f"int(if({is_train}, pmod({FLOW_ID}, {self.folds}), {self.folds}))"
        overall_means = array(map(number, self.overall))
        encoding_exprs = {
            name: f"coalesce({quoted(name)}[{fold}], {overall_means}[{fold}])"
            for name in self.lookups
        }
        return with_expressions(
            join_lookups(df, *self.lookups.values(), salt_by=FLOW_ID), encoding_exprs
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the per-category means as tables, since they grow with the training data, and the rest as JSON."""
        for position, lookup in enumerate(self.lookups.values()):
            lookup.save(spark, f"{path}/means/{position}")
        metadata = {
            "folds": self.folds,
            "columns": list(self.lookups),
            "overall": self.overall,
        }
        files.write_json(spark, f"{path}/target_means.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TargetEncoder":
        """Load an encoder written by :meth:`save`."""
        metadata = files.read_json(spark, f"{path}/target_means.json")
        lookups = {
            name: Lookup.load(spark, f"{path}/means/{i}")
            for i, name in enumerate(metadata["columns"])
        }
        return cls(metadata["folds"], lookups, metadata["overall"])
