"""Feature engineering on top-ranked flow measures: transforms, interactions, row aggregates and fitted features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from flowsift.errors import require_choice
from flowsift.functions.numeric import finite, measure, equal_width_bin
from flowsift.functions.sql import array, number, quoted, with_expressions
from flowsift.operators.distribution import (
    Distribution,
    Moments,
    column_medians,
    column_moments,
)
from flowsift.operators.imputation import fill_missing_values
from flowsift.operators.percentiles import PercentileRanker
from flowsift.operators.scaling import Scaler
from flowsift.schema import measure_columns
from flowsift.sources import files

# Added to the denominator so that division by zero gives a very large ratio instead of an undefined one.
RATIO_EPSILON = 1e-10
ROW_AGGREGATES = (
    "agg_sum",
    "agg_mean",
    "agg_std",
    "agg_max",
    "agg_min",
    "agg_median",
    "agg_skew",
)


def log_features(columns: Sequence[str]) -> dict[str, str]:
    """Build SQL for ``ln(x + 1)``, which compresses long tails. The result is null for ``x <= -1``."""
    return {f"{name}_log": f"log1p({measure(name)})" for name in columns}


def sqrt_features(columns: Sequence[str]) -> dict[str, str]:
    """Build SQL for ``sqrt(x)``, which compresses less than the logarithm. The result is null for ``x < 0``."""
    return {f"{name}_sqrt": finite(f"sqrt({quoted(name)})") for name in columns}


def power_features(columns: Sequence[str], degree: int = 2) -> dict[str, str]:
    """Build SQL for ``x ** degree``, which amplifies differences between large values."""
    return {
        f"{name}_pow{degree}": finite(f"pow({quoted(name)}, {degree})")
        for name in columns
    }


def product_features(columns: Sequence[str]) -> dict[str, str]:
    """Build SQL for the product of each pair of columns."""
    return {
        f"{a}_x_{b}": finite(f"double({quoted(a)}) * {quoted(b)}")
        for a, b in combinations(columns, 2)
    }


def ratio_features(columns: Sequence[str]) -> dict[str, str]:
    """Build SQL for the ratio of each column to every later column, such as bytes per packet."""
    return {
        f"{a}_div_{b}": finite(
            f"try_divide({quoted(a)}, {measure(b)} + {number(RATIO_EPSILON)})"
        )
        for a, b in combinations(columns, 2)
    }


def with_row_aggregates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add :data:`ROW_AGGREGATES` over each row's finite values, using sample standard deviation and sample skewness."""

    def sum_sql(term: str) -> str:
        return f"aggregate(_sorted, 0D, (_total, _x) -> _total + {term})"

    z_score = "((_x - agg_mean) / agg_std)"
    projections = (
        {"_sorted": f"sort_array(array_compact({array(map(measure, columns))}))"},
        {
            "_n": "size(_sorted)",
            "agg_sum": f"if(size(_sorted) > 0, {sum_sql('_x')}, NULL)",
        },
        {
            "agg_mean": "try_divide(agg_sum, _n)",
            "agg_max": "get(_sorted, _n - 1)",
            "agg_min": "get(_sorted, 0)",
        },
        {
            "agg_median": "get(_sorted, int((_n - 1) / 2)) / 2 + get(_sorted, int(_n / 2)) / 2",
            "agg_std": f"""CASE WHEN _n < 2 THEN NULL WHEN agg_min = agg_max THEN 0D
                                ELSE sqrt({sum_sql('(_x - agg_mean) * (_x - agg_mean)')} / (_n - 1)) END""",
        },
        {
            "agg_skew": f"""CASE WHEN _n < 3 THEN NULL WHEN agg_std = 0 THEN 0D
                                 ELSE _n / ((_n - 1) * (_n - 2)) * {sum_sql(' * '.join([z_score] * 3))} END"""
        },
    )
    result_df = df
    for projection in projections:
        result_df = result_df.selectExpr(
            "*", *[f"{expr} AS {name}" for name, expr in projection.items()]
        )
    return result_df.selectExpr(*map(quoted, df.columns), *ROW_AGGREGATES)


def quantile_bins(
    distribution: Distribution, n_bins: int, suffix: str = "_binned"
) -> dict[str, str]:
    """Build SQL to bin by training quantiles. The bin index is the number of distinct cut points below the value."""
    cut_points = distribution.quantiles(
        [Fraction(step, n_bins) for step in range(1, n_bins)]
    )
    return {
        name + suffix: count_cuts_below(measure(name), cut_points.get(name, ()))
        for name in distribution.columns
    }


def count_cuts_below(expr: str, cut_points: Sequence[float]) -> str:
    """Build SQL for the number of distinct ``cut_points`` strictly below ``expr``, or null if none are given."""
    return (
        " + ".join(
            f"int({expr} > {number(cut_point)})"
            for cut_point in sorted(set(cut_points))
        )
        or "int(NULL)"
    )


def equal_width_bins(
    columns: Sequence[str],
    moments: dict[str, Moments],
    n_bins: int,
    suffix: str = "_width_bin",
) -> dict[str, str]:
    """Build SQL for equal-width bins over the training range."""
    bin_exprs = {
        name
        + suffix: equal_width_bin(
            measure(name), number(stats.low), number(stats.high), n_bins
        )
        for name, stats in moments.items()
    }
    return {name + suffix: "int(NULL)" for name in columns} | bin_exprs


def z_scores(columns: Sequence[str], moments: dict[str, Moments]) -> dict[str, str]:
    """Build SQL for z-scores from the training mean and sample standard deviation (1 for constant columns)."""
    scaler_params = {
        name: (stats.mean, stats.sample_std or 1.0) for name, stats in moments.items()
    }
    return Scaler(dict.fromkeys(columns, (None, None)) | scaler_params).expressions(
        "_zscore"
    )


@dataclass(frozen=True)
class FeatureSettings:
    """The number of top-ranked measure columns used for each feature group.

    ``lead_by`` ranks the measures by column ``position`` or by descending ``variance``.
    ``n_fitted`` applies to bins, z-scores and percentiles, and ``binning`` is ``quantile`` or ``width``.
    """

    n_logs: int = 10
    n_roots: int = 10
    n_powers: int = 5
    degree: int = 2
    n_paired: int = 6
    n_aggregated: int = 15
    n_fitted: int = 10
    bins: int = 5
    binning: str = "quantile"
    lead_by: str = "position"

    def __post_init__(self) -> None:
        require_choice("binning", self.binning, ("quantile", "width"))
        require_choice("lead_by", self.lead_by, ("position", "variance"))

    def leading(self, train_df: DataFrame) -> list[str]:
        """Return the measure columns of ``train_df``, ranked according to ``lead_by``."""
        measures = measure_columns(train_df)
        if self.lead_by == "position":
            return measures
        std_by_column = {
            name: stats.sample_std
            for name, stats in column_moments(train_df, measures).items()
        }
        return sorted(measures, key=lambda name: -(std_by_column.get(name) or 0.0))

    def transforms(self, ranked_columns: Sequence[str]) -> dict[str, str]:
        """Build SQL for the single-column log, square root and power features."""
        log_sqrt_exprs = log_features(ranked_columns[: self.n_logs]) | sqrt_features(
            ranked_columns[: self.n_roots]
        )
        return log_sqrt_exprs | power_features(
            ranked_columns[: self.n_powers], self.degree
        )

    def interactions(self, ranked_columns: Sequence[str]) -> dict[str, str]:
        """Build SQL for the pairwise product and ratio features."""
        return product_features(ranked_columns[: self.n_paired]) | ratio_features(
            ranked_columns[: self.n_paired]
        )


@dataclass(frozen=True)
class FeatureModel:
    """Feature engineering state fitted on training data. ``against_train`` holds the SQL for bins and z-scores."""

    settings: FeatureSettings
    leading: list[str]
    against_train: dict[str, str]
    percentiles: PercentileRanker

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: FeatureSettings = FeatureSettings()
    ) -> "FeatureModel":
        """Compute value counts for the top-ranked measures once and fit bins, z-scores and percentiles from them."""
        ranked_columns = settings.leading(train_df)
        distribution = Distribution.of(train_df, ranked_columns[: settings.n_fitted])
        moments = distribution.moments()
        if settings.binning == "quantile":
            bin_exprs = quantile_bins(distribution, settings.bins)
        else:
            bin_exprs = equal_width_bins(
                distribution.columns, moments, settings.bins, "_binned"
            )
        return cls(
            settings,
            ranked_columns,
            bin_exprs | z_scores(distribution.columns, moments),
            PercentileRanker(distribution),
        )

    def apply(self, flows: DataFrame) -> DataFrame:
        """Add or overwrite all engineered feature columns."""
        settings = self.settings
        ranked_columns = self.leading
        percentile_columns = self.percentiles.names
        # Percentiles may need a join, so add them while the rows are narrow and move them to the end afterwards.
        narrow_df = self.percentiles.apply(
            flows.drop(*percentile_columns, *ROW_AGGREGATES)
        )
        wide_df = with_expressions(
            narrow_df,
            settings.transforms(ranked_columns) | settings.interactions(ranked_columns),
        )
        if settings.n_aggregated:
            wide_df = with_row_aggregates(
                wide_df, ranked_columns[: settings.n_aggregated]
            )
        wide_df = with_expressions(wide_df, self.against_train)
        return wide_df.selectExpr(
            *map(
                quoted,
                sorted(wide_df.columns, key=lambda name: name in percentile_columns),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the value counts as Parquet, since they grow with the training data, and the rest as JSON."""
        self.percentiles.train.counts.write.parquet(f"{path}/value_counts")
        metadata = {
            "settings": asdict(self.settings),
            "leading": self.leading,
            "against_train": self.against_train,
        }
        files.write_json(spark, f"{path}/features.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureModel":
        """Load a model written by :meth:`save`."""
        metadata = files.read_json(spark, f"{path}/features.json")
        settings = FeatureSettings(**metadata["settings"])
        ranked_columns = metadata["leading"]
        distribution = Distribution(
            ranked_columns[: settings.n_fitted],
            spark.read.parquet(f"{path}/value_counts"),
        )
        return cls(
            settings,
            ranked_columns,
            metadata["against_train"],
            PercentileRanker(distribution),
        )


def engineer(
    flows: DataFrame, is_train: str, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add or overwrite all engineered feature columns, fitting only on rows that match ``is_train``."""
    return FeatureModel.fit(flows.filter(is_train), settings).apply(flows)


def compute_feature_fill_values(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, float]:
    """Return each feature's median, or 0. Avoids full value counts because products and ratios are mostly unique."""
    return dict.fromkeys(columns, 0.0) | column_medians(train_df, columns)


def impute_from_train(df: DataFrame, is_train: str) -> DataFrame:
    """Impute missing values in every numeric feature with its training median, or 0 if it has none."""
    return fill_missing_values(
        df, compute_feature_fill_values(df.filter(is_train), measure_columns(df))
    )
