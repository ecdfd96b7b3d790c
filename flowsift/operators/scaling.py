"""Feature scaling. Unlike Spark ML's scalers, these operate on individual columns and allow missing values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flowsift.errors import require_choice
from flowsift.functions.numeric import measure
from flowsift.functions.sql import number, with_expressions
from flowsift.operators.distribution import Distribution, column_moments
from flowsift.sources import files

SCALING_METHODS = ("standard", "minmax", "robust")


@dataclass(frozen=True)
class Scaler:
    """Scales each column as ``(x - center) / spread``. Both are None for a column with no training values."""

    parameters: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], method: str = "standard"
    ) -> "Scaler":
        """Fit mean and population standard deviation (standard), min and range (minmax), or median and IQR (robust)."""
        require_choice("The scaling method", method, SCALING_METHODS)
        if method == "robust":
            quartiles = Distribution.of(train_df, columns).quantiles()
            params = {
                name: (median, q3 - q1) for name, (q1, median, q3) in quartiles.items()
            }
        elif method == "minmax":
            params = {
                name: (m.low, m.high - m.low)
                for name, m in column_moments(train_df, columns).items()
            }
        else:
            params = {
                name: (m.mean, m.population_std)
                for name, m in column_moments(train_df, columns).items()
            }
        safe_params = {
            name: (center, spread or 1.0) for name, (center, spread) in params.items()
        }
        return cls(dict.fromkeys(columns, (None, None)) | safe_params)

    def expressions(self, suffix: str = "") -> dict[str, str]:
        """Return SQL scaling expressions keyed by column name plus ``suffix``. Missing values become null."""
        return {
            name + suffix: f"({measure(name)} - {number(center)}) / {number(spread)}"
            for name, (center, spread) in self.parameters.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return with_expressions(df, self.expressions())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as JSON to the directory ``path``."""
        files.write_json(spark, f"{path}/scaling.json", self.parameters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by :meth:`save`."""
        return cls(
            {
                name: tuple(pair)
                for name, pair in files.read_json(spark, f"{path}/scaling.json").items()
            }
        )
