"""Data cleaning transformers that are fitted on one DataFrame and can be applied to any other.

Each stores a few statistics per column, and its `transform` is a simple projection.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, isnan, lit, stddev_pop, when
from pyspark.sql.types import DataType

from modelmill.functions.columns import column, finite_sql
from modelmill.functions.randomness import uniform, uniform_int
from modelmill.operators.profiling import modes_from_counts, value_counts
from modelmill.operators.quantiles import IQR_MULTIPLIER, iqr_bounds
from modelmill.operators.selection import melt_finite_values

NOISE_COLUMNS = ("random_feature_1", "random_feature_2")


@dataclass(frozen=True)
class ModeImputer:
    """Replaces a missing-value sentinel string with each column's mode."""

    modes: Mapping[str, str]
    sentinel: str = "unknown"

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        sentinel: str = "unknown",
        exclude_sentinel: bool = False,
    ) -> "ModeImputer":
        """Compute each column's mode.

        Unless `exclude_sentinel` is set, the sentinel itself can be the mode, in which case the
        column is left unchanged.
        """
        counts = value_counts(df, columns)
        if exclude_sentinel:
            counts = counts.filter(col("value") != sentinel)
        return cls.from_counts(counts, sentinel)

    @classmethod
    def from_counts(cls, counts: DataFrame, sentinel: str = "unknown") -> "ModeImputer":
        """Fit from precomputed `value_counts`."""
        modes = modes_from_counts(counts).select("column_name", "mode_value").collect()
        return cls(dict(modes), sentinel)

    def surviving(self, counts: DataFrame) -> DataFrame:
        """Return the values in the given `value_counts` that remain after imputation."""
        imputed_columns = [
            name for name, mode in self.modes.items() if mode != self.sentinel
        ]
        is_replaced = col("column_name").isin(imputed_columns) & (
            col("value") == self.sentinel
        )
        return counts.filter(~is_replaced).select("column_name", "value")

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the fitted columns that are present in `df`."""
        return df.withColumns(
            {
                name: when(column(name) == self.sentinel, mode).otherwise(column(name))
                for name, mode in self.modes.items()
                if name in df.columns
            }
        )


@dataclass(frozen=True)
class OutlierCap:
    """Caps values at the upper IQR fence. Low outliers are left unchanged."""

    fences: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        iqr_multiplier: float = IQR_MULTIPLIER,
    ) -> "OutlierCap":
        """Compute the upper fences from exact quartiles."""
        return cls(
            {
                name: bounds.upper
                for name, bounds in iqr_bounds(df, columns, iqr_multiplier).items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Cap the fitted columns, preserving their data types and nulls."""
        return df.withColumns(
            {
                name: cap_at_fence(column(name), lit(fence), df.schema[name].dataType)
                for name, fence in self.fences.items()
            }
        )


@dataclass(frozen=True)
class Scaler:
    """Standardizes by mean and population standard deviation, treating a stddev of 0 as 1."""

    columns: Sequence[str]
    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute the mean and standard deviation of each column's finite values in one pass."""
        value = col("value").cast("double")
        summary = (
            melt_finite_values(df, columns)
            .groupBy("column_name")
            .agg(avg(value), stddev_pop(value), F.min(value), F.max(value))
        )
        moments = {
            name: (min_value, 1.0) if min_value == max_value else (mean, stddev or 1.0)
            for name, mean, stddev, min_value, max_value in summary.collect()
        }
        return cls(tuple(columns), moments)

    @classmethod
    def of(cls, columns: Sequence[str], means: Sequence, stddevs: Sequence) -> "Scaler":
        """Create a scaler from precomputed means and standard deviations."""
        moments = (
            (float(mean), float(stddev) or 1.0) for mean, stddev in zip(means, stddevs)
        )
        return cls(tuple(columns), dict(zip(columns, moments, strict=True)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardized values.

        Non-finite values become null, as do columns that had no finite values during fitting.
        """
        return df.withColumns({name: self._scaled(name) for name in self.columns})

    def _scaled(self, name: str) -> Column:
        if name not in self.moments:
            return lit(None).cast("double")
        mean, stddev = self.moments[name]
        return (expr(finite_sql(name)) - mean) / stddev


def cap_at_fence(value: Column, fence: Column, data_type: DataType) -> Column:
    """Replace values above `fence` with the fence truncated toward zero. NaN is preserved."""
    exceeds_fence = (value > fence) & ~isnan(value)
    return when(exceeds_fence, (fence - fence % 1).try_cast(data_type)).otherwise(value)


def add_noise_features(df: DataFrame, key: Sequence[str], seed: int) -> DataFrame:
    """Add two random baseline columns. Features less important than these are considered noise."""
    int_column, float_column = NOISE_COLUMNS
    return df.withColumns(
        {
            int_column: 1 + uniform_int(100, int_column, seed, *key),
            float_column: uniform(float_column, seed, *key),
        }
    )
