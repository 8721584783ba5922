"""Summary statistics for all 150 features, each computed in a fixed number of table scans."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.operators import correlation
from modelmill.operators.density import binned_density
from modelmill.operators.distributions import describe
from modelmill.operators.quantiles import estimated_quartiles
from modelmill.operators.selection import drop_flagged_columns
from modelmill.plans.wide.tables import FEATURES, read_samples
from modelmill.runtime import materialize, resolve_output_dir
from modelmill.sources.tables import write_table

__all__ = [
    "approx_density_curves",
    "approx_quartiles",
    "correlated_columns",
    "correlation_matrix",
    "describe_features",
]


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each feature and the label."""
    return describe(read_samples(spark, data_dir), [*FEATURES, "label"])


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's quartiles and outlier fences in one pass, within 0.1% rank error."""
    quartiles = estimated_quartiles(read_samples(spark, data_dir), FEATURES)
    return quartiles.withColumnRenamed("column_name", "feature")


def approx_density_curves(
    spark: SparkSession, data_dir: str, *, points: int = 200, tolerance: float = 0.005
) -> DataFrame:
    """Approximate each feature's Gaussian KDE in two passes, by default within 0.5% of its peak."""
    curves = binned_density(read_samples(spark, data_dir), FEATURES, points, tolerance)
    return curves.withColumnRenamed("column_name", "feature")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all features and the label, allowing missing values."""
    return correlation.correlation_matrix(
        read_samples(spark, data_dir), [*FEATURES, "label"]
    )


def correlated_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    limit: float = 0.8
) -> DataFrame:
    """Flag features highly correlated with an earlier one and write the table without them."""
    samples = read_samples(spark, data_dir)
    column_flags = materialize(correlation.correlated_columns(samples, FEATURES, limit))
    output_path = resolve_output_dir(spark, "correlated_columns", output_dir)
    write_table(
        drop_flagged_columns(samples, column_flags),
        output_path,
        "wide_samples_decorrelated",
    )
    return column_flags.withColumnRenamed("column_name", "feature")
