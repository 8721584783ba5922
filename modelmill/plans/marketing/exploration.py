"""Exploratory data analysis of the marketing contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from modelmill.operators.cleaning import ModeImputer, OutlierCap
from modelmill.operators.distributions import histogram, kernel_density, outlier_report
from modelmill.operators.profiling import counts_by_label, profile, ranked_value_counts
from modelmill.plans.marketing.tables import (
    CLASSES,
    DATA_COLUMNS,
    LABEL,
    SKEWED_COLUMNS,
    TEXT_COLUMNS,
    read_contacts,
)
from modelmill.runtime import run_concurrently

__all__ = [
    "bank_profile_report",
    "bank_response_by_category",
    "category_value_counts",
    "density_curves",
    "numeric_histograms",
    "outlier_fences",
]


def bank_response_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response counts, response rate and mean call duration per category.

    Unknown categories are imputed and duration outliers capped first, so they don't skew results.
    """
    contacts = read_contacts(spark, data_dir)
    imputer, outlier_cap = run_concurrently(
        spark,
        lambda: ModeImputer.fit(contacts, TEXT_COLUMNS),
        lambda: OutlierCap.fit(contacts, ["duration"]),
    )
    cleaned = outlier_cap.transform(imputer.transform(contacts))
    categorical_cols = [name for name in TEXT_COLUMNS if name != LABEL]
    return counts_by_label(
        cleaned, categorical_cols, LABEL, CLASSES, means=["duration"]
    ).select(
        "column_name",
        col("value").alias("category"),
        "n_no",
        "n_yes",
        expr("n_yes / (n_no + n_yes)").alias("response_rate"),
        "mean_duration",
    )


def bank_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's size, type, missing values, cardinality and mode to guide cleaning."""
    return profile(read_contacts(spark, data_dir).select(*DATA_COLUMNS))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each text column and rank them within that column."""
    counts = ranked_value_counts(read_contacts(spark, data_dir), TEXT_COLUMNS)
    return counts.withColumnRenamed("value", "category")


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier fences for the skewed columns, with statistics before and after capping."""
    return outlier_report(read_contacts(spark, data_dir), SKEWED_COLUMNS)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density histograms of the skewed columns, choosing bin counts from the data."""
    return histogram(read_contacts(spark, data_dir), SKEWED_COLUMNS)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of the skewed columns, evaluated at 200 points each."""
    return kernel_density(read_contacts(spark, data_dir), SKEWED_COLUMNS)
