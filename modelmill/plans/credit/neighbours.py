"""Nearest-neighbour search and resampling on labelled accounts, using unscaled amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelmill.functions.columns import all_finite, vector
from modelmill.operators.neighbours import nearest_neighbours
from modelmill.operators.resampling import mark_tomek_links, minority_class, smote
from modelmill.plans.credit.tables import AMOUNT_COLUMNS, KEY, read_accounts

__all__ = [
    "approx_nearest_neighbours",
    "minority_neighbours",
    "smote_oversample",
    "tomek_links",
]


def minority_neighbours(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find the exact `k` nearest same-class neighbours of each minority-class account."""
    points = _load_points(spark, data_dir)
    minority = points.filter(col("label") == minority_class(points).label)
    return _find_neighbours(minority, k, reach=1.0)


def approx_nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 5, reach: float = 0.6
) -> DataFrame:
    """Find each account's approximate nearest neighbours in either class, pruning distant cells."""
    return _find_neighbours(_load_points(spark, data_dir), k, reach)


def smote_oversample(
    spark: SparkSession, data_dir: str, *, ratio: float = 0.75, seed: int = 42
) -> DataFrame:
    """Generate SMOTE samples to bring the minority class up to `ratio` of the majority class."""
    synthetic = smote(_load_points(spark, data_dir), KEY, seed, ratio)
    return synthetic.withColumnRenamed("features", "amounts")


def tomek_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's nearest neighbour and flag Tomek links for removal.

    A Tomek link is a pair of mutual nearest neighbours with different labels.
    """
    return mark_tomek_links(_load_points(spark, data_dir), [KEY]).select(
        KEY, "label", col(f"neighbour_{KEY}").alias("nearest_id"), "distance", "removed"
    )


def _load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = read_accounts(spark, data_dir).filter("label in (0, 1)")
    points = accounts.select(KEY, vector(AMOUNT_COLUMNS).alias("features"), "label")
    return points.filter(all_finite(col("features")))


def _find_neighbours(points: DataFrame, k: int, reach: float) -> DataFrame:
    neighbours = nearest_neighbours(points, [KEY], "features", k, reach)
    return neighbours.withColumnRenamed(f"neighbour_{KEY}", "neighbour_id")
