"""Encode, split and resample the marketing contacts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, posexplode

from modelmill.operators import splitting
from modelmill.operators.correlation import correlation_matrix
from modelmill.operators.encoding import build_code_tables
from modelmill.operators.profiling import class_balance
from modelmill.operators.resampling import smote_tomek
from modelmill.plans.datasets import prepare_fold
from modelmill.plans.marketing.tables import (
    KEY,
    LABEL,
    MODEL_FEATURES,
    TEXT_COLUMNS,
    Cleaning,
    read_contacts,
)
from modelmill.runtime import run_concurrently, resolve_output_dir
from modelmill.sources.folds import read_fold
from modelmill.sources.tables import write_table

__all__ = [
    "bank_clean_encode",
    "bank_feature_correlation",
    "bank_prepare_fold",
    "bank_resample",
    "category_vocabularies",
    "repeated_fold_splits",
    "stratified_folds",
]


def category_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reusable code tables for all text columns, in first-seen and in sorted order."""
    code_tables = build_code_tables(read_contacts(spark, data_dir), TEXT_COLUMNS, KEY)
    return code_tables.withColumnRenamed("value", "category")


def bank_clean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute unknown values, cap outliers and label-encode the text columns of the contacts."""
    contacts = read_contacts(spark, data_dir)
    return Cleaning.fit(contacts).transform(contacts)


def bank_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the cleaned features and the label, to find redundant features."""
    return correlation_matrix(
        bank_clean_encode(spark, data_dir), [*MODEL_FEATURES, LABEL]
    )


def bank_prepare_fold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dataset: str = "bank",
    fold: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Write an encoded, scaled train/valid/test fold with its manifests, and return its rows."""
    root = resolve_output_dir(spark, "bank_prepare_fold", output_dir)
    prepare_fold(spark, data_dir, dataset, fold, seed, root)
    return read_fold(spark, root, dataset, fold).drop("fold")


def repeated_fold_splits(
    spark: SparkSession, data_dir: str, *, folds: int = 3, seed: int = 1
) -> DataFrame:
    """Generate independent, exactly sized 72/8/20 random splits for repeated experiments."""
    contacts = read_contacts(spark, data_dir)
    make_split = partial(splitting.random_split, contacts, [KEY], seed)
    splits = run_concurrently(
        spark, *[partial(make_split, fold=fold) for fold in range(folds)]
    )
    exploded = contacts.select(KEY, posexplode(array(*splits)).alias("fold", "split"))
    return exploded.select("fold", KEY, "split")


def stratified_folds(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Assign labelled contacts to unshuffled cross-validation folds, stratified by label."""
    labelled = read_contacts(spark, data_dir).select(KEY, LABEL).dropna()
    return splitting.stratified_folds(labelled, [KEY], LABEL, folds)


def bank_resample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 42
) -> DataFrame:
    """Rebalance the cleaned contacts: oversample the minority with SMOTE, then flag Tomek links.

    Writes the resampled rows, and the class counts of the rows not flagged for removal.
    """
    job_dir = resolve_output_dir(spark, "bank_resample", output_dir)
    contacts = read_contacts(spark, data_dir)
    examples = Cleaning.fit(contacts).examples(contacts)
    resampled = write_table(smote_tomek(examples, KEY, seed), job_dir, "resampled")
    write_table(
        class_balance(resampled.filter("not removed"), "label"), job_dir, "class_counts"
    )
    return resampled
