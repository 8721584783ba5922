"""Feature preparation for credit card accounts. Statistics are fitted on the 'train' split only."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.columns import finite_vector, vector
from modelmill.operators import encoding, sharding
from modelmill.operators.cleaning import Scaler
from modelmill.operators.splitting import filter_split
from modelmill.plans.credit.stores import AccountStore
from modelmill.plans.credit.tables import (
    AMOUNT_COLUMNS,
    CATEGORICAL_COLUMNS,
    FEATURES,
    KEY,
    read_accounts,
)
from modelmill.plans.datasets import load_fold
from modelmill.runtime import materialize, resolve_output_dir
from modelmill.sources.shards import read_shards, write_shards
from modelmill.sources.tables import read_table, write_tables

__all__ = [
    "deep_encode",
    "embedding_spec",
    "fold_feature_matrix",
    "shard_rebalance",
    "standard_scale_amounts",
    "wide_encode",
]


def fit_category_vocabulary(accounts: DataFrame) -> encoding.Vocabulary:
    """Fit a vocabulary for the categorical columns on the 'train' split."""
    return encoding.fit_network_codes(
        filter_split(accounts, "train"), CATEGORICAL_COLUMNS, KEY
    )


def fit_scaler(accounts: DataFrame) -> Scaler:
    """Fit the mean and standard deviation of each amount column on the 'train' split."""
    return Scaler.fit(filter_split(accounts, "train"), AMOUNT_COLUMNS)


def standard_scale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the amount columns, using only training statistics to avoid data leakage."""
    accounts = read_accounts(spark, data_dir)
    scaled = fit_scaler(accounts).transform(accounts)
    return scaled.select(KEY, "split", vector(AMOUNT_COLUMNS).alias("scaled"))


def wide_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide model input: one id per (column, value) pair, or 0 if null or unseen."""
    accounts = read_accounts(spark, data_dir)
    return encoding.wide_encode(accounts, fit_category_vocabulary(accounts)).select(
        KEY, "split", "wide_ids"
    )


def deep_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deep model input: one code per categorical column, plus the unscaled amounts."""
    accounts = read_accounts(spark, data_dir)
    encoded = encoding.deep_encode(accounts, fit_category_vocabulary(accounts))
    return encoded.select(
        KEY, "split", "codes", finite_vector(AMOUNT_COLUMNS).alias("amounts")
    )


def embedding_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deep model input layout, with an embedding size for each categorical column."""
    return encoding.embedding_spec(
        fit_category_vocabulary(read_accounts(spark, data_dir)), AMOUNT_COLUMNS
    )


def fold_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    write: tuple[int, ...] = (0, 1, 2, 1),
    load: int = 1,
) -> DataFrame:
    """Write the accounts to each fold in `write`, then read fold `load` as features and labels.

    Writing an existing fold overwrites it and leaves the other folds unchanged.
    """
    root = resolve_output_dir(spark, "fold_feature_matrix", output_dir)
    store = AccountStore(spark, root)
    accounts = read_accounts(spark, data_dir)
    for fold in write:
        store.refresh_fold(accounts, fold)
    return load_fold(spark, root, "credit", load).select(
        KEY, "fold", "split", finite_vector(FEATURES).alias("features"), "label"
    )


def _describe_shard(rows: pd.DataFrame) -> pd.DataFrame:
    summary = rows.groupby("shard")[KEY].agg(
        n_rows="size", first_id="min", last_id="max"
    )
    return summary.reset_index()


def shard_rebalance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows: int = 1_000,
    fetch: int = 0,
    function: Callable[[pd.DataFrame], pd.DataFrame] = _describe_shard,
    schema: str = "shard long, n_rows long, first_id long, last_id long",
) -> DataFrame:
    """Rebalance large shards into small, evenly sized ones and apply `function` to each.

    The default function reports a shard's row count and id range. Also writes the sizes of all
    shards, and the contents of shard `fetch` for inspection.
    """
    job_dir = resolve_output_dir(spark, "shard_rebalance", output_dir)
    accounts = read_table(spark, data_dir, "credit_accounts")
    path = f"{job_dir}/account_shards"
    large_shards = sharding.fixed_shards(accounts, [KEY])
    write_shards(large_shards, path, drop=["row_no"], gathered=True)
    stored = read_shards(spark, path, accounts.schema).drop("file_name", "shard")
    rebalanced = materialize(sharding.rebalance(stored, [KEY], rows))
    fetched = sharding.take_shard(rebalanced, fetch)
    sizes = sharding.shard_sizes(rebalanced)
    write_tables(job_dir, fetched_shard=fetched, shard_sizes=sizes)
    return sharding.map_shards(rebalanced, function, schema)
