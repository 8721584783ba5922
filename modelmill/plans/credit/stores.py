"""Persisted account folds and shards, overwritten in place whenever the accounts change."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, split_part

from modelmill.functions.columns import column
from modelmill.operators.sharding import fixed_shards
from modelmill.operators.splitting import SPLITS
from modelmill.plans.credit.tables import KEY
from modelmill.plans.datasets import LABELS
from modelmill.sources.folds import fold_path, write_fold
from modelmill.sources.shards import write_shards

DATASET = "credit"
FOLD_LABEL = LABELS[DATASET]
SHARD_LABEL = "default_next_month"


@dataclass(frozen=True)
class AccountStore:
    """Storage for folds and shards under `root`. A failed refresh leaves existing output intact.

    The inventory methods report the row count, positive count and id range of each non-empty
    split or file (the `piece` column). They read by path with Spark's built-in readers, as an
    external consumer would.
    """

    spark: SparkSession
    root: str

    @property
    def shards_path(self) -> str:
        return f"{self.root}/shards"

    def refresh_fold(self, accounts: DataFrame, fold: int) -> None:
        """Overwrite one fold with `accounts`, partitioned by their existing `split` column."""
        fold_df = accounts.withColumnRenamed("label", FOLD_LABEL)
        write_fold(fold_df, self.root, DATASET, fold, FOLD_LABEL)

    def refresh_shards(self, accounts: DataFrame, rows_per_shard: int) -> None:
        """Overwrite the shards with files of `rows_per_shard` accounts each, ordered by id."""
        sharded = fixed_shards(
            accounts.withColumnRenamed("label", SHARD_LABEL), [KEY], rows_per_shard
        )
        write_shards(sharded, self.shards_path, drop=["row_no"], gathered=True)

    def fold_inventory(self, fold: int) -> DataFrame:
        """Return one summary row per split of the fold."""
        split_dirs = [
            f"{fold_path(self.root, DATASET, fold)}/{split}" for split in SPLITS
        ]
        split = split_part("_metadata.file_path", lit("/"), lit(-2))
        return _build_inventory(
            self.spark.read.csv(split_dirs, header=True), split, FOLD_LABEL
        )

    def shard_inventory(self) -> DataFrame:
        """Return one summary row per shard file."""
        shards = self.spark.read.schema(f"{KEY} long, {SHARD_LABEL} int").parquet(
            self.shards_path
        )
        return _build_inventory(shards, col("_metadata.file_name"), SHARD_LABEL)


def _build_inventory(df: DataFrame, group_key: Column, label_col: str) -> DataFrame:
    key = col(KEY).cast("long")
    return df.groupBy(group_key.alias("piece")).agg(
        count("*").alias("n_rows"),
        count_if(column(label_col) == 1).alias("n_positive"),
        F.min(key).alias("first_id"),
        F.max(key).alias("last_id"),
    )
