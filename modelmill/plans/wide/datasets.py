"""Jobs that generate a large CSV dataset and convert CSV data to Parquet shards."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelmill.functions.columns import vector
from modelmill.operators.splitting import SPLITS, shuffle_into_shards
from modelmill.plans.wide.tables import FEATURES, KEY, read_samples
from modelmill.runtime import run_concurrently, materialize, resolve_output_dir, spread
from modelmill.sources.csv_files import read_csv, read_indexed_csv, write_csv
from modelmill.sources.folds import write_manifests
from modelmill.sources.shards import read_shards, write_shards
from modelmill.sources.synthetic import synthetic_classification

__all__ = ["synthetic_dataset_build", "wide_split_to_shards"]


def synthetic_dataset_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Generate a noisy two-class dataset for load tests and write it as CSV with a manifest.

    `rows` defaults to the row count of `wide_samples`.
    """
    output_path = resolve_output_dir(spark, "synthetic_dataset_build", output_dir)
    rows = read_samples(spark, data_dir).count() if rows is None else rows
    generated = synthetic_classification(spark, rows, seed)
    feature_exprs = [f"features[{i}] as {name}" for i, name in enumerate(FEATURES)]
    flattened = generated.selectExpr("row_id", *feature_exprs, "label")
    csv_path = write_csv(flattened, f"{output_path}/synthetic_csv")
    head = read_indexed_csv(spark, csv_path, flattened.schema[1:], first_n=5).toArrow()
    write_manifests(spark, output_path, head.column_names[1:], {})
    return generated


def wide_split_to_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_shard: int = 10_000,
    seed: int = 142,
) -> DataFrame:
    """Export the samples to CSV, then convert it to shuffled train, valid and test Parquet shards.

    Returns the rows as read back from the shards.
    """
    output_path = resolve_output_dir(spark, "wide_split_to_shards", output_dir)
    samples = read_samples(spark, data_dir)
    nan_to_null_exprs = [f"nanvl({name}, null) as {name}" for name in FEATURES]
    exported = spread(samples, KEY).selectExpr(KEY, *nan_to_null_exprs, "label")
    csv_path = write_csv(exported, f"{output_path}/samples_csv")

    imported = read_csv(spark, csv_path, exported.schema)
    keys = samples.select(KEY)
    sharded = materialize(
        shuffle_into_shards(imported, [KEY], seed, rows_per_shard, like=keys)
    )

    def write_split(split):
        path = f"{output_path}/shards/{split}"
        split_df = sharded.filter(col("split") == split).drop("split")
        write_shards(split_df, path, gathered=True)
        return read_shards(spark, path, split_df.drop("shard").schema).select(
            KEY,
            lit(split).alias("split"),
            "row_no",
            "shard",
            vector(FEATURES).alias("features"),
            "label",
        )

    split_dfs = run_concurrently(
        spark, *[partial(write_split, split) for split in SPLITS]
    )
    return reduce(DataFrame.union, split_dfs)
