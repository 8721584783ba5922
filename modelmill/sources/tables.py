"""Read and write named Parquet tables, including the reports that jobs write with their output."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from modelmill.runtime import run_concurrently
from modelmill.sources.versions import resolve_current_version, is_committed, replacing


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(
        resolve_current_version(spark, f"{data_dir}/{name}.parquet")
    )


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether `write_table` has committed a table with this name."""
    return is_committed(spark, f"{folder}/{name}.parquet", "table")


def write_table(
    df: DataFrame, folder: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as table `name`, partitioned on `by`, replacing any previous version.

    Returns a DataFrame that reads the written table.
    """
    path = f"{folder}/{name}.parquet"
    with replacing(df.sparkSession, path, "table") as staging_dir:
        df.write.partitionBy(*by).parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write several independent tables concurrently with `write_table`."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_table, df, folder, name) for name, df in tables.items()]
    return run_concurrently(spark, *writes)
