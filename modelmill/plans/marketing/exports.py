"""Export marketing contacts as indexed CSV or Parquet shards for downstream tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from modelmill.operators import sharding
from modelmill.plans.marketing.tables import KEY, read_contacts
from modelmill.runtime import resolve_output_dir
from modelmill.sources.csv_files import LINE_END, read_indexed_csv, write_csv
from modelmill.sources.shards import SINGLE_ROW_GROUP_OPTIONS, read_shards, write_shards

__all__ = ["fixed_size_shards", "indexed_csv_export", "ragged_shards"]


def indexed_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the contacts as CSV with a leading row index, then read back and return the output."""
    path = f"{resolve_output_dir(spark, 'indexed_csv_export', output_dir)}/contacts_csv"
    contacts = read_contacts(spark, data_dir)
    csv_output = write_csv(contacts, path, index_by=[KEY])
    return read_indexed_csv(spark, csv_output, contacts.schema, line_end=LINE_END)


def fixed_size_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows: int = 10_000,
    writer_options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write the contacts as numbered shards of exactly `rows` rows and return per-file stats."""
    path = f"{resolve_output_dir(spark, 'fixed_size_shards', output_dir)}/fixed_shards"
    contacts = read_contacts(spark, data_dir)
    sharded = sharding.fixed_shards(contacts, [KEY], rows)
    write_shards(sharded, path, drop=["row_no"], options=writer_options, gathered=True)
    return (
        read_shards(spark, path, contacts.schema)
        .groupBy("shard", "file_name")
        .agg(
            count("*").alias("n_rows"),
            F.min(KEY).alias("first_id"),
            F.max(KEY).alias("last_id"),
            coalesce(F.sum("duration"), lit(0)).alias("duration_sum"),
        )
    )


def ragged_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, seed: int = 0
) -> DataFrame:
    """Write the contacts as randomly sized shards of one row group each, to test data loaders.

    Returns each contact's row number, shard and shard size, as read back from the files.
    """
    path = f"{resolve_output_dir(spark, 'ragged_shards', output_dir)}/ragged_shards"
    sharded = sharding.ragged_shards(read_contacts(spark, data_dir), [KEY], seed)
    write_shards(sharded, path, options=SINGLE_ROW_GROUP_OPTIONS)
    shard_rows = count("*").over(Window.partitionBy("shard"))
    stored = read_shards(spark, path, sharded.drop("shard").schema)
    return stored.select(KEY, "row_no", "shard", shard_rows.alias("shard_rows"))
