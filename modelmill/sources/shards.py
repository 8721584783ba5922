"""Folders of numbered Parquet files, `part_0000.parquet` and so on, with one file per shard."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from modelmill.runtime import target_task_count
from modelmill.sources.files import Folder
from modelmill.sources.versions import resolve_current_version, is_committed, replacing

SINGLE_ROW_GROUP_OPTIONS = {"parquet.block.size": 2**31 - 1}
MAX_DRIVER_RENAME_SHARDS = 50


def write_shards(
    df: DataFrame,
    path: str,
    *,
    drop: Sequence[str] = (),
    options: Mapping[str, object] | None = None,
    gathered: bool = False,
) -> None:
    """Write each `shard`, numbered from 0, as one file sorted by `row_no`.

    Spark commits the files, so failed or retried tasks leave no stray output. The files are then
    renamed, on executors unless there are only a few, before they replace the shards at `path`.
    `options` are passed to the Parquet writer. Set `gathered` to skip the shuffle when no shard
    spans multiple partitions.
    """
    spark = df.sparkSession
    num_partitions = target_task_count(df)
    if not gathered:
        df = df.repartitionById(
            num_partitions, (col("shard") % num_partitions).cast("int")
        )
    writer = (
        df.sortWithinPartitions("shard", "row_no")
        .drop(*drop)
        .write.partitionBy("shard")
    )
    with replacing(spark, path, "shards") as staging_dir:
        writer.options(**{**(options or {}), "maxRecordsPerFile": 0}).parquet(
            staging_dir
        )
        _rename_shard_files(spark, Folder.at(spark, staging_dir))


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a shard directory, adding `file_name` and `shard` columns.

    Filters on these columns prune files. `schema` is required if the directory has no shards.
    """
    path = resolve_current_version(spark, path)
    if not is_committed(spark, path, "shards"):
        raise FileNotFoundError(f"{path} is not a completely written shard folder")
    reader = spark.read if schema is None else spark.read.schema(schema)
    file_name = col("_metadata.file_name")
    shard = regexp_extract(file_name, "[0-9]+", 0).cast("long")
    return reader.parquet(path).select(
        "*", file_name.alias("file_name"), shard.alias("shard")
    )


def _rename_shard_files(spark: SparkSession, folder: Folder) -> None:
    shard_ids = [
        name.removeprefix("shard=")
        for name in folder.names()
        if name.startswith("shard=")
    ]
    num_shards = max(map(int, shard_ids), default=-1) + 1
    if num_shards <= MAX_DRIVER_RENAME_SHARDS:
        for shard in range(num_shards):
            _move_shard_file(folder, shard)
    else:
        spark.range(num_shards).foreach(lambda row: _move_shard_file(folder, row.id))


def _move_shard_file(folder: Folder, shard: int) -> None:
    """Move a shard's file from its partition directory to its final name. Idempotent."""
    partition_dir = f"{folder.path}/shard={shard}"
    names = folder.names(f"shard={shard}")
    parquet_files = [name for name in names if name.endswith(".parquet")]
    if len(parquet_files) > 1:
        raise ValueError(
            f"shard {shard} was said to be gathered, but spans several partitions"
        )
    for name in parquet_files:
        folder.filesystem.move(
            f"{partition_dir}/{name}", f"{folder.path}/part_{shard:04d}.parquet"
        )
    if names:
        folder.filesystem.delete_dir(partition_dir)
