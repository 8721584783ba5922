"""Hash-partition documents into size-bounded shards for multi-pass operators."""

import math
from collections.abc import Callable

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, pmod, xxhash64

from modelmill.llm.corpus import add_computed_columns, deduplicate_by_key
from modelmill.llm.parcels import Routes
from modelmill.runtime import get_parallelism

MAX_TASKS = 1 << 17
ROW_OVERHEAD_BYTES = 64


def shard_texts(
    df: DataFrame, shard_bytes: int, max_fan_out: int
) -> tuple[DataFrame, Routes]:
    """Deduplicate by `id` and assign each row to a `shard` of about `shard_bytes`.

    Returns the sharded rows and the routes between shards. `text` is replaced by the
    Zstandard-compressed column `packed`, which shuffles a third fewer bytes than Spark's default.
    """

    def compress_texts(texts):
        return [_map_non_empty(zstandard.ZstdCompressor(level=1).compress, texts)]

    df = deduplicate_by_key(df, "id", "text")
    estimated_bytes = (
        df.agg(F.sum(length("text")) + ROW_OVERHEAD_BYTES * count("*")).first()[0] or 0
    )
    routes = Routes.between(
        max(math.ceil(estimated_bytes / shard_bytes), get_parallelism(df)), max_fan_out
    )
    compressed_df = add_computed_columns(
        df, "text", compress_texts, "packed binary", drop=["text"]
    )
    return (
        compressed_df.withColumn("shard", pmod(xxhash64("id"), lit(routes.shards))),
        routes,
    )


def group_by_shard(df: DataFrame, routes: Routes) -> GroupedData:
    """Repartition and group by `shard`, using one partition per shard up to `MAX_TASKS`.

    Within a query, all groupings of the same rows reuse one shuffle. Columns are re-aliased to get
    new expression IDs, which avoids ambiguous references when cogrouping with a derived DataFrame.
    """
    aliased_cols = [col(name).alias(name) for name in df.drop("shard").columns]
    aliased_df = df.select(col("shard").cast("int").alias("shard"), *aliased_cols)
    return aliased_df.repartitionById(min(routes.shards, MAX_TASKS), "shard").groupBy(
        "shard"
    )


def decompress_shard(table: pa.Table) -> pa.Table:
    """Sort a shard's rows by `id` and decompress `packed` back into `text`."""
    table = table.sort_by("id")
    texts = _map_non_empty(zstandard.ZstdDecompressor().decompress, table["packed"])
    return table.drop_columns("packed").append_column("text", texts)


def _map_non_empty(
    func: Callable[[bytes], bytes], values: pa.Array | pa.ChunkedArray
) -> pa.Array:
    """Apply `func` to each value, leaving null and empty values unchanged."""
    return pa.array(
        [value and func(value) for value in values.to_pylist()], pa.binary()
    )
