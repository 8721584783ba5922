"""Skew-tolerant joins against lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
)

from modelmill.functions.columns import column, explode_range
from modelmill.runtime import materialize

BROADCAST_BYTES = 32 << 20
ROWS_PER_LANE = 1_000_000
MAX_HOT_KEYS = 500_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    table_bytes: int,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Left-join `rows` to a lookup `table` that is unique on `join_keys`.

    The table is broadcast if `table_bytes` is at most `BROADCAST_BYTES`. Otherwise both sides are
    shuffled and hot keys are salted, with their lookup rows replicated once per salt value. To
    detect hot keys at lower cost, pass a cheaper DataFrame with the same keys as `rows` as `like`.
    """
    output_columns = [
        *rows.columns,
        *(name for name in table.columns if name not in join_keys),
    ]
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), list(join_keys), "left").select(
            *map(column, output_columns)
        )

    key_hash = xxhash64(
        *[column(name).cast(table.schema[name].dataType) for name in join_keys]
    )
    hot_keys_df = materialize(
        (rows if like is None else like)
        .groupBy(key_hash.alias("_hot"))
        .agg(ceil(count("*") / ROWS_PER_LANE).alias("_lanes"))
        .filter("_lanes > 1")
        .orderBy(desc("_lanes"))
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("_lanes", lit(1))
    row_hash = xxhash64(
        *[column(name) for name, dtype in rows.dtypes if "map<" not in dtype]
    )

    def add_salt(df, salt):
        joined_df = df.join(broadcast(hot_keys_df), key_hash == col("_hot"), "left")
        return joined_df.withColumn("_lane", salt).drop("_hot", "_lanes")

    salted_df = add_salt(
        rows, when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0)
    )
    replicated_df = add_salt(table, explode_range(num_salts))
    return salted_df.join(replicated_df, [*join_keys, "_lane"], "left").select(
        *map(column, output_columns)
    )
