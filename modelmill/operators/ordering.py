"""Row numbers and running totals that avoid processing a large group in a single task.

The table is range-partitioned on boundaries sampled from the sort keys. Ranges have similar sizes,
so a large group spans many of them. Each range is sorted independently and then offset by the
group's totals from preceding ranges. The boundaries are literals in the query plan: they affect
load balance but never the result, and a retried task sees the same rows.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from modelmill.functions.columns import column, constant
from modelmill.runtime import get_parallelism, create_local_dataframe

RANGE_COLUMN = "_range"
ROWS_PER_RANGE = 500_000
MAX_RANGES = 1 << 16
SAMPLES_PER_RANGE = 16
SMALL_TABLE_ROWS = 10_000


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    group_by: Sequence[str] = (),
    *,
    like: DataFrame | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add each amount's inclusive running total as `<name>` and its group total as `<name>_total`.

    `order_by` sorts ascending and must be unique within a group. Null amounts count as 0, and null
    group keys form a group of their own. If `df` is expensive to compute, pass a cheaper DataFrame
    with a similar key distribution as `like` to sample the range boundaries from. `rows` is the
    approximate row count of `df`, if known.
    """
    like = df if like is None else like
    like_rows = rows if like is df and rows is not None else like.count()
    rows = like_rows if rows is None else rows
    group_columns = [column(name) for name in group_by]
    df = df.withColumns(
        {name: coalesce(amount, lit(0)) for name, amount in amounts.items()}
    )
    names = list(amounts)
    if group_by and rows <= SMALL_TABLE_ROWS:
        return _with_window_totals(df, group_columns, order_by, names)
    ranged_df = with_range_ids(df, [*group_by, *order_by], rows, like, like_rows)
    partial_df = _with_window_totals(
        ranged_df, [col(RANGE_COLUMN), *group_columns], order_by, names
    )
    range_sums_df = ranged_df.groupBy(RANGE_COLUMN, *group_columns).agg(
        *[F.sum(name).alias(name) for name in names]
    )
    return (
        _add_group_offsets(partial_df, range_sums_df, group_by, names)
        if group_by
        else _add_global_offsets(partial_df, range_sums_df, names)
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    *,
    name: str = "row_no",
    size: str | None = None,
    like: DataFrame | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add consecutive, zero-based row numbers within each group.

    If `size` is given, also add a column of that name containing the group's row count.
    """
    counted_df = running_totals(
        df, order_by, {"_count": lit(1)}, group_by, like=like, rows=rows
    )
    new_columns = {name: col("_count") - 1} | (
        {size: col("_count_total")} if size else {}
    )
    return counted_df.withColumns(new_columns).drop("_count", "_count_total")


def number_rows_in_shards(
    df: DataFrame,
    order_by: Sequence[str],
    split_sizes: Sequence[int],
    rows_per_shard: int,
    like: DataFrame,
) -> DataFrame:
    """Add `row_no` with a single shuffle of full rows, keeping each shard in one partition.

    The table consists of consecutive splits with the given `split_sizes`, each divided into shards
    of `rows_per_shard` rows. `like` must contain exactly the same sort keys as `df`. Only these
    keys are numbered to find range boundaries that align with the shards.
    """
    rows = sum(split_sizes)
    stride = rows_per_shard * (rows // (_range_count(like, rows) * rows_per_shard) + 1)
    split_bounds = pairwise(accumulate(split_sizes, initial=0))
    range_starts = [
        start
        for split_start, split_end in split_bounds
        for start in range(split_start, split_end, stride)
    ]
    starts_df = create_local_dataframe(
        df.sparkSession, zip(range_starts[1:]), "row_no long"
    )
    keys_df = number_rows(like.select(*map(column, order_by)), order_by, rows=rows)
    keys_df = keys_df.join(broadcast(starts_df), "row_no").select(
        "row_no", to_json(_sort_key(order_by))
    )
    ranged_df = _bucketize_by_boundaries(
        df, order_by, [key_json for _, key_json in sorted(keys_df.collect())]
    )
    index_in_range = (
        row_number().over(
            Window.partitionBy(RANGE_COLUMN).orderBy(*map(column, order_by))
        )
        - 1
    )
    row_no = constant(range_starts, "array<long>")[col(RANGE_COLUMN)] + index_in_range
    return ranged_df.withColumn("row_no", row_no).drop(RANGE_COLUMN)


def slice_rows(
    df: DataFrame,
    key: str,
    offset: int | Callable[[int], int] = 0,
    count: int = 5,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return `count` rows starting at `offset` in unique `key` order, with their `row_no`.

    `offset` may be a function of the table's row count. The slice is located by counting keys only.
    Full rows are then read with a key filter that is pushed down to the scan.
    """
    like = df if like is None else like
    rows = like.count()
    range_stats = (
        with_range_ids(df, [key], rows, like, rows)
        .groupBy(RANGE_COLUMN)
        .agg(
            F.count("*").alias("rows"),
            F.min(key).alias("first"),
            F.max(key).alias("last"),
        )
        .collect()
    )
    range_stats.sort()
    range_starts = [0, *accumulate(stats.rows for stats in range_stats)]
    start = offset(range_starts[-1]) if callable(offset) else offset
    overlapping = [
        i
        for i in range(len(range_stats))
        if range_starts[i] < start + count and range_starts[i + 1] > start
    ]
    if not overlapping:
        return df.limit(0).withColumn("row_no", lit(0).cast("long"))
    first, last = overlapping[0], overlapping[-1]
    pruned_df = df.filter(
        col(key).between(range_stats[first].first, range_stats[last].last)
    )
    return (
        number_rows(pruned_df, [key], rows=range_starts[last + 1] - range_starts[first])
        .withColumn("row_no", col("row_no") + range_starts[first])
        .filter(col("row_no").between(start, start + count - 1))
    )


def with_range_ids(
    df: DataFrame, keys: Sequence[str], rows: int, like: DataFrame, like_rows: int
) -> DataFrame:
    """Add each row's range ID as `RANGE_COLUMN`, using boundaries sampled from `like`."""
    sample_fraction = _range_count(like, rows) * SAMPLES_PER_RANGE / max(like_rows, 1)
    sample_df = like.select(_sort_key(keys).alias("key")).sample(
        min(1.0, sample_fraction), seed=0
    )
    sorted_keys = (
        sample_df.repartition(1)
        .sortWithinPartitions("key")
        .select(to_json("key"))
        .collect()
    )
    boundaries = [
        key_json for (key_json,) in sorted_keys[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    ]
    return _bucketize_by_boundaries(df, keys, boundaries)


def _sort_key(names: Sequence[str]) -> Column:
    return struct(*[column(name).alias(f"k{i}") for i, name in enumerate(names)])


def _range_count(df: DataFrame, rows: int) -> int:
    return min(max(2 * get_parallelism(df), rows // ROWS_PER_RANGE), MAX_RANGES)


def _bucketize_by_boundaries(
    df: DataFrame, keys: Sequence[str], boundaries: Sequence[str]
) -> DataFrame:
    """Add `RANGE_COLUMN`, the number of boundaries at or below each row's key, by binary search.

    `boundaries` must be JSON-encoded sort keys in ascending order.
    """
    search_df = df.withColumns({"_sort_key": _sort_key(keys), RANGE_COLUMN: lit(0)})
    node_index = col(RANGE_COLUMN)
    boundaries_type = ArrayType(search_df.schema["_sort_key"].dataType)
    for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
        level_boundaries = from_json(
            lit(f"[{','.join(boundaries[step - 1 :: 2 * step])}]"), boundaries_type
        )
        is_at_or_above = get(level_boundaries, node_index) <= col("_sort_key")
        search_df = search_df.withColumn(
            RANGE_COLUMN, 2 * node_index + when(is_at_or_above, 1).otherwise(0)
        )
    return search_df.drop("_sort_key")


def _with_window_totals(
    df: DataFrame,
    partition_by: Sequence[Column],
    order_by: Sequence[str],
    names: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*map(column, order_by))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {name: F.sum(name).over(running_window) for name in names}
        | {f"{name}_total": F.sum(name).over(full_window) for name in names}
    )


def _add_global_offsets(
    partial_df: DataFrame, range_sums_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Convert per-range running totals to global running totals.

    Without groups there is only one sum per range, so the offsets fit in an array literal.
    """
    sums_by_range = {row[RANGE_COLUMN]: row for row in range_sums_df.collect()}
    ordered_sums = [
        sums_by_range.get(range_id)
        for range_id in range(max(sums_by_range, default=0) + 1)
    ]
    adjusted_columns = {}
    for name in names:
        data_type = range_sums_df.schema[name].dataType
        offsets = [0, *accumulate(row[name] if row else 0 for row in ordered_sums)]
        adjusted_columns[name] = (
            col(name) + constant(offsets, ArrayType(data_type))[col(RANGE_COLUMN)]
        )
        adjusted_columns[f"{name}_total"] = lit(offsets[-1]).cast(data_type)
    return partial_df.withColumns(adjusted_columns).drop(RANGE_COLUMN)


def _add_group_offsets(
    partial_df: DataFrame,
    range_sums_df: DataFrame,
    group_by: Sequence[str],
    names: Sequence[str],
) -> DataFrame:
    """Convert per-range running totals to per-group running totals.

    Only groups that cross a range boundary need offsets, so at most two rows per boundary are
    broadcast.
    """
    window = Window.partitionBy(*map(column, group_by)).orderBy(RANGE_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    key_aliases = {
        name: f"_key_{i}" for i, name in enumerate([RANGE_COLUMN, *group_by])
    }
    offsets_df = range_sums_df.select(
        *[column(name).alias(alias) for name, alias in key_aliases.items()],
        *[
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in names
        ],
        *[F.sum(name).over(full_window).alias(f"_all_{name}") for name in names],
        F.count("*").over(full_window).alias("_ranges"),
    ).filter("_ranges > 1")
    join_conditions = [
        column(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    adjusted_columns = {}
    for name in names:
        adjusted_columns[name] = col(name) + coalesce(f"_before_{name}", lit(0))
        adjusted_columns[f"{name}_total"] = coalesce(f"_all_{name}", f"{name}_total")
    joined_df = partial_df.join(broadcast(offsets_df), join_conditions, "left")
    return joined_df.withColumns(adjusted_columns).drop(
        RANGE_COLUMN, *offsets_df.columns
    )
