"""Exact-size random splits and stratified folds."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import cache
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, struct

from modelmill.functions.columns import constant, div, bucket_index
from modelmill.functions.randomness import random_bits
from modelmill.operators.ordering import number_rows, number_rows_in_shards

SPLITS = ("train", "valid", "test")

BITS_PER_PASS = 10
MAX_SORT_ROWS = 10_000


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in `split`, including unlabelled ones."""
    return df.filter(col("split") == split)


def labelled(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in `split` with a valid binary label for training or evaluation."""
    return filter_split(df, split).filter("label in (0, 1)")


def split_sizes(
    n_rows: int, test: float = 0.2, valid: float = 0.1
) -> tuple[int, int, int]:
    """Return the train, valid and test row counts. `valid` is a fraction of the non-test rows."""
    n_test = math.ceil(n_rows * Fraction(str(test)))
    n_valid = math.ceil((n_rows - n_test) * Fraction(str(valid)))
    return n_rows - n_valid - n_test, n_valid, n_test


def random_split_index(
    df: DataFrame,
    key: Sequence[str],
    sizes_fn: Callable[[int], Sequence[int]],
    salt: str,
    seed: int,
) -> Column:
    """Build an expression that randomly assigns the rows of `df` to exact-size splits 0, 1, ...

    `sizes_fn` maps the total row count to the split sizes. Rows are ordered by a hash of their
    unique key, and each split boundary is found by counting progressively longer hash prefixes
    (radix selection). Only key columns are read and no rows are shuffled: the expression compares
    each row against a few boundary literals.
    """
    sort_key = struct(random_bits(salt, seed, *key).alias("_draw"), *key)
    sort_keys_df = df.select(sort_key.alias("place"))

    def filter_by_prefix(bits, prefix):
        return (
            sort_keys_df.filter(shiftright("place._draw", 64 - bits) == prefix)
            if bits
            else sort_keys_df
        )

    @cache
    def count_by_prefix(bits, prefix):
        next_prefix = shiftright("place._draw", 64 - bits - BITS_PER_PASS)
        return sorted(
            filter_by_prefix(bits, prefix).groupBy(next_prefix).count().collect()
        )

    @cache
    def find_boundary(rank):
        bits, prefix, n_rows = 0, 0, math.inf
        while n_rows > MAX_SORT_ROWS and bits + BITS_PER_PASS <= 64:
            for prefix, n_rows in count_by_prefix(bits, prefix):
                if rank < n_rows:
                    break
                rank -= n_rows
            bits += BITS_PER_PASS
        boundary = (
            filter_by_prefix(bits, prefix).orderBy("place").offset(rank).first().place
        )
        return struct(*map(lit, boundary)).cast(sort_keys_df.schema["place"].dataType)

    total_rows = sum(n_rows for _, n_rows in count_by_prefix(0, 0))
    offsets = [
        offset
        for offset in accumulate(sizes_fn(total_rows)[:-1])
        if offset < total_rows
    ]
    return sum(
        ((sort_key >= find_boundary(offset)).cast("int") for offset in offsets), lit(0)
    )


def random_split(
    df: DataFrame,
    key: Sequence[str],
    seed: int,
    *,
    test: float = 0.2,
    valid: float = 0.1,
    fold: int = 0,
) -> Column:
    """Assign rows to 'train', 'valid' or 'test', unstratified. Each `fold` is sampled independently."""
    split_index = random_split_index(
        df, key, lambda n_rows: split_sizes(n_rows, test, valid), f"split {fold}", seed
    )
    return constant(SPLITS, "array<string>")[split_index]


def train_valid_test_split(
    df: DataFrame, key: Sequence[str], seed: int, **split_kwargs
) -> DataFrame:
    """Add a `split` column; by default 72% train, 8% valid and 20% test."""
    return df.withColumn("split", random_split(df, key, seed, **split_kwargs))


def train_test_split(
    df: DataFrame, key: Sequence[str], seed: int, test: float = 0.2
) -> DataFrame:
    """Add a `split` column without validation rows."""
    return train_valid_test_split(df, key, seed, test=test, valid=0)


def shuffle_into_shards(
    df: DataFrame, key: Sequence[str], seed: int, shard_rows: int, like: DataFrame
) -> DataFrame:
    """Add a random `split`, a shuffled `row_no` within each split and a `shard`, in a single sort.

    Each shard's rows are colocated in the output. `like` is a DataFrame with exactly the same keys
    as `df`, or `df` itself.
    """
    sizes = split_sizes(like.count())
    random_key = random_bits("shuffle", seed, *key)
    df = df.withColumn("_draw", random_key)
    like = like.withColumn("_draw", random_key)
    shuffled = number_rows_in_shards(df, ["_draw", *key], sizes, shard_rows, like).drop(
        "_draw"
    )
    offsets = [0, *accumulate(sizes[:-1])]
    split_index = sum((col("row_no") >= offset).cast("int") for offset in offsets[1:])
    row_no = col("row_no") - constant(offsets, "array<long>")[split_index]
    split = constant(SPLITS, "array<string>")[split_index]
    shard = div(row_no, shard_rows)
    return shuffled.withColumns({"split": split, "row_no": row_no, "shard": shard})


def stratified_folds(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    n_folds: int = 5,
    *,
    seed: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a `fold` column that divides each class evenly, in key order or shuffled by `seed`.

    See `running_totals` for the meaning of `like`.
    """
    shuffle_columns = {} if seed is None else {"_draw": random_bits("fold", seed, *key)}
    numbered = number_rows(
        df.withColumns(shuffle_columns),
        [*shuffle_columns, *key],
        [label],
        name="_position",
        size="_class_size",
        like=(df if like is None else like).withColumns(shuffle_columns),
    )
    fold = bucket_index(col("_position"), col("_class_size"), n_folds).cast("int")
    return numbered.withColumn("fold", fold).drop("_draw", "_position", "_class_size")
