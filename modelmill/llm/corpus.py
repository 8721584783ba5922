"""Shared helpers for corpus operators: size-bounded batching, deduplication and worker caching."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelmill.functions.columns import column
from modelmill.llm.ragged import lengths_to_offsets, run_offsets

BATCH_BYTES = 2 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bounded_slices(values: pa.Array, limit: int) -> Iterator[slice]:
    """Split texts or lists into slices that exceed `limit` bytes or elements by at most one row."""
    if pa.types.is_nested(values.type):
        sizes = pc.list_value_length(values)
    else:
        sizes = pc.binary_length(values.cast(pa.large_binary()))
    start_offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(start_offsets // limit).tolist())
    )


def release_memory() -> None:
    """Release freed memory to the operating system.

    Python workers are reused across tasks, and Arrow and NumPy each retain freed allocations. In a
    multi-stage job, a worker's memory would otherwise grow to the sum of their peaks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def bounded_batches(
    batches: Iterator[pa.RecordBatch], input_col: int | str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Release unused memory, then yield the batches split by `bounded_slices` of `input_col`."""
    release_memory()
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in bounded_slices(batch[input_col], limit)
        )


def add_computed_columns(
    df: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to batches of `input_col`.

    Does not shuffle. Existing columns with the same names are replaced, and those in `drop` are
    removed.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    excluded_cols = {name.lower() for name in (*added_schema.names, *drop)}
    retained_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in excluded_cols
    ]
    input_index = df.columns.index(input_col)
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    output_schema = StructType(
        [*(positional_df.schema[i] for i in retained_indices), *added_schema]
    )

    def append_columns(batches):
        for batch in bounded_batches(batches, input_index, batch_bytes):
            computed = [
                (values if isinstance(values, pa.Array) else pa.array(values)).cast(
                    arrow_type
                )
                for values, arrow_type in zip(
                    compute(batch[input_index]), arrow_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*(batch[i] for i in retained_indices), *computed], output_schema.names
            )

    output_cols = [*(df.columns[i] for i in retained_indices), *added_schema.names]
    return positional_df.mapInArrow(append_columns, output_schema).toDF(*output_cols)


def filter_by_predicate(
    df: DataFrame, input_col: str, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose `input_col` satisfies `predicate`, with the columns unchanged."""
    flag_col = "_" * (1 + max(map(len, df.columns)))
    flagged_df = add_computed_columns(
        df, input_col, lambda values: [predicate(values)], f"{flag_col} boolean"
    )
    return flagged_df.filter(col(flag_col)).drop(flag_col)


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Drop rows with a null `key` and keep the first row per key, ordered by `order_by`.

    Only the keys are shuffled unless duplicates exist.
    """
    non_null_df = df.filter(column(key).isNotNull())
    grouped = non_null_df.groupBy(column(key).alias("id"))
    if grouped.count().filter("count > 1").isEmpty():
        return non_null_df
    first_row = min_by(struct("*"), struct(*map(column, order_by)))
    return grouped.agg(first_row.alias("row")).select("row.*")


def cache_per_worker(spark: SparkSession, factory: Callable, *args: object) -> Callable:
    """Broadcast `args` and return a getter that builds `factory(*args)` once per worker process."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create
