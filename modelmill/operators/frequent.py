"""Frequent values (heavy hitters) with exact counts, for numeric columns of any cardinality.

Each task keeps a Misra-Gries summary per column (Misra and Gries 1982) with at most k counters,
each of which undercounts by at most 1 / (k + 1) of the column's values. Summaries are merged by
summing their counters and keeping the top k (Agarwal et al. 2012), so every value above that
frequency remains a candidate. A second pass counts only the candidates. At most k counters per task
and column are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from modelmill.functions.arrow import to_numpy
from modelmill.functions.columns import quote_identifier
from modelmill.operators.vectorized import sum_partitions
from modelmill.runtime import create_local_dataframe, target_task_count

MAX_COUNTERS = 1_000_000
FREQUENT_VALUES_SCHEMA = (
    "column_name string, count_rank int, frequent_value double, n_rows long, n_values long, "
    "dropped boolean"
)


def frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_support: float = 0.01,
    drop_threshold: float = 0.8,
) -> DataFrame:
    """Return values whose count (`n_rows`) exceeds `min_support` of a column's finite `n_values`.

    `count_rank` orders values by descending count, breaking ties by ascending value. A column with
    no frequent values gets a single row with a null value. A column is flagged as `dropped` if any
    value's frequency exceeds `drop_threshold`, or if it has no finite values.
    """
    min_fraction = Fraction(str(min_support))
    drop_fraction = Fraction(str(drop_threshold))
    if not len(columns) / MAX_COUNTERS <= min_fraction <= drop_fraction:
        raise ValueError(
            f"the share must lie between {len(columns) / MAX_COUNTERS} and {drop_threshold}"
        )
    cast_exprs = [
        f"double({quote_identifier(name)}) as _{i}" for i, name in enumerate(columns)
    ]
    numeric_df = df.selectExpr(*cast_exprs).coalesce(target_task_count(df))
    candidates = _find_candidates(numeric_df, math.ceil(1 / min_fraction))
    counts = _count_candidates(numeric_df, candidates).tolist()

    rows = []
    for name, values, (*value_counts, total) in zip(columns, candidates, counts):
        frequent = sorted(
            (-n, value)
            for n, value in zip(value_counts, values.tolist())
            if n > min_fraction * total
        )
        dropped = not total or max(value_counts, default=0) > drop_fraction * total
        ranked = enumerate(frequent or [(0, None)], 1)
        rows += [
            (name, rank, value, -neg_count, total, dropped)
            for rank, (neg_count, value) in ranked
        ]
    return create_local_dataframe(df.sparkSession, rows, FREQUENT_VALUES_SCHEMA)


def update_summary(
    summary: tuple[np.ndarray, np.ndarray], new_values: np.ndarray, max_counters: int
) -> tuple:
    """Add `new_values` to a Misra-Gries summary and return the updated values and counts.

    If `max_counters` is exceeded, every counter is decremented by the largest evicted count.
    """
    values, inverse_indices = np.unique(
        np.concatenate([summary[0], new_values]), return_inverse=True
    )
    counts = np.bincount(inverse_indices)
    counts[inverse_indices[: len(summary[0])]] += summary[1] - 1
    if len(counts) > max_counters:
        counts -= np.partition(counts, -max_counters - 1)[-max_counters - 1]
    return values[counts > 0], counts[counts > 0]


def summarize_partitions(df: DataFrame, max_counters: int) -> DataFrame:
    """Return each partition's Misra-Gries counters as (column `position`, `value`, `n`) rows."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = {}
        empty_summary = (np.zeros(0), np.zeros(0, np.int64))
        for batch in batches:
            for position, array in enumerate(batch.columns):
                summaries[position] = update_summary(
                    summaries.get(position, empty_summary),
                    _finite_values(array),
                    max_counters,
                )
        for position, (values, n) in summaries.items():
            yield pa.record_batch(
                {"position": np.full_like(n, position), "value": values, "n": n}
            )

    return df.mapInArrow(summarize, "position long, value double, n long")


def _find_candidates(df: DataFrame, max_counters: int) -> list[np.ndarray]:
    """Merge the partition summaries and return each column's top candidates, sorted by value."""
    merged_df = (
        summarize_partitions(df, max_counters)
        .groupBy("position", "value")
        .agg(F.sum("n").alias("n"))
    )
    rank = row_number().over(Window.partitionBy("position").orderBy(desc("n"), "value"))
    candidates = (
        merged_df.withColumn("rank", rank).filter(col("rank") <= max_counters).toArrow()
    )
    positions = to_numpy(candidates["position"])
    values = to_numpy(candidates["value"])
    return [
        np.sort(values[positions == position]) for position in range(len(df.columns))
    ]


def _count_candidates(df: DataFrame, candidates: list[np.ndarray]) -> np.ndarray:
    """Return each column's exact candidate counts, with its finite value count as the last item."""
    shape = len(candidates), max(map(len, candidates)) + 1

    def count_partition(batches):
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for column_counts, column_candidates, array in zip(
                counts, candidates, batch.columns
            ):
                sorted_values = np.sort(_finite_values(array))
                left, right = (
                    sorted_values.searchsorted(column_candidates, side)
                    for side in ("left", "right")
                )
                column_counts[: len(column_candidates)] += right - left
                column_counts[-1] += len(sorted_values)
        return counts

    return sum_partitions(df, target_task_count(df), count_partition, shape, np.int64)


def _finite_values(array: pa.Array) -> np.ndarray:
    """Return the finite values, adding zero to normalize -0.0 to 0.0."""
    values = to_numpy(array)
    return values[np.isfinite(values)] + 0.0
