"""Pearson correlations for a wide table, using pairwise-complete (finite) observations.

Each task computes per-pair moments for blocks of rows with matrix products and merges them
incrementally. Spark then aggregates across tasks. A task's memory use and shuffle size are both
independent of its row count.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    min_by,
    nanvl,
    signum,
    try_divide,
    when,
)

from modelmill.functions.arrow import rebatch, to_numpy
from modelmill.functions.columns import constant, vector
from modelmill.operators.selection import reindex_by_columns
from modelmill.runtime import create_local_dataframe

BLOCK_VALUES = 1 << 19

_MOMENTS_SCHEMA = (
    "a int, b int, n long, products double, "
    "mean_a double, squares_a double, low_a double, high_a double, "
    "mean_b double, squares_b double, low_b double, high_b double"
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` and `correlation` for every ordered pair of columns.

    The correlation is null if either column is constant.
    """
    column_names = constant(list(columns), "array<string>")
    symmetric_pairs = (
        "array_distinct(array(struct(a as i, b as j), struct(b as i, a as j)))"
    )
    return (
        _upper_triangle_correlations(df, columns)
        .selectExpr(f"inline({symmetric_pairs})", "n_rows", "correlation")
        .select(
            column_names[col("i")].alias("column_a"),
            column_names[col("j")].alias("column_b"),
            "n_rows",
            "correlation",
        )
    )


def correlated_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.8
) -> DataFrame:
    """Flag columns whose absolute correlation with an earlier column exceeds `threshold`.

    Flagged columns have `dropped` set to true and the first such earlier column as `partner`.
    """
    column_names = constant(list(columns), "array<string>")
    correlated_df = (
        _upper_triangle_correlations(df, columns)
        .filter((col("a") < col("b")) & (F.abs("correlation") > threshold))
        .groupBy(column_names[col("b")].alias("column_name"))
        .agg(
            column_names[F.min("a")].alias("partner"),
            min_by("correlation", "a").alias("correlation"),
        )
    )
    return reindex_by_columns(correlated_df, columns).select(
        "column_name",
        col("partner").isNotNull().alias("dropped"),
        "partner",
        "correlation",
    )


def _upper_triangle_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    rows_per_block = max(BLOCK_VALUES // len(columns), len(columns))

    def compute_partition_moments(batches):
        moments = (
            _block_moments(to_numpy(batch["values"]))
            for batch in rebatch(batches, rows_per_block)
        )
        if (first := next(moments, None)) is not None:
            yield pa.record_batch(reduce(_merge_moments, moments, first))

    # Append an all-null row so that every pair appears in the result even if the input is empty.
    null_row_df = create_local_dataframe(
        df.sparkSession, [([None] * len(columns),)], "values array<double>"
    )
    vectors_df = df.select(vector(columns).alias("values")).union(null_row_df)
    pair_window = Window.partitionBy("a", "b")
    n = col("n")
    moments_df = vectors_df.mapInArrow(
        compute_partition_moments, _MOMENTS_SCHEMA
    ).withColumns(
        {
            f"off_{side}": col(f"mean_{side}")
            - try_divide(
                F.sum(n * col(f"mean_{side}")).over(pair_window),
                F.sum(n).over(pair_window),
            )
            for side in "ab"
        }
    )
    both_non_constant = expr("min(low_a) < max(high_a) and min(low_b) < max(high_b)")
    pearson = expr(
        "try_divide(sum(products + n * off_a * off_b), "
        "sqrt(sum(squares_a + n * off_a * off_a)) * sqrt(sum(squares_b + n * off_b * off_b)))"
    )
    should_clamp = (col("a") == col("b")) | (F.abs(pearson) > 1)
    correlation = when(
        both_non_constant, when(should_clamp, signum(pearson)).otherwise(pearson)
    )
    return moments_df.groupBy("a", "b").agg(
        F.sum(n).alias("n_rows"), nanvl(correlation, lit(None)).alias("correlation")
    )


def _block_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the moments of each column pair for one block of rows.

    Entry [i, j] of each intermediate matrix describes column i over the rows where both column i
    and column j are finite.
    """
    is_finite = np.isfinite(values)
    mask = is_finite.astype(np.float64)
    medians = _approximate_medians(values, is_finite)
    centered = np.where(is_finite, values - medians, 0.0)
    n = mask.T @ mask
    sums = centered.T @ mask
    means = sums / np.maximum(n, 1)
    column_stats = {
        "mean": means + medians[:, None],
        "squares": np.maximum((centered * centered).T @ mask - sums * means, 0),
        "low": _pairwise_minimum(values, is_finite),
        "high": -_pairwise_minimum(-values, is_finite),
    }
    a, b = np.triu_indices(values.shape[1])
    return {
        "a": a.astype(np.int32),
        "b": b.astype(np.int32),
        "n": n[a, b].astype(np.int64),
        "products": (centered.T @ centered - sums * means.T)[a, b],
        **{f"{name}_a": matrix[a, b] for name, matrix in column_stats.items()},
        **{f"{name}_b": matrix[b, a] for name, matrix in column_stats.items()},
    }


def _merge_moments(
    first: dict[str, np.ndarray], second: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Merge the moments of two blocks using the parallel algorithm of Chan et al. (1979)."""
    n = first["n"] + second["n"]
    second_fraction = second["n"] / np.maximum(n, 1)
    weight = first["n"] * second_fraction
    merged = first | {"n": n}
    deltas = {side: second[f"mean_{side}"] - first[f"mean_{side}"] for side in "ab"}
    merged["products"] = (
        first["products"] + second["products"] + weight * deltas["a"] * deltas["b"]
    )
    for side, delta in deltas.items():
        mean, squares, low, high = (
            f"{name}_{side}" for name in ("mean", "squares", "low", "high")
        )
        merged[mean] = np.where(
            first["n"] > 0, first[mean] + second_fraction * delta, second[mean]
        )
        merged[squares] = first[squares] + second[squares] + weight * delta * delta
        merged[low] = np.minimum(first[low], second[low])
        merged[high] = np.maximum(first[high], second[high])
    return merged


def _approximate_medians(values: np.ndarray, is_finite: np.ndarray) -> np.ndarray:
    """Estimate each column's median from a strided sample.

    Centering on the median avoids catastrophic cancellation in the sums of squares.
    """
    stride = len(values) // 512 + 1
    sorted_sample = np.sort(
        np.where(is_finite[::stride], values[::stride], np.nan), axis=0
    )
    median_indices = is_finite[::stride].sum(axis=0) // 2
    return np.nan_to_num(sorted_sample[median_indices, np.arange(values.shape[1])])


def _pairwise_minimum(values: np.ndarray, is_finite: np.ndarray) -> np.ndarray:
    """Return the minimum of column i over the rows where columns i and j are both finite.

    A column's overall minimum is reused unless the other column is not finite in that row.
    """
    filled = np.where(is_finite, values, np.inf)
    minimums = np.repeat(filled.min(axis=0)[:, None], values.shape[1], axis=1)
    for i, j in np.argwhere(~is_finite[filled.argmin(axis=0)] & np.isfinite(minimums)):
        minimums[i, j] = filled[:, i].min(where=is_finite[:, j], initial=np.inf)
    return minimums
