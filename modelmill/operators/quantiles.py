"""Exact and approximate quantiles for many columns at once.

Spark's `percentile` collects all distinct values of a column in one task. This module instead
builds a fine-grained histogram in one pass to find the bin containing each target rank. A second
pass runs only if a rank falls strictly inside a bin with multiple distinct values, and it sorts
only the values in those bins.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    log,
    signum,
    transform,
    when,
)

from modelmill.functions.columns import constant, is_finite
from modelmill.operators.ordering import running_totals
from modelmill.operators.selection import melt_finite_values, melt, sketch_columns
from modelmill.runtime import create_local_dataframe, materialize

QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5

# A sketch of size k has a rank error within 2 / k at 99% confidence. Using 6 adds a safety margin.
SKETCH_SIZE_PER_RANK_ERROR = 6

# Bins have a relative width of 0.2%, so fewer than 1.5 million bins cover all finite doubles.
BINS_PER_LOG_UNIT = 512
LOG_OF_SMALLEST_DOUBLE = -745


class Quantiles(NamedTuple):
    """A column's finite value count and requested quantiles."""

    count: int
    values: tuple[float, ...]


class OutlierBounds(NamedTuple):
    """Quartiles and the bounds beyond which a value is an outlier."""

    q1: float
    q3: float
    lower: float
    upper: float


def compute_value_bins(
    df: DataFrame, columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Build a histogram with `n`, `low`, `high` and `agg_exprs` over `value` per column and `bin`.

    Non-finite values are treated as null and counted in the null bin.
    """
    value = col("value")
    min_max_exprs = F.min(value).alias("low"), F.max(value).alias("high")
    return (
        melt(df, columns)
        .withColumn("value", when(is_finite(value), value))
        .groupBy(
            "column_name", when(value.isNotNull(), _magnitude_bin(value)).alias("bin")
        )
        .agg(F.count("*").alias("n"), *min_max_exprs, *agg_exprs)
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    bins: DataFrame | None = None,
) -> dict[str, Quantiles]:
    """Compute exact quantiles, linearly interpolated at position p * (n - 1).

    Columns with no finite values are omitted. Pass the output of `compute_value_bins` as `bins`
    to save a scan.
    """
    bins = compute_value_bins(df, columns) if bins is None else bins
    rank_bins = _locate_ranks(bins.filter("low is not null"), probabilities)
    value_by_rank, unresolved_ranks = {}, []
    for row in rank_bins:
        if row.low == row.high or row.rank == row.before:
            value_by_rank[row.column_name, row.rank] = row.low
        elif row.rank == row.before + row.n - 1:
            value_by_rank[row.column_name, row.rank] = row.high
        else:
            unresolved_ranks.append(row)
    if unresolved_ranks:
        binned_values = melt_finite_values(df, columns).withColumn(
            "bin", _magnitude_bin(col("value"))
        )
        value_by_rank |= _resolve_ranks(binned_values, unresolved_ranks)

    def interpolate(name, position):
        low = value_by_rank[name, math.floor(position)]
        high = value_by_rank[name, math.ceil(position)]
        return low if low == high else low + (high - low) * (position % 1)

    return {
        name: Quantiles(n, tuple(interpolate(name, p * (n - 1)) for p in probabilities))
        for name, n in {row.column_name: row.total for row in rank_bins}.items()
    }


def iqr_bounds(
    df: DataFrame, columns: Sequence[str], factor: float = IQR_MULTIPLIER
) -> dict[str, OutlierBounds]:
    """Compute outlier bounds at `factor` times the IQR beyond the exact quartiles."""
    return {
        name: OutlierBounds(
            float(q1), float(q3), q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)
        )
        for name, (_, (q1, q3)) in exact_quantiles(df, columns, (0.25, 0.75)).items()
    }


def estimated_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    rank_error: float = 0.001,
    factor: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Estimate quartiles (within `rank_error`) and outlier bounds in one pass with KLL sketches."""
    sketch_size = math.ceil(SKETCH_SIZE_PER_RANK_ERROR / rank_error)
    merged_sketch = kll_merge_agg_double("sketch", sketch_size)
    quartiles = kll_sketch_get_quantile_double(merged_sketch, lit(list(QUARTILES)))
    q1, q2, q3 = (col("estimate")[i] for i in range(3))
    sketch = kll_sketch_agg_double(col("value").cast("double"), sketch_size)
    return sketch_columns(df, columns, sketch, quartiles).select(
        "column_name",
        "n_values",
        q1.alias("q1"),
        q2.alias("q2"),
        q3.alias("q3"),
        (q1 - factor * (q3 - q1)).alias("lower_fence"),
        (q3 + factor * (q3 - q1)).alias("upper_fence"),
    )


def _magnitude_bin(value: Column) -> Column:
    """Return a log-scale bin index that is monotonic in `value` and needs no column min or max."""
    magnitude = log(F.abs(value.cast("double"))) - LOG_OF_SMALLEST_DOUBLE
    return coalesce((signum(value) * magnitude * BINS_PER_LOG_UNIT).cast("int"), lit(0))


def _locate_ranks(bins: DataFrame, probabilities: Sequence[float]) -> list[Row]:
    """Find the bins of each quantile's floor and ceiling ranks (up to two rows per column and quantile)."""
    column_window = Window.partitionBy("column_name")
    bins = bins.select(
        "*",
        (F.sum("n").over(column_window.orderBy("bin")) - col("n")).alias("before"),
        F.sum("n").over(column_window).alias("total"),
    )
    probability_array = constant([float(p) for p in probabilities], "array<double>")
    positions = transform(probability_array, lambda p: p * (col("total") - 1))
    rank_pairs = transform(positions, lambda pos: array(floor(pos), ceil(pos)))
    ranks = array_distinct(flatten(rank_pairs))
    candidates = bins.withColumn("rank", explode(ranks))
    return candidates.filter("rank >= before and rank < before + n").collect()


def _resolve_ranks(
    binned_values: DataFrame, unresolved_ranks: Sequence[Row]
) -> dict[tuple[str, int], float]:
    """Look up the values at ranks that fall strictly inside a bin."""
    bin_key = ["column_name", "bin"]
    target_ranks = broadcast(
        create_local_dataframe(
            binned_values.sparkSession,
            [
                (row.column_name, row.bin, row.rank, row.rank - row.before)
                for row in unresolved_ranks
            ],
            "column_name string, bin int, rank long, place long",
        )
    )
    counts = (
        binned_values.join(target_ranks, bin_key, "semi")
        .groupBy(*bin_key, "value")
        .count()
    )
    cumulative = running_totals(
        materialize(counts), ["value"], {"upto": col("count")}, bin_key
    )
    matched = cumulative.join(target_ranks, bin_key).filter(
        "place < upto and place >= upto - count"
    )
    return {(row.column_name, row.rank): row.value for row in matched.collect()}
