"""Summary statistics, outlier reports, histograms and density estimates for numeric columns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    exp,
    first,
    floor,
    least,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import IntegralType

from modelmill.functions.columns import explode_range, bucket_index
from modelmill.operators.cleaning import cap_at_fence
from modelmill.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    iqr_bounds,
    compute_value_bins,
)
from modelmill.operators.selection import melt_finite_values, reindex_by_columns
from modelmill.runtime import cached, create_local_dataframe

MAX_BINS = 50
CURVE_MARGIN = 3
MIN_DENSITY = 1e-12


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles per column.

    Only finite values are included. Counts and moments are computed in the same pass that bins the
    values for the quartiles.
    """
    value = col("value").cast("double")
    aggregations = F.sum(value).alias("sum"), var_pop(value).alias("variance")
    with cached(compute_value_bins(df, columns, *aggregations)) as bins:
        quantiles = exact_quantiles(df, columns, (0, *QUARTILES, 1), bins)
        moments = _pooled_moments(bins).collect()
    summary = {name: (name, 0, 0, *[None] * 7) for name in columns}
    for name, n_rows, mean, stddev in moments:
        summary[name] = (name, 0, n_rows, *[None] * 7)
        if name in quantiles:
            count, five_number_summary = quantiles[name]
            summary[name] = (
                name,
                count,
                n_rows - count,
                mean,
                stddev,
                *map(float, five_number_summary),
            )
    return create_local_dataframe(
        df.sparkSession,
        summary.values(),
        "column_name string, n_values long, n_missing long, mean_value double, std_dev double, "
        "min_value double, q1 double, q2 double, q3 double, max_value double",
    )


def outlier_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report IQR fences, outlier counts, and statistics before and after upper-fence capping."""
    fences_df = create_local_dataframe(
        df.sparkSession,
        [(name, *bounds) for name, bounds in iqr_bounds(df, columns).items()],
        "column_name string, q1 double, q3 double, lower_fence double, upper_fence double",
    )
    values_df = melt_finite_values(df, columns)
    raw_value = col("value")
    capped_value = cap_at_fence(
        raw_value, col("upper_fence"), values_df.schema["value"].dataType
    )
    aggregations = [
        count_if(raw_value < col("lower_fence")).alias("n_below"),
        count_if(raw_value > col("upper_fence")).alias("n_above"),
    ]
    for suffix, value in (("before", raw_value), ("after", capped_value)):
        aggregations += [
            avg(value).alias(f"mean_{suffix}"),
            _sample_stddev(value).alias(f"std_{suffix}"),
            F.max(value).alias(f"max_{suffix}"),
        ]
    report_df = (
        values_df.join(broadcast(fences_df), "column_name")
        .groupBy(*fences_df.columns)
        .agg(*aggregations)
    )
    return reindex_by_columns(report_df, columns).fillna(0, ["n_below", "n_above"])


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Compute an equal-width density histogram for each column, including empty bins.

    If `bins` is omitted, the bin count follows the Freedman-Diaconis rule, capped at `MAX_BINS`.
    """
    values_df = melt_finite_values(df, columns)
    is_integral = isinstance(values_df.schema["value"].dataType, IntegralType)
    edge_type = "long" if is_integral else "double"
    quantiles = exact_quantiles(df, columns, (0, 0.25, 0.75, 1))
    bin_specs = [
        (
            name,
            n,
            low,
            high,
            1 if low == high else bins or _bin_count(n, high - low, q3 - q1),
        )
        for name, (n, (low, q1, q3, high)) in quantiles.items()
    ]
    bin_specs_df = create_local_dataframe(
        df.sparkSession,
        bin_specs,
        f"column_name string, n long, low {edge_type}, high {edge_type}, bins int",
    )
    arithmetic_type = "decimal(20,0)" if is_integral else "double"
    value, low, high = (
        col(name).cast(arithmetic_type) for name in ("value", "low", "high")
    )
    num_bins = col("bins")
    inner_bin = (
        bucket_index(value - low, high - low, num_bins)
        if is_integral
        else least(floor((value - low) * num_bins / (high - low)), num_bins - 1)
    )
    bin_no = when(value == high, num_bins - 1).otherwise(inner_bin).cast("int")
    bin_counts_df = (
        values_df.groupBy("column_name", "value")
        .count()
        .join(broadcast(bin_specs_df), "column_name")
        .groupBy("column_name", bin_no.alias("bin_no"))
        .agg(F.sum("count").alias("n_rows"))
    )
    bin_width = when(low == high, 1.0).otherwise((high - low).cast("double") / num_bins)
    left_edge = low.cast("double") + when(low == high, -0.5).otherwise(
        col("bin_no") * bin_width
    )
    return (
        bin_specs_df.withColumn("bin_no", explode_range(num_bins))
        .join(broadcast(bin_counts_df), ["column_name", "bin_no"], "left")
        .fillna(0, ["n_rows"])
        .select(
            "column_name",
            "bin_no",
            left_edge.alias("left_edge"),
            (left_edge + bin_width).alias("right_edge"),
            "n_rows",
            (col("n_rows") / (col("n") * bin_width)).alias("density"),
        )
    )


def kernel_density(
    df: DataFrame, columns: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Compute Gaussian kernel density estimates using Scott's rule, omitting constant columns.

    Values are pre-aggregated, so the kernel is evaluated once per distinct value and grid point.
    """
    values_df = melt_finite_values(df, columns).withColumn(
        "value", col("value").cast("double")
    )
    stats_df = values_df.groupBy("column_name").agg(
        F.count("*"), stddev_samp("value"), F.min("value"), F.max("value")
    )
    grid_rows = []
    for name, n, stddev, low, high in stats_df.collect():
        if low < high:
            bandwidth = stddev * n**-0.2
            start = low - CURVE_MARGIN * bandwidth
            end = high + CURVE_MARGIN * bandwidth
            grid_rows.append(
                (name, n, bandwidth, start, (end - start) / (num_points - 1))
            )
    grid_df = create_local_dataframe(
        df.sparkSession,
        grid_rows,
        "column_name string, n long, bandwidth double, start double, step double",
    )
    distance = (col("x") - col("value")) / col("bandwidth")
    kernel = exp(-distance * distance / 2) / (col("bandwidth") * math.sqrt(2 * math.pi))
    density = F.sum(kernel * col("count") / col("n"))
    return (
        values_df.groupBy("column_name", "value")
        .count()
        .join(broadcast(grid_df), "column_name")
        .withColumn("point_no", explode_range(num_points))
        .withColumn("x", col("start") + col("point_no") * col("step"))
        .groupBy("column_name", "point_no")
        .agg(
            first("x").alias("x"),
            when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
            first("bandwidth").alias("bandwidth"),
        )
    )


def _bin_count(n: int, value_range: float, interquartile_range: float) -> int:
    bin_width = 2 * interquartile_range / n ** (1 / 3)
    return math.ceil(
        min(value_range / bin_width if bin_width else math.isqrt(n), MAX_BINS)
    )


def _pooled_moments(bins: DataFrame) -> DataFrame:
    """Return each column's row count, mean and sample standard deviation from per-bin statistics.

    The standard deviation combines the within-bin and between-bin variance.
    """
    column_window = Window.partitionBy("column_name")
    n = when(col("bin").isNotNull(), col("n"))
    sum_of_squares = F.sum(n * (col("variance") + (col("sum") / n - col("mean")) ** 2))
    is_non_constant = (F.min("low") < F.max("high")).cast("int")
    return (
        bins.withColumn(
            "mean", F.sum("sum").over(column_window) / F.sum(n).over(column_window)
        )
        .groupBy("column_name")
        .agg(
            F.sum("n"),
            first("mean"),
            sqrt(try_divide(sum_of_squares, F.sum(n) - 1)) * is_non_constant,
        )
    )


def _sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation, exactly 0 for a constant despite rounding error."""
    return stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")
