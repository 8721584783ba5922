"""Gaussian kernel density estimation with linear binning (Wand 1994) and bounded error.

Each value's weight is split between the two edges of a narrow bin, so only a count and a sum per
bin are shuffled. The kernel is then convolved with the edge weights. There are two sources of
error, with distances in bandwidth units and phi denoting the standard normal density:

- Truncation: a value farther than the cutoff radius `reach` from a grid point is ignored at that
  point, which loses at most phi(reach). Both grid endpoints are at distance 3 from a value, so the
  peak density is at least phi(3) / n. The radius is chosen so that the loss relative to that lower
  bound is a tenth of the tolerance.
- Interpolation: within the radius, the kernel is linearly interpolated across each bin. For bin
  width w, the error is at most w^2 / 8 times the kernel's curvature, which in that bin is less than
  (reach + 1)^2 exp(reach w) times the value's exact contribution. The width is chosen so that this
  error uses the rest of the tolerance.

Both bounds are relative, so they also hold when extreme outliers push every grid point into a tail.
Bins outside the radius of every grid point are filtered out before aggregation, which bounds the
number of bins regardless of the row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
)

from modelmill.functions.columns import explode_range
from modelmill.operators.distributions import CURVE_MARGIN
from modelmill.operators.selection import melt_finite_values
from modelmill.runtime import create_local_dataframe

_GRID_SCHEMA = (
    "column_name string, n_values long, bandwidth double, start double, step double, "
    "reach double, width double"
)


def binned_density(
    df: DataFrame,
    columns: Sequence[str],
    num_points: int = 200,
    tolerance: float = 0.005,
) -> DataFrame:
    """Estimate each column's density at `num_points` grid points.

    Returns one row per column and `point_no`, with `n_values`, `bandwidth` (Scott's rule), `x` and
    `density`. The error is at most `tolerance` times the largest exact density on the column's
    grid. Non-finite values are ignored, and columns with fewer than two distinct values are
    omitted.
    """
    if num_points < 2 or not 0 < tolerance < 1:
        raise ValueError(
            "a curve needs two points or more, and a tolerance between 0 and 1"
        )
    values_df = melt_finite_values(df, columns).withColumn(
        "value", col("value").cast("double")
    )
    stats_df = values_df.groupBy("column_name").agg(
        count("*"), stddev_samp("value"), F.min("value"), F.max("value")
    )
    non_constant_stats = [
        row for row in stats_df.collect() if row[3] < row[4] and 0 < row[2] < math.inf
    ]
    grid_df = create_local_dataframe(
        df.sparkSession,
        [_build_grid_row(*row, num_points, tolerance) for row in non_constant_stats],
        _GRID_SCHEMA,
    )

    x = col("start") + col("point_no") * col("step")
    bin_position = col("place")
    positions_df = values_df.join(broadcast(grid_df), "column_name")
    positions_df = positions_df.withColumn(
        "place", _to_bandwidth_units(col("value")) / col("width")
    )
    first_point, last_point = _grid_point_bounds(num_points)
    bins_df = (
        positions_df.withColumn("bin", floor(bin_position))
        .filter(first_point <= last_point)
        .groupBy("column_name", "bin")
        .agg(count("*").alias("n"), F.sum(bin_position - col("bin")).alias("upper"))
    )
    lower_distance = _to_bandwidth_units(x) - col("bin") * col("width")
    edges = [
        (col("n") - col("upper"), lower_distance),
        (col("upper"), lower_distance - col("width")),
    ]
    kernel_sums_df = (
        bins_df.join(broadcast(grid_df), "column_name")
        .withColumn("point_no", explode(sequence(first_point, last_point)))
        .groupBy("column_name", "point_no")
        .agg(
            F.sum(
                sum(
                    weight * exp(-distance * distance / 2) for weight, distance in edges
                )
            ).alias("sum")
        )
    )
    normalizer = col("n_values") * col("bandwidth") * math.sqrt(2 * math.pi)
    curve_columns = {"x": x, "density": coalesce("sum", lit(0.0)) / normalizer}
    return (
        grid_df.withColumn("point_no", explode_range(num_points))
        .join(kernel_sums_df, ["column_name", "point_no"], "left")
        .withColumns(curve_columns)
        .select("column_name", "point_no", "n_values", "bandwidth", *curve_columns)
    )


def _build_grid_row(
    name: str,
    n: int,
    stddev: float,
    low: float,
    high: float,
    num_points: int,
    tolerance: float,
) -> tuple:
    bandwidth = stddev * n**-0.2
    start = low - CURVE_MARGIN * bandwidth
    end = high + CURVE_MARGIN * bandwidth
    cutoff_radius = math.sqrt(CURVE_MARGIN**2 + 2 * math.log(n / (0.1 * tolerance)))
    bin_width = math.sqrt(8 * 0.9 * tolerance) / (cutoff_radius + 1)
    bin_width *= math.exp(-cutoff_radius * bin_width / 2)
    return (
        name,
        n,
        bandwidth,
        start,
        (end - start) / (num_points - 1),
        cutoff_radius,
        bin_width,
    )


def _to_bandwidth_units(position: Column) -> Column:
    return (position - col("start")) / col("bandwidth")


def _grid_point_bounds(num_points: int) -> tuple[Column, Column]:
    """Return the first and last grid point within the cutoff radius of `bin`.

    If no grid point is in range, the first index is greater than the last.
    """
    spacing = col("step") / col("bandwidth")
    bin_width = col("width")
    cutoff_radius = col("reach")
    first = greatest(ceil((col("bin") * bin_width - cutoff_radius) / spacing), lit(0))
    last = least(
        floor(((col("bin") + 1) * bin_width + cutoff_radius) / spacing),
        lit(num_points - 1),
    )
    return first.cast("int"), last.cast("int")
