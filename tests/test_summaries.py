"""Test the accuracy guarantees of frequent-value summaries and binned density estimates."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelmill.operators import frequent
from modelmill.operators.density import binned_density
from modelmill.plans.catalog.columns import frequent_values, near_constant_columns
from modelmill.plans.wide.exploration import approx_density_curves
from tests.support import to_sorted_pandas, load


@given(st.lists(st.lists(st.integers(0, 9))), st.integers(1, 5))
def test_summary_undercount_is_within_error_bound(batches, max_counters):
    summary = (np.zeros(0), np.zeros(0, np.int64))
    exact_counts = Counter()
    for batch in batches:
        summary = frequent.update_summary(summary, np.array(batch), max_counters)
        exact_counts.update(batch)
    estimates = Counter(dict(zip(*summary)))
    assert len(estimates) <= max_counters
    assert all(
        0 <= n - estimates[value] <= exact_counts.total() / (max_counters + 1)
        for value, n in exact_counts.items()
    )


def test_counts_are_exact_at_thresholds_and_shuffle_size_is_bounded(spark):
    column_exprs = {
        "edge": "case when id % 100 = 1 or id = 2 then -7 when id % 100 = 3 then -8 else id end",
        "zeros": "case when id < 40000 then 0d when id < 80000 then -0d else id end",
        "tied": "double(array('nan', '-inf', '3', '2')[id % 4])",
        "dominated": "double(greatest(id, 80000))",
        "distinct": "double(id)",
        "empty": "double(null)",
    }
    df = (
        spark.range(100_000, numPartitions=7)
        .selectExpr(*column_exprs.values())
        .toDF(*column_exprs)
    )
    assert frequent.frequent_values(df, list(column_exprs)).collect() == [
        ("edge", 1, -7.0, 1_001, 100_000, False),
        ("zeros", 1, 0.0, 80_000, 100_000, False),
        ("tied", 1, 2.0, 25_000, 50_000, False),
        ("tied", 2, 3.0, 25_000, 50_000, False),
        ("dominated", 1, 80_000.0, 80_001, 100_000, True),
        ("distinct", 1, None, 0, 100_000, False),
        ("empty", 1, None, 0, 0, True),
    ]
    assert frequent.summarize_partitions(df, 100).count() <= 7 * len(column_exprs) * 100


def test_frequent_values_drops_near_constant_columns(spark, awkward):
    near_constant_rows, frequent_rows = (
        set(job(spark, awkward).select("dataset", "column_name", "dropped").collect())
        for job in (near_constant_columns, frequent_values)
    )
    assert near_constant_rows < frequent_rows and any(
        dropped for *_, dropped in near_constant_rows
    )


def assert_density_close(curve, values, tolerance):
    values = values[np.isfinite(values)]
    h, x = curve.bandwidth.iloc[0], curve.x.to_numpy()
    assert h == pytest.approx(values.std(ddof=1) * len(values) ** -0.2, rel=1e-6)
    assert set(curve.n_values) == {len(values)}
    expected_grid = np.linspace(values.min() - 3 * h, values.max() + 3 * h, 200)
    np.testing.assert_allclose(x, expected_grid, atol=1e-9 * h)
    exact_kde = np.exp(-np.square((x[:, None] - values) / h) / 2).mean(1) / (
        h * math.sqrt(2 * math.pi)
    )
    assert curve.density.min() >= 0
    assert np.abs(curve.density - exact_kde).max() <= tolerance * exact_kde.max()


@pytest.mark.parametrize("tolerance", [0.005, 1e-5])
def test_binned_density_is_within_tolerance_when_grid_points_are_in_tails(
    spark, tolerance
):
    inliers = np.random.default_rng(0).normal(size=60_000)
    columns = {
        f"far{shift}": np.append(inliers, [-1e9, 1e9 + shift * 2e6])
        for shift in range(5)
    }
    columns["nearly_constant"] = np.append(
        np.full_like(inliers, 7.0), [7.000001, np.nan]
    )
    df = spark.createDataFrame(pa.table(columns))
    curves = to_sorted_pandas(
        binned_density(df, list(columns), tolerance=tolerance), "point_no"
    )
    for name, values in columns.items():
        assert_density_close(curves[curves.column_name == name], values, tolerance)
