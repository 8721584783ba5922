import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array

from modelmill.operators import profiling, selection
from modelmill.operators import correlation as correlation_module
from modelmill.operators.correlation import correlation_matrix
from modelmill.operators.distributions import describe, histogram
from modelmill.operators.quantiles import exact_quantiles, iqr_bounds
from modelmill.plans.catalog.columns import (
    approx_distinct_counts,
    near_constant_columns,
)
from modelmill.plans.wide.exploration import approx_quartiles, correlated_columns
from tests.support import to_sorted_pandas, load


@pytest.fixture(scope="module")
def dotted(spark):
    rows = [(1, "b", 1.0, 0), (2, "a", np.nan, 1), (3, "b", None, 0), (4, "a", 4.0, 1)]
    return spark.createDataFrame(
        rows, "id long, name string, `x.1` double, `the.label` int"
    )


def test_describe_merges_moments_with_large_offsets_and_constant_columns(spark):
    noise = np.random.default_rng(0).normal(size=2_000)
    pdf = pd.DataFrame({"wide": noise**5, "offset": 1e9 + noise, "constant": 0.1})
    pdf["single"] = pdf.wide.where(pdf.index == 0)
    df = spark.createDataFrame(pdf).repartition(5)
    result = to_sorted_pandas(describe(df, df.columns), "column_name").set_index(
        "column_name"
    )
    result = result.loc[pdf.columns]
    assert (
        result.n_missing.tolist() == [0, 0, 0, 1_999]
        and result.std_dev["constant"] == 0
    )
    assert np.allclose(result.mean_value, pdf.mean(), rtol=1e-12)
    assert np.allclose(result.std_dev, pdf.std(), rtol=1e-6, equal_nan=True)
    assert describe(df.limit(0), ["wide"]).first()[1:] == (0, 0, *[None] * 7)


def test_selects_columns_by_type_and_exact_name(dotted):
    assert selection.select_by_type(dotted, "text").columns == ["name"]
    assert selection.select_by_type(dotted, "number").columns == [
        "id",
        "x.1",
        "the.label",
    ]
    assert selection.select_columns(
        dotted, ["x.1", "id", "x.1"], drop=["id"]
    ).columns == ["x.1"]
    features_df, label_df = selection.split_features_and_label(dotted, ["id"])
    assert (features_df.columns, label_df.columns) == (
        ["id", "name", "x.1"],
        ["id", "the.label"],
    )


def test_assembled_vectors_keep_missing_values_as_nan(dotted):
    assembled_df = selection.assemble_features(dotted, ["x.1", "the.label"])
    result = to_sorted_pandas(
        assembled_df.select("id", vector_to_array("features").alias("v")), "id"
    )
    np.testing.assert_equal(
        np.stack(result.v), [[1, 0], [np.nan, 1], [np.nan, 0], [4, 1]]
    )


def test_table_shape_null_counts_and_modes(dotted):
    assert tuple(profiling.table_shape(dotted).first()) == (4, 4, dict(dotted.dtypes))
    assert dict(profiling.null_counts(dotted, ["name", "x.1"]).collect()) == {
        "name": 0,
        "x.1": 2,
    }
    mode = profiling.modes_from_counts(profiling.value_counts(dotted, ["name"])).first()
    assert (mode.mode_value, mode.mode_count) == ("a", 2)


def test_profile_handles_empty_dataframe(dotted):
    rows = profiling.profile(dotted.limit(0)).orderBy("col_position").collect()
    assert [row.column_name for row in rows] == dotted.columns
    assert {(row.n_rows, row.mode_value, row.mode_count) for row in rows} == {
        (0, None, 0)
    }


def test_iqr_bounds_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,), (None,)], "x int")
    assert iqr_bounds(df, ["x"]) == {"x": (1.75, 5.5, -3.875, 11.125)}


def test_exact_quantiles_match_numpy_across_distributions(spark):
    rng, n = np.random.default_rng(0), 25_001
    pdf = pd.DataFrame(
        {
            "normal": rng.normal(size=n),
            "in_one_bin": 1e9 + rng.random(n),
            "any_magnitude": rng.choice([-1, 1], n) * 10 ** rng.uniform(-320, 300, n),
            "mostly_zero": rng.normal(size=n) * (rng.random(n) < 0.4),
        }
    )
    probabilities = [0, 0.1, 1 / 3, 0.5, 0.999, 1]
    result = exact_quantiles(spark.createDataFrame(pdf), list(pdf), probabilities)
    for name in pdf:
        assert result[name].count == n
        np.testing.assert_allclose(
            result[name].values, np.quantile(pdf[name], probabilities), rtol=1e-11
        )


def test_histogram_of_floats_matches_numpy(spark):
    pdf = pd.DataFrame({"x": np.random.default_rng(1).exponential(size=999)})
    bins = to_sorted_pandas(
        histogram(spark.createDataFrame(pdf), ["x"], bins=7), "bin_no"
    )
    densities, edges = np.histogram(pdf.x, 7, density=True)
    assert np.allclose(bins.density, densities) and np.allclose(
        bins.left_edge, edges[:-1]
    )


def test_correlation_merges_blocks_with_large_offsets_and_missing_values(
    spark, monkeypatch
):
    monkeypatch.setattr(correlation_module, "BLOCK_VALUES", 120)
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        rng.normal(size=(600, 4)) @ rng.normal(size=(4, 4)), columns=list("abcd")
    )
    pdf = (pdf + [0, 1e8, 0, 0]).mask(rng.random(pdf.shape) < 0.2).sort_values("a")
    pdf.loc[pdf.c.isna(), "d"] = 1e12
    result = to_sorted_pandas(
        correlation_matrix(spark.createDataFrame(pdf), "abcd"), "column_a", "column_b"
    )
    np.testing.assert_allclose(
        result.correlation, pdf.corr().to_numpy().ravel(), atol=1e-6
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_approx_quartiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    samples = load(data_dir, "wide_samples")
    estimates = approx_quartiles(spark, data_dir).collect()
    assert len(estimates) == 150
    for row in estimates:
        finite_values = samples[row.feature][np.isfinite(samples[row.feature])]
        assert row.n_values == len(finite_values)
        if finite_values.empty:
            assert row.q1 is row.upper_fence is None
            continue
        for probability, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert (finite_values < estimate).sum() <= (probability + 0.001) * len(
                finite_values
            ) + 1
            assert (finite_values <= estimate).sum() >= (probability - 0.001) * len(
                finite_values
            ) - 1
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = to_sorted_pandas(approx_distinct_counts(spark, data_dir), "dataset")
    assert len(estimates) == 16 + 22 + 150
    for dataset, group in estimates.groupby("dataset"):
        pdf = load(data_dir, dataset).replace([np.inf, -np.inf], np.nan)[
            group.column_name
        ]
        exact_counts = pdf.nunique().to_numpy()
        assert (group.n_values == pdf.count().to_numpy()).all()
        assert (abs(group.n_distinct - exact_counts) <= 0.05 * exact_counts).all()


def test_feature_selection_outputs_exclude_only_dropped_columns(spark, tiny, tmp_path):
    samples = load(tiny, "wide_samples")
    dropped_columns = (
        to_sorted_pandas(correlated_columns(spark, tiny, tmp_path), "feature")
        .query("dropped")
        .feature
    )
    written = load(tmp_path, "wide_samples_decorrelated")
    assert (
        len(dropped_columns)
        and written.shape == samples.drop(columns=dropped_columns).shape
    )

    near_constant_columns(spark, tiny, tmp_path)
    contacts = load(tiny, "bank_contacts")
    written = load(tmp_path, "bank_contacts_screened")
    assert set(contacts) - set(written) == {"pdays", "previous"} and len(
        written
    ) == len(contacts)


def test_correlation_processes_large_partition_in_bounded_blocks(spark, monkeypatch):
    def size_checked_moments(block, compute_moments=correlation_module._block_moments):
        if block.nbytes > 4 << 20:
            raise MemoryError("the block is too large")
        return compute_moments(block)

    monkeypatch.setattr(correlation_module, "_block_moments", size_checked_moments)
    df = spark.range(400_000, numPartitions=1).selectExpr(
        "1e8 + id as a", "sqrt(id) as b", "if(id > 200000, id % 70001, null) as c"
    )
    result = to_sorted_pandas(correlation_matrix(df, "abc"), "column_a", "column_b")
    expected = df.toArrow().to_pandas().corr().to_numpy().ravel()
    np.testing.assert_allclose(result.correlation, expected, atol=1e-9)
