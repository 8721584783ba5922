import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from modelmill.plans.credit import neighbours as credit
from modelmill.plans.credit.tables import AMOUNT_COLUMNS
from modelmill.plans.marketing.preparation import bank_resample
from tests.support import brute_force_neighbours, to_sorted_pandas, load, values

rng = np.random.default_rng(0)
POINT_CLOUDS = {
    "gaussian": rng.normal(size=(3_000, 5)),
    "ties on a grid": rng.integers(0, 7, (2_000, 3)).astype(float),
    "a third are copies": rng.normal(size=(900, 4)) * (np.arange(900) % 3 > 0)[:, None],
    "far from the origin": 1e9 + rng.normal(size=(500, 3)),
    "with outliers": rng.standard_cauchy((1_500, 3)) ** 3,
    "of any magnitude": rng.normal(size=(400, 2))
    * 10 ** rng.uniform(-9, 140, (400, 1)),
    "signed zeros": rng.choice([0.0, -0.0, 1.0], (60, 2)),
    "all equal": np.ones((20, 2)),
    "fewer than k": rng.normal(size=(3, 2)),
}


def make_points_df(spark, points, labels=None):
    labels = [0] * len(points) if labels is None else labels
    rows = [
        (i, list(map(float, point)), int(labels[i])) for i, point in enumerate(points)
    ]
    return spark.createDataFrame(rows, "id long, features array<double>, label int")


def read_accounts_with_amounts(data_dir):
    accounts = load(data_dir, "credit_accounts").sort_values("account_id")
    is_finite = np.isfinite(accounts[list(AMOUNT_COLUMNS)]).all(axis=1)
    accounts = accounts[is_finite & accounts.default_next_month.isin([0, 1])]
    return accounts.rename(columns={"default_next_month": "label"}).set_index(
        "account_id"
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_minority_neighbours_and_tomek_links_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    accounts = read_accounts_with_amounts(data_dir)
    minority = accounts[accounts.label == 1]
    result = to_sorted_pandas(
        credit.minority_neighbours(spark, data_dir), "account_id", "neighbour_no"
    )
    indices, _ = brute_force_neighbours(minority[list(AMOUNT_COLUMNS)].to_numpy(), 5)
    assert result.neighbour_id.tolist() == minority.index[indices.ravel()].tolist()

    links = to_sorted_pandas(credit.tomek_links(spark, data_dir), "account_id")
    nearest = brute_force_neighbours(accounts[list(AMOUNT_COLUMNS)].to_numpy(), 1)[
        0
    ].ravel()
    labels = accounts.label.to_numpy()
    is_mutual = nearest[nearest] == np.arange(len(nearest))
    assert links.nearest_id.tolist() == accounts.index[nearest].tolist()
    assert links.removed.tolist() == (is_mutual & (labels != labels[nearest])).tolist()


def test_approx_nearest_neighbours_has_high_recall(spark, small):
    amounts = read_accounts_with_amounts(small)[list(AMOUNT_COLUMNS)]
    result = to_sorted_pandas(
        credit.approx_nearest_neighbours(spark, small), "account_id", "neighbour_no"
    )
    assert result.account_id.tolist() == amounts.index.repeat(5).tolist()
    diffs = (
        amounts.loc[result.account_id].to_numpy()
        - amounts.loc[result.neighbour_id].to_numpy()
    )
    assert np.allclose(result.distance, np.linalg.norm(diffs, axis=1))
    kth_distances = brute_force_neighbours(amounts.to_numpy(), 5)[1][:, -1]
    assert (result.distance <= kth_distances.repeat(5)).mean() > 0.95


def test_smote_interpolates_between_nearest_neighbours(spark, small):
    accounts = read_accounts_with_amounts(small)
    minority = accounts[accounts.label == 1][list(AMOUNT_COLUMNS)]
    result = to_sorted_pandas(credit.smote_oversample(spark, small), "synthetic_no")
    assert len(result) == 3 * (accounts.label == 0).sum() // 4 - len(minority)
    nearest_ids = minority.index.to_numpy()[
        brute_force_neighbours(minority.to_numpy(), 5)[0]
    ]
    candidate_ids = nearest_ids[minority.index.get_indexer(result.parent_id)]
    is_selected = candidate_ids == result[["neighbour_id"]].to_numpy()
    assert is_selected.any(axis=1).all() and is_selected.mean(axis=0) == pytest.approx(
        0.2, abs=0.05
    )
    start, end = (
        minority.loc[result[name]].to_numpy() for name in ("parent_id", "neighbour_id")
    )
    assert np.allclose(
        np.stack(result.amounts), start + result[["gap"]].to_numpy() * (end - start)
    )


def test_bank_resample_oversamples_minority_and_flags_tomek_links(
    spark, tiny, tmp_path
):
    result = to_sorted_pandas(
        bank_resample(spark, tiny, tmp_path), "contact_id", "synthetic_no"
    )
    assert (result.synthetic_no == result.groupby("contact_id").cumcount()).all()
    assert (result.gap.isna() == (result.synthetic_no == 0)).all()
    assert (result.label == 1).sum() == 3 * (result.label == 0).sum() // 4
    nearest = brute_force_neighbours(np.stack(result.features), 1)[0].ravel()
    labels = result.label.to_numpy()
    is_mutual = nearest[nearest] == np.arange(len(result))
    assert result.removed.tolist() == (is_mutual & (labels != labels[nearest])).tolist()
    assert load(tmp_path, "class_counts").n_rows.sum() == (~result.removed).sum()
