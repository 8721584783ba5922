import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from modelmill.plans.credit.saved_models import boosted_early_stopping
from modelmill.plans.marketing.prospects import prospect_encode
from tests.support import auc, average_precision, to_sorted_pandas, load


@pytest.fixture(scope="module")
def planted():
    """Return synthetic data whose label depends on `a` and on whether `b` is missing, not on `c`."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(0, 8, (1_500, 3)).astype(float), columns=list("abc")
    )
    pdf["b"] = pdf.b.mask(rng.random(len(pdf)) < 0.3)
    probability = 0.1 + 0.5 * (pdf.a > 4) + 0.3 * pdf.b.isna()
    return pdf.assign(
        id=pdf.index, label=(rng.random(len(pdf)) < probability).astype("int32")
    )


@pytest.fixture(scope="module")
def vectors(spark, planted):
    df = spark.createDataFrame(planted.fillna(-1))
    return df.selectExpr(
        "id", "array(a, b, c) as features", "label", "int(id % 3) as fold"
    )


def reference_tree(x, gradient, hessian, depth):
    """Fit one tree by exact greedy split search; return per-row leaf values and split gains."""

    def structure_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    def split_gain(left_mask):
        return (
            structure_score(left_mask)
            + structure_score(~left_mask)
            - structure_score(left_mask | ~left_mask)
        )

    splits = [
        (column < threshold) | (np.isnan(column) & default_left)
        for column in x.T
        for threshold in [*range(8), np.inf]
        for default_left in (False, True)
    ]
    splits = [
        mask for mask in splits if min(hessian[mask].sum(), hessian[~mask].sum()) >= 1
    ]
    best_split = max(splits, key=split_gain, default=None)
    leaf_values = np.full(len(x), -gradient.sum() / (hessian.sum() + 1))
    gains = []
    if depth and best_split is not None and split_gain(best_split) > 1e-6:
        gains.append(split_gain(best_split))
        for mask in (best_split, ~best_split):
            leaf_values[mask], child_gains = reference_tree(
                x[mask], gradient[mask], hessian[mask], depth - 1
            )
            gains += child_gains
    return leaf_values, gains


def test_early_stopping_evaluates_saved_model_after_each_round(spark, awkward):
    curve = to_sorted_pandas(boosted_early_stopping(spark, awkward), "round_no")
    nodes = load(awkward, "tree_nodes").set_index("node_id")
    roots = nodes[nodes.node_depth == 0].sort_values("tree_no").index[: len(curve)]
    nodes = {node.Index: node for node in nodes.itertuples()}

    def get_leaf_value(account, node):
        while not node.is_leaf:
            value = getattr(account, node.feature)
            child_id = node.yes_id if value < node.threshold else node.no_id
            node = nodes[child_id if np.isfinite(value) else node.missing_id]
        return node.leaf_value

    accounts = load(awkward, "credit_accounts").query("default_next_month in (0, 1)")
    for split in ("train", "valid"):
        split_pdf = accounts[accounts.split == split]
        leaf_values = [
            [get_leaf_value(account, nodes[root]) for account in split_pdf.itertuples()]
            for root in roots
        ]
        margins = np.cumsum(leaf_values, axis=0)
        for name, metric in (("auc", auc), ("ap", average_precision)):
            expected = [
                metric(split_pdf.default_next_month, margin) for margin in margins
            ]
            assert np.allclose(curve[f"{split}_{name}"], expected)
    assert (
        curve.round_no[curve.is_best].item()
        == curve.valid_ap.idxmax()
        == len(curve) - 51
    )
