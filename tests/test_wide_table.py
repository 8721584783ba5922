import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from modelmill.models.wide_table import WideTable
from modelmill.operators import joins
from modelmill.plans.credit.saved_models import joined_row_embeddings, row_embeddings
from modelmill.plans.credit.tables import KEY
from modelmill.runtime import create_local_dataframe
from tests.support import assert_same_rows, auc, load, values


def relative_duality_gap(
    ids: np.ndarray, labels: np.ndarray, weights: np.ndarray, bias: float
) -> float:
    """Return the relative duality gap, an upper bound on the objective's relative suboptimality."""
    logits = bias + weights[ids].sum(axis=1)
    primal = (np.logaddexp(0, logits) - labels * logits).sum() + weights @ weights / 2
    for _ in range(10):
        p = 1 / (1 + np.exp(-logits))
        logits -= (p - labels).sum() / (p @ (1 - p))
    loss_gradient = np.bincount(ids.ravel(), np.repeat(p - labels, ids.shape[1]))[1:]
    dual = -(p @ np.log(p) + (1 - p) @ np.log1p(-p)) - loss_gradient @ loss_gradient / 2
    return primal / dual - 1


def test_fits_two_million_weights_with_skewed_keys(spark):
    df = spark.range(1_500_000).selectExpr(
        "id",
        "greatest(id, 500000) visitor",
        "least(id, 999999) page",
        "int(id % 3 = 0) label",
    )
    model = WideTable.fit(df, "id", {"visitor": ["visitor"], "page": ["page"]})
    assert model.categories.table.count() == 2_000_000
    # At the optimum, the weight of a category seen in only one row equals that row's residual.
    singleton_weight = when(col("id") > 500_000, col("weights")[0]).otherwise(
        col("weights")[1]
    )
    abs_error = F.abs(col("label") - col("probability") - singleton_weight)
    assert model.transform(df).agg(F.max(abs_error)).first()[0] < 1e-3


def test_missing_values_get_zero_weight_and_single_class_fits_no_weights(spark):
    records = [
        ("a", 0.0, 1),
        ("a", -0.0, 1),
        (None, 1.0, 0),
        ("b", math.nan, 0),
        ("b", math.inf, 0),
    ]
    rows = [(row_id, *record) for row_id, record in enumerate(records)]
    df = create_local_dataframe(
        spark, rows, "id long, name string, size double, label int"
    )
    model = WideTable.fit(df, "id", {"both": ["name", "size"]})
    assert model.categories.table.select("category", "n_rows").collect() == [
        (["a", "0.0"], 2)
    ]
    assert np.sign(values(model.transform(df), "weights")).ravel().tolist() == [
        1,
        1,
        0,
        0,
        0,
    ]
    single_class_model = WideTable.fit(df.filter("label = 1"), "id", {"name": ["name"]})
    assert single_class_model.categories.table.isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_joined_embeddings_match_network_embeddings(
    spark, awkward, monkeypatch, broadcast_bytes
):
    expected = row_embeddings(spark, awkward).toArrow()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    assert_same_rows(joined_row_embeddings(spark, awkward).toArrow(), expected)
