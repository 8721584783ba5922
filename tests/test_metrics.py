import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from modelmill.functions.arrow import to_numpy
from modelmill.functions.columns import argmax, predicted_class
from modelmill.plans.runs import scores
from tests.support import auc, average_precision, to_sorted_pandas


def test_class_threshold_is_exclusive_and_argmax_returns_first_maximum(spark):
    result_df = spark.range(1).select(
        predicted_class(lit(0.5)),
        predicted_class(lit(0.51)),
        argmax(lit([1.0, 3.0, 3.0])),
    )
    assert tuple(result_df.first()) == (0, 1, 1)


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_approximate_metrics_are_within_tolerance_for_every_run(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates, exact_auc, exact_ap = (
        to_sorted_pandas(job(spark, data_dir), "run_id")
        for job in (
            scores.approx_ranking_metrics,
            scores.roc_auc,
            scores.average_precision,
        )
    )
    assert estimates.iloc[:, :3].equals(exact_auc.iloc[:, :3])
    np.testing.assert_allclose(estimates.auc, exact_auc.auc, atol=0.005)
    np.testing.assert_allclose(
        estimates.average_precision, exact_ap.average_precision, atol=0.01
    )
