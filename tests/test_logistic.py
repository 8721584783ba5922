import numpy as np
import pyarrow as pa
import pytest
from modelmill.plans.wide.regression import logistic_fit, logistic_grid_search
from tests.support import auc, load


def duality_gap(x, y, intercept, weights, c_value, penalty):
    """Return the primal objective and the duality gap, an upper bound on its suboptimality."""
    logits = x @ weights + intercept
    regularization = np.abs(weights).sum() if penalty == "l1" else weights @ weights / 2
    objective = c_value * (np.logaddexp(0, logits) - y * logits).sum() + regularization
    dual_vars = np.abs(1 / (1 + np.exp(-logits)) - y)
    dual_vars[y == 1] *= dual_vars[y == 0].sum() / dual_vars[y == 1].sum()
    dual_weights = c_value * (dual_vars * (2 * y - 1)) @ x
    if penalty == "l1":
        dual_vars = dual_vars / max(np.abs(dual_weights).max(), 1)
        dual_weights = np.zeros(1)
    dual_vars = dual_vars.clip(1e-300, 1 - 1e-16)
    entropy = -(
        dual_vars * np.log(dual_vars) + (1 - dual_vars) * np.log1p(-dual_vars)
    ).sum()
    return objective, objective - (c_value * entropy - dual_weights @ dual_weights / 2)


def test_fit_returns_no_model_without_complete_samples(spark, awkward):
    assert logistic_fit(spark, awkward).collect() == []
