"""Regularized logistic regression on the samples with no missing values."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from modelmill.functions.arrow import to_numpy
from modelmill.models.logistic import PENALTIES, Penalty, fit_logistic, tune_logistic
from modelmill.operators.splitting import stratified_folds
from modelmill.operators.vectorized import cached_blocks
from modelmill.plans.wide.tables import FEATURES, KEY, complete_samples, read_samples
from modelmill.runtime import (
    create_local_dataframe,
    materialize,
    resolve_output_dir,
    spread,
)
from modelmill.sources.tables import write_table

__all__ = ["logistic_fit", "logistic_grid_search"]

_MODEL_SCHEMA = "intercept double, coefficients array<double>, objective double"


def logistic_fit(
    spark: SparkSession, data_dir: str, *, c_value: float = 1.0
) -> DataFrame:
    """Fit L1 and L2 models to convergence. The result is empty unless both labels are present."""
    param_grid = [Penalty(c_value, penalty) for penalty in PENALTIES]
    with cached_blocks(spread(complete_samples(spark, data_dir), KEY)) as blocks:
        label_counts = blocks.sum(
            lambda batch: np.bincount(to_numpy(batch["label"]), None, 2), (2,)
        )
        models = (
            fit_logistic(blocks, len(FEATURES), param_grid)
            if label_counts.all()
            else {}
        )
    return create_local_dataframe(
        spark,
        [
            (params.penalty, int(label_counts.sum()), *model)
            for (params, _), model in models.items()
        ],
        f"penalty string, n_rows long, {_MODEL_SCHEMA}",
    )


def logistic_grid_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate ten penalty settings by macro F1 and write the best, refit on all samples.

    The `best_model` table is empty if there are no complete samples.
    """
    samples = complete_samples(spark, data_dir)
    keys = read_samples(spark, data_dir)
    folds_df = materialize(stratified_folds(samples, [KEY], "label", like=keys))
    search, model = tune_logistic(folds_df, [KEY], len(FEATURES))
    schema = f"c_value double, penalty string, {_MODEL_SCHEMA}"
    best_df = create_local_dataframe(
        spark, [] if folds_df.isEmpty() else [(*search.best, *model)], schema
    )
    write_table(
        best_df,
        resolve_output_dir(spark, "logistic_grid_search", output_dir),
        "best_model",
    )
    return search.scores
