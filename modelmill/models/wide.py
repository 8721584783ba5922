"""Standalone wide model: one weight per (column, value) pair plus a bias (Cheng et al. 2016)."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit

from modelmill.functions.arrow import to_numpy
from modelmill.functions.columns import sigmoid
from modelmill.operators.vectorized import append_columns
from modelmill.runtime import materialize

MAX_WEIGHTS = 1 << 20
MAX_BIAS = 30.0


@dataclass(frozen=True)
class WideModel:
    """Weights indexed by wide id. Id 0 is reserved for null and unseen values and has weight 0."""

    weights: tuple[float, ...]
    bias: float

    @classmethod
    def fit(cls, df: DataFrame, max_id: int, l2: float = 1.0) -> "WideModel":
        """Fit on `wide_ids` in the range 0 to `max_id` and a binary `label`.

        Rows with the same categories and label are first aggregated into one count-weighted row.
        """
        if max_id > MAX_WEIGHTS:
            raise ValueError(
                f"{max_id:,} category values are more than {MAX_WEIGHTS:,} weights"
            )
        pattern_counts = materialize(df.groupBy("wide_ids", "label").count())
        n_rows = pattern_counts.agg(F.sum("count")).first()[0]
        if not n_rows:
            return cls((0.0,) * (max_id + 1), 0.0)
        vocabulary = [str(wide_id) for wide_id in range(1, max(max_id, 1) + 1)]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "tokens", "features"
        )
        tokens_df = pattern_counts.withColumn(
            "tokens", col("wide_ids").cast("array<string>")
        )
        model = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=l2 / n_rows,
            standardization=False,
            tol=1e-5,
        ).fit(vectorizer.transform(tokens_df))
        bias = max(-MAX_BIAS, min(model.intercept, MAX_BIAS))
        return cls((0.0, *model.coefficients.toArray().tolist()), bias)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add each row's `weights`, the `bias` and the `probability` of label 1."""
        weights_bc = df.sparkSession.sparkContext.broadcast(np.array(self.weights))
        with_weights = append_columns(
            df,
            lambda batch: [weights_bc.value[to_numpy(batch["wide_ids"])]],
            "weights array<double>",
        )
        logit = aggregate("weights", lit(self.bias), lambda acc, weight: acc + weight)
        return with_weights.withColumns(
            {"bias": lit(self.bias), "probability": sigmoid(logit)}
        )
