"""Evaluation reports for held-out predictions with `label` and `probability` columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from modelmill.functions.columns import predicted_class
from modelmill.operators.classification import (
    accuracy_and_f1,
    classification_report,
    confusion_matrix,
    outcome_counts,
)
from modelmill.operators.ranking import ranking_metrics
from modelmill.runtime import materialize


def with_prediction(scored: DataFrame, output_col: str = "predicted") -> DataFrame:
    """Add the predicted class, derived from each row's `probability`."""
    return scored.withColumn(output_col, predicted_class(col("probability")))


def ranking_report(scored: DataFrame) -> dict[str, DataFrame]:
    """Compute ROC AUC and average precision on the labelled rows."""
    labelled = scored.filter("label in (0, 1)").selectExpr(
        "label", "probability as score"
    )
    return {"test_ranking": ranking_metrics(labelled)}


def class_reports(scored: DataFrame) -> dict[str, DataFrame]:
    """Compute the confusion matrix, accuracy and per-class precision/recall/F1 on labelled rows."""
    counts = materialize(
        outcome_counts(with_prediction(scored.filter("label in (0, 1)")))
    )
    return {
        "test_confusion": confusion_matrix(counts),
        "test_accuracy": accuracy_and_f1(counts),
        "test_classes": classification_report(counts),
    }
