"""Per-run evaluation of the held-out predictions in `model_scores`.

A binary row has a probability `score` and a 0/1 label. A multiclass row has ten finite `logits`
and a label from 0 to 9. All other rows are invalid. Rows may be delivered more than once, so each
job selects only the columns it needs and then deduplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, size, when

from modelmill.functions.columns import all_finite, argmax, predicted_class
from modelmill.models.tuning import leaderboard
from modelmill.operators import classification
from modelmill.operators.ordering import slice_rows
from modelmill.operators.ranking import estimated_ranking_metrics, ranking_metrics
from modelmill.sources.tables import read_table

__all__ = [
    "accuracy_and_f1",
    "approx_ranking_metrics",
    "average_precision",
    "classification_report",
    "confusion_matrix",
    "cross_entropy",
    "roc_auc",
    "row_range_slice",
    "search_leaderboard",
]

NUM_CLASSES = 10
RUN_KEY = ["run_id"]


def is_valid_binary_prediction() -> Column:
    """Return a predicate that matches valid binary predictions."""
    return expr("logits is null and score >= 0 and score <= 1 and label in (0, 1)")


def is_valid_multiclass_prediction() -> Column:
    """Return a predicate that matches valid ten-class predictions."""
    logits = col("logits")
    return (
        (size(logits) == NUM_CLASSES)
        & all_finite(logits)
        & col("label").between(0, NUM_CLASSES - 1)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, including zero-count cells."""
    return classification.confusion_matrix(
        _compute_outcome_counts(spark, data_dir), RUN_KEY
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and class, with macro/weighted averages."""
    return classification.classification_report(
        _compute_outcome_counts(spark, data_dir), RUN_KEY
    )


def accuracy_and_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, F1 and number of invalid rows skipped."""
    counts = _compute_outcome_counts(
        spark, data_dir, ten_class=is_valid_multiclass_prediction().eqNullSafe(True)
    )
    metrics = classification.accuracy_and_f1(
        counts, RUN_KEY, F.max("ten_class").alias("ten_class")
    )
    binary_f1 = when(~col("ten_class"), col("binary_f1")).alias("binary_f1")
    return metrics.select(
        *RUN_KEY, "n_rows", "n_skipped", "accuracy", "macro_f1", binary_f1
    )


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's mean negative log-likelihood, which also penalises overconfidence."""
    label = col("label")
    loss = when(
        is_valid_binary_prediction(),
        classification.binary_log_loss(label, col("score")),
    ).otherwise(classification.softmax_log_loss(label, col("logits"), NUM_CLASSES))
    valid_scores = _read_scores(spark, data_dir).filter(
        is_valid_binary_prediction() | is_valid_multiclass_prediction()
    )
    losses_by_run = _deduplicate_scores(
        valid_scores, *RUN_KEY, loss.alias("loss")
    ).groupBy(*RUN_KEY)
    return losses_by_run.agg(count("*").alias("n_rows"), avg("loss").alias("mean_loss"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each binary run."""
    return _compute_ranking_metrics(spark, data_dir).select(
        *RUN_KEY, "n_positive", "n_negative", "auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binary run's exact average precision, with prevalence as the random baseline."""
    prevalence = expr("n_positive / (n_positive + n_negative)").alias("prevalence")
    return _compute_ranking_metrics(spark, data_dir).select(
        *RUN_KEY, "n_thresholds", prevalence, "average_precision"
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC within 0.005 and average precision within 0.01, without sorting."""
    binary_scores = _deduplicate_scores(
        _read_scores(spark, data_dir).filter(is_valid_binary_prediction()),
        *RUN_KEY,
        "label",
        "score",
    )
    return estimated_ranking_metrics(binary_scores, RUN_KEY)


def search_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the configurations in each hyperparameter search by macro F1 across folds."""
    group_cols = ["search_id", *RUN_KEY, "fold"]
    search_scores = _read_scores(spark, data_dir).filter(
        "search_id is not null and fold is not null"
    )
    predicted = predicted_class(col("score")).alias("predicted")
    predictions = _deduplicate_scores(
        search_scores.filter(is_valid_binary_prediction()),
        *group_cols,
        "label",
        predicted,
    )
    return leaderboard(
        classification.outcome_counts(predictions, group_cols), "search_id", "run_id"
    )


def row_range_slice(
    spark: SparkSession, data_dir: str, *, rows: int = 10_000
) -> DataFrame:
    """Return a page of predictions in `score_id` order, starting at the midpoint of the table."""
    scores = _read_scores(spark, data_dir)
    deduplicated = _deduplicate_scores(scores, *RUN_KEY, "label")
    page = slice_rows(
        deduplicated, "score_id", lambda total: total // 2, rows, like=scores
    )
    return page.select("row_no", *deduplicated.columns)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _deduplicate_scores(scores: DataFrame, *columns: Column | str) -> DataFrame:
    return scores.select("score_id", *columns).dropDuplicates(["score_id"])


def _compute_outcome_counts(
    spark: SparkSession, data_dir: str, **extra_cols: Column
) -> DataFrame:
    predicted = when(is_valid_binary_prediction(), predicted_class(col("score")))
    predicted = predicted.when(is_valid_multiclass_prediction(), argmax(col("logits")))
    scores = _read_scores(spark, data_dir).withColumns(
        {"predicted": predicted, **extra_cols}
    )
    label = when(col("predicted").isNotNull(), col("label")).alias("label")
    group_cols = [*RUN_KEY, *extra_cols]
    return classification.outcome_counts(
        _deduplicate_scores(scores, *group_cols, label, "predicted"), group_cols
    )


def _compute_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    binary_scores = _read_scores(spark, data_dir).filter(is_valid_binary_prediction())
    return ranking_metrics(
        _deduplicate_scores(binary_scores, *RUN_KEY, "label", "score"),
        RUN_KEY,
        like=binary_scores,
    )
