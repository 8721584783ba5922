"""Running metrics and epoch summaries from a training log with one record per batch and worker.

Each record has `batch_no`, `batch_rows`, the mean batch `loss`, the number of `correct` predictions
and `batch_seconds`. Records may be missing, and the last three fields may be null or non-finite.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, try_divide, when

from modelmill.functions.columns import finite_or_null, is_finite
from modelmill.operators.ordering import running_totals


def running_metrics(
    log_df: DataFrame,
    group_cols: Sequence[str],
    every: int = 20,
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute each group's running loss and accuracy at batch numbers divisible by `every`.

    Records are pre-aggregated per reporting interval, so only the interval totals are sorted.
    """
    batch_no = col("batch_no")
    report_at = (batch_no.cast("long") + pmod(-batch_no, lit(every))).alias("report_at")
    is_report_batch = batch_no % every == 0
    agg_exprs = {
        "n_batches": count("*"),
        "losses": F.sum(finite_or_null(col("loss"))),
        "n_losses": count(finite_or_null(col("loss"))),
        "right": F.sum("correct"),
        "classed": F.sum(when(col("correct").isNotNull(), col("batch_rows"))),
    }
    interval_totals = log_df.groupBy(*group_cols, report_at).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()],
        F.max(when(is_report_batch, batch_no)).alias("batch_no"),
        F.max(when(is_report_batch, col("batch_seconds"))).alias("batch_seconds"),
    )
    cumulative = running_totals(
        interval_totals,
        ["report_at"],
        {name: col(name) for name in agg_exprs},
        group_cols,
        like=(log_df if like is None else like).select(*group_cols, report_at),
    )
    return cumulative.filter(batch_no.isNotNull()).select(
        *group_cols,
        "batch_no",
        "n_batches",
        try_divide("losses", "n_losses").alias("running_loss"),
        try_divide(100 * col("right"), "classed").alias("running_accuracy"),
        "batch_seconds",
    )


def epoch_summary(log_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row-weighted loss and accuracy across workers, and the slowest `worker`'s runtime."""
    loss = col("loss")
    batch_rows = col("batch_rows")
    worker_totals = log_df.groupBy(*group_cols, "worker").agg(
        count("*").alias("n_batches"),
        F.sum(batch_rows).alias("n_rows"),
        F.sum(finite_or_null(loss) * batch_rows).alias("losses"),
        F.sum(when(is_finite(loss), batch_rows)).alias("loss_rows"),
        F.sum("correct").alias("right"),
        F.sum(when(col("correct").isNotNull(), batch_rows)).alias("classed"),
        F.sum(finite_or_null(col("batch_seconds"))).alias("seconds"),
    )
    return worker_totals.groupBy(*group_cols).agg(
        F.sum("n_batches").alias("n_batches"),
        F.sum("n_rows").alias("n_rows"),
        try_divide(F.sum("losses"), F.sum("loss_rows")).alias("mean_loss"),
        try_divide(100 * F.sum("right"), F.sum("classed")).alias("accuracy"),
        F.max("seconds").alias("elapsed_seconds"),
    )
