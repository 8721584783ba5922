"""Streaming jobs. Each processes the available data, stops, and returns its output table.

Rerunning a job with the same `output_dir` resumes from its checkpoint. Rows may arrive arbitrarily
late and more than once, so no job sets a watermark: jobs that count rows deduplicate them by ID,
with the IDs hash-partitioned across the state store. Keyword arguments are passed to
`FileStreamSource`, which can also be configured to keep a job running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    count,
    count_if,
    expr,
    size,
    struct,
    when,
)

from modelmill.functions.columns import (
    finite_or_null,
    finite_vector,
    is_finite,
    ratio_or_zero,
)
from modelmill.plans.credit import tables as credit
from modelmill.plans.credit.saved_models import load_boosted_model, score_accounts
from modelmill.plans.marketing import prospects
from modelmill.plans.runs import logs
from modelmill.plans.runs.scores import is_valid_binary_prediction
from modelmill.runtime import cached, resolve_output_dir
from modelmill.streaming.streams import FileStreamSource, deduplicate_stream
from modelmill.streaming.upserts import UpsertTable

__all__ = [
    "stream_account_scoring",
    "stream_daily_confusion",
    "stream_epoch_monitor",
    "stream_prospect_upsert",
]


def stream_prospect_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **intake
) -> DataFrame:
    """Upsert each prospect's latest record from streamed CSV lines; quarantine malformed lines."""
    job_dir = resolve_output_dir(spark, "stream_prospect_upsert", output_dir)
    source = FileStreamSource(spark, data_dir, **intake)
    lines = source.read("prospect_lines").filter("line_no > 0")
    prospect_id, *fields = prospects.FIELDS
    prospects_table = UpsertTable(
        f"{job_dir}/prospects",
        prospects.parse_lines(lines).schema,
        key=[prospect_id],
        latest=["received_at", *prospects.LINE_KEY],
    )
    quarantine_table = UpsertTable(
        f"{job_dir}/quarantine", lines.schema, key=prospects.LINE_KEY
    )

    def upsert_batch(batch_df, batch_id):
        with cached(batch_df):
            prospects_table.upsert(prospects.parse_lines(batch_df), batch_id)
            quarantine_table.upsert(
                batch_df.filter(~prospects.is_well_formed()), batch_id
            )

    source.run(lines.writeStream.foreachBatch(upsert_batch), job_dir)
    return prospects_table.read(spark).select(
        prospect_id, *prospects.LINE_KEY, "received_at", *fields
    )


def stream_account_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **intake
) -> DataFrame:
    """Score accounts with the saved boosted model as they arrive, and append the predictions."""
    job_dir = resolve_output_dir(spark, "stream_account_scoring", output_dir)
    model = load_boosted_model(spark, data_dir)
    n_missing = len(credit.FEATURES) - size(
        array_compact(finite_vector(credit.FEATURES))
    )
    source = FileStreamSource(spark, data_dir, **intake)
    accounts = source.read("credit_accounts")
    accounts = accounts.select(
        credit.KEY, n_missing.alias("n_missing"), *model.features
    )
    predictions = score_accounts(model, accounts)
    predictions = predictions.select(
        credit.KEY, "probability", "y_predicted", "n_missing"
    )
    path = f"{job_dir}/predictions"
    source.run(predictions.writeStream.format("parquet").option("path", path), job_dir)
    return spark.read.schema(predictions.schema).parquet(path)


def stream_epoch_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **intake
) -> DataFrame:
    """Monitor active training runs: per-epoch progress, mean and latest loss, and divergence."""
    loss, key = col("loss"), ["run_id", "epoch"]
    latest_entry = F.max(
        when(is_finite(loss), struct("logged_at", "batch_no", "worker", "loss"))
    )
    source = FileStreamSource(spark, data_dir, **intake)
    train_logs = source.read("batch_logs").filter("phase = 'train'")
    epoch_metrics = (
        deduplicate_stream(
            train_logs.select(*logs.LINE_KEY, "loss", "logged_at"), logs.LINE_KEY
        )
        .groupBy(*key)
        .agg(
            count("*").alias("n_batches"),
            count_if(~is_finite(loss)).alias("n_diverged"),
            avg(finite_or_null(loss)).alias("mean_loss"),
            latest_entry["loss"].alias("latest_loss"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    job_dir = resolve_output_dir(spark, "stream_epoch_monitor", output_dir)
    return _upsert_aggregates(source, epoch_metrics, key, job_dir, "epochs")


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **intake
) -> DataFrame:
    """Track each binary model's confusion matrix, accuracy and F1 by scoring date."""
    key = ["run_id", "scored_on"]
    actual_positive = col("label") == 1
    predicted_positive = col("score") > 0.5
    source = FileStreamSource(spark, data_dir, **intake)
    scores = source.read("model_scores").filter(is_valid_binary_prediction())
    scores = scores.withColumn("scored_on", col("scored_at").cast("date"))
    daily_metrics = (
        deduplicate_stream(
            scores.select("score_id", *key, "label", "score"), ["score_id"]
        )
        .groupBy(*key)
        .agg(
            count_if(actual_positive & predicted_positive).alias("tp"),
            count_if(~actual_positive & predicted_positive).alias("fp"),
            count_if(actual_positive & ~predicted_positive).alias("fn"),
            count_if(~actual_positive & ~predicted_positive).alias("tn"),
        )
        .withColumn("accuracy", expr("(tp + tn) / (tp + fp + fn + tn)"))
        .withColumn("f1_score", ratio_or_zero(expr("2 * tp"), expr("2 * tp + fp + fn")))
    )
    job_dir = resolve_output_dir(spark, "stream_daily_confusion", output_dir)
    return _upsert_aggregates(source, daily_metrics, key, job_dir, "daily_confusion")


def _upsert_aggregates(
    source: FileStreamSource,
    aggregates: DataFrame,
    key: list[str],
    job_dir: str,
    name: str,
) -> DataFrame:
    table = UpsertTable(f"{job_dir}/{name}", aggregates.schema, key)
    source.run(
        aggregates.writeStream.outputMode("update").foreachBatch(table.upsert), job_dir
    )
    return table.read(source.spark)
