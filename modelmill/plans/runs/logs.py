"""Training reports from `batch_logs`, the per-batch logs written by network training workers."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.operators import training_logs
from modelmill.sources.tables import read_table

__all__ = ["epoch_summary", "running_batch_metrics"]

# Deduplication key: a log line may be delivered more than once.
LINE_KEY = ["run_id", "worker", "epoch", "phase", "batch_no"]


def running_batch_metrics(
    spark: SparkSession, data_dir: str, *, every: int = 20
) -> DataFrame:
    """Report each worker's running loss and accuracy at intervals of `every` training batches."""
    logs = read_table(spark, data_dir, "batch_logs").filter("phase = 'train'")
    group_cols = ["run_id", "worker", "epoch"]
    return training_logs.running_metrics(
        logs.dropDuplicates(LINE_KEY), group_cols, every, like=logs
    )


def epoch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loss, accuracy and time across workers for each training and validation epoch."""
    logs = read_table(spark, data_dir, "batch_logs").dropDuplicates(LINE_KEY)
    return training_logs.epoch_summary(logs, ["run_id", "epoch", "phase"])
