"""Columns and reader for `credit_accounts`, which is already split into train, valid and test."""

from pyspark.sql import DataFrame, SparkSession

from modelmill.sources.tables import read_table

KEY = "account_id"
CATEGORICAL_COLUMNS = (
    "sex",
    "education",
    "marriage",
    "pay_0",
    *(f"pay_{month}" for month in range(2, 7)),
)
AMOUNT_COLUMNS = (
    "limit_bal",
    *(f"bill_amt{month}" for month in range(1, 7)),
    *(f"pay_amt{month}" for month in range(1, 7)),
)
FEATURES = CATEGORICAL_COLUMNS + AMOUNT_COLUMNS


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per credit card account, renaming `default_next_month` to `label`."""
    accounts = read_table(spark, data_dir, "credit_accounts")
    return accounts.withColumnRenamed("default_next_month", "label")
