"""Profile labels, column roles and cardinalities across the training tables."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from modelmill.operators import frequent, profiling
from modelmill.operators.encoding import factorize, label_encode
from modelmill.operators.selection import (
    assemble_features,
    select_by_type,
    drop_flagged_columns,
)
from modelmill.plans.credit import tables as credit
from modelmill.plans.datasets import TABLES, split_by_role, typed_columns
from modelmill.plans.marketing import tables as marketing
from modelmill.plans.wide import tables as wide
from modelmill.runtime import (
    run_concurrently,
    create_local_dataframe,
    materialize,
    resolve_output_dir,
)
from modelmill.sources.folds import write_manifests
from modelmill.sources.tables import read_table, write_table

__all__ = [
    "approx_distinct_counts",
    "class_balance",
    "column_manifest",
    "frequent_values",
    "missing_value_counts",
    "mllib_vector_export",
    "near_constant_columns",
]

LABELS = {
    "bank_contacts": "y",
    "credit_accounts": "default_next_month",
    "wide_samples": "label",
}
COLUMNS = {
    "bank_contacts": marketing.DATA_COLUMNS,
    "credit_accounts": credit.FEATURES,
    "wide_samples": wide.FEATURES,
}
SCREENED_COLUMNS = {
    "bank_contacts": marketing.NUMBER_COLUMNS,
    "wide_samples": wide.FEATURES,
}
NUMERIC_COLUMNS = SCREENED_COLUMNS | {"credit_accounts": credit.FEATURES}


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's class distribution, which determines whether it needs resampling."""
    return _union_datasets(
        (table, profiling.class_balance(read_table(spark, data_dir, table), label))
        for table, label in LABELS.items()
    )


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, NaNs and infinities per column in a single pass over each table."""
    return _union_datasets(
        (table, profiling.null_counts(read_table(spark, data_dir, table), columns))
        for table, columns in COLUMNS.items()
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cardinalities to distinguish categorical from continuous columns and size vocabularies."""
    return _union_datasets(
        (
            table,
            profiling.estimated_distinct_counts(
                read_table(spark, data_dir, table), columns
            ),
        )
        for table, columns in COLUMNS.items()
    )


def near_constant_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: float = 0.8,
) -> DataFrame:
    """Find numeric columns dominated by a single value, and write each table without them."""
    output_path = resolve_output_dir(spark, "near_constant_columns", output_dir)

    def screen_table(table, columns):
        df = read_table(spark, data_dir, table)
        flags_df = materialize(profiling.near_constant_columns(df, columns, share))
        write_table(
            drop_flagged_columns(df, flags_df), output_path, f"{table}_screened"
        )
        return table, flags_df

    tasks = [
        partial(screen_table, table, columns)
        for table, columns in SCREENED_COLUMNS.items()
    ]
    return _union_datasets(run_concurrently(spark, *tasks))


def frequent_values(
    spark: SparkSession, data_dir: str, *, share: float = 0.01, dominant: float = 0.8
) -> DataFrame:
    """Find frequent or dominant values in numeric columns, such as sentinels and zeros."""

    def find_frequent_values(table, columns):
        df = read_table(spark, data_dir, table)
        return table, frequent.frequent_values(df, columns, share, dominant)

    tasks = [
        partial(find_frequent_values, table, columns)
        for table, columns in NUMERIC_COLUMNS.items()
    ]
    return _union_datasets(run_concurrently(spark, *tasks))


def column_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each table's column manifests and flag columns that exceed their declared cardinality."""
    output_path = resolve_output_dir(spark, "column_manifest", output_dir)
    fields = ("col_position", "column_name", "column_role", "declared")

    def audit_table(table):
        roles = typed_columns(spark, data_dir, table)
        numeric, categorical = split_by_role(roles)
        write_manifests(spark, f"{output_path}/{table}", numeric, categorical)
        counts = profiling.distinct_counts(
            read_table(spark, data_dir, table), list(categorical)
        )
        roles_df = create_local_dataframe(
            spark,
            [[role[name] for name in fields] for role in roles],
            "col_position int, column_name string, column_role string, declared int",
        )
        return table, roles_df.join(
            broadcast(counts), "column_name", "left"
        ).selectExpr(
            *fields, "n_distinct as observed", "n_distinct > declared as exceeds"
        )

    return _union_datasets(
        run_concurrently(
            spark, *[partial(audit_table, table) for table in TABLES.values()]
        )
    )


def mllib_vector_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "bank_contacts",
    sorted_codes: bool = True,
) -> DataFrame:
    """Export a training table as feature vectors and labels that any MLlib estimator can read.

    String columns are label-encoded in sorted order if `sorted_codes` is set, and otherwise in order
    of first appearance with -1 for null. Other missing features become NaN. Returns the written
    rows, with each vector converted to an array.
    """
    df = read_table(spark, data_dir, table)
    key, label = df.columns[0], LABELS[table]
    df = df.select(key, *dict.fromkeys([*COLUMNS[table], label]))
    string_columns = select_by_type(df, "text").columns
    if string_columns:
        df = (
            label_encode(df, string_columns)
            if sorted_codes
            else factorize(df, string_columns, key)
        )
    vectors = assemble_features(df, df.drop(key, label).columns)
    vectors = vectors.select(key, "features", col(label).cast("double").alias("label"))
    written_df = write_table(
        vectors, resolve_output_dir(spark, "mllib_vectors", output_dir), "vectors"
    )
    return written_df.withColumn("features", vector_to_array("features"))


def _union_datasets(results: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    tagged_dfs = (df.select(lit(table).alias("dataset"), "*") for table, df in results)
    return reduce(DataFrame.unionByName, tagged_dfs)
