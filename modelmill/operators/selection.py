"""Select columns by type, role or name, and unpivot columns into long format."""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    isnotnull,
    spark_partition_id,
    when,
)
from pyspark.sql.types import NumericType, StringType

from modelmill.functions.columns import (
    constant,
    finite_sql,
    is_finite,
    quote_identifier,
)
from modelmill.runtime import create_local_dataframe, target_task_count

# The `col_type` values that denote numeric columns in a type table. All others are categorical.
NUMERIC_TYPES = ("pos", "real", "count")

KINDS = {"number": NumericType, "text": StringType}

# A task that holds more than 128 sketches falls back to sort-based aggregation.
SKETCHES_PER_SCAN = 80
MERGE_BUCKETS = 128


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the 'number' or 'text' columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, KINDS[kind])
    ]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select only the 'number' or 'text' columns."""
    return select_columns(df, columns_of_kind(df, kind))


def select_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns (all by default), excluding `drop`. Names are deduplicated."""
    names = dict.fromkeys(df.columns if keep is None else keep)
    return df.selectExpr(
        *[quote_identifier(name) for name in names if name not in drop]
    )


def split_features_and_label(
    df: DataFrame, key: Sequence[str], label: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into feature and label DataFrames sharing `key`. `label` defaults to the last column."""
    label = label or df.columns[-1]
    return select_columns(df, drop=[label]), select_columns(df, [*key, label])


def assemble_features(
    df: DataFrame, columns: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble `columns` into an MLlib vector column, with NaN for null or non-finite values."""
    values_sql = ", ".join(
        f"coalesce({finite_sql(name)}, double('nan'))" for name in columns
    )
    assembled = df.withColumn(output_col, array_to_vector(expr(f"array({values_sql})")))
    return assembled.withMetadata(output_col, {"ml_attr": {"num_attrs": len(columns)}})


def resolve_column_roles(types_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Match a type table (col_position, col_type, dim) to `columns` by position.

    Adds `column_name`, `column_role` and, for a categorical column, its `declared` cardinality.
    """
    is_numeric = col("col_type").isin(*NUMERIC_TYPES)
    return types_df.withColumns(
        {
            "column_name": get(
                constant(list(columns), "array<string>"), "col_position"
            ),
            "column_role": when(is_numeric, "numeric").otherwise("categorical"),
            "declared": when(~is_numeric, col("dim")),
        }
    )


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot into (keep..., column_name, value) rows, so one query plan handles all columns.

    Values retain their type if the columns have a common one, and are cast to string otherwise.
    """
    types = {df.schema[name].dataType for name in columns}
    has_common_type = len(types) == 1 or all(
        isinstance(data_type, NumericType) for data_type in types
    )
    values_sql = ", ".join(
        (
            quote_identifier(name)
            if has_common_type
            else f"string({quote_identifier(name)})"
        )
        for name in columns
    )
    id_columns = [quote_identifier(name) for name in keep]
    column_name = constant(list(columns), "array<string>")[col("_position")]
    return (
        df.selectExpr(*id_columns, f"array({values_sql}) as _cells")
        .selectExpr(*id_columns, "posexplode_outer(_cells) as (_position, value)")
        .select(*id_columns, column_name.alias("column_name"), "value")
    )


def melt_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns with `melt`, dropping nulls, NaNs and infinities."""
    return melt(df, columns).filter(is_finite(col("value")))


def reindex_by_columns(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reindex a summary with at most one row per column, adding null rows for missing columns."""
    names_df = create_local_dataframe(
        summary.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(broadcast(summary), "column_name", "left")


def sketch_columns(
    df: DataFrame, columns: Sequence[str], sketch: Column, estimate: Column
) -> DataFrame:
    """Return the non-missing count `n_values` and a sketch-based `estimate` for each column.

    `sketch` aggregates the non-missing `value` column, and `estimate` merges the resulting `sketch`
    column and extracts the result. Merging runs in two stages, so no single task receives the
    sketches from all partitions.
    """
    merge_bucket = (spark_partition_id() % MERGE_BUCKETS).alias("lane")
    coalesced = df.coalesce(target_task_count(df))
    partial_sketches = []
    for data_type in dict.fromkeys(df.schema[name].dataType for name in columns):
        is_valid = is_finite if isinstance(data_type, NumericType) else isnotnull
        same_type_columns = [
            name for name in columns if df.schema[name].dataType == data_type
        ]
        for start in range(0, len(same_type_columns), SKETCHES_PER_SCAN):
            names = same_type_columns[start : start + SKETCHES_PER_SCAN]
            grouped = (
                melt(coalesced, names)
                .filter(is_valid(col("value")))
                .groupBy(merge_bucket, "column_name")
            )
            partial_sketches.append(
                grouped.agg(count("*").alias("n"), sketch.alias("sketch"))
            )
    merged = reduce(DataFrame.union, partial_sketches).groupBy("column_name")
    merged = merged.agg(F.sum("n").alias("n_values"), estimate.alias("estimate"))
    return reindex_by_columns(merged, columns).fillna(0, "n_values")


def drop_flagged_columns(df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Drop the columns marked `dropped` in `flags_df`, which has one row per `column_name`."""
    return select_columns(
        df, drop=[row.column_name for row in flags_df.filter("dropped").collect()]
    )
