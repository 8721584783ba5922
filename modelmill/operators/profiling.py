"""Table profiling: row counts, missing values, cardinalities and modes.

Results are in long format, keyed by `column_name`. Values are pre-aggregated within each task
before the shuffle, so a heavily skewed value costs no more than a rare one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
)

from modelmill.functions.columns import (
    column,
    constant,
    finite_or_null,
    finite_sql,
    quote_identifier,
)
from modelmill.operators.ordering import number_rows
from modelmill.operators.selection import (
    KINDS,
    columns_of_kind,
    melt_finite_values,
    reindex_by_columns,
    melt,
    sketch_columns,
)
from modelmill.runtime import materialize


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows`, `n_columns` and a `column_types` map."""
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        constant(dict(df.dtypes), "map<string,string>").alias("column_types"),
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls, NaNs and infinities in each column as `n_missing`."""
    numeric_columns = columns_of_kind(df, "number")
    value_exprs = [
        finite_sql(name) if name in numeric_columns else quote_identifier(name)
        for name in columns
    ]
    missing_flags = df.selectExpr(*[f"{expr} is null" for expr in value_exprs]).toDF(
        *columns
    )
    missing_cells = melt(missing_flags, columns).filter("value")
    counts = missing_cells.groupBy("column_name").agg(count("*").alias("n_missing"))
    return reindex_by_columns(counts, columns).fillna(0)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` for each distinct non-null `value` in each column."""
    return _count_melted_values(melt(df, columns).filter("value is not null"))


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `value_counts` with a 1-based `count_rank`, ordered by descending count, then value."""
    counts = materialize(value_counts(df, columns)).withColumn(
        "_rarity", -col("n_rows")
    )
    ranked = number_rows(
        counts, ["_rarity", "value"], ["column_name"], name="count_rank"
    )
    return ranked.withColumn("count_rank", col("count_rank") + 1).drop("_rarity")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values per column as `n_distinct`."""
    counts = (
        value_counts(df, columns)
        .groupBy("column_name")
        .agg(count("*").alias("n_distinct"))
    )
    return reindex_by_columns(counts, columns).fillna(0)


def estimated_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact `n_values` and HyperLogLog `n_distinct` (standard error under 1%) per column."""
    sketch = hll_sketch_agg(xxhash64("value"), 14)
    counts = sketch_columns(
        df, columns, sketch, hll_sketch_estimate(hll_union_agg("sketch"))
    )
    return counts.withColumnRenamed("estimate", "n_distinct").fillna(0)


def modes_from_counts(counts: DataFrame) -> DataFrame:
    """Compute each column's mode from `value_counts` output, breaking ties by smallest value.

    Returns `mode_value`, `mode_count` and the column's `n_values`.
    """
    candidates = counts.groupBy("column_name", "n_rows").agg(
        F.min("value").alias("value"), F.sum("n_rows").alias("n_values")
    )
    return candidates.groupBy("column_name").agg(
        *_mode_agg_exprs(), F.sum("n_values").alias("n_values")
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return each non-null label's row count and percentage of all rows, including unlabelled ones."""
    counts = (
        df.filter(column(label).isNotNull())
        .groupBy(column(label).cast("string").alias("label_value"))
        .agg(count("*").alias("n_rows"))
    )
    return counts.withColumn(
        "percentage", 100 * col("n_rows") / df.agg(count("*")).scalar()
    )


def counts_by_label(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    classes: Sequence,
    means: Sequence[str] = (),
) -> DataFrame:
    """Build a contingency table with `n_<class>` and `mean_<name>` per column and non-null value.

    Rows whose label is not in `classes` are excluded.
    """
    melted = melt(
        df.filter(column(label).isin(*classes)), columns, keep=[label, *means]
    )
    return (
        melted.filter("value is not null")
        .groupBy("column_name", "value")
        .agg(
            *[
                count_if(column(label) == value).alias(f"n_{value}")
                for value in classes
            ],
            *[avg(column(name)).alias(f"mean_{name}") for name in means],
        )
    )


def profile(df: DataFrame, sentinel: str = "unknown") -> DataFrame:
    """Compute row count, missing values, cardinality and mode for each numeric and string column."""
    positions = constant(
        {name: i for i, name in enumerate(df.columns)}, "map<string,int>"
    )
    value, n_rows = col("value"), col("n_rows")

    def profile_columns(kind, columns):
        melted = melt(df, columns).withColumn(
            "value", finite_or_null(value) if kind == "number" else value
        )
        summary = (
            _count_melted_values(melted)
            .groupBy("column_name")
            .agg(
                F.sum(n_rows).alias("n_rows"),
                F.sum(when(value.isNull(), n_rows)).alias("n_null"),
                F.sum(when(value.cast("string") == sentinel, n_rows)).alias(
                    "n_unknown"
                ),
                count(value).alias("n_distinct"),
                *_mode_agg_exprs(),
            )
        )
        summary = summary.withColumn("mode_value", col("mode_value").cast("string"))
        return reindex_by_columns(summary, columns).select(
            "column_name",
            positions[col("column_name")].alias("col_position"),
            lit(kind).alias("kind"),
            *summary.columns[1:],
        )

    profiles = [
        profile_columns(kind, names)
        for kind in KINDS
        if (names := columns_of_kind(df, kind))
    ]
    return reduce(DataFrame.unionByName, profiles).fillna(0)


def near_constant_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.8
) -> DataFrame:
    """Flag numeric columns as `dropped` if the mode's share of finite values exceeds `threshold`."""
    modes = reindex_by_columns(
        modes_from_counts(_count_melted_values(melt_finite_values(df, columns))),
        columns,
    )
    top_share = col("mode_count") / col("n_values")
    return modes.select(
        "column_name",
        col("mode_value").cast("double").alias("top_value"),
        coalesce("mode_count", lit(0)).alias("top_count"),
        top_share.alias("top_share"),
        coalesce(top_share > threshold, lit(True)).alias("dropped"),
    )


def _count_melted_values(melted: DataFrame) -> DataFrame:
    return melted.groupBy("column_name", "value").agg(count("*").alias("n_rows"))


def _mode_agg_exprs() -> list[Column]:
    candidate = struct((-col("n_rows")).alias("rarity"), "value")
    mode = F.min(when(col("value").isNotNull(), candidate))
    return [mode["value"].alias("mode_value"), (-mode["rarity"]).alias("mode_count")]
