"""Integer encoding of categorical columns.

Vocabularies are stored as DataFrames and indexed in Spark, because a free-text column can have as
many distinct values as rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    map_from_entries,
    octet_length,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType

from modelmill.functions.columns import column, constant
from modelmill.operators.joins import lookup_join
from modelmill.operators.ordering import number_rows
from modelmill.operators.selection import melt, select_columns
from modelmill.runtime import create_local_dataframe, materialize
from modelmill.sources.tables import read_table, write_table

ENTRY_OVERHEAD_BYTES = 48
MAX_LITERAL_BYTES = 2_000


@dataclass(frozen=True)
class Vocabulary:
    """A code table (column_name, value, code), with each column's entry count and byte size."""

    table: DataFrame
    sizes: Mapping[str, int]
    byte_sizes: Mapping[str, int]

    @classmethod
    def by_value(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Assign codes from 0 to each column's distinct values in sorted order."""
        values_df = melt(df, columns).filter("value is not null").distinct()
        return cls.of_values(materialize(values_df), columns)

    @classmethod
    def by_first_row(
        cls, df: DataFrame, columns: Sequence[str], key: str, start: int = 0
    ) -> "Vocabulary":
        """Assign codes from `start` to each column's values, ordered by their smallest `key`."""
        values_df = materialize(find_first_occurrences(df, columns, key))
        return cls.of_values(values_df, columns, "first_id", start)

    @classmethod
    def of_values(
        cls,
        values_df: DataFrame,
        columns: Sequence[str],
        order_by: str = "value",
        start: int = 0,
    ) -> "Vocabulary":
        """Assign codes to materialized, distinct (column_name, value) rows in `order_by` order."""
        sizes, byte_sizes = _measure(values_df, columns)
        numbered_df = number_rows(
            values_df, [order_by], ["column_name"], rows=sum(sizes.values())
        )
        table = numbered_df.select(
            "column_name", "value", (col("row_no") + start).alias("code")
        )
        return cls(materialize(table), sizes, byte_sizes)

    @classmethod
    def of_integers(
        cls,
        spark: SparkSession,
        values_by_column: Mapping[str, Sequence[int]],
        start: int = 0,
    ) -> "Vocabulary":
        """Assign codes from `start` by each value's first position in its column's list."""
        entries = {}
        for name, values in values_by_column.items():
            for code, value in enumerate(values, start):
                entries.setdefault((name, value), (name, value, code))
        table = create_local_dataframe(
            spark, entries.values(), "column_name string, value long, code long"
        )
        sizes = {name: len(values) for name, values in values_by_column.items()}
        return cls(
            table, sizes, {name: n * ENTRY_OVERHEAD_BYTES for name, n in sizes.items()}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, expected_sizes: Mapping[str, int]
    ) -> "Vocabulary":
        """Load a code table and validate its entry counts against those returned by `save`."""
        table = read_table(spark, directory, "codes")
        vocabulary = cls(table, *_measure(table, list(expected_sizes)))
        if vocabulary.sizes != expected_sizes:
            raise ValueError(f"the code table in {directory} is incomplete")
        return vocabulary

    def save(self, directory: str) -> dict[str, int]:
        """Write the code table to `directory` and return each column's entry count."""
        write_table(self.table, directory, "codes")
        return dict(self.sizes)

    def in_one_space(self) -> "Vocabulary":
        """Return a copy with each column's codes offset so that all columns share one ID space."""
        offsets = dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))
        offset = constant(offsets, "map<string,long>")[col("column_name")]
        return replace(self, table=self.table.withColumn("code", col("code") + offset))

    def transform(
        self, df: DataFrame, unseen: int = -1, null: int | None = None
    ) -> DataFrame:
        """Replace the values of each fitted column present in `df` with their codes."""
        value_type = self.table.schema["value"].dataType
        joined_df, code_columns = df, {}
        for position, name in enumerate(
            name for name in self.sizes if name in df.columns
        ):
            value = column(name).cast(value_type)
            if name in self._literals:
                code = try_element_at(self._literals[name], value)
            else:
                lookup_df = self.table.filter(col("column_name") == name)
                joined_df = lookup_join(
                    joined_df.withColumn("_value", value),
                    lookup_df.selectExpr(
                        "value as _value", f"code as _code_{position}"
                    ),
                    ["_value"],
                    self.byte_sizes[name],
                    like=df.select(value.alias("_value")),
                )
                code = col(f"_code_{position}")
            code_columns[name] = when(value.isNull(), null).otherwise(
                coalesce(code, lit(unseen))
            )
        return select_columns(joined_df.withColumns(code_columns), df.columns)

    @cached_property
    def _literals(self) -> dict[str, Column]:
        """Value-to-code map literals that avoid a join for low-cardinality columns."""
        if not isinstance(
            self.table.schema["value"].dataType, (IntegralType, StringType)
        ):
            return {}
        small_columns = [
            name for name, size in self.byte_sizes.items() if size <= MAX_LITERAL_BYTES
        ]
        entries = {}
        for name, value, code in self.table.filter(
            col("column_name").isin(small_columns)
        ).collect():
            entries.setdefault(name, []).append({"value": value, "code": code})
        entries_type = ArrayType(self.table.drop("column_name").schema)
        return {
            name: map_from_entries(constant(rows, entries_type))
            for name, rows in entries.items()
        }


def find_first_occurrences(
    df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Return each column's distinct non-null values with their smallest `key` as `first_id`."""
    melted_df = melt(df, columns, keep=[key]).filter("value is not null")
    return melted_df.groupBy("column_name", "value").agg(
        F.min(column(key)).alias("first_id")
    )


def build_code_tables(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return each column's distinct values with their `first_seen_code` and `sorted_code`."""
    values_df = materialize(find_first_occurrences(df, columns, key))
    codes_df = values_df
    for name, order_by in (("first_seen_code", "first_id"), ("sorted_code", "value")):
        codes_df = number_rows(
            codes_df, [order_by], ["column_name"], name=name, like=values_df
        )
    return codes_df


def factorize(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Encode values from 0 in order of first appearance, mapping null to -1."""
    return Vocabulary.by_first_row(df, columns, key).transform(df, null=-1)


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode values from 0 in the sort order of each column's data type, preserving nulls."""
    encoded_df = df
    for data_type in {df.schema[name].dataType for name in columns}:
        same_type_columns = [
            name for name in columns if df.schema[name].dataType == data_type
        ]
        encoded_df = Vocabulary.by_value(df, same_type_columns).transform(encoded_df)
    return encoded_df


def fit_network_codes(
    train_df: DataFrame, columns: Sequence[str], key: str
) -> Vocabulary:
    """Fit a vocabulary for `wide_encode` and `deep_encode`.

    Codes start at 1 because 0 is reserved for null and unseen values.
    """
    return Vocabulary.by_first_row(train_df, columns, key, start=1)


def wide_encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the vocabulary's columns with a `wide_ids` array, using one shared ID space."""
    return _encode_as_array(df, vocabulary.in_one_space(), "wide_ids")


def deep_encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the vocabulary's columns with a `codes` array, using one ID space per column."""
    return _encode_as_array(df, vocabulary, "codes")


def embedding_width(cardinality: int) -> int:
    """Return the embedding dimension for a categorical column, using the standard heuristic."""
    return min(600, round(1.6 * cardinality**0.56))


def embedding_spec(
    vocabulary: Vocabulary, continuous_columns: Sequence[str]
) -> DataFrame:
    """Return a deep model's input layout: categorical columns with sizes, then continuous ones."""
    layout = [
        (name, size, embedding_width(size)) for name, size in vocabulary.sizes.items()
    ]
    layout += [(name, None, None) for name in continuous_columns]
    return create_local_dataframe(
        vocabulary.table.sparkSession,
        [
            (name, position, size, width)
            for position, (name, size, width) in enumerate(layout)
        ],
        "column_name string, col_position int, n_categories long, embedding_width int",
    )


def _measure(
    values_df: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, int], dict[str, int]]:
    """Return each column's entry count and its estimated size in bytes when joined."""
    entry_bytes = octet_length(col("value").cast("string")) + ENTRY_OVERHEAD_BYTES
    stats_df = values_df.groupBy("column_name").agg(count("*"), F.sum(entry_bytes))
    sizes = dict.fromkeys(columns, 0)
    byte_sizes = dict.fromkeys(columns, 0)
    for name, num_entries, num_bytes in stats_df.collect():
        sizes[name], byte_sizes[name] = num_entries, num_bytes
    return sizes, byte_sizes


def _encode_as_array(
    df: DataFrame, vocabulary: Vocabulary, output_column: str
) -> DataFrame:
    codes = array(*map(column, vocabulary.sizes)).cast("array<long>")
    encoded_df = vocabulary.transform(df, unseen=0, null=0)
    return encoded_df.withColumn(output_column, codes).drop(*vocabulary.sizes)
