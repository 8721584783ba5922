"""Ingest the raw CSV lines of prospects to be scored.

A line is well-formed if it is an RFC 4180 record with all expected fields, a non-empty id, and
only integers in its non-empty numeric fields. Lines may be delivered more than once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, posexplode, when

from modelmill.functions import csv_records
from modelmill.functions.columns import constant
from modelmill.plans.marketing.tables import (
    DATA_COLUMNS,
    LABEL,
    NUMBER_COLUMNS,
    Cleaning,
    read_contacts,
)
from modelmill.runtime import materialize, resolve_output_dir
from modelmill.sources.tables import read_table, write_tables

__all__ = ["prospect_csv_ingest", "prospect_csv_types", "prospect_encode"]

LINE_KEY = ("file_id", "line_no")
FIELDS = ("prospect_id", *(name for name in DATA_COLUMNS if name != LABEL))

_INTEGER_PATTERNS = {
    "prospect_id": csv_records.INTEGER_FIELD,
    **dict.fromkeys(NUMBER_COLUMNS, csv_records.OPTIONAL_INTEGER_FIELD),
}
# Ordered from narrowest to widest. A column's inferred type is the widest among its values.
_INFERRED_TYPES = ("empty", "bigint", "double", "string")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated data lines, excluding headers."""
    lines = read_table(spark, data_dir, "prospect_lines").filter("line_no > 0")
    return lines.select(*LINE_KEY, "line_text").distinct()


def is_well_formed() -> Column:
    """Return a predicate that checks whether `line_text` is a valid prospect record."""
    patterns = [_INTEGER_PATTERNS.get(name, csv_records.ANY_FIELD) for name in FIELDS]
    return csv_records.is_valid_record(col("line_text"), patterns)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into typed columns in a batch or stream, dropping malformed lines."""
    fields = {
        name: csv_records.field_value(get("_raw", position)).try_cast(
            "long" if name in _INTEGER_PATTERNS else "string"
        )
        for position, name in enumerate(FIELDS)
    }
    return (
        lines.filter(is_well_formed())
        .withColumn("_raw", csv_records.split_record(col("line_text")))
        .withColumns(fields)
        .drop("_raw", "line_text")
    )


def prospect_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid lines to a typed table, quarantine malformed ones, and return all lines."""
    lines = materialize(read_lines(spark, data_dir))
    accepted, rejected = write_tables(
        resolve_output_dir(spark, "prospect_csv_ingest", output_dir),
        prospects=parse_lines(lines),
        quarantine=lines.filter(~is_well_formed()),
    )
    return accepted.select(*LINE_KEY, lit(True).alias("accepted"), *FIELDS).unionByName(
        rejected.select(*LINE_KEY, lit(False).alias("accepted")),
        allowMissingColumns=True,
    )


def prospect_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file, to detect schema drift."""
    line, value = col("line_text"), col("value")
    fields = posexplode(csv_records.split_record(line)).alias("col_position", "raw")
    type_index = (
        when(value.isNull(), 0)
        .when(csv_records.matches(value, csv_records.INTEGER), 1)
        .when(csv_records.matches(value, csv_records.DECIMAL), 2)
        .otherwise(3)
    )
    return (
        read_lines(spark, data_dir)
        .filter(
            csv_records.is_valid_record(line, [csv_records.ANY_FIELD] * len(FIELDS))
        )
        .select("file_id", fields)
        .withColumn("value", csv_records.field_value(col("raw")))
        .groupBy("file_id", "col_position")
        .agg(
            constant(FIELDS, "array<string>")[col("col_position")].alias("column_name"),
            constant(_INFERRED_TYPES, "array<string>")[F.max(type_index)].alias(
                "inferred_type"
            ),
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_empty"),
        )
    )


def prospect_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and encode the well-formed lines with a pipeline fitted only on the contacts."""
    cleaning = Cleaning.fit(read_contacts(spark, data_dir))
    return cleaning.transform(parse_lines(read_lines(spark, data_dir)))
