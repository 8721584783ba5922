"""CSV loading with schema inference.

In multiline mode, Spark's CSV reader assigns each file to a single task and rewrites line breaks
inside values. This module reads files as splittable text instead. A running count of lines with
an odd number of quotes identifies the lines that end inside a quoted value and must be merged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from modelmill.functions import csv_records
from modelmill.functions.columns import div
from modelmill.operators.ordering import number_rows, running_totals
from modelmill.runtime import materialize
from modelmill.sources.versions import resolve_current_version

MAX_RECORD_BYTES = 64 << 20
INTEGER_PATTERN = r"[+-]?+[0-9]++"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# Ordered from narrowest to widest. A column takes the widest type among its values.
TYPES = ("bigint", "double", "string")

_POSITION_COLUMNS = ["file", "split", "line"]


def load_csv(
    spark: SparkSession,
    path: str,
    index_col: str = "row_no",
    *,
    infer_types: bool = True,
) -> DataFrame:
    """Load an RFC 4180 file or directory (LF or CRLF), taking column names from the header.

    `index_col` numbers the records from 0, with files ordered by name. A column is bigint if all
    its values fit, double if all are numeric, and string otherwise. Empty fields become null and
    all other text is preserved. Missing or duplicate column names become `_c<position>`. Blank
    lines are skipped unless there is only one column. Malformed records and mismatched headers
    raise ValueError. If `infer_types` is false, every CSV column is a string.
    """
    records = materialize(_read_records(spark, resolve_current_version(spark, path)))
    names = _parse_column_names(records.filter("is_header"), index_col)
    text = col("text")
    rows = records.filter(~col("is_header") & ((text != "") | (len(names) == 1)))
    is_valid = csv_records.matches(
        text, f"{csv_records.ANY_FIELD}(?:,{csv_records.ANY_FIELD})*+"
    )
    fields = transform(csv_records.split_record(text), csv_records.field_value)
    rows = materialize(
        number_rows(rows, _POSITION_COLUMNS).select(
            "row_no", when(is_valid, fields).alias("fields")
        )
    )
    malformed_row_no = (
        rows.filter(~size("fields").eqNullSafe(len(names)))
        .agg(F.min("row_no"))
        .first()[0]
    )
    if malformed_row_no is not None:
        raise ValueError(
            f"record {malformed_row_no} of {path} is not a CSV record of {len(names)} fields"
        )

    cells = rows.select(posexplode("fields").alias("position", "value")).dropna()
    type_index_df = cells.groupBy("position").agg(
        F.max(_narrowest_type_index(col("value")))
    )
    type_indices = dict(type_index_df.collect()) if infer_types else {}
    typed_cols = [
        col("fields")[i].cast(TYPES[type_indices.get(i, -1)]) for i in range(len(names))
    ]
    return rows.select("row_no", *typed_cols).toDF(index_col, *names)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's `_POSITION_COLUMNS`, `is_header` and `text` without its line ending."""
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            col("value").alias("text"),
            (regexp_count("value", lit('"')) % 2).alias("odd"),
        )
    )
    increments = {"toggles": col("odd"), "lines": lit(1)}
    counted_lines = materialize(
        running_totals(lines, _POSITION_COLUMNS[1:], increments, ["file"])
    )
    counted_lines = counted_lines.withColumn("is_header", col("lines") == 1)
    is_single_line = (col("odd") == 0) & (col("toggles") % 2 == 0)

    multiline_groups = counted_lines.filter(~is_single_line).groupBy(
        "file", div(col("toggles") + 1, 2)
    )
    sizes = multiline_groups.agg(F.sum(octet_length("text") + 1).alias("size"))
    if oversized := sizes.filter(col("size") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"a quote in {oversized.file} stays open for {oversized.size:,} bytes"
        )
    columns = [*_POSITION_COLUMNS, "is_header"]
    multiline_df = multiline_groups.agg(
        sort_array(collect_list(struct(*columns, "text"))).alias("parts")
    )
    first_line_cols = [col("parts")[0][name] for name in columns]
    records = counted_lines.filter(is_single_line).select(*columns, "text")
    records = records.union(
        multiline_df.select(*first_line_cols, array_join("parts.text", "\n"))
    )
    return records.withColumn("text", regexp_replace("text", r"\r\z", ""))


def _parse_column_names(headers: DataFrame, index_col: str) -> list[str]:
    fields = transform(csv_records.split_record(col("text")), csv_records.field_value)
    distinct_headers = headers.select(fields).distinct().take(2)
    if len(distinct_headers) != 1:
        raise ValueError(
            "the files have different headers"
            if distinct_headers
            else "there is no header"
        )
    names = [index_col]
    for position, name in enumerate(distinct_headers[0][0]):
        needs_default_name = not name or name.lower() in map(str.lower, names)
        names.append(f"_c{position}" if needs_default_name else name)
    return names[1:]


def _narrowest_type_index(value: Column) -> Column:
    """Return the index in `TYPES` of the narrowest type that can hold `value`."""
    is_bigint = (
        csv_records.matches(value, INTEGER_PATTERN) & value.try_cast("long").isNotNull()
    )
    return (
        when(is_bigint, 0)
        .when(csv_records.matches(value, NUMBER_PATTERN), 1)
        .otherwise(2)
    )
