"""Strict RFC 4180 validation and field splitting for single lines of CSV text.

Spark's CSV parser repairs stray quotes and trims numbers, so it cannot distinguish valid lines from
malformed ones. All quantifiers here are possessive, so matching is linear in the line length.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

INTEGER = r"-?[0-9]{1,18}+"
DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?+"

ANY_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
INTEGER_FIELD = rf'(?:{INTEGER}|"{INTEGER}")'
OPTIONAL_INTEGER_FIELD = rf'(?:{INTEGER_FIELD}|"")?+'


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Returns false for null."""
    return coalesce(text.rlike(rf"\A{pattern}\z"), lit(False))


def is_valid_record(line: Column, field_patterns: Iterable[str]) -> Column:
    """Check whether a line has exactly one matching field per pattern, in order."""
    return matches(line, ",".join(field_patterns))


def split_record(line: Column) -> Column:
    """Split a line that passed `is_valid_record` into raw fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({ANY_FIELD}),"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_value(raw: Column) -> Column:
    """Strip a raw field's outer quotes and unescape doubled quotes. Empty fields become null."""
    unquoted = replace(substring(raw, 2, length(raw) - 2), lit('""'), lit('"'))
    return (
        when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )
