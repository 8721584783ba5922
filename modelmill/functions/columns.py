"""Column expression helpers for numbers and vectors."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    call_function,
    coalesce,
    col,
    exp,
    explode,
    expr,
    from_json,
    lit,
    sequence,
    try_divide,
    when,
)
from pyspark.sql.types import DataType


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL so that dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))


def constant(value: list | dict, data_type: DataType | str) -> Column:
    """Build an array or map that is a single literal in the query plan, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def finite_sql(name: str) -> str:
    """Return `finite_or_null` as SQL of type double, which is much faster to build for many columns."""
    value = f"double({quote_identifier(name)})"
    return f"if(abs({value}) < double('inf'), {value}, null)"


def vector(names: Iterable[str]) -> Column:
    """Assemble the named columns into an array of doubles, preserving non-finite values."""
    elements_sql = ", ".join(f"double({quote_identifier(name)})" for name in names)
    return expr(f"cast(array({elements_sql}) as array<double>)")


def finite_vector(names: Iterable[str]) -> Column:
    """Assemble the named columns into an array of doubles, replacing non-finite values with null."""
    return expr(f"cast(array({', '.join(map(finite_sql, names))}) as array<double>)")


def all_finite(values: Column) -> Column:
    """Check that an array has no null, NaN or infinity. Unlike `forall`, this supports codegen."""
    no_null_or_nan = array_contains(values, lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    return (
        no_null_or_nan
        & (array_min(values) > -math.inf)
        & (array_max(values) < math.inf)
    )


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact beyond the 53-bit precision of a double."""
    return call_function("div", dividend, lit(divisor))


def bucket_index(
    position: Column, total: Column | int, num_buckets: Column | int
) -> Column:
    """Map `position` to one of `num_buckets` equal-width buckets over 0..total, without overflow."""
    return div(position.cast("decimal(20,0)") * num_buckets, total)


def explode_range(count: Column | int) -> Column:
    """Generate one row per integer from 0 to `count` - 1. `count` must be positive."""
    return explode(sequence(lit(0), lit(count) - 1, lit(1)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-logit))


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0."""
    return (probability > 0.5).cast("int")
