"""Numeric cleaning, parsing and safe division."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nanvl,
    raise_error,
    regexp_extract,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType

from tillworks.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is neither NaN nor infinite. Null input returns null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value) < float("inf")


def all_finite(*values: ColumnOrName) -> Column:
    """Check whether all values are non-null and finite. Never returns null."""
    return reduce(and_, map(is_finite, values)).eqNullSafe(True)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def number_or_zero(value: ColumnOrName, strict: bool = True) -> Column:
    """Cast the value to double, filling null and NaN with 0.

    Non-numeric strings fail the job, or are treated as null if ``strict`` is false.
    """
    value = as_column(value)
    parsed = value.try_cast("double")
    filled = coalesce(nanvl(parsed, lit(0.0)), lit(0.0))
    if not strict:
        return filled
    parse_error = raise_error(concat(lit("not a number: "), value.cast("string")))
    return when(value.isNotNull() & parsed.isNull(), parse_error).otherwise(filled)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or 0 if it is undefined or infinite."""
    quotient = try_divide(as_column(numerator).cast("double"), denominator)
    return coalesce(finite_or_null(quotient), lit(0.0))


def parse_exact(text: ColumnOrName, data_type: IntegralType | DecimalType) -> Column:
    """Parse a numeric string as an integral or decimal type, returning null unless it fits without rounding.

    Surrounding spaces and redundant zeros are accepted: as an integer, `` 7.0`` parses to 7 but ``7.5`` to null.
    Exponents, thousands separators and units are rejected.
    """
    if isinstance(data_type, DecimalType):
        decimal_pattern = rf"^ *+([+-]?(?=\.?[0-9])[0-9]*+(?:\.[0-9]{{0,{data_type.scale}}})?)0*+ *+\z"
        return regexp_extract(text, decimal_pattern, 1).try_cast(data_type)
    integer_part = regexp_extract(
        text, r"^ *+([+-]?[0-9]++)(?:\.0*+)? *+\z", 1
    ).try_cast(data_type)
    return coalesce(
        integer_part,
        when(as_column(text).rlike(r"^ *+[+-]?\.0++ *+\z"), 0).cast(data_type),
    )


def parse_small_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer of 1-9 digits, ignoring surrounding spaces. Other input returns null."""
    return regexp_extract(text, r"^ *([+-]?[0-9]{1,9}) *\z", 1).try_cast("int")
