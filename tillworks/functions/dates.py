"""Parsing and validation of day/month/year date strings from point-of-sale systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    lit,
    raise_error,
    reverse,
    split,
    substring_index,
    when,
)

from tillworks.functions.columns import ColumnOrName, as_column

# Zero-padding is optional for the day and month. Year 0 is invalid.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

# Fast path: days 1-28 exist in every month, so most dates can be validated without parsing.
_ALWAYS_VALID_DATE_PATTERN = (
    r"^(?:0?[1-9]|1[0-9]|2[0-8])/(?:0?[1-9]|1[0-2])/(?!0000)[0-9]{4}\z"
)


def date_pieces(text: ColumnOrName) -> dict[str, Column]:
    """Split a date string into ``day``, ``month`` and ``year`` without validation. Missing parts are null."""
    parts = split(text, "/")
    return {
        name: get(parts, index) for index, name in enumerate(("day", "month", "year"))
    }


def parse_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a day/month/year string, returning null if it is malformed or not a valid calendar date.

    With ``strict``, invalid input fails the job instead. Null input always returns null.
    """
    text = as_column(text)
    # A cast is much cheaper than a date formatter, which throws an exception for every invalid value.
    year_month_day = array_join(reverse(split(text, "/")), "-")
    parsed = when(text.rlike(DAY_MONTH_YEAR_PATTERN), year_month_day.try_cast("date"))
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("not a day/month/year date: "), text))
    return when(text.isNotNull() & parsed.isNull(), parse_error).otherwise(parsed)


def is_date(text: ColumnOrName) -> Column:
    """Check whether ``parse_date`` would return a date, at a fraction of its cost. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (
        text.rlike(_ALWAYS_VALID_DATE_PATTERN) | parse_date(text).isNotNull()
    )


def extract_year_month(valid_text: ColumnOrName) -> dict[str, Column]:
    """Extract the integer ``year`` and ``month`` from a string already validated by ``is_date``."""
    day_month = substring_index(valid_text, "/", 2)
    return {
        "year": substring_index(valid_text, "/", -1).try_cast("int"),
        "month": substring_index(day_month, "/", -1).try_cast("int"),
    }
