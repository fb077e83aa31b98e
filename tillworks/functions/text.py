"""Name formatting and string matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, contains, lit, lower, rlike

from tillworks.functions.columns import ColumnOrName, as_column


def full_name(
    first_name: ColumnOrName = "first_name", last_name: ColumnOrName = "last_name"
) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def equals_ignoring_case(text: ColumnOrName, target: str) -> Column:
    """Check whether two strings are equal after lowercasing. Whitespace and accents are significant."""
    return lower(text) == lower(lit(target))


def matches_search(
    query: str, name: ColumnOrName, key: ColumnOrName, literal: bool = False
) -> Column:
    """Check whether the trimmed query occurs in the name (case-insensitive) or in the key cast to a string.

    The query is a regular expression unless ``literal`` is set. A blank query matches every row.
    """
    query = query.strip()
    if not query:
        return lit(True)
    match_func = contains if literal else rlike
    name_matches = match_func(lower(name), lit(query.lower()))
    key_matches = match_func(as_column(key).cast("string"), lit(query))
    return (name_matches | key_matches).eqNullSafe(True)
