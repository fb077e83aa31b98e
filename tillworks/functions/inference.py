"""Type inference for string columns, choosing the narrowest of ``bigint``, ``double`` and ``string``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trim, when

_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_NUMERIC_PATTERN = r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def infer_value_type(text: Column) -> Column:
    """Return the name of the narrowest type for each value, ignoring surrounding spaces. Null input returns null."""
    trimmed = trim(text)
    return (
        when(
            trimmed.rlike(_INTEGER_PATTERN) & trimmed.try_cast("bigint").isNotNull(),
            "bigint",
        )
        .when(trimmed.rlike(_NUMERIC_PATTERN), "double")
        .when(trimmed.isNotNull(), "string")
    )


def infer_column_type(text: Column) -> Column:
    """Aggregate to the narrowest type that fits all values, or ``double`` if there are no non-null values."""
    # The type names sort alphabetically from narrowest to widest, so max picks the widest.
    return coalesce(F.max(infer_value_type(text)), lit("double"))
