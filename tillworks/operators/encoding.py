"""Label encoding for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, octet_length, when

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.operators.grouping import unpivot_dimensions
from tillworks.operators.joins import find_hot_keys, lookup_join
from tillworks.operators.ranking import with_position

# A column's lookup table is broadcast if its estimated size is within this limit.
MAX_BROADCAST_BYTES = 16 * 2**20
BYTES_PER_CODE = 48


def fit_label_encoding(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a ``(column_name, value, code)`` table, where the code is the value's 0-based rank within its column.

    The mapping stays distributed, so there is no limit on a column's cardinality.
    """
    distinct_df = (
        unpivot_dimensions(df, columns)
        .withColumnRenamed("dimension", "column_name")
        .distinct()
    )
    ranked_df = with_position(distinct_df, ["value"], within=["column_name"])
    return ranked_df.select(
        "column_name", "value", (col("position") - 1).cast("int").alias("code")
    )


def encode(df: DataFrame, codes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the values in ``columns`` with their codes. Nulls and unseen values map to null."""
    estimated_bytes = F.sum(octet_length("value") + BYTES_PER_CODE)
    sizes = dict(
        codes.filter(col("column_name").isin(*columns))
        .groupBy("column_name")
        .agg(estimated_bytes)
        .collect()
    )
    encoded_df = df
    for name in columns:
        lookup_df = codes.filter(col("column_name") == name).select(
            col("value").alias(name), col("code").alias(f"_code_{name}")
        )
        if sizes.get(name, 0) <= MAX_BROADCAST_BYTES:
            encoded_df = encoded_df.join(broadcast(lookup_df), name, "left")
        else:
            encoded_df = lookup_join(
                encoded_df, lookup_df, [name], hot_keys=find_hot_keys(df, [name])
            )
    return encoded_df.select(
        *(
            col(f"_code_{name}").alias(name) if name in columns else name
            for name in df.columns
        )
    )


def encode_known_value(value: ColumnOrName, categories: Sequence[str]) -> Column:
    """Return the value's index in a short list of known categories, or null if it is not listed."""
    value = as_column(value)
    return coalesce(
        *(when(value == label, code) for code, label in enumerate(categories))
    )
