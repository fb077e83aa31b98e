"""Expressions for base64-encoded images stored in string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    coalesce,
    lit,
    octet_length,
    replace,
    startswith,
    unbase64,
    when,
)

from tillworks.functions.columns import ColumnOrName, as_column

# Magic bytes that identify each image format.
IMAGE_SIGNATURES = {
    "png": bytes.fromhex("89504E470D0A1A0A"),
    "jpeg": bytes.fromhex("FFD8FF"),
    "bmp": bytes.fromhex("424D"),
}


def remove_line_breaks(text: ColumnOrName) -> Column:
    """Remove all carriage returns and line feeds."""
    return replace(replace(text, lit("\r")), lit("\n"))


def to_base64(content: ColumnOrName) -> Column:
    """Encode bytes as standard padded base64 on a single line. Spark's ``base64`` wraps long values."""
    return remove_line_breaks(base64(content))


def from_base64(text: ColumnOrName) -> Column:
    """Decode standard padded, single-line base64, returning null for any other input."""
    text = as_column(text)
    is_valid = (octet_length(text) % 4 == 0) & text.rlike(r"^[A-Za-z0-9+/]*+={0,2}\z")
    return when(is_valid, unbase64(text))


def image_type(content: ColumnOrName) -> Column:
    """Detect ``png``, ``jpeg`` or ``bmp`` from the magic bytes, returning null if none matches."""
    return coalesce(
        *(
            when(startswith(content, lit(signature)), name)
            for name, signature in IMAGE_SIGNATURES.items()
        )
    )
