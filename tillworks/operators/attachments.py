"""Read image files into base64 columns and decode those columns back to images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, octet_length, when

from tillworks.functions.pictures import (
    from_base64,
    image_type,
    to_base64,
    remove_line_breaks,
)
from tillworks.sources.folders import DropFolder

PICTURE_EXTENSIONS = ("png", "jpg", "jpeg", "bmp")


def read_pictures(folder: DropFolder, output_column: str) -> DataFrame:
    """Read non-empty image files as ``file_path``, ``modified_at``, ``n_bytes`` and base64 content in ``output_column``."""
    files_df = folder.files(PICTURE_EXTENSIONS, ignore_case=True)
    size = octet_length("content").cast("long")
    return files_df.filter(size > 0).select(
        "file_path",
        "modified_at",
        size.alias("n_bytes"),
        to_base64("content").alias(output_column),
    )


def decode_pictures(df: DataFrame, column: str, default_image: bytes) -> DataFrame:
    """Replace a base64 column with ``status``, ``image_type`` and ``image`` columns. Invalid values never fail the job.

    The status is ``ok``, ``missing``, ``corrupt`` or ``not_image``. Rows that are not ``ok`` get ``default_image``.
    """
    status = (
        when(expr("_text IS NULL OR _text = ''"), "missing")
        .when(isnull("_bytes"), "corrupt")
        .when(isnull("image_type"), "not_image")
        .otherwise("ok")
    )
    image = when(isnull("image_type"), lit(default_image)).otherwise(col("_bytes"))
    other_columns = [name for name in df.columns if name != column]
    return (
        df.withColumn("_text", remove_line_breaks(column))
        .withColumn("_bytes", from_base64("_text"))
        .withColumn("image_type", image_type("_bytes"))
        .select(
            *other_columns, status.alias("status"), "image_type", image.alias("image")
        )
    )
