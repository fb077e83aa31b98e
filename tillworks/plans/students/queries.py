"""Predefined queries on the student table, before and after applying submitted changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, trim, when

from tillworks.functions.numbers import number_or_zero
from tillworks.functions.pictures import IMAGE_SIGNATURES
from tillworks.operators import attachments, browsing
from tillworks.operators.ranking import with_position
from tillworks.plans.students.replay import ChangeReplay
from tillworks.session import run_concurrently
from tillworks.sources.folders import DropFolder, open_folder
from tillworks.sources.releases import Release
from tillworks.sources.scratch import scratch_path
from tillworks.sources.warehouse import ParquetWarehouse, Warehouse, load_table

FROM_AGE, TO_AGE = 22, 26
PAGE_SIZE = 3
DEFAULT_IMAGE = IMAGE_SIGNATURES["png"]


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a student roster for downstream systems, with unambiguous column names and no images or free text."""
    column_mapping = {
        "id": "student_id",
        "code": "student_code",
        "name": "student_name",
    }
    return browsing.project(
        _load_students(spark, data_dir), drop=["avatar", "intro"], rename=column_mapping
    )


def filter_range(
    spark: SparkSession,
    data_dir: str,
    from_age: int | None = FROM_AGE,
    to_age: int | None = TO_AGE,
) -> DataFrame:
    """Filter students to an inclusive age range."""
    return browsing.filter_by_range(
        _load_student_listing(spark, data_dir), "age", from_age, to_age
    )


def lookup_by_key(
    spark: SparkSession, data_dir: str, key: int = 1, code: str = "ST000000009"
) -> DataFrame:
    """Look up one student by id and the first match by code. A null intro becomes an empty string for use in forms."""
    students = _load_students(spark, data_dir)
    matches = {
        column: browsing.first_match(students, column, value, ["id"])
        for column, value in (("id", key), ("code", code))
    }
    return browsing.union_with_label(matches, "lookup").fillna("", "intro")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two numbered listings: all students by ascending age, and an age range by descending age."""
    students = _load_student_listing(spark, data_dir)
    in_range = browsing.filter_by_range(students, "age", FROM_AGE, TO_AGE)
    ascending, descending = run_concurrently(
        spark,
        [
            lambda: with_position(students, ["age", "id"]),
            lambda: with_position(in_range, [desc("age"), "id"]),
        ],
    )
    listings = browsing.union_with_label(
        {"all_ascending": ascending, "range_descending": descending}, "listing"
    )
    return listings.select("listing", "position", *students.columns)


def page_rows(
    spark: SparkSession, data_dir: str, offset: int = PAGE_SIZE, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of students, ordered by id."""
    return browsing.page(_load_student_listing(spark, data_dir), ["id"], offset, size)


def paginate_all(
    spark: SparkSession, data_dir: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Assign page numbers to all students, ordered by id."""
    return browsing.paginate(_load_student_listing(spark, data_dir), ["id"], size)


def coerce_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the submitted forms: 0 for age, and an empty string for text fields.

    A non-numeric age is invalid rather than missing. It stays null, with the raw input in ``bad_age_text``.
    """
    age_text = col("age_text")
    invalid_age = when(
        (trim(age_text) != "") & age_text.try_cast("double").isNull(), age_text
    )
    age = when(invalid_age.isNull(), number_or_zero(age_text, strict=False)).alias(
        "age"
    )
    change_log = load_table(spark, data_dir, "student_changes")
    forms = change_log.select(
        "change_id", "code", "name", age, "intro", invalid_age.alias("bad_age_text")
    )
    return forms.fillna("", ["code", "name", "intro"])


def ingest_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded image files into a DataFrame with a base64 column."""
    return attachments.read_pictures(
        _open_avatar_folder(spark, data_dir), "avatar"
    ).drop("modified_at")


def decode_attachments(
    spark: SparkSession, data_dir: str, default: bytes = DEFAULT_IMAGE
) -> DataFrame:
    """Return each student's avatar as hex. Unusable avatars fall back to ``default``, with the reason in ``status``."""
    decoded = attachments.decode_pictures(
        _load_students(spark, data_dir), "avatar", default
    )
    return decoded.selectExpr(
        "id",
        "status",
        "image_type",
        "bigint(octet_length(image)) AS n_bytes",
        "hex(image) AS image_hex",
    )


def _load_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "student")


def _load_student_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_students(spark, data_dir).select("id", "code", "name", "age")


def _open_avatar_folder(spark: SparkSession, data_dir: str) -> DropFolder:
    return open_folder(spark, f"{data_dir}/source_files.parquet").under("avatars")


def _run_snapshot_job(
    spark: SparkSession, data_dir: str, job: Callable[[Warehouse, str], Release]
) -> DataFrame:
    return job(ParquetWarehouse(spark, data_dir), scratch_path(spark, "students"))[
        "student"
    ]
