"""Tests for student table changes, checked against a sequential reference implementation."""

import base64
import os
import random

import pyarrow.parquet as pq
import pytest

from tests.support import MemoryWarehouse, assert_rows, create_business_table
from tillworks.operators import attachments
from tillworks.plans.students import queries
from tillworks.session import create_local_dataframe

STUDENTS = [
    (1, "A", "Ann", 20, "pic", "hi"),
    (4, "a", "Bo", 21, None, None),
    (7, None, "Cy", None, None, ""),
]


def register(spark, changes, students=STUDENTS):
    tables = {"student": students, "student_changes": changes}
    return MemoryWarehouse(
        spark,
        {
            name: create_business_table(spark, name, rows)
            for name, rows in tables.items()
        },
    )


def reference_parse_integer(text):
    trimmed = (text or "").strip(" ")
    unsigned = trimmed[1:] if trimmed.startswith(("+", "-")) else trimmed
    return (
        int(trimmed)
        if unsigned.isascii() and unsigned.isdigit() and len(unsigned) <= 9
        else None
    )


def test_missing_or_invalid_images_fall_back_to_default(spark):
    encoded_images = ["/9j/\r\n4A==", None, "\n", "!!", "Qk0", "aGk="]
    avatars_df = create_local_dataframe(
        spark, enumerate(encoded_images), "id int, avatar string"
    )
    statuses = ["missing", "missing", "corrupt", "corrupt", "not_image"]
    fallback_rows = [(n, status, None, b"?") for n, status in enumerate(statuses, 1)]
    decoded_df = attachments.decode_pictures(avatars_df, "avatar", b"?")
    assert_rows(decoded_df, [(0, "ok", "jpeg", b"\xff\xd8\xff\xe0"), *fallback_rows])
