"""Tests for column expressions on typical and edge-case values."""

import base64
import math
from calendar import monthrange
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DecimalType, IntegerType, LongType

from tests.support import settings
from tillworks.functions import dates, money, numbers, pictures, text
from tillworks.session import create_local_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    def evaluate_expression(expression, values, schema="x string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        return [
            row[0]
            for row in create_local_dataframe(spark, rows, schema)
            .select(expression)
            .collect()
        ]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def test_parse_date_accepts_optional_zero_padding(evaluate):
    valid = {
        "5/8/2022": date(2022, 8, 5),
        "05/08/2022": date(2022, 8, 5),
        "29/2/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "31/12/9999": date(9999, 12, 31),
    }
    assert evaluate(dates.parse_date("x"), valid) == list(valid.values())


def test_invalid_dates_parse_to_null_and_fail_validation(evaluate):
    invalid = [
        "31/2/2023",
        "29/2/2023",
        "1/13/2022",
        "0/1/2022",
        "1/1/0000",
        "5/8/22",
        "2023-06-14",
        "14/6",
    ]
    invalid += [
        " 7/3/2024",
        "7/3/2024\n",
        "7/3/2024 10:15",
        "1/2/2023/4",
        "٥/٨/٢٠٢٢",
        "",
        None,
    ]
    assert evaluate(dates.parse_date("x"), invalid) == [None] * len(invalid)
    assert evaluate(dates.is_date("x"), invalid) == [False] * len(invalid)


def test_is_date_matches_python_calendar(evaluate):
    candidates = list(product((1900, 2000, 2023, 2024), range(14), range(33)))
    expected = [
        1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]
        for year, month, day in candidates
    ]
    for date_format in ("{2}/{1}/{0}", "{2:02}/{1:02}/{0}"):
        assert (
            evaluate(
                dates.is_date("x"), [date_format.format(*parts) for parts in candidates]
            )
            == expected
        )


def test_strict_date_parsing_raises_on_invalid_input_but_allows_null(evaluate):
    assert evaluate(dates.parse_date("x", strict=True), ["1/2/2023", None]) == [
        date(2023, 2, 1),
        None,
    ]
    with pytest.raises(PySparkException, match="31/2/2023"):
        evaluate(dates.parse_date("x", strict=True), ["31/2/2023"])


def test_date_parts_are_unvalidated_strings(evaluate):
    date_strings = ["05/08/2022", "14/6", "a/ b/c/d", "//", None]
    assert evaluate(dates.date_pieces("x")["month"], date_strings) == [
        "08",
        "6",
        " b",
        "",
        None,
    ]
    assert evaluate(dates.date_pieces("x")["year"], date_strings) == [
        "2022",
        None,
        "c",
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (LongType(), {" 7 ": 7, "+100": 100, "7.00": 7, "7.": 7, ".0": 0}, ["7.5"]),
        (LongType(), {str(-(2**63)): -(2**63)}, [str(2**63)]),
        (
            IntegerType(),
            {"-3": -3, "000000000000012": 12},
            ["2147483648", "2 pcs", ".5"],
        ),
        (
            DecimalType(4, 2),
            {"0.150": Decimal("0.15"), ".5": Decimal("0.5"), "10": 10, "5.": 5},
            ["100", "0.125"],
        ),
    ],
)
def test_parse_exact_accepts_only_lossless_conversions(
    evaluate, data_type, fitting, misfits
):
    invalid = [*misfits, "1e1", "12,50", "5%", "NaN", "\t1", "1\n", ".", "-", "", None]
    assert evaluate(numbers.parse_exact("x", data_type), fitting) == list(
        fitting.values()
    )
    assert evaluate(numbers.parse_exact("x", data_type), invalid) == [None] * len(
        invalid
    )


def test_parse_small_integer_accepts_up_to_nine_digits(evaluate):
    cases = {
        " 21 ": 21,
        "+7": 7,
        "-1": -1,
        "999999999": 999999999,
        "1000000000": None,
        "21.5": None,
        "": None,
    }
    assert evaluate(numbers.parse_small_integer("x"), cases) == list(cases.values())


def test_undefined_ratios_are_zero(evaluate):
    pairs = [
        (3.0, 2.0),
        (1.0, 0.0),
        (0.0, 0.0),
        (None, 1.0),
        (math.nan, 1.0),
        (math.inf, 1.0),
    ]
    assert evaluate(numbers.safe_ratio("a", "b"), pairs, "a double, b double") == [
        1.5,
        0,
        0,
        0,
        0,
        0,
    ]


def test_all_finite_is_false_for_nan_infinity_and_null(evaluate):
    values = [1.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(numbers.all_finite("x"), values, "x double") == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_missing_numbers_default_to_zero(evaluate):
    assert evaluate(numbers.number_or_zero("x"), ["2.5", "NaN", None]) == [2.5, 0, 0]
    assert evaluate(numbers.number_or_zero("x", strict=False), ["two"]) == [0]
    with pytest.raises(PySparkException, match="not a number: two"):
        evaluate(numbers.number_or_zero("x"), ["two"])


def test_net_amounts_are_exact(evaluate):
    order_lines = [
        (Decimal("9999999999.99"), 2**31 - 1, Decimal("0.15")),
        (Decimal("0.10"), -3, Decimal(5)),
        (None, 1, 0),
    ]
    schema = "unit_price decimal(12,2), quantity int, discount decimal(4,2)"
    largest_amount = Decimal("9999999999.99") * (2**31 - 1) * Decimal("0.85")
    assert evaluate(money.net_amount(), order_lines, schema) == [
        largest_amount,
        Decimal("1.2"),
        None,
    ]


def test_half_cents_are_rounded_away_from_zero(evaluate):
    rounded = evaluate(
        money.round_to_cents("x"), [0.125, -0.125, math.nan, math.inf], "x double"
    )
    assert rounded == [Decimal("0.13"), Decimal("-0.13"), None, None]


def test_full_name_requires_non_null_parts(evaluate):
    names = [("An", "Le "), ("An", None), ("", "")]
    assert evaluate(text.full_name("a", "b"), names, "a string, b string") == [
        "An Le ",
        None,
        " ",
    ]


@pytest.mark.parametrize(
    ("search", "literal", "expected"),
    [
        (" AN ", False, [True, False, False]),
        ("^1", False, [False, True, False]),
        ("  ", False, [True, True, True]),
        (".", False, [True, True, True]),
        (".", True, [False, False, True]),
    ],
)
def test_search_matches_name_or_id(evaluate, search, literal, expected):
    customers = [("Joan Ash", 21), (None, 12), ("Ạn Jr.", 3)]
    assert (
        evaluate(
            text.matches_search(search, "name", "id", literal),
            customers,
            "name string, id long",
        )
        == expected
    )


def test_base64_output_has_no_line_breaks(evaluate):
    content = bytes(range(256))
    assert evaluate(pictures.to_base64("x"), [content], "x binary") == [
        base64.b64encode(content).decode()
    ]


def test_only_standard_base64_is_decoded(evaluate):
    cases = {
        "Qk0=": b"BM",
        "Qk0": None,
        "Q===": None,
        "Qk=0": None,
        "Qk-_": None,
        "Qk0 ": None,
        "éé": None,
    }
    assert evaluate(pictures.from_base64("x"), cases) == list(cases.values())
