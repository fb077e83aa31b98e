"""Generate dirty test copies of the sample tables by injecting nulls, extreme values and duplicate rows."""

import math
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = ["", " ", "Ünï", "ünï", "Ａ", "\U0001f393", "a'b\"c,\n", "NULL"]
EDGE_CASE_INTEGERS = [0, -1, 2**31 - 1, -(2**31)]
EDGE_CASE_IDS = [0, -5, 17, 2**62]
EDGE_CASE_DOUBLES = [math.nan, math.inf, -math.inf, -3.5, 1e7]
EDGE_CASE_PRICES = [Decimal("0.00"), Decimal("-0.01"), Decimal("99999.99")]

# Edge-case values that may be injected into each column, in addition to null. Unlisted columns are unchanged.
EDGE_CASES_BY_TABLE = {
    "purchasehistory": {
        **dict.fromkeys(
            ["customer_id", "gender", "category", "payment_method", "shopping_mall"],
            EDGE_CASE_STRINGS,
        ),
        "age": [0, -1, 30, 50, 2003],
        "quantity": EDGE_CASE_INTEGERS,
        "price": EDGE_CASE_PRICES,
        "invoice_date": [
            "29/2/2024",
            "29/2/2023",
            "1/1/0001",
            "31/12/9999",
            "1/1/0000",
            "1/1/2022\n",
            "//",
        ],
    },
    "sales_transactions": {
        "order_id": EDGE_CASE_IDS,
        "product_id": EDGE_CASE_IDS,
        "unit_price": EDGE_CASE_PRICES,
        "quantity": EDGE_CASE_INTEGERS,
        "discount": [Decimal("-99.99"), Decimal("1.00")],
    },
    "mall_customer": {
        "customer_id": EDGE_CASE_IDS,
        "name": EDGE_CASE_STRINGS,
        "gender": EDGE_CASE_STRINGS,
        "age": [0, -1, 2003],
    },
    "customer_spend_score": {
        "customer_id": EDGE_CASE_IDS,
        "annual_income": EDGE_CASE_DOUBLES,
        "spending_score": EDGE_CASE_DOUBLES,
    },
    "rental_customer": dict.fromkeys(
        ["first_name", "last_name", "email"], EDGE_CASE_STRINGS
    ),
    "rental": {"inventory_id": EDGE_CASE_IDS, "customer_id": EDGE_CASE_IDS},
    "inventory": {"film_id": EDGE_CASE_IDS},
    "film": {
        "title": ["Amber Abacus", ""],
        "rental_rate": [],
        "categories": [[], [None], ["ACTION", "action", ""]],
    },
    "student": {
        "code": EDGE_CASE_STRINGS,
        "name": EDGE_CASE_STRINGS,
        "age": EDGE_CASE_INTEGERS,
        "avatar": ["Qk0=", "====", "\r\n"],
        "intro": EDGE_CASE_STRINGS,
    },
    "student_changes": {
        "student_id": EDGE_CASE_IDS,
        "code": EDGE_CASE_STRINGS,
        "name": EDGE_CASE_STRINGS,
        "age_text": ["-0", "9999999999", "1e1"],
    },
    "retail_account": {"email": EDGE_CASE_STRINGS, "password_hash": EDGE_CASE_STRINGS},
    "customer": {"c_name": EDGE_CASE_STRINGS, "c_nationkey": [-1]},
    "orders": {"o_custkey": EDGE_CASE_IDS, "o_totalprice": [*EDGE_CASE_DOUBLES, 0.125]},
    "nation": {},
    "source_files": {},
}

TABLES_ALLOWING_DUPLICATES = (
    "purchasehistory",
    "sales_transactions",
    "customer_spend_score",
    "student_changes",
)


def write_dirty_tables(source_dir, target_dir):
    for name, edge_cases in EDGE_CASES_BY_TABLE.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [_inject_edge_cases(row, edge_cases) for row in table.to_pylist()]
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rows[:1] * (len(rows) // 2)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target_dir}/{name}.parquet"
        )


def _inject_edge_cases(row, edge_cases):
    # Seed from the row contents so that duplicate change events stay identical.
    rng = random.Random(repr(row))
    return row | {
        column: rng.choice([None, *values])
        for column, values in edge_cases.items()
        if rng.random() < 0.15
    }
