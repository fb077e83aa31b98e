"""Schemas of the business tables, with columns in storage order."""

from __future__ import annotations

TABLE_COLUMNS = {
    "purchasehistory": {
        "invoice_no": "string",
        "customer_id": "string",
        "gender": "string",
        "age": "int",
        "category": "string",
        "quantity": "int",
        "price": "decimal(12,2)",
        "payment_method": "string",
        "invoice_date": "string",
        "shopping_mall": "string",
    },
    "sales_transactions": {
        "order_id": "bigint",
        "product_id": "bigint",
        "unit_price": "decimal(12,2)",
        "quantity": "int",
        "discount": "decimal(4,2)",
    },
    "mall_customer": {
        "id": "bigint",
        "customer_id": "bigint",
        "name": "string",
        "gender": "string",
        "age": "int",
    },
    "customer_spend_score": {
        "customer_id": "bigint",
        "annual_income": "double",
        "spending_score": "double",
    },
    "rental_customer": {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
    },
    "rental": {
        "rental_id": "bigint",
        "inventory_id": "bigint",
        "customer_id": "bigint",
    },
    "inventory": {"inventory_id": "bigint", "film_id": "bigint"},
    "film": {"film_id": "bigint", "title": "string", "rental_rate": "decimal(4,2)"},
    "film_category": {"film_id": "bigint", "category_id": "bigint"},
    "category": {"category_id": "bigint", "name": "string"},
    "student": {
        "id": "bigint",
        "code": "string",
        "name": "string",
        "age": "int",
        "avatar": "string",
        "intro": "string",
    },
    "student_changes": {
        "change_id": "bigint",
        "op": "string",
        "student_id": "bigint",
        "code": "string",
        "name": "string",
        "age_text": "string",
        "avatar": "string",
        "intro": "string",
    },
    "retail_account": {
        "id": "bigint",
        "account_type": "string",
        "email": "string",
        "password_hash": "string",
    },
    "customer": {"c_custkey": "bigint", "c_name": "string", "c_nationkey": "int"},
    "orders": {"o_custkey": "bigint", "o_totalprice": "double"},
    "nation": {"n_nationkey": "int", "n_name": "string"},
}


def schema_of(table_name: str) -> str:
    """Return a table's required columns as a DDL string. The stored table may have additional columns."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_COLUMNS[table_name].items()
    )
