"""Feature engineering for the price models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from tillworks.functions.dates import date_pieces, is_date, extract_year_month
from tillworks.operators.encoding import encode_known_value, encode
from tillworks.operators.scaling import compute_moments
from tillworks.operators.splitting import train_test_split
from tillworks.plans.purchases.reports import DIMENSIONS

# Categorical values supported by the models, in encoding order.
LABELS = {
    "gender": ["Female", "Male"],
    "payment_method": ["Cash", "Credit Card", "Debit Card"],
}

PERIODS = ("month", "year")
SHOPPER_FEATURES = ("gender", "age")
ALL_FEATURES = ("gender", "age", "payment_method")


def is_valid_purchase(required_columns: Iterable[str] = ()) -> Column:
    """Check that age, price and ``required_columns`` are non-null, and that gender and payment method are known."""
    is_valid = reduce(
        and_,
        (
            isnotnull(name)
            for name in dict.fromkeys(["age", "price", *required_columns])
        ),
    )
    for column, labels in LABELS.items():
        is_valid &= isnotnull(column) & col(column).isin(labels)
    return is_valid


def with_date_parts(df: DataFrame, columns: Sequence[str] = PERIODS) -> DataFrame:
    """Derive ``month`` and ``year`` if they are listed in ``columns`` but missing from ``df``.

    Uses the second and third parts of ``invoice_date``, or null unless they are 1-4 digits. The date is not validated.
    """
    parts = date_pieces("invoice_date")
    derived = {
        name: parts[name]
        for name in PERIODS
        if name in columns and name not in df.columns
    }
    return df.withColumns(
        {
            name: when(part.rlike(r"^[0-9]{1,4}\z"), part).cast("int")
            for name, part in derived.items()
        }
    )


def columns_to_encode(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the string ``columns`` that need a fitted label encoding because ``LABELS`` does not define one."""
    return [
        name
        for name, dtype in df.dtypes
        if name in columns and dtype == "string" and name not in LABELS
    ]


def split_by_year(purchases: DataFrame, first_test_year: int) -> DataFrame:
    """Keep valid purchases with valid dates and add ``split``: ``train`` before ``first_test_year``, else ``test``."""
    year = extract_year_month("invoice_date")["year"]
    valid_df = purchases.filter(is_valid_purchase() & is_date("invoice_date"))
    return valid_df.withColumn(
        "split", when(year >= first_test_year, "test").otherwise("train")
    )


def split_at_random(
    purchases: DataFrame, features: Sequence[str], test_share: float, seed: int
) -> DataFrame:
    """Return the invoice number, features and price of valid purchases, with a random ``split`` column."""
    columns = dict.fromkeys(["invoice_no", *ALL_FEATURES, *features, "price"])
    return train_test_split(
        purchases.filter(is_valid_purchase(features)).select(*columns), test_share, seed
    )


def standardize_features(split_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Label-encode and standardize the features of all rows, using training set statistics."""
    encoded = split_df.withColumns(
        {
            name: encode_known_value(name, LABELS[name])
            for name in features
            if name in LABELS
        }
    )
    moments = compute_moments(encoded.filter("split = 'train'"), features)
    return encoded.withColumns(
        {name: moments.scale(name).apply(name) for name in features}
    )


def build_feature_table(
    purchases: DataFrame, codes: DataFrame, numeric_calendar: bool = False
) -> DataFrame:
    """Drop identifiers, label-encode categorical columns and replace the date with ``month`` and ``year``.

    Unless ``numeric_calendar`` is set, both date parts remain unvalidated strings and are excluded from correlations.
    """
    parts = date_pieces("invoice_date")
    date_columns = {
        name: parts[name].try_cast("int" if numeric_calendar else "string")
        for name in ("month", "year")
    }
    features_df = purchases.withColumns(date_columns).drop(
        "invoice_no", "customer_id", "invoice_date"
    )
    return encode(features_df, codes, DIMENSIONS)
