"""The eleven purchase reports and the date helpers used by the two date-based reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import grouping, lit, month, year

from tillworks.functions.dates import is_date, parse_date, extract_year_month
from tillworks.functions.money import sales_amount, total

# Categorical columns used to group purchases.
DIMENSIONS = ("gender", "category", "payment_method", "shopping_mall")

# Every report can be rolled up from one of these grouping sets. The sets are disjoint,
# so subtotals from the other sets have null keys and are filtered out of the report.
_SHOPPER_GRAIN = ("age", "gender", "category")
_PAYMENT_MALL_GRAIN = ("payment_method", "shopping_mall")
_DATE_GRAIN = ("invoice_date",)

UNDATED = "undated"


@dataclass(frozen=True)
class Report:
    """Report definition: a ``measure`` summed by ``keys``, which derive from the ``grain`` columns."""

    keys: tuple[str, ...]
    measure: str
    grain: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The report's output columns."""
        return [*self.keys, self.measure]

    @property
    def dated(self) -> bool:
        """Whether the report is date-based and therefore excludes purchases with an invalid date."""
        return self.grain == _DATE_GRAIN


# "Spending" sums the unit price alone, whereas "sales" multiplies it by the quantity.
REPORTS = {
    "gender_distribution": Report(("gender",), "count", _SHOPPER_GRAIN),
    "age_distribution": Report(("age",), "count", _SHOPPER_GRAIN),
    "category_distribution": Report(("category",), "count", _SHOPPER_GRAIN),
    "category_spending": Report(("category",), "price", _SHOPPER_GRAIN),
    "gender_category_counts": Report(("gender", "category"), "count", _SHOPPER_GRAIN),
    "payment_distribution": Report(("payment_method",), "count", _PAYMENT_MALL_GRAIN),
    "mall_distribution": Report(("shopping_mall",), "count", _PAYMENT_MALL_GRAIN),
    "gender_category_spending": Report(("gender", "category"), "price", _SHOPPER_GRAIN),
    "age_gender_frequency": Report(("age", "gender"), "count", _SHOPPER_GRAIN),
    "monthly_sales": Report(("month",), "sales_amount", _DATE_GRAIN),
    "year_month_sales": Report(("year", "month"), "sales_amount", _DATE_GRAIN),
}


def with_sales_amount(purchases: DataFrame) -> DataFrame:
    """Add each purchase's ``sales_amount``."""
    return purchases.withColumn("sales_amount", sales_amount())


def with_parsed_date(purchases: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``invoice_date`` as a date and add its ``year`` and ``month``, all null if it is invalid."""
    parsed_df = purchases.withColumn("invoice_date", parse_date("invoice_date", strict))
    return parsed_df.withColumns(
        {"year": year("invoice_date"), "month": month("invoice_date")}
    )


def invalid_dates(purchases: DataFrame) -> DataFrame:
    """Return the purchases with a missing or invalid date, unchanged."""
    return purchases.filter(~is_date("invoice_date"))


def report(
    purchases: DataFrame,
    name: str,
    from_age: int | None = None,
    to_age: int | None = None,
) -> DataFrame:
    """Compute one of ``REPORTS`` on batch or streaming data. The age bounds apply to ``age_distribution`` only."""
    definition = _get_report_definition(name)
    filtered_df = _with_date_parts(_with_measures(purchases)).filter(
        _report_filter(name, from_age, to_age)
    )
    return filtered_df.groupBy(*definition.keys).agg(
        total(definition.measure).alias(definition.measure)
    )


def build_reports(
    purchases: DataFrame,
    names: Sequence[str],
    from_age: int | None = None,
    to_age: int | None = None,
) -> DataFrame:
    """Compute several ``REPORTS`` in a single scan, parsing each distinct date only once.

    The ``report`` column identifies each row's report; only that report's ``columns`` apply to the row. If a
    date-based report excludes any purchases, the result includes one extra marker row labelled ``UNDATED``.
    """
    definitions = {name: _get_report_definition(name) for name in names}
    grains = list(
        dict.fromkeys(definition.grain for definition in definitions.values())
    )
    keys = list(
        dict.fromkeys(
            key for definition in definitions.values() for key in definition.keys
        )
    )
    measures = list(
        dict.fromkeys(definition.measure for definition in definitions.values())
    )
    agg_exprs = [total(measure).alias(measure) for measure in measures]

    def build_group_expr(name: str) -> str:
        key_fields = ", ".join(
            key if key in definitions[name].keys else f"NULL AS {key}" for key in keys
        )
        return f"if({_report_filter(name, from_age, to_age)}, struct('{name}' AS report, {key_fields}), NULL)"

    grouped = _with_measures(purchases).groupingSets(grains, *chain(*grains))
    group_exprs = [*map(build_group_expr, definitions)]
    if _DATE_GRAIN in grains:
        subtotals = _with_date_parts(
            grouped.agg(*agg_exprs, (grouping("invoice_date") == 0).alias("by_day"))
        )
        null_key_fields = ", ".join(f"NULL AS {key}" for key in keys)
        group_exprs.append(
            f"if(by_day AND NOT validly_dated, struct('{UNDATED}' AS report, {null_key_fields}), NULL)"
        )
    else:
        subtotals = grouped.agg(*agg_exprs)
    explode_expr = f"inline(array_compact(array({', '.join(group_exprs)})))"
    return (
        subtotals.selectExpr(explode_expr, *measures)
        .groupBy("report", *keys)
        .agg(*agg_exprs)
    )


def _get_report_definition(name: str) -> Report:
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
    return REPORTS[name]


def _with_measures(purchases: DataFrame) -> DataFrame:
    return with_sales_amount(purchases).withColumn("count", lit(1))


def _with_date_parts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"validly_dated": is_date("invoice_date"), **extract_year_month("invoice_date")}
    )


def _report_filter(name: str, from_age: int | None, to_age: int | None) -> str:
    """Build the SQL predicate that selects a report's input rows."""
    definition = REPORTS[name]
    conditions = (
        ["validly_dated"]
        if definition.dated
        else [f"{key} IS NOT NULL" for key in definition.keys]
    )
    if name == "age_distribution":
        conditions += [
            f"age {op} {age:d}"
            for op, age in ((">=", from_age), ("<=", to_age))
            if age is not None
        ]
    return " AND ".join(conditions)
