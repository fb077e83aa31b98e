"""Tests for the purchase reports and the jobs that publish them."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import MemoryWarehouse, assert_rows, create_business_table
from tillworks.plans.purchases import jobs
from tillworks.plans.purchases.reports import REPORTS, report
from tillworks.sources.releases import latest_release

PURCHASES = [
    ("I1", "C1", "Female", 30, "Toys", 3, Decimal(10), "Cash", "5/1/2022", "North"),
    ("I1", "C1", "Female", 30, "Toys", 3, Decimal(10), "Cash", "5/1/2022", "North"),
    ("I2", "C2", "female", 51, "", -1, Decimal("2.50"), None, "05/01/2023", "North"),
    ("I3", None, None, None, "Wrapping", 1, None, "Cash", "1/2/1500", None),
    ("I4", "C3", "Male", 50, None, 2, Decimal(7), "Voucher", "31/2/2023", "South"),
    ("I5", "C3", "Male", 50, "Toys", None, Decimal(1), "Cash", None, "South"),
]


@pytest.fixture
def warehouse(spark):
    purchases_df = create_business_table(spark, "purchasehistory", PURCHASES)
    return MemoryWarehouse(
        spark,
        {"purchasehistory": purchases_df, "narrow": purchases_df.drop("price", "age")},
    )


def test_quantity_affects_sales_but_not_spending(warehouse):
    purchases_df = warehouse.table("purchasehistory")
    assert_rows(
        report(purchases_df, "category_spending"),
        [("Toys", 21), ("", Decimal("2.5")), ("Wrapping", 0)],
    )
    assert_rows(report(purchases_df, "monthly_sales"), [(1, Decimal("57.5")), (2, 0)])
    assert_rows(
        report(purchases_df, "year_month_sales"),
        [(2022, 1, 60), (2023, 1, Decimal("-2.5")), (1500, 2, 0)],
    )


def test_published_reports_match_individual_reports(warehouse, output):
    release = jobs.publish_reports(warehouse, output, from_age=30, to_age=50)
    assert set(release.tables) == {*REPORTS, "invalid_dates"}
    for name in REPORTS:
        expected_df = report(warehouse.table("purchasehistory"), name, 30, 50)
        assert release[name].columns == expected_df.columns
        assert_rows(release[name], expected_df)
    assert_rows(release["age_distribution"], [(30, 2), (50, 2)])
    assert_rows(release["invalid_dates"], PURCHASES[4:])


def test_publishes_only_requested_reports(warehouse, output):
    assert set(
        jobs.publish_reports(warehouse, output, names=["mall_distribution"]).tables
    ) == {"mall_distribution"}
    with pytest.raises(ValueError, match="unknown report 'profit'"):
        jobs.publish_reports(warehouse, output, names=["profit"])


def test_rejects_table_with_missing_columns(warehouse, output):
    with pytest.raises(ValueError, match="narrow lacks the columns age, price"):
        jobs.publish_reports(warehouse, output, table="narrow")


def test_load_purchases_is_idempotent(spark, warehouse, output):
    jobs.load_purchases(warehouse, output)
    jobs.load_purchases(warehouse, output)
    release = latest_release(spark, output)
    loaded_df = release["purchases"].select("invoice_date", "sales_amount")
    assert_rows(
        loaded_df,
        [(date(2022, 1, 5), 30)] * 2
        + [(date(2023, 1, 5), Decimal("-2.5")), (date(1500, 2, 1), None)],
    )
    assert_rows(release["invalid_dates"], PURCHASES[4:])


def test_profile_table_supports_arbitrary_schemas(warehouse, output):
    release = jobs.profile_table(warehouse, output, "narrow")
    assert release["columns"].count() == 8
    assert_rows(
        release["statistics"].select("column_name", "count", "q50"),
        [("quantity", 5, 2.0)],
    )
    warehouse.content["texts"] = warehouse.read("narrow").drop("quantity")
    assert set(jobs.profile_table(warehouse, output, "texts").tables) == {"columns"}
