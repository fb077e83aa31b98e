"""Tests that streaming jobs match their batch equivalents after a restart and a replayed micro-batch."""

import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tests.deliveries import as_delimited
from tests.support import assert_rows
from tillworks.operators.grouping import dimension_counts
from tillworks.plans.pricing.models import fit_price_model
from tillworks.plans.purchases.reports import DIMENSIONS, invalid_dates, report
from tillworks.plans.rentals.activity import RentalTables, customer_features
from tillworks.plans.segments.demographics import is_complete, profiles
from tillworks.plans.segments.queries import DEMOGRAPHIC_SEGMENTS
from tillworks.plans.transactions import orders
from tillworks.session import create_local_dataframe
from tillworks.sources.warehouse import ParquetWarehouse
from tillworks.streaming import customers, sales
from tillworks.streaming.arrivals import watch_folder, watch_table
from tillworks.streaming.keyed import TOMBSTONE_COLUMN, KeyedTable
from tillworks.streaming.outputs import StreamOutput


def delete_last_commit(output):
    """Delete each checkpoint's last commit to simulate a crash between writing and committing a micro-batch."""
    for commits_dir in Path(output).glob("_checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def warehouse(spark, small_data_dir):
    return ParquetWarehouse(spark, small_data_dir)


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return tmp_path / "arrivals"


@pytest.fixture
def stream_through(spark, small_data_dir, arrivals, output):
    """Stream a table through a job in three random micro-batches, simulating a crash after the second."""

    def run(table_name, job, **job_kwargs):
        table = pq.read_table(f"{small_data_dir}/{table_name}.parquet")
        splits = np.array_split(np.random.default_rng(0).permutation(len(table)), 3)
        for batch_ids in ([0, 1], [2]):
            delete_last_commit(output)
            for batch_id in batch_ids:
                pq.write_table(
                    table.take(splits[batch_id]), arrivals / f"{batch_id}.parquet"
                )
            sinks = StreamOutput(spark, output)
            job(
                watch_table(spark, str(arrivals), table_name, files_per_batch=1),
                output=sinks,
                **job_kwargs,
            )
            sinks.wait()
        return StreamOutput(spark, output)

    return run


def test_monthly_sales(stream_through, warehouse):
    result = stream_through("purchasehistory", sales.track_monthly_sales)
    assert_rows(
        result.read("year_month_sales"),
        report(warehouse.table("purchasehistory"), "year_month_sales"),
    )
    assert_rows(
        result.read("invalid_dates"), invalid_dates(warehouse.table("purchasehistory"))
    )


def test_purchase_counts(stream_through, warehouse):
    result = stream_through("purchasehistory", sales.track_purchase_counts)
    assert_rows(
        result.read("counts"),
        dimension_counts(warehouse.table("purchasehistory"), DIMENSIONS),
    )


def test_price_scoring(spark, stream_through, warehouse, tmp_path):
    purchases_df = warehouse.table("purchasehistory")
    model = fit_price_model(purchases_df)
    model.save(spark, str(tmp_path / "model"))
    result = stream_through(
        "purchasehistory", sales.score_purchases, model_path=str(tmp_path / "model")
    )
    assert_rows(
        result.read("scored"),
        purchases_df.select("invoice_no", "price", model.prediction()),
    )


def test_top_products(stream_through, warehouse):
    result = stream_through("sales_transactions", sales.track_top_products)
    totals_df = orders.product_totals(warehouse.table("sales_transactions"))
    assert_rows(result.read("products"), orders.top_products_by_total(totals_df, 3))


def test_orders_within_range(stream_through, warehouse):
    result = stream_through(
        "sales_transactions", sales.track_orders_within_range, low=500, high=1000
    )
    assert_rows(
        result.read("orders"),
        orders.orders_within_range(warehouse.table("sales_transactions"), 500, 1000),
    )


def test_customer_features(stream_through, warehouse):
    result = stream_through(
        "rental", customers.track_customer_features, warehouse=warehouse
    )
    assert_rows(
        result.read("features"),
        customer_features(RentalTables.load(warehouse)).drop("customer_name"),
    )


def test_segment_assignment(stream_through, warehouse):
    result = stream_through(
        "customer_spend_score",
        customers.assign_segments,
        warehouse=warehouse,
        centroids=DEMOGRAPHIC_SEGMENTS,
    )
    profiles_df = profiles(
        *warehouse.tables("mall_customer", "customer_spend_score"), "left"
    )
    assert_rows(
        result.read("members"),
        DEMOGRAPHIC_SEGMENTS.assign(profiles_df.filter(is_complete())),
    )
    assert_rows(
        result.read("set_aside").drop("reason"), profiles_df.filter(~is_complete())
    )


def test_each_csv_path_is_ingested_exactly_once(spark, arrivals, output):
    content = as_delimited(
        [(1, 2, 3, 4, 0), (1, 2, 3, "four", 0), (1, 2, 3, 4, 0, "rush")]
    )
    for file_names in (["a.csv", "b.csv"], ["c.csv", "d.tmp"]):
        delete_last_commit(output)
        for name in file_names:
            (arrivals / name).write_bytes(content)
        sinks = StreamOutput(spark, output)
        sales.ingest_csv_files(
            watch_folder(spark, str(arrivals), files_per_batch=1), sinks
        )
        sinks.wait()
    assert_rows(
        sinks.read("lines"),
        [(name, 1, 2, 3, 4, 0) for name in ("a.csv", "b.csv", "c.csv")],
    )
    assert sinks.read("rejected").count() == 6


def test_output_tables_exist_before_first_batch(spark, arrivals, output):
    sinks = StreamOutput(spark, output)
    sales.track_monthly_sales(
        watch_table(spark, str(arrivals), "purchasehistory"), sinks
    )
    sinks.wait()
    assert sinks.read("year_month_sales").columns == ["year", "month", "sales_amount"]
    assert (
        sinks.read("year_month_sales").count()
        == sinks.read("invalid_dates").count()
        == 0
    )


def test_job_with_trigger_interval_keeps_running(spark, arrivals, output):
    sinks = StreamOutput(spark, output, interval="100 milliseconds")
    sales.ingest_csv_files(watch_folder(spark, str(arrivals)), sinks)
    try:
        (arrivals / "late.tmp").write_bytes(as_delimited([(1, 2, 3, 4, 0)]))
        time.sleep(0.5)
        (arrivals / "late.tmp").rename(arrivals / "late.csv")
        for query in sinks.queries:
            query.processAllAvailable()
        assert sinks.read("lines").count() == 1
    finally:
        sinks.stop()
    assert not spark.streams.active


def test_query_failure_stops_all_queries(spark, arrivals, output):
    (arrivals / "a.csv").write_bytes(b"anything")
    files_df = watch_folder(spark, str(arrivals)).files(["csv"])
    sinks = StreamOutput(spark, output, interval="1 second")
    sinks.append("fine", files_df)
    sinks.append("failing", files_df.filter(raise_error("file_path").isNull()))
    with pytest.raises(StreamingQueryException):
        sinks.wait()
    assert not spark.streams.active


def test_compaction_preserves_keyed_table_contents(spark, output):
    table = KeyedTable(spark, output, compact_every=2)
    expected = {1: "stored", 2: "stored"}
    table.create(
        ["id"], create_local_dataframe(spark, expected.items(), "id int, text string")
    )
    for key, text in [(2, "changed"), (3, "added"), (1, None), (3, None), (1, "back")]:
        table.upsert(
            create_local_dataframe(
                spark,
                [(key, text, text is None)],
                f"id int, text string, {TOMBSTONE_COLUMN} boolean",
            )
        )
        expected[key] = text
        assert_rows(table.read(), [row for row in expected.items() if row[1]])
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
