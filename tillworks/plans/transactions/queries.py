"""Predefined queries on stored order lines and on the drop folder packed in ``source_files``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, get

from tillworks.operators import browsing
from tillworks.operators.browsing import decimals_as_doubles
from tillworks.plans.transactions import orders
from tillworks.plans.transactions.orders import ORDER_LINE_SCHEMA
from tillworks.sources import records
from tillworks.sources.folders import DropFolder, open_folder
from tillworks.sources.scratch import scratch_path
from tillworks.sources.warehouse import ParquetWarehouse, load_table

LOW, HIGH = Decimal(500), Decimal(1000)


def nested_field(
    spark: SparkSession, data_dir: str, index: int = 1, field: str = "order_id"
) -> DataFrame:
    """Return each XML document's record count and one field of the record at the zero-based ``index``."""
    documents = records.accepted(
        records.read_xml_elements(
            _open_transactions_folder(spark, data_dir), ORDER_LINE_SCHEMA
        )
    )
    return documents.select(
        "file_path",
        array_size("records").alias("record_count"),
        get("records", index)[field].alias(field),
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file, to identify files with unexpected non-numeric values."""
    lines = records.accepted(
        records.read_delimited(
            _open_transactions_folder(spark, data_dir), ORDER_LINE_SCHEMA
        )
    )
    return records.infer_types(lines, ORDER_LINE_SCHEMA)


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion of all formats and count accepted and rejected records per file, including empty files."""
    folder = _open_transactions_folder(spark, data_dir)
    return records.validation_summary_by_file(folder, orders.read_typed_records(folder))


def net_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored order line with its net amount after discount."""
    return decimals_as_doubles(
        orders.with_net_amount(_load_order_lines(spark, data_dir))
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and net total of each stored order."""
    return decimals_as_doubles(orders.order_totals(_load_order_lines(spark, data_dir)))


def order_lines_within_range(
    spark: SparkSession, data_dir: str, low: Decimal = LOW, high: Decimal = HIGH
) -> DataFrame:
    """Return all lines of stored orders whose net total is within the inclusive bounds."""
    return decimals_as_doubles(
        orders.lines_of_orders_within_range(
            _load_order_lines(spark, data_dir), low, high
        )
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct order and product id pairs in the stored order lines."""
    return browsing.distinct_values(
        _load_order_lines(spark, data_dir), ["order_id", "product_id"]
    )


def _load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sales_transactions")


def _open_transactions_folder(spark: SparkSession, data_dir: str) -> DropFolder:
    return open_folder(spark, f"{data_dir}/source_files.parquet").under("transactions")
