"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tillworks.plans.accounts import jobs as accounts
from tillworks.plans.pricing import jobs as pricing
from tillworks.plans.purchases import jobs as purchases
from tillworks.plans.rentals import jobs as rentals
from tillworks.plans.segments import jobs as segments
from tillworks.plans.students import jobs as students
from tillworks.plans.transactions import jobs as transactions
from tillworks.session import build_session
from tillworks.sources.database import Database
from tillworks.sources.folders import open_folder
from tillworks.sources.warehouse import (
    CatalogWarehouse,
    ParquetWarehouse,
    OverlayWarehouse,
    Warehouse,
)
from tillworks.streaming import customers, sales
from tillworks.streaming.arrivals import watch_folder, watch_table
from tillworks.streaming.outputs import StreamOutput

BATCH_JOBS = (
    purchases.publish_reports,
    purchases.load_purchases,
    purchases.profile_table,
    pricing.learn_purchase_codes,
    pricing.correlate_purchases,
    pricing.train_price_models,
    pricing.train_purchase_model,
    pricing.score_table,
    transactions.extract_text,
    transactions.extract_xml_elements,
    transactions.load_workbooks,
    transactions.load_order_files,
    transactions.list_rejected_records,
    transactions.load_workbook_cells,
    transactions.load_csv_export,
    transactions.extract_json_lines,
    transactions.find_top_products,
    transactions.find_orders_within_range,
    transactions.merge_order_files,
    rentals.rank_renters,
    rentals.list_film_renters,
    rentals.list_category_renters,
    segments.segment_demographics,
    segments.choose_segment_count,
    segments.export_segments,
    segments.refine_segments,
    segments.segment_renters,
    segments.segment_shoppers,
    students.paginate_table,
    students.apply_change_log,
    students.insert_students,
    students.update_students,
    students.rename_students,
    students.delete_students,
    students.attach_avatars,
    students.enrol_in_database,
    accounts.resolve_accounts,
    accounts.find_top_customers,
)

# Maps each streaming job to its source table, or to None if it reads from a drop folder.
STREAMING_JOBS = {
    sales.track_monthly_sales: "purchasehistory",
    sales.track_purchase_counts: "purchasehistory",
    sales.score_purchases: "purchasehistory",
    sales.ingest_csv_files: None,
    sales.track_top_products: "sales_transactions",
    sales.track_orders_within_range: "sales_transactions",
    customers.track_customer_features: "rental",
    customers.assign_segments: "customer_spend_score",
    customers.track_students: "student_changes",
}

# argparse options for each type annotation. Unlisted types are parsed as strings.
ARGPARSE_OPTIONS_BY_TYPE: dict[str, dict[str, Any]] = {
    "int": {"type": int},
    "float": {"type": float},
    "Decimal": {"type": Decimal},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[Sequence[str]]": {
        "nargs": "+",
        "metavar": "A,B",
        "type": lambda text: text.split(","),
    },
    "Sequence[Sequence[float]]": {
        "nargs": "+",
        "metavar": "X,Y",
        "type": lambda text: [float(number) for number in text.split(",")],
    },
    "Warehouse": {
        "help": "a folder of Parquet tables, catalog:NAMESPACE, or a .json file of JDBC options"
    },
    "Database": {"help": "a .json file of JDBC options"},
    "DropFolder": {
        "help": "a folder of delivered files, or such a folder packed into a .parquet table"
    },
    "Centroids": {"help": "the output folder of a segmentation job"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Retail and customer analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*BATCH_JOBS, *STREAMING_JOBS):
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        parameters = [
            parameter
            for name, parameter in inspect.signature(job).parameters.items()
            if name != "spark"
        ]
        if job in STREAMING_JOBS:
            subparser.add_argument(
                "--arrivals", required=True, help="the folder to watch"
            )
            subparser.add_argument(
                "--interval", help='such as "1 minute"; without it, end when caught up'
            )
            parameters = parameters[1:]
        else:
            subparser.add_argument(
                "--views-in",
                help="a catalog namespace in which views name the current tables",
            )
        for parameter in parameters:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                **ARGPARSE_OPTIONS_BY_TYPE.get(
                    parameter.annotation.removesuffix(" | None"), {}
                ),
            )
            if parameter.name == "warehouse":
                subparser.add_argument(
                    "--revised-in",
                    help="an output folder whose tables replace the warehouse's",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Batch jobs print a JSON summary of the published release."""
    job_kwargs = vars(build_parser().parse_args(argv))
    job = job_kwargs.pop("job")
    spark = SparkSession.getActiveSession() or build_session(
        f"tillworks {job.__name__}"
    )
    loaders = {
        "warehouse": _open_warehouse,
        "database": _open_database,
        "folder": open_folder,
        "centroids": segments.stored_centroids,
    }
    job_kwargs.update(
        {
            name: loader(spark, job_kwargs[name])
            for name, loader in loaders.items()
            if name in job_kwargs
        }
    )
    if overlay_dir := job_kwargs.pop("revised_in", None):
        job_kwargs["warehouse"] = OverlayWarehouse(
            spark, job_kwargs["warehouse"], overlay_dir
        )
    if job in STREAMING_JOBS:
        _run_stream(spark, job, **job_kwargs)
    else:
        namespace = job_kwargs.pop("views_in")
        release = job(
            **job_kwargs,
            **(
                {"spark": spark} if "spark" in inspect.signature(job).parameters else {}
            ),
        )
        if namespace:
            release.create_views(namespace)
        print(
            json.dumps(
                {
                    "release": release.path,
                    "tables": sorted(release.tables),
                    "report": release.report,
                }
            )
        )


def _run_stream(
    spark: SparkSession,
    job: Callable,
    arrivals: str,
    interval: str | None,
    output: str,
    **job_kwargs: Any,
) -> None:
    table_name = STREAMING_JOBS[job]
    source = (
        watch_table(spark, arrivals, table_name)
        if table_name
        else watch_folder(spark, arrivals)
    )
    sinks = StreamOutput(spark, output, interval)
    job(source, output=sinks, **job_kwargs)
    sinks.wait()


def _open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    if location.startswith("catalog:"):
        return CatalogWarehouse(spark, location.removeprefix("catalog:"))
    return (
        _open_database(spark, location)
        if location.endswith(".json")
        else ParquetWarehouse(spark, location)
    )


def _open_database(spark: SparkSession, options_file: str) -> Database:
    # Read JDBC options from a file to keep the password out of shell history and the process list.
    return Database(spark, json.loads(Path(options_file).read_text()))
