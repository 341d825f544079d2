"""Subcommands for incremental loads and table maintenance."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from dataclasses import fields
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.cli import options
from tillhouse.cli.options import add_command, get_database, get_lake
from tillhouse.datasets import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    LANDED_EVENTS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENT_FILE_LINES,
    PRODUCTS,
)
from tillhouse.functions.times import month_key
from tillhouse.incremental import (
    compaction,
    customers,
    deliveries,
    events,
    orders,
    payments,
    warehouse,
)
from tillhouse.incremental.sales import MonthlySalesFact
from tillhouse.shop import load, load_all, read_silver
from tillhouse.sources.files import ROWS_PER_FILE, read_extract
from tillhouse.sources.jdbc import KeyRanges
from tillhouse.sources.table import VersionedTable


def add_commands(subparsers) -> None:
    """Register the incremental load and maintenance subcommands."""
    add_command(
        subparsers, load_customers, options.connection, options.ranges, options.table
    )
    add_command(subparsers, build_customer_history, options.extracts, options.lake)
    add_command(subparsers, apply_order_changes, options.extracts, options.lake)
    add_command(subparsers, upsert_payments, options.extracts, options.lake)
    add_command(subparsers, load_sales, options.lake, _sales_table)
    add_command(subparsers, refresh_sales, options.extracts, options.lake, _sales_table)

    parser = add_command(
        subparsers,
        update_warehouse,
        options.extracts,
        options.lake,
        options.warehouse,
        options.result,
    )
    _add_landed_option(parser)

    parser = add_command(
        subparsers, gate_deliveries, options.extracts, options.lake, options.result
    )
    for field in fields(deliveries.DeliveryThresholds):
        flag = f"--max-{field.name.replace('_', '-')}"
        parser.add_argument(
            flag, dest=field.name, type=Fraction, default=field.default, metavar="SHARE"
        )

    parser = add_command(subparsers, load_events, options.extracts, options.table)
    _add_landed_option(parser)
    parser.add_argument(
        "--load-no",
        type=int,
        required=True,
        help="the number to stamp the added rows with",
    )

    parser = add_command(subparsers, compact, options.table, options.result)
    parser.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, metavar="ROWS"
    )
    parser.add_argument(
        "--by-month-of",
        metavar="COLUMN",
        help="the time by which to partition a plain Parquet folder",
    )

    add_command(subparsers, list_unused, options.table)


def load_customers(spark: SparkSession, args: Namespace) -> None:
    """Fetch the customers updated since the last run over JDBC, and upsert them."""
    source_df = get_database(args).read_in_ranges(
        spark, CUSTOMERS.name, CUSTOMERS.key, KeyRanges(args.ranges)
    )
    customers.load_changed_customers(source_df, args.table)


def build_customer_history(spark: SparkSession, args: Namespace) -> None:
    """Build the Gold customer history table from the change log."""
    customers.build_customer_history(
        load(spark, args.extracts, CUSTOMER_CHANGES), get_lake(args)
    )


def apply_order_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge the order change log into the Silver orders table."""
    orders.apply_order_changes(
        load(spark, args.extracts, ORDER_CHANGES), get_lake(args)
    )


def upsert_payments(spark: SparkSession, args: Namespace) -> None:
    """Upsert records from incremental payment files into the Silver payments table."""
    payments.upsert_payment_files(
        read_extract(spark, args.extracts, PAYMENT_FILE_LINES), get_lake(args)
    )


def load_sales(spark: SparkSession, args: Namespace) -> None:
    """Load sales for new Silver orders into a sales fact table partitioned by month."""
    input_dfs = (
        read_silver(spark, get_lake(args), dataset)
        for dataset in (ORDER_ITEMS, ORDERS, PRODUCTS)
    )
    _get_sales_fact(spark, args).load(*input_dfs)


def refresh_sales(spark: SparkSession, args: Namespace) -> None:
    """Apply the order change log to a sales fact table partitioned by month."""
    input_dfs = (
        read_silver(spark, get_lake(args), dataset)
        for dataset in (ORDER_ITEMS, PRODUCTS)
    )
    _get_sales_fact(spark, args).refresh(
        load(spark, args.extracts, ORDER_CHANGES), *input_dfs
    )


def update_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge change logs, payment files and newly landed events into Silver, Gold and the SQL tables."""
    changes = warehouse.ChangeBatch(
        *load_all(spark, args.extracts, CUSTOMER_CHANGES, ORDER_CHANGES),
        read_extract(spark, args.extracts, PAYMENT_FILE_LINES),
        read_extract(spark, args.extracts, LANDED_EVENTS).filter(
            col("landed_on").between(*args.landed)
        ),
    )
    warehouse.update_warehouse(spark, get_lake(args), changes, args.database)
    return warehouse.compute_monthly_metrics(spark, args.database)


def gate_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate daily web event deliveries, publish those that pass and quarantine the rest."""
    thresholds = deliveries.DeliveryThresholds(
        *(getattr(args, field.name) for field in fields(deliveries.DeliveryThresholds))
    )
    return deliveries.validate_and_publish_deliveries(
        read_extract(spark, args.extracts, LANDED_EVENTS), get_lake(args), thresholds
    )


def load_events(spark: SparkSession, args: Namespace) -> None:
    """Append new events from a landing date range to an events fact table partitioned by month."""
    landed_df = load(spark, args.extracts, LANDED_EVENTS).filter(
        col("landed_on").between(*args.landed)
    )
    events.append_new_events(landed_df, args.table, args.load_no)


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the small files that incremental loads have added to a table."""
    table = VersionedTable(spark, args.table, "month_key" if args.by_month_of else None)
    if table.partition_by is None:
        raise SystemExit(
            f"{args.table} has no partitions yet; name a time column with --by-month-of"
        )
    compaction.compact(
        table,
        month_key(args.by_month_of) if table.is_plain else None,
        args.rows_per_file,
    )
    return table.file_counts()


def list_unused(spark: SparkSession, args: Namespace) -> None:
    """List the files and folders no longer referenced by a table's current version, without deleting them."""
    for folder in VersionedTable(spark, args.table).unused_folders():
        print(folder)


def _add_landed_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landed",
        type=date.fromisoformat,
        required=True,
        nargs=2,
        metavar=("FIRST_DAY", "LAST_DAY"),
    )


def _sales_table(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table",
        metavar="PATH",
        help="by default the Gold fact, with its date dimension",
    )


def _get_sales_fact(spark: SparkSession, args: Namespace) -> MonthlySalesFact:
    return (
        MonthlySalesFact(spark, args.table)
        if args.table
        else MonthlySalesFact.in_gold(spark, get_lake(args))
    )
