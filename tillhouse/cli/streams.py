"""Subcommands for Structured Streaming jobs that read from file sources."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli import options
from tillhouse.cli.options import add_command, get_lake
from tillhouse.datasets import (
    CUSTOMER_CHANGES,
    LANDED_EVENTS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    WEB_EVENTS,
    Dataset,
)
from tillhouse.shop import read_silver
from tillhouse.streaming import counts, customers, events, payment_match, visits
from tillhouse.streaming.runner import PartitionGranularity, await_all, read_file_stream

_PERIODS = {period.name.lower(): period for period in PartitionGranularity}


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    add_command(subparsers, stream_ingest, _arrivals, options.lake)
    add_command(
        subparsers, stream_category_activity, _arrivals, options.lake, options.table
    )
    add_command(subparsers, stream_visits, _arrivals, _period, options.table)
    add_command(subparsers, stream_customers, _arrivals, options.table)
    add_command(subparsers, stream_dedup, _arrivals, options.table)

    parser = add_command(subparsers, stream_hourly_counts, _arrivals, options.table)
    parser.add_argument(
        "--too-late",
        required=True,
        metavar="PATH",
        help="folder for events that are too late",
    )

    parser = add_command(
        subparsers, stream_payment_match, _arrivals, _period, options.table
    )
    parser.add_argument(
        "--payments",
        required=True,
        metavar="PATH",
        help="folder in which payment files arrive",
    )


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the web event stream into the Silver and rejected zones."""
    await_all(
        *events.start_event_ingest(
            _read_stream(spark, args, WEB_EVENTS), get_lake(args), args.every
        )
    )


def stream_dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the web event stream by event ID."""
    await_all(
        events.start_event_dedup(
            _read_stream(spark, args, WEB_EVENTS), args.table, args.every
        )
    )


def stream_hourly_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly web event counts, routing events more than three days late to a separate output."""
    stream = _read_stream(spark, args, LANDED_EVENTS)
    await_all(
        counts.start_hourly_counts(stream, args.table, args.too_late, every=args.every)
    )


def stream_category_activity(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily web event counts per category, looked up in the Silver products table."""
    products_df = read_silver(spark, get_lake(args), PRODUCTS)
    await_all(
        counts.start_category_activity(
            _read_stream(spark, args, WEB_EVENTS), products_df, args.table, args.every
        )
    )


def stream_visits(spark: SparkSession, args: Namespace) -> None:
    """Sessionize the web event stream into customer visits."""
    stream = _read_stream(spark, args, WEB_EVENTS)
    await_all(
        visits.start_customer_visits(
            stream, args.table, period=_PERIODS[args.period], every=args.every
        )
    )


def stream_payment_match(spark: SparkSession, args: Namespace) -> None:
    """Match the order stream against the payment stream."""
    order_stream = _read_stream(spark, args, ORDERS)
    payment_stream = read_file_stream(spark, args.payments, PAYMENTS, args.format)
    await_all(
        payment_match.start_payment_match(
            order_stream, payment_stream, args.table, _PERIODS[args.period], args.every
        )
    )


def stream_customers(spark: SparkSession, args: Namespace) -> None:
    """Apply the change log stream to the customer dimension."""
    await_all(
        customers.start_customer_dimension(
            _read_stream(spark, args, CUSTOMER_CHANGES), args.table, args.every
        )
    )


def _arrivals(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--arrivals",
        required=True,
        metavar="PATH",
        help="folder in which the files arrive",
    )
    parser.add_argument("--format", choices=("avro", "parquet"), default="avro")
    parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '1 minute'"
    )


def _period(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--period",
        choices=_PERIODS,
        default="day",
        help="the span that a batch rewrites; fixed for the table's life",
    )


def _read_stream(spark: SparkSession, args: Namespace, dataset: Dataset) -> DataFrame:
    return read_file_stream(spark, args.arrivals, dataset, args.format)
