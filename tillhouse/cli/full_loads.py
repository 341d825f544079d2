"""Subcommands for full loads of the warehouse."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli import options
from tillhouse.cli.options import add_command, get_database, get_gold_tables, get_lake
from tillhouse.datasets import DATABASE_DATASETS, FILE_DATASETS
from tillhouse.jobs import (
    database_ingest,
    end_to_end,
    erasure,
    file_ingest,
    gold,
    landing,
    warehouse,
)
from tillhouse.operators.frames import literal_table
from tillhouse.sources.files import ROWS_PER_FILE, read_extracts
from tillhouse.sources.jdbc import KeyRanges
from tillhouse.sources.lake import Lake
from tillhouse.sources.landed import read_landing_files

_FILE_DATASETS_BY_NAME = {dataset.name: dataset for dataset in FILE_DATASETS}


def add_commands(subparsers) -> None:
    """Register the full-load subcommands."""
    parser = add_command(
        subparsers, land, options.extracts, options.lake, options.result
    )
    parser.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, metavar="ROWS"
    )

    add_command(subparsers, describe_landing, options.lake, options.result)

    parser = add_command(subparsers, preview, options.lake)
    parser.add_argument("dataset", choices=_FILE_DATASETS_BY_NAME)
    parser.add_argument("--rows", type=int, default=landing.PREVIEW_ROWS)

    parser = add_command(subparsers, ingest_files, options.lake, options.result)
    parser.add_argument(
        "--with-reasons",
        action="store_true",
        help="list the broken rules in each rejected row",
    )

    parser = add_command(subparsers, ingest_folder, options.lake, options.result)
    parser.add_argument("dataset", choices=_FILE_DATASETS_BY_NAME)
    parser.add_argument(
        "folder", help="the dataset's files, wherever their senders put them"
    )

    add_command(
        subparsers,
        ingest_database,
        options.connection,
        options.ranges,
        options.lake,
        options.result,
    )

    parser = add_command(
        subparsers,
        ingest_large_tables,
        options.connection,
        options.lake,
        options.result,
    )
    for dataset, key_ranges in database_ingest.LARGE_TABLES.items():
        prefix = f"--{dataset.name.replace('_', '-')}"
        parser.add_argument(
            f"{prefix}-ranges", type=int, default=key_ranges.count, metavar="COUNT"
        )
        parser.add_argument(
            f"{prefix}-bounds",
            type=int,
            default=(),
            nargs=2,
            metavar=("LOWER", "UPPER"),
            help="split these keys evenly instead of asking the database for ranges of equal size",
        )

    parser = add_command(
        subparsers,
        build_gold,
        options.lake,
        options.gold_tables,
        _by_date,
        options.result,
    )
    parser.add_argument(
        "--rebuild", action="store_true", help="also replace tables that are up to date"
    )

    add_command(
        subparsers,
        register,
        options.lake,
        options.gold_tables,
        options.warehouse,
        options.result,
    )

    parser = add_command(
        subparsers,
        run_all,
        options.extracts,
        options.lake,
        _by_date,
        options.warehouse,
        options.result,
    )
    options.connection(parser, required=False)
    options.ranges(parser)

    parser = add_command(
        subparsers, erase_customers, options.lake, options.warehouse, options.result
    )
    parser.add_argument(
        "--successor", required=True, metavar="PATH", help="root of the lake to write"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--customers",
        metavar="PATH",
        help="Parquet table of the customer_id values to erase",
    )
    source_group.add_argument(
        "--change-log",
        metavar="PATH",
        help="Parquet log whose deleted accounts are to be erased",
    )


def land(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land raw payments, shipments and web events as CSV and Avro files."""
    landing.land_sources(
        spark,
        read_extracts(spark, args.extracts, FILE_DATASETS),
        get_lake(args),
        args.rows_per_file,
    )
    return landing.audit_landing(spark, get_lake(args))


def describe_landing(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the columns and value types of the files in the landing zone."""
    return landing.describe_landing(spark, get_lake(args))


def preview(spark: SparkSession, args: Namespace) -> None:
    """Print a few raw records of a landed dataset without truncation."""
    dataset = _FILE_DATASETS_BY_NAME[args.dataset]
    path = get_lake(args).landing(dataset)
    # Read CSV as plain text to avoid scanning every file for its header.
    raw_df = (
        spark.read.text(path)
        if dataset.file_format == "csv"
        else read_landing_files(spark, path, dataset)
    )
    raw_df.show(args.rows, truncate=False)


def ingest_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and validate the landed files, writing to the Silver and rejected zones."""
    return file_ingest.ingest_files(
        spark, get_lake(args), with_reasons=args.with_reasons
    )


def ingest_folder(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and validate one dataset from a folder outside the landing zone."""
    counts = file_ingest.ingest_landed(
        spark, get_lake(args), _FILE_DATASETS_BY_NAME[args.dataset], folder=args.folder
    )
    return literal_table(spark, file_ingest.AUDIT_COLUMNS, [counts])


def ingest_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest the five operational tables into Silver over JDBC."""
    return database_ingest.ingest_database(
        spark, get_database(args), get_lake(args), connections=args.ranges
    )


def ingest_large_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest orders and order items into Silver using JDBC reads partitioned by per-table key ranges."""
    ranges_by_dataset = {}
    for dataset in database_ingest.LARGE_TABLES:
        bounds = getattr(args, f"{dataset.name}_bounds")
        ranges_by_dataset[dataset] = KeyRanges(
            getattr(args, f"{dataset.name}_ranges"), *bounds
        )
    return database_ingest.ingest_large_tables(
        spark, get_database(args), get_lake(args), ranges_by_dataset
    )


def build_gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the star schema from Silver, or resume an interrupted build."""
    gold.build_gold(
        spark, get_lake(args), get_gold_tables(args), args.rebuild, args.by_date
    )
    return gold.describe_gold(spark, get_lake(args), get_gold_tables(args))


def register(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register the Gold folders as external SQL tables and list them."""
    warehouse.register_warehouse(
        spark, get_lake(args), args.database, get_gold_tables(args)
    )
    return warehouse.describe_warehouse(spark, args.database)


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline and report monthly sales; without --connection, read database tables from extracts."""
    sources = read_extracts(spark, args.extracts, FILE_DATASETS)
    if args.connection:
        database = get_database(args)
        key_ranges = KeyRanges(args.ranges)
        sources |= {
            table: database.read_in_ranges(spark, table.name, table.key, key_ranges)
            for table in DATABASE_DATASETS
        }
    else:
        sources |= read_extracts(spark, args.extracts, DATABASE_DATASETS)
    return end_to_end.run_warehouse(
        spark, sources, get_lake(args), args.database, args.by_date
    )


def erase_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a copy of the lake with the given customers erased, and repoint the SQL tables to it."""
    source_df = spark.read.parquet(args.customers or args.change_log)
    customers_df = (
        source_df if args.customers else erasure.get_deleted_accounts(source_df)
    )
    return erasure.erase_customers(
        spark, get_lake(args), customers_df, Lake.at(args.successor), args.database
    )


def _by_date(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--by-date",
        action="store_true",
        help="store the Gold facts in one folder per day",
    )
