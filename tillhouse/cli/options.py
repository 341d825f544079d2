"""Command-line options shared across subcommands."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields, replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.database_ingest import CONNECTIONS
from tillhouse.jobs.warehouse import DEFAULT_DATABASE
from tillhouse.plans.star import DIM_CUSTOMER_COMPLETE, GOLD_TABLES, GoldTable
from tillhouse.sources.jdbc import FETCH_SIZE, Database
from tillhouse.sources.lake import Lake

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | None]

_GOLD_TABLES_BY_NAME = {
    table.name: table for table in (*GOLD_TABLES, DIM_CUSTOMER_COMPLETE)
}


def add_command(
    subparsers,
    handler: CommandHandler,
    *option_adders: Callable[[ArgumentParser], None],
) -> ArgumentParser:
    """Register a subcommand named after its handler, using the handler's docstring as help text."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    parser.set_defaults(run=handler)
    for add_options in option_adders:
        add_options(parser)
    return parser


def result(parser: ArgumentParser) -> None:
    """Add options for writing or printing a subcommand's result DataFrame."""
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="store the whole result in this new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="rows to print without --output",
    )


def extracts(parser: ArgumentParser) -> None:
    """Add the option for the raw extracts path."""
    parser.add_argument(
        "--extracts",
        required=True,
        metavar="PATH",
        help="folder of raw Parquet extracts",
    )


def table(parser: ArgumentParser) -> None:
    """Add the option for the job's target table path."""
    parser.add_argument(
        "--table",
        required=True,
        metavar="PATH",
        help="folder of the table that the job keeps",
    )


def warehouse(parser: ArgumentParser) -> None:
    """Add the option for the SQL database in which the Gold tables are registered."""
    parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="SQL database of the Gold tables"
    )


def gold_tables(parser: ArgumentParser) -> None:
    """Add the option for selecting Gold tables; see :func:`get_gold_tables`."""
    parser.add_argument(
        "--tables",
        nargs="+",
        choices=_GOLD_TABLES_BY_NAME,
        default=[table.name for table in GOLD_TABLES],
        metavar="TABLE",
        help=f"by default the eight of the star schema; any of {', '.join(_GOLD_TABLES_BY_NAME)}",
    )


def get_gold_tables(args: Namespace) -> list[GoldTable]:
    """Return the Gold tables selected by --tables, without duplicates."""
    return [
        table for name, table in _GOLD_TABLES_BY_NAME.items() if name in args.tables
    ]


def lake(parser: ArgumentParser) -> None:
    """Add options for the lake root and per-zone path overrides; see :func:`get_lake`."""
    parser.add_argument(
        "--lake", required=True, metavar="PATH", help="root of the lake"
    )
    for zone in fields(Lake):
        parser.add_argument(
            f"--{zone.name.replace('_', '-')}",
            metavar="PATH",
            help="if not in its usual place",
        )


def get_lake(args: Namespace) -> Lake:
    """Return the lake rooted at --lake, with any zone path overrides applied."""
    zone_overrides = {
        zone.name: path for zone in fields(Lake) if (path := getattr(args, zone.name))
    }
    return replace(Lake.at(args.lake), **zone_overrides)


def connection(parser: ArgumentParser, required: bool = True) -> None:
    """Add the JDBC connection options. Credentials come from a file to keep passwords out of the process list."""
    parser.add_argument(
        "--connection",
        type=Path,
        required=required,
        metavar="FILE",
        help="JSON file with the JDBC url and further options, such as user and password",
    )
    parser.add_argument(
        "--fetch-size",
        type=int,
        default=FETCH_SIZE,
        metavar="ROWS",
        help="rows to fetch at a time",
    )


def ranges(parser: ArgumentParser) -> None:
    """Add the option for the number of parallel JDBC connections per table."""
    parser.add_argument(
        "--ranges",
        type=int,
        default=CONNECTIONS,
        metavar="COUNT",
        help="connections per table",
    )


def get_database(args: Namespace) -> Database:
    """Return the operational database configured by --connection and --fetch-size."""
    properties = json.loads(args.connection.read_text())
    return Database(properties.pop("url"), properties, args.fetch_size)
