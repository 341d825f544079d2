"""Subcommands for running queries and reports."""

from __future__ import annotations

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cli import options
from tillhouse.cli.options import add_command, get_gold_tables, get_lake
from tillhouse.jobs.warehouse import (
    query_warehouse,
    register_warehouse,
    serve_monthly_sales,
)
from tillhouse.queries import all_queries

# Query-specific options, keyed by parameter name.
_QUERY_OPTIONS = {
    "cutoff": (date.fromisoformat, "DAY", "first day that a model may not see"),
    "as_of": (
        date.fromisoformat,
        "DAY",
        "last day for which the sources should have delivered",
    ),
    "tastes": (
        int,
        "COUNT",
        "groups of buyers that each get their own ranking of the catalog",
    ),
}


def add_commands(subparsers) -> None:
    """Register the query subcommands."""
    parser = add_command(subparsers, query, options.result)
    parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--source",
        required=True,
        metavar="PATH",
        help="a lake, or a folder of raw extracts",
    )
    for name, (arg_type, metavar, help_text) in _QUERY_OPTIONS.items():
        parser.add_argument(
            _format_flag(name), type=arg_type, metavar=metavar, help=help_text
        )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"  {name:<30}{query_fn.__doc__}" for name, query_fn in all_queries().items()
    )

    add_command(
        subparsers, monthly_report, options.lake, options.warehouse, options.result
    )

    parser = add_command(
        subparsers,
        sql,
        options.lake,
        options.gold_tables,
        options.warehouse,
        options.result,
    )
    parser.add_argument("statement", help="Spark SQL over the Gold tables")


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined report, check or model, or run a job in a sandbox lake."""
    query_fn = all_queries()[args.name]
    query_kwargs = {
        name: getattr(args, name)
        for name in _QUERY_OPTIONS
        if getattr(args, name) is not None
    }
    for name in query_kwargs.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"{args.name} takes no {_format_flag(name)}")
    return query_fn(spark, args.source, **query_kwargs)


def monthly_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report monthly sales using SQL on the existing Gold tables, without rebuilding them."""
    return serve_monthly_sales(spark, get_lake(args), args.database)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL on the Gold tables, registering them first if needed."""
    register_warehouse(spark, get_lake(args), args.database, get_gold_tables(args))
    return query_warehouse(spark, args.statement, args.database)


def _format_flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"
