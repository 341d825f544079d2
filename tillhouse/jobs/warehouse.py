"""Serving layer that exposes the Gold directories as tables in a SQL database."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.jobs.gold import check_gold
from tillhouse.operators.frames import literal_table, union_all
from tillhouse.plans.star import (
    DIM_CUSTOMER_COMPLETE,
    DIM_DATE,
    FACT_SALES,
    GOLD_TABLES,
    GoldTable,
)
from tillhouse.reports.sales import MONTHLY_SALES_SQL
from tillhouse.runtime import run_concurrently
from tillhouse.sources.catalog import (
    create_database,
    list_tables,
    register_external_table,
    release_external_table,
    sql_name,
)
from tillhouse.sources.folder import Folder
from tillhouse.sources.lake import Lake

DEFAULT_DATABASE = "shop_warehouse"

_LISTING_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "column_position": "int",
    "data_type": "string",
}


def register_warehouse(
    spark: SparkSession,
    lake: Lake,
    database: str = DEFAULT_DATABASE,
    tables: Sequence[GoldTable] = GOLD_TABLES,
) -> None:
    """Create or update the database and an external table for each Gold directory.

    The files are validated against the declared schema first, because Spark SQL would return nulls
    for a missing column and only detect a type mismatch at read time. A fact table stored by date
    is registered as a partitioned table with ``date_key`` as its last column. An incrementally
    maintained fact table uses the directories of its latest commit as partitions and has two extra
    columns: ``write``, and ``month_key`` for partition pruning. Re-register it after each change.
    """
    validated_files = run_concurrently(
        spark, lambda table: check_gold(spark, lake, table), tables
    )
    create_database(spark, database, location=lake.gold(f"_{database}.db"))
    for table, files in zip(tables, validated_files, strict=True):
        register_external_table(spark, database, table.name, files)


def move_warehouse(
    spark: SparkSession,
    old_lake: Lake,
    new_lake: Lake,
    database: str = DEFAULT_DATABASE,
) -> None:
    """Repoint the Gold tables from ``old_lake`` to ``new_lake``. Each table is briefly unavailable."""
    available_tables = Folder(spark, new_lake.gold_zone).names()
    for table in (*GOLD_TABLES, DIM_CUSTOMER_COMPLETE):
        if table.name in available_tables:
            release_external_table(
                spark, database, table.name, old_lake.gold(table.name)
            )
            register_warehouse(spark, new_lake, database, [table])


def describe_warehouse(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return the columns, data types and row count of every table in the database."""
    tables = {
        name: spark.table(sql_name(database, name))
        for name in list_tables(spark, database)
    }
    columns = [
        (name, column, position, data_type)
        for name, df in tables.items()
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    row_counts_df = union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("table_rows"))
        for name, df in tables.items()
    )
    return literal_table(spark, _LISTING_COLUMNS, columns).join(
        row_counts_df, "table_name"
    )


def query_warehouse(
    spark: SparkSession, statement: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Run SQL that uses unqualified Gold table names, then restore the session's current database."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(sql_name(database))
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def count_sales(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Count the rows in the registered sales fact table, as an end-to-end smoke test of the pipeline."""
    return spark.sql(
        f"SELECT count(*) AS fact_sales_rows FROM {sql_name(database, FACT_SALES.name)}"
    )


def report_monthly_sales(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Run the monthly sales report query against the registered tables."""
    qualified_names = {
        table.name: sql_name(database, table.name) for table in (FACT_SALES, DIM_DATE)
    }
    return spark.sql(MONTHLY_SALES_SQL.format(**qualified_names))


def serve_monthly_sales(
    spark: SparkSession, lake: Lake, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return the monthly sales report from the current Gold data. No other zone is read and nothing is rebuilt."""
    register_warehouse(spark, lake, database, [DIM_DATE, FACT_SALES])
    return report_monthly_sales(spark, database)
