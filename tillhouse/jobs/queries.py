"""Standalone entry points that run each warehouse job or build each table from a folder of raw extracts.

Each function runs the production job in a temporary lake and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENT_FILE_LINES,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
    SILVER_DATASETS,
    SUPPLIERS,
    WEB_EVENTS,
    Dataset,
)
from tillhouse.jobs import sandbox
from tillhouse.jobs.end_to_end import run_warehouse
from tillhouse.jobs.erasure import get_deleted_accounts, erase_customers
from tillhouse.jobs.file_ingest import ingest_files
from tillhouse.jobs.gold import describe_gold
from tillhouse.jobs.landing import PREVIEW_ROWS, audit_landing, describe_landing
from tillhouse.jobs.warehouse import count_sales, describe_warehouse
from tillhouse.plans import star
from tillhouse.plans.silver import rejected_rows
from tillhouse.shop import load, load_all
from tillhouse.sources.csv_files import parse_csv_lines
from tillhouse.sources.files import (
    read_avro,
    read_extract,
    read_extracts,
    overwrite_parquet,
)


def land_bronze(spark: SparkSession, extracts: str) -> DataFrame:
    """Land the three file sources and audit every column of the landed files."""
    return audit_landing(spark, sandbox.create_landed_lake(spark, extracts))


def describe_schema(spark: SparkSession, extracts: str) -> DataFrame:
    """Return the columns of the landed files, with inferred types for CSV and declared types for Avro."""
    return describe_landing(spark, sandbox.create_landed_lake(spark, extracts))


def preview_rows(spark: SparkSession, extracts: str) -> DataFrame:
    """Return five arbitrary raw web events with all columns."""
    return read_extract(spark, extracts, WEB_EVENTS).limit(PREVIEW_ROWS)


def scan_csv(spark: SparkSession, extracts: str) -> DataFrame:
    """Parse lines from the incremental payment files into typed records, flagging malformed lines."""
    return parse_csv_lines(
        read_extract(spark, extracts, PAYMENT_FILE_LINES), PAYMENTS
    ).drop("line_text")


def scan_avro(spark: SparkSession, extracts: str) -> DataFrame:
    """Land the raw web events as Avro files and read them back."""
    return read_avro(
        spark,
        sandbox.create_landed_lake(spark, extracts, [WEB_EVENTS]).landing(WEB_EVENTS),
    )


def job_file_ingest(spark: SparkSession, extracts: str) -> DataFrame:
    """Ingest the landed files and count their raw, valid and rejected rows."""
    return ingest_files(spark, sandbox.create_landed_lake(spark, extracts))


def job_build_gold(spark: SparkSession, extracts: str) -> DataFrame:
    """Build the star schema from Silver and describe its eight tables."""
    return describe_gold(spark, sandbox.create_gold_lake(spark, extracts))


def job_register_warehouse(spark: SparkSession, extracts: str) -> DataFrame:
    """Register the star schema as external tables and list their columns."""
    return describe_warehouse(
        spark, sandbox.create_registered_database(spark, extracts)
    )


def job_end_to_end(spark: SparkSession, extracts: str) -> DataFrame:
    """Run every stage from landing to SQL and return the monthly sales report."""
    sources = read_extracts(spark, extracts, SILVER_DATASETS)
    return run_warehouse(
        spark,
        sources,
        sandbox.create_empty_lake(spark),
        sandbox.generate_database_name(),
    )


def job_erase_customers(spark: SparkSession, extracts: str) -> DataFrame:
    """Erase deleted accounts from a full warehouse and return the deleted and masked row counts."""
    lake = sandbox.create_empty_lake(spark)
    database = sandbox.generate_database_name()
    run_warehouse(
        spark, read_extracts(spark, extracts, SILVER_DATASETS), lake, database
    )
    deleted_accounts_df = get_deleted_accounts(load(spark, extracts, CUSTOMER_CHANGES))
    return erase_customers(
        spark, lake, deleted_accounts_df, sandbox.create_empty_lake(spark), database
    )


def fact_sales_count(spark: SparkSession, extracts: str) -> DataFrame:
    """Count the sales fact rows by querying the external table."""
    return count_sales(
        spark, sandbox.create_registered_database(spark, extracts, [star.FACT_SALES])
    )


def silver_customers(spark: SparkSession, extracts: str) -> DataFrame:
    """Return customers with trimmed names and locations."""
    return _materialize_silver(spark, extracts, CUSTOMERS)


def silver_suppliers(spark: SparkSession, extracts: str) -> DataFrame:
    """Return suppliers with trimmed names and countries."""
    return _materialize_silver(spark, extracts, SUPPLIERS)


def silver_products(spark: SparkSession, extracts: str) -> DataFrame:
    """Return products with trimmed SKUs, names and categories."""
    return _materialize_silver(spark, extracts, PRODUCTS)


def silver_orders(spark: SparkSession, extracts: str) -> DataFrame:
    """Return orders with standardized status and currency codes."""
    return _materialize_silver(spark, extracts, ORDERS)


def silver_order_items(spark: SparkSession, extracts: str) -> DataFrame:
    """Return order items unchanged, since they have no string columns to clean."""
    return _materialize_silver(spark, extracts, ORDER_ITEMS)


def silver_payments(spark: SparkSession, extracts: str) -> DataFrame:
    """Return cleaned payments that have the required IDs, a timestamp and a positive amount."""
    return _materialize_silver(spark, extracts, PAYMENTS)


def silver_shipments(spark: SparkSession, extracts: str) -> DataFrame:
    """Return cleaned shipments that have the required IDs and a shipping timestamp."""
    return _materialize_silver(spark, extracts, SHIPMENTS)


def silver_web_events(spark: SparkSession, extracts: str) -> DataFrame:
    """Return cleaned web events that have event, customer and product IDs and a timestamp."""
    return _materialize_silver(spark, extracts, WEB_EVENTS)


def rejected_payments(spark: SparkSession, extracts: str) -> DataFrame:
    """Return cleaned payments that fail Silver validation."""
    return _materialize_rejected(spark, extracts, PAYMENTS)


def rejected_shipments(spark: SparkSession, extracts: str) -> DataFrame:
    """Return cleaned shipments that fail Silver validation."""
    return _materialize_rejected(spark, extracts, SHIPMENTS)


def rejected_web_events(spark: SparkSession, extracts: str) -> DataFrame:
    """Return cleaned web events that fail Silver validation."""
    return _materialize_rejected(spark, extracts, WEB_EVENTS)


def dim_customer(spark: SparkSession, extracts: str) -> DataFrame:
    """Build the customer dimension."""
    return _materialize_gold(spark, extracts, star.DIM_CUSTOMER)


def dim_customer_complete(spark: SparkSession, extracts: str) -> DataFrame:
    """Build the customer dimension with inferred members for customers that appear only in the fact tables."""
    return _materialize_gold(spark, extracts, star.DIM_CUSTOMER_COMPLETE)


def dim_supplier(spark: SparkSession, extracts: str) -> DataFrame:
    """Build the supplier dimension."""
    return _materialize_gold(spark, extracts, star.DIM_SUPPLIER)


def dim_product(spark: SparkSession, extracts: str) -> DataFrame:
    """Build the product dimension."""
    return _materialize_gold(spark, extracts, star.DIM_PRODUCT)


def dim_date(spark: SparkSession, extracts: str) -> DataFrame:
    """Build the date dimension."""
    return _materialize_gold(spark, extracts, star.DIM_DATE)


def fact_sales(spark: SparkSession, extracts: str) -> DataFrame:
    """Build the sales fact table."""
    return _materialize_gold(spark, extracts, star.FACT_SALES)


def fact_payments(spark: SparkSession, extracts: str) -> DataFrame:
    """Build the payments fact table."""
    return _materialize_gold(spark, extracts, star.FACT_PAYMENTS)


def fact_shipments(spark: SparkSession, extracts: str) -> DataFrame:
    """Build the shipments fact table."""
    return _materialize_gold(spark, extracts, star.FACT_SHIPMENTS)


def fact_events(spark: SparkSession, extracts: str) -> DataFrame:
    """Build the web events fact table."""
    return _materialize_gold(spark, extracts, star.FACT_EVENTS)


def _materialize_silver(
    spark: SparkSession, extracts: str, dataset: Dataset
) -> DataFrame:
    return overwrite_parquet(
        load(spark, extracts, dataset), sandbox.create_empty_lake(spark).silver(dataset)
    )


def _materialize_rejected(
    spark: SparkSession, extracts: str, dataset: Dataset
) -> DataFrame:
    rejected_df = rejected_rows(read_extract(spark, extracts, dataset), dataset)
    return overwrite_parquet(
        rejected_df, sandbox.create_empty_lake(spark).rejected(dataset)
    )


def _materialize_gold(
    spark: SparkSession, extracts: str, table: star.GoldTable
) -> DataFrame:
    gold_df = table.plan(*load_all(spark, extracts, *table.inputs))
    return overwrite_parquet(gold_df, sandbox.create_empty_lake(spark).gold(table.name))
