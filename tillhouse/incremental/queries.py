"""Entry points that run each incremental job standalone, from raw extracts into a temporary lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    CUSTOMER_CHANGES,
    LANDED_EVENTS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENT_FILE_LINES,
    PAYMENTS,
    PRODUCTS,
    WEB_EVENTS,
)
from tillhouse.incremental import customers, deliveries, events, orders, payments
from tillhouse.incremental.sales import MonthlySalesFact
from tillhouse.jobs import sandbox
from tillhouse.plans.star import FACT_SALES
from tillhouse.shop import load, load_all, load_raw


def apply_order_changes(spark: SparkSession, extracts: str) -> DataFrame:
    """Merge the change log into Silver orders and return the result."""
    lake = sandbox.create_silver_lake(spark, extracts, [ORDERS])
    return orders.apply_order_changes(load(spark, extracts, ORDER_CHANGES), lake)


def upsert_payment_files(spark: SparkSession, extracts: str) -> DataFrame:
    """Upsert the incremental payment files into Silver payments and return the result."""
    lake = sandbox.create_silver_lake(spark, extracts, [PAYMENTS])
    return payments.upsert_payment_files(
        load_raw(spark, extracts, PAYMENT_FILE_LINES), lake
    )


def customer_history(spark: SparkSession, extracts: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with one row per customer and validity period."""
    return customers.build_customer_history(
        load(spark, extracts, CUSTOMER_CHANGES), sandbox.create_empty_lake(spark)
    )


def partition_fact_sales(spark: SparkSession, extracts: str) -> DataFrame:
    """Write the sales fact table partitioned by month and summarize each partition."""
    return _build_sales_fact(spark, extracts).describe_months()


def refresh_sales_after_changes(spark: SparkSession, extracts: str) -> DataFrame:
    """Apply the order changes to the sales fact table and aggregate it by month and status."""
    fact = _build_sales_fact(spark, extracts)
    fact.refresh(*load_all(spark, extracts, ORDER_CHANGES, ORDER_ITEMS, PRODUCTS))
    return fact.totals_by("month_key", "order_status")


def dedup_web_events(spark: SparkSession, extracts: str) -> DataFrame:
    """Return the first occurrence of each web event, with its occurrence count."""
    return events.deduplicate_events(load(spark, extracts, WEB_EVENTS))


def job_gate_event_deliveries(spark: SparkSession, extracts: str) -> DataFrame:
    """Validate each daily delivery of web events, and publish or quarantine it."""
    lake = sandbox.create_silver_lake(spark, extracts, [PRODUCTS])
    decisions = deliveries.validate_and_publish_deliveries(
        load_raw(spark, extracts, LANDED_EVENTS), lake
    )
    return deliveries.with_silver_row_counts(decisions, lake).drop("failed_checks")


def _build_sales_fact(spark: SparkSession, extracts: str) -> MonthlySalesFact:
    fact = MonthlySalesFact(
        spark, sandbox.create_empty_lake(spark).gold(FACT_SALES.name)
    )
    fact.load(*load_all(spark, extracts, ORDER_ITEMS, ORDERS, PRODUCTS))
    return fact
