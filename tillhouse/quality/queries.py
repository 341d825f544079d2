"""Entry points for the data quality checks. ``source`` is a lake root or a directory of raw extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    DATABASE_DATASETS,
    FILE_DATASETS,
    LANDED_EVENTS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
    SILVER_DATASETS,
    SUPPLIERS,
    TIMED_DATASETS,
)
from tillhouse.quality import consistency, keys, profile, timeliness, validation
from tillhouse.shop import load, load_all, load_all_raw, load_raw


def audit_file_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw, valid and rejected rows in the three file sources."""
    return validation.count_validation_results(
        load_all_raw(spark, source, *FILE_DATASETS)
    )


def audit_table_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in the five database tables."""
    return validation.count_validation_results(
        load_all_raw(spark, source, *DATABASE_DATASETS)
    ).select("dataset", "raw_rows")


def rule_failures(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that fail each validation rule."""
    return validation.rule_failures(load_all_raw(spark, source, *FILE_DATASETS))


def recoverable_payments(spark: SparkSession, source: str) -> DataFrame:
    """Return rejected payments that become valid after backfilling the customer ID from their order."""
    return validation.repair_rejected_rows(
        load_raw(spark, source, PAYMENTS), PAYMENTS, load(spark, source, ORDERS)
    )


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphan foreign keys."""
    return keys.find_orphan_keys(load_all_raw(spark, source, *SILVER_DATASETS))


def repeated_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate keys in the sources that have no primary key constraint."""
    return keys.find_duplicate_keys(
        load_all_raw(spark, source, CUSTOMERS, SUPPLIERS, PRODUCTS, *FILE_DATASETS)
    )


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the nulls, distinct values, padding and length of every raw column."""
    return profile.profile_columns(
        load_all_raw(
            spark, source, *DATABASE_DATASETS, PAYMENTS, SHIPMENTS, LANDED_EVENTS
        )
    )


def case_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find labels with inconsistent casing."""
    return profile.find_case_variants(
        load_all_raw(spark, source, *profile.LABEL_COLUMNS)
    )


def cross_source_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find valid payments and shipments that conflict with their order."""
    return consistency.cross_source_conflicts(
        *load_all(spark, source, PAYMENTS, SHIPMENTS, ORDERS)
    )


def customer_log_drift(spark: SparkSession, source: str) -> DataFrame:
    """Find customers whose records differ between the extract and the change log."""
    return consistency.customer_log_drift(
        *load_all(spark, source, CUSTOMERS, CUSTOMER_CHANGES)
    )


def sales_layer_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile row counts and revenue between the order items and the sales fact."""
    return consistency.sales_layer_reconciliation(
        *load_all(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    )


def event_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Return the distribution of web event arrival delays."""
    return timeliness.event_lateness(load(spark, source, LANDED_EVENTS))


def daily_volume_check(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compare each source's daily row count with its historical baseline."""
    sources = {dataset: load(spark, source, dataset) for dataset in TIMED_DATASETS}
    return timeliness.daily_volume_check(sources, as_of=as_of)
