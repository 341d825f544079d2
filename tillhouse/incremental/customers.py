"""Incremental loads, CDC merges and SCD Type 2 history for customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.datasets import CUSTOMER_DETAILS, CUSTOMERS
from tillhouse.functions.numbers import id_block
from tillhouse.incremental.change_logs import get_latest_changes
from tillhouse.incremental.marks import HighWaterMark
from tillhouse.incremental.upserts import append_versions
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.timeline import with_next, with_previous
from tillhouse.plans.codes import is_delete
from tillhouse.plans.silver import clean
from tillhouse.plans.star import dim_customer
from tillhouse.runtime import materialize
from tillhouse.sources.files import overwrite_parquet
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import VersionedTable

HISTORY_TABLE = "dim_customer_history"


def load_changed_customers(source: DataFrame, path: str) -> DataFrame:
    """Upsert the raw customers updated since the last run, and return the resulting table.

    ``load_run`` identifies the run that loaded a row. The source is read once, so that the rows and the
    new high-water mark come from the same snapshot, and both are committed atomically.
    """
    table = VersionedTable(source.sparkSession, path, partition_by="id_block")
    watermark = HighWaterMark.of(table)
    batch = clean(watermark.rows_above(source, "updated_at"), CUSTOMERS)
    batch = materialize(
        batch.withColumns(
            {"load_run": lit(watermark.runs + 1), "id_block": id_block("customer_id")}
        )
    )
    append_versions(
        table, batch, dim_customer, watermark.after(batch, "updated_at").progress
    )
    return read_loaded_customers(source.sparkSession, path)


def read_loaded_customers(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest loaded record for each customer."""
    return dim_customer(VersionedTable(spark, path).read()).drop("id_block")


def apply_customer_changes(customer_changes: DataFrame, lake: Lake) -> None:
    """Merge a cleaned change log into Silver customers. An id's latest change replaces or deletes all its rows."""
    table = VersionedTable(
        customer_changes.sparkSession, lake.silver(CUSTOMERS), partition_by="id_block"
    ).finished()
    changes = get_latest_changes(customer_changes, table, "customer_id")
    upserts = (
        changes.filter(~is_delete())
        .withColumnRenamed("changed_at", "updated_at")
        .select(*CUSTOMERS.columns)
    )
    table.merge(changes.select("customer_id"), upserts, id_block("customer_id"))


def build_customer_versions(customer_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per validity period of a customer's details.

    No-op changes create no version, and a delete only closes the current one. For changes with
    the same commit time, the highest ``change_id`` wins. ``valid_to`` is exclusive.
    """
    keys, order_by = ["customer_id"], ["changed_at"]
    details = when(~is_delete(), struct(*CUSTOMER_DETAILS)).alias("details")
    states = keep_last(
        customer_changes.select(*keys, *order_by, "change_id", details),
        keys + order_by,
        by=["change_id"],
    )
    lagged = with_previous(states, keys, order_by, "details", "earlier")
    transitions = lagged.filter(~col("details").eqNullSafe(col("earlier")))
    return (
        with_next(transitions, keys, order_by, "changed_at", "valid_to")
        .filter(col("details").isNotNull())
        .select(
            "customer_id",
            col("changed_at").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
            "details.*",
        )
    )


def build_customer_history(customer_changes: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the Gold customer history table from the cleaned change log, and return it."""
    return overwrite_parquet(
        build_customer_versions(customer_changes), lake.gold(HISTORY_TABLE)
    )
