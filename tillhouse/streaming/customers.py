"""Maintain the customer dimension from the database's change data capture (CDC) log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import CUSTOMER_CHANGES, CUSTOMER_DETAILS
from tillhouse.functions.numbers import id_block
from tillhouse.incremental.upserts import append_versions
from tillhouse.operators.dedup import keep_last
from tillhouse.plans.codes import is_delete
from tillhouse.plans.silver import clean
from tillhouse.sources.table import Progress, VersionedTable
from tillhouse.streaming.runner import read_stream_output, start_foreach_batch


def start_customer_dimension(
    raw_changes_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest change for each customer by log position, regardless of arrival order.

    Deletes are kept as tombstones, so an older change that arrives late cannot restore a deleted customer.
    """

    def process_batch(
        table: VersionedTable, batch_df: DataFrame, progress: Progress
    ) -> None:
        append_versions(table, batch_df, _get_latest_changes, progress)

    changes = clean(raw_changes_df, CUSTOMER_CHANGES).select(
        "customer_id",
        *CUSTOMER_DETAILS,
        "created_at",
        col("changed_at").alias("updated_at"),
        col("change_id").alias("last_change_id"),
        is_delete().alias("is_deleted"),
        id_block("customer_id").alias("id_block"),
    )
    return start_foreach_batch(changes, path, "id_block", process_batch, every)


def read_customer_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest record for each customer, excluding deleted customers."""
    return (
        _get_latest_changes(read_stream_output(spark, path))
        .filter(~col("is_deleted"))
        .drop("is_deleted")
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return keep_last(changes, ["customer_id"], by=["last_change_id"])
