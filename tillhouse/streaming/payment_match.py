"""Match a stream of orders with a stream of payments, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    explode,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import PAYMENTS
from tillhouse.functions.times import DAY, elapsed_micros, add_micros
from tillhouse.incremental.upserts import append_versions
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import skew_join
from tillhouse.plans.codes import SUCCESS, has_payment_status
from tillhouse.plans.orders import filter_dated_orders
from tillhouse.plans.silver import valid_rows
from tillhouse.runtime import cached
from tillhouse.sources.table import Progress, VersionedTable
from tillhouse.streaming.runner import (
    PartitionGranularity,
    read_stream_output,
    start_foreach_batch,
)

PAYMENT_DEADLINE = DAY

_MATCH_RESULT_COLUMNS = ("payments_count", "first_paid_ts", "paid_in_time")


def start_payment_match(
    raw_orders: DataFrame,
    raw_payments: DataFrame,
    path: str,
    period: PartitionGranularity = PartitionGranularity.DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that matches each dated order with the successful payments made within a day of it.

    Spark's stream-stream outer join requires a watermark and would drop late data. Instead, each
    payment is stored in the one or two partitions that could contain its order. Each micro-batch
    recomputes matches only for its own order IDs and appends the results as new row versions.
    """

    def apply_batch(
        table: VersionedTable, batch_df: DataFrame, progress: Progress
    ) -> None:
        with cached(batch_df.distinct()) as incoming_df:
            existing_df = (
                _read_matching_records(table, incoming_df)
                if table.exists
                else incoming_df.limit(0)
            )
            new_payments = incoming_df.filter(~_is_order()).subtract(existing_df)
            updates_df = _recompute_payment_matches(
                incoming_df.union(existing_df), period.value
            ).unionByName(new_payments, allowMissingColumns=True)
            append_versions(
                table,
                updates_df.withColumn("batch_id", lit(progress["batch_id"])),
                _get_latest_records,
                progress,
            )

    orders = filter_dated_orders(raw_orders).select(
        period.of("order_ts").alias(period.value), "order_id", "order_ts"
    )
    candidate_partitions = array(
        period.of(add_micros("payment_ts", -PAYMENT_DEADLINE)), period.of("payment_ts")
    )
    payments = (
        valid_rows(raw_payments, PAYMENTS)
        .filter(has_payment_status(SUCCESS))
        .select(
            explode(array_distinct(candidate_partitions)).alias(period.value),
            "order_id",
            "payment_id",
            "payment_ts",
        )
    )
    return start_foreach_batch(
        orders.unionByName(payments, allowMissingColumns=True),
        path,
        period.value,
        apply_batch,
        every,
    )


def read_payment_matches(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest match result for each ingested order, including whether it was paid in time."""
    matches = _get_latest_records(read_stream_output(spark, path).filter(_is_order()))
    return matches.select("order_id", "order_ts", *_MATCH_RESULT_COLUMNS)


def _is_order() -> Column:
    return col("order_ts").isNotNull()


def _read_matching_records(table: VersionedTable, incoming_df: DataFrame) -> DataFrame:
    """Read stored orders and payments for the batch's order IDs, scanning only the batch's partitions."""
    existing_df = table.read_partitions(table.partitions_in(incoming_df)).select(
        *incoming_df.columns
    )
    return skew_join(
        existing_df, incoming_df.select("order_id"), "order_id", "left_semi"
    ).select(*incoming_df.columns)


def _get_latest_records(rows: DataFrame) -> DataFrame:
    """Deduplicate payments and orders, keeping the latest version of each record by batch ID."""
    return keep_last(
        rows,
        [
            name
            for name in rows.columns
            if name not in (*_MATCH_RESULT_COLUMNS, "batch_id")
        ],
        by=["batch_id"],
    )


def _recompute_payment_matches(rows: DataFrame, partition_col: str) -> DataFrame:
    """Recompute each order's match result from the payments made within the deadline."""
    orders = rows.filter(_is_order()).select(partition_col, "order_id", "order_ts")
    payments = rows.filter(~_is_order()).select(
        partition_col, "order_id", "payment_id", "payment_ts"
    )
    within_deadline = elapsed_micros("order_ts", "payment_ts").between(
        0, PAYMENT_DEADLINE
    )
    return (
        skew_join(payments, orders, [partition_col, "order_id"])
        .filter(within_deadline)
        .unionByName(orders, allowMissingColumns=True)
        .groupBy(*orders.columns)
        .agg(
            count_distinct("payment_id").alias("payments_count"),
            F.min("payment_ts").alias("first_paid_ts"),
        )
        .withColumn("paid_in_time", col("payments_count") > 0)
    )
