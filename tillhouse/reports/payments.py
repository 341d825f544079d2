"""Payment summaries, reconciliation and duplicate charge detection. Infinite and NaN amounts are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillhouse.functions.numbers import is_finite, zero_if_null, fraction_where
from tillhouse.functions.times import MINUTE, elapsed_micros, month_key
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.timeline import with_previous
from tillhouse.plans.codes import FAILED, REFUNDED, SUCCESS, has_payment_status
from tillhouse.plans.orders import orders_with_totals

AMOUNT_TOLERANCE = 0.005


def _filter_successful_payments(payments: DataFrame) -> DataFrame:
    return payments.filter(has_payment_status(SUCCESS) & is_finite("amount"))


def order_payment_reconciliation(
    order_items: DataFrame, orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile order totals against successful payments, including payments with no matching order."""
    due = orders_with_totals(order_items, orders, keep_empty=True).select(
        "order_id", col("revenue").alias("amount_due")
    )
    paid = (
        _filter_successful_payments(payments)
        .groupBy("order_id", "payment_id")
        .agg(F.max("amount").alias("amount"))
        .groupBy("order_id")
        .agg(count("*").alias("payments_count"), F.sum("amount").alias("amount_paid"))
    )
    amount_diff = col("amount_paid") - col("amount_due")
    outcome = (
        when(col("amount_due").isNull(), "no_order")
        .when(F.abs(amount_diff) < AMOUNT_TOLERANCE, "settled")
        .when(col("payments_count") == 0, "unpaid")
        .when(amount_diff < 0, "underpaid")
        .otherwise("overpaid")
    )
    joined = due.join(paid, "order_id", "full").fillna(
        0, ["payments_count", "amount_paid"]
    )
    return joined.withColumn("outcome", outcome)


def payment_method_summary(payments: DataFrame) -> DataFrame:
    """Compute monthly attempts, failure rate, and collected and refunded amounts per payment method and currency."""

    def sum_amount_for_status(status: str) -> Column:
        return zero_if_null(F.sum(when(has_payment_status(status), col("amount"))))

    return (
        payments.filter(is_finite("amount"))
        .groupBy(
            month_key("payment_ts").alias("month_key"), "payment_method", "currency"
        )
        .agg(
            count("*").alias("attempts"),
            fraction_where(has_payment_status(FAILED)).alias("failure_rate"),
            sum_amount_for_status(SUCCESS).alias("amount_taken"),
            sum_amount_for_status(REFUNDED).alias("amount_refunded"),
        )
    )


def double_charges(payments: DataFrame, max_gap_micros: int = 10 * MINUTE) -> DataFrame:
    """Find charges made within ``max_gap_micros`` of the previous charge for the same order and amount.

    Each order's rows are deduplicated by payment id first, so a redelivered record is not reported.
    """
    successful = _filter_successful_payments(payments).select(
        "order_id", "payment_id", "payment_ts", "amount"
    )
    charges = keep_first(
        successful, ["order_id", "payment_id"], by=["payment_ts", "amount"]
    )
    previous_fields = struct(
        col("payment_id").alias("previous_payment_id"),
        col("payment_ts").alias("previous_ts"),
    )
    partition_keys = ["order_id", "amount"]
    sort_keys = ["payment_ts", "payment_id"]
    charge_pairs = with_previous(
        charges, partition_keys, sort_keys, previous_fields, "previous", bursts=True
    )
    return charge_pairs.select(*charges.columns, "previous.*").filter(
        elapsed_micros("previous_ts", "payment_ts") <= max_gap_micros
    )
