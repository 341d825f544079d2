"""Consistency checks on valid rows, across sources and between sources and downstream layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    struct,
    when,
)

from tillhouse.datasets import CUSTOMER_DETAILS
from tillhouse.functions.numbers import money_sum
from tillhouse.functions.text import null_if_empty
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import skew_join
from tillhouse.plans.codes import is_delete
from tillhouse.plans.orders import line_total
from tillhouse.plans.star import dim_customer


def cross_source_conflicts(
    payments: DataFrame, shipments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find Silver payments and shipments that conflict with their order or are internally inconsistent.

    Comparisons involving a null are not reported as conflicts.
    """
    payment_records = payments.select(
        lit("payments").alias("dataset"),
        col("payment_id").alias("record_id"),
        "order_id",
        "customer_id",
        col("payment_ts").alias("record_ts"),
        null_if_empty(col("currency")).alias("currency"),
    )
    shipment_records = shipments.select(
        lit("shipments").alias("dataset"),
        col("shipment_id").alias("record_id"),
        "order_id",
        "customer_id",
        col("shipped_ts").alias("record_ts"),
        "delivered_ts",
    )
    order_lookup = orders.select(
        "order_id",
        lit(True).alias("has_order"),
        col("customer_id").alias("order_customer_id"),
        "order_ts",
        null_if_empty(col("currency")).alias("order_currency"),
    )
    conflict_rules = {
        "no_order": col("has_order").isNull(),
        "other_customer": col("customer_id") != col("order_customer_id"),
        "before_order": col("record_ts") < col("order_ts"),
        "other_currency": col("currency") != col("order_currency"),
        "delivered_before_shipped": col("delivered_ts") < col("record_ts"),
    }
    conflict = explode(
        array(*(when(condition, name) for name, condition in conflict_rules.items()))
    )
    joined = skew_join(
        payment_records.unionByName(shipment_records, allowMissingColumns=True),
        order_lookup,
        "order_id",
        "left",
    )
    return (
        joined.select("dataset", "record_id", "order_id", conflict.alias("conflict"))
        .filter(col("conflict").isNotNull())
        .groupBy("dataset", "record_id", "order_id", "conflict")
        .agg(count("*").alias("row_count"))
    )


def sales_layer_reconciliation(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile row counts and revenue between the order items and the sales fact.

    An item with no matching order produces no fact rows; other items fan out to one per matching
    product row. The counts are derived without building the fact table.
    """
    order_lookup = orders.select(
        "order_id", col("order_ts").isNotNull().alias("order_has_date")
    )
    item_totals = (
        skew_join(order_items, order_lookup, "order_id", "left")
        .groupBy("product_id", "order_has_date")
        .agg(count("*").alias("items"), F.sum(line_total()).alias("revenue"))
    )
    product_counts = products.groupBy("product_id").agg(count("*").alias("listings"))
    is_orphan = col("order_has_date").isNull()
    outcome = (
        when(is_orphan, "no_order")
        .when(col("listings") > 1, "repeated_product")
        .when(col("listings").isNull(), "no_product")
        .when(~col("order_has_date"), "no_date")
        .otherwise("clean")
    )
    fanout = when(is_orphan, 0).otherwise(coalesce("listings", lit(1)))
    return (
        item_totals.join(product_counts, "product_id", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("items").alias("item_rows"),
            money_sum("revenue").alias("item_revenue"),
            F.sum(col("items") * fanout).alias("fact_rows"),
            money_sum(col("revenue") * fanout).alias("fact_revenue"),
        )
    )


def customer_log_drift(customers: DataFrame, customer_changes: DataFrame) -> DataFrame:
    """Find customers whose Silver extract differs from the change log, replayed to the extract's latest update.

    Tables maintained from a change log drift silently if entries are lost, so run this
    with every full extract. ``drift`` is ``not_in_log``, ``deleted_in_log``,
    ``not_in_extract``, or ``other_details``, which also populates ``differing_columns``.
    """
    details = struct(*CUSTOMER_DETAILS)
    snapshot = dim_customer(customers).select("customer_id", details.alias("extracted"))
    changes_to_replay = customer_changes.filter(
        col("changed_at") <= customers.agg(F.max("updated_at")).scalar()
    )
    log_state = keep_last(changes_to_replay, ["customer_id"], by=["change_id"]).select(
        "customer_id",
        col("change_id").alias("last_change_id"),
        when(~is_delete(), details).alias("logged"),
    )
    drift = (
        when(col("last_change_id").isNull(), "not_in_log")
        .when(col("logged").isNull(), "deleted_in_log")
        .when(col("extracted").isNull(), "not_in_extract")
        .otherwise("other_details")
    )
    diff_cols = (
        when(~col("extracted")[name].eqNullSafe(col("logged")[name]), name)
        for name in CUSTOMER_DETAILS
    )
    joined = snapshot.join(log_state, "customer_id", "full")
    return joined.filter(~col("extracted").eqNullSafe(col("logged"))).select(
        "customer_id",
        drift.alias("drift"),
        when(drift == "other_details", concat_ws(",", *diff_cols)).alias(
            "differing_columns"
        ),
        "last_change_id",
    )
