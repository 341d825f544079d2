"""Transformations of Silver orders, items and products that are shared across reports.

Revenue is quantity times the price paid, across all order statuses and without currency conversion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from tillhouse.functions.numbers import money_sum, zero_if_null
from tillhouse.functions.text import as_code
from tillhouse.functions.times import utc_date
from tillhouse.operators.joins import skew_join


def line_total() -> Column:
    """Return an order item's exact total, or null if its quantity or price is null."""
    return col("quantity") * col("unit_price")


def filter_dated_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null timestamp."""
    return orders.filter(col("order_ts").isNotNull())


def order_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join order items to their orders and add ``line_total``."""
    return skew_join(order_items, orders, "order_id").withColumn(
        "line_total", line_total()
    )


def orders_with_totals(
    order_items: DataFrame, orders: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Add ``line_count`` and ``revenue`` to orders. Set ``keep_empty`` to include orders without items.

    Items are aggregated before the join, which reduces a very large order to one row per task and
    lets reports count orders without a distinct count.
    """
    totals = order_items.groupBy("order_id").agg(
        count("*").alias("line_count"), money_sum(line_total()).alias("revenue")
    )
    joined = orders.join(totals, "order_id", "left" if keep_empty else "inner")
    return joined.withColumns(
        {"line_count": zero_if_null("line_count"), "revenue": zero_if_null("revenue")}
    )


def product_attributes(products: DataFrame) -> DataFrame:
    """Return one row per product with its minimum ``category`` code, ``list_price``, ``unit_cost`` and ``supplier_id``.

    The catalog can contain duplicate products; join to this result instead to avoid double-counting sales.
    """
    return products.groupBy("product_id").agg(
        F.min(as_code("category")).alias("category"),
        F.min("unit_price").alias("list_price"),
        F.min("unit_cost").alias("unit_cost"),
        F.min("supplier_id").alias("supplier_id"),
    )


def buyer_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a non-null customer id and timestamp."""
    return filter_dated_orders(orders).filter(col("customer_id").isNotNull())


def buyer_totals(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each buyer's ``recency_days``, ``orders_count``, ``line_count`` and ``revenue``.

    Recency is relative to the latest order date across all buyers, so it does not depend on the run date.
    """
    orders = buyer_orders(orders)
    latest_order_date = orders.agg(utc_date(F.max("order_ts"))).scalar()
    buyers = (
        orders_with_totals(order_items, orders, keep_empty=True)
        .groupBy("customer_id")
        .agg(
            F.max("order_ts").alias("last_order_ts"),
            count("*").alias("orders_count"),
            F.sum("line_count").alias("line_count"),
            money_sum("revenue").alias("revenue"),
        )
    )
    recency_days = datediff(latest_order_date, utc_date("last_order_ts"))
    return buyers.select(
        "customer_id",
        recency_days.alias("recency_days"),
        "orders_count",
        "line_count",
        "revenue",
    )
