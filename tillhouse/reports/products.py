"""Sales by product, category and supplier.

Order lines are aggregated per product before the catalog join, so a best seller is never a hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    quarter,
    try_divide,
    when,
    year,
)

from tillhouse.functions.numbers import money_sum, zero_if_null
from tillhouse.functions.times import month_key, utc_date
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import running_totals, top_n_per_group
from tillhouse.plans.codes import RETURNED
from tillhouse.plans.orders import filter_dated_orders, order_lines, product_attributes


def category_margin(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute quarterly revenue and gross margin per category. Lines of unknown cost are counted but add no margin."""
    order_date = utc_date("order_ts")
    sales = (
        order_lines(order_items, filter_dated_orders(orders))
        .groupBy(
            year(order_date).alias("year"),
            quarter(order_date).alias("quarter"),
            "product_id",
        )
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(when(col("unit_price").isNotNull(), col("quantity"))).alias(
                "priced_units"
            ),
            F.sum("line_total").alias("revenue"),
        )
    )
    return (
        sales.join(product_attributes(products), "product_id", "left")
        .groupBy("year", "quarter", "category")
        .agg(
            zero_if_null(F.sum("units")).alias("units_sold"),
            money_sum("revenue").alias("revenue"),
            money_sum(col("revenue") - col("priced_units") * col("unit_cost")).alias(
                "margin"
            ),
            zero_if_null(F.sum(when(col("unit_cost").isNull(), col("lines")))).alias(
                "uncosted_lines"
            ),
        )
    )


def discount_bands(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, band_size: int = 5
) -> DataFrame:
    """Aggregate sales and forgone revenue per category and discount off the list price.

    ``discount_percent`` is rounded to a multiple of ``band_size``; it is negative above the list price
    and null if either price is unknown. Units per line indicate whether deeper discounts increase volume.
    """
    sales = (
        order_lines(order_items, orders)
        .groupBy("product_id", "unit_price")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("revenue"),
        )
    )
    list_price = when(col("list_price") > 0, col("list_price"))
    price_ratio = col("unit_price").cast("double") / list_price
    discount_percent = band_size * floor((1 - price_ratio) * (100 / band_size) + 0.5)
    return (
        skew_join(sales, product_attributes(products), "product_id", "left")
        .groupBy("category", discount_percent.alias("discount_percent"))
        .agg(
            F.sum("lines").alias("line_count"),
            zero_if_null(F.sum("units")).alias("units_sold"),
            money_sum("revenue").alias("revenue"),
            money_sum(col("units") * (list_price - col("unit_price"))).alias(
                "revenue_given_up"
            ),
        )
    )


def top_products_by_category(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue per month and category, breaking ties by lowest product id."""
    sales = (
        order_lines(
            order_items.filter(col("product_id").isNotNull()),
            filter_dated_orders(orders),
        )
        .groupBy(month_key("order_ts").alias("month_key"), "product_id")
        .agg(
            zero_if_null(F.sum("quantity")).alias("units_sold"),
            money_sum("line_total").alias("revenue"),
        )
        .join(product_attributes(products), "product_id", "left")
    )
    top_products = top_n_per_group(
        sales, ["month_key", "category"], _revenue_sort_order(), top_n, "sales_rank"
    )
    return top_products.select(
        "month_key", "category", "sales_rank", "product_id", "units_sold", "revenue"
    )


def product_abc_classes(
    order_items: DataFrame, orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank sold products by revenue. Class A covers the first ``a_percent`` of revenue, class B up to ``b_percent``."""
    sales = (
        order_lines(order_items.filter(col("product_id").isNotNull()), orders)
        .groupBy("product_id")
        .agg(money_sum("line_total").alias("revenue"))
    )
    measures = {"sales_rank": lit(1), "cumulative_revenue": col("revenue")}
    ranked = running_totals(sales, [], _revenue_sort_order(), measures)
    prior_revenue = col("cumulative_revenue") - col("revenue")
    total = col("cumulative_revenue_total")
    abc_class = (
        when(prior_revenue * 100 < total * a_percent, "A")
        .when(prior_revenue * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "revenue",
        "sales_rank",
        "cumulative_revenue",
        abc_class.alias("abc_class"),
    )


def supplier_scorecard(
    order_items: DataFrame, orders: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute each supplier's listed and sold product counts, revenue, and share of lines in returned orders."""
    sales = (
        order_lines(order_items, orders)
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            count_if(col("status") == RETURNED).alias("returned_lines"),
            F.sum("line_total").alias("revenue"),
        )
    )
    metrics = (
        product_attributes(products)
        .join(sales, "product_id", "left")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("products_listed"),
            count("lines").alias("products_sold"),
            money_sum("revenue").alias("revenue"),
            try_divide(F.sum("returned_lines"), F.sum("lines")).alias("return_rate"),
        )
    )
    supplier_names = suppliers.groupBy("supplier_id").agg(
        F.min("supplier_name").alias("supplier_name")
    )
    return supplier_names.join(metrics, "supplier_id", "left").fillna(
        0, ["products_listed", "products_sold", "revenue"]
    )


def _revenue_sort_order() -> list[Column]:
    return [desc("revenue"), asc("product_id")]
