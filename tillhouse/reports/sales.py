"""Sales reports by time period and geography."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    month,
    struct,
    unix_date,
    unix_micros,
    when,
    year,
)

from tillhouse.functions.numbers import MONEY, money_sum, zero_if_null
from tillhouse.functions.text import as_code
from tillhouse.functions.times import is_weekend, to_date_key, month_key, utc_date
from tillhouse.operators.timeline import asof_join
from tillhouse.plans.codes import is_delete
from tillhouse.plans.orders import filter_dated_orders, orders_with_totals

# Aggregate the fact table by day before joining the date dimension, so the join is small and a peak
# day cannot skew it. Each order has one date, so daily distinct order counts are additive.
MONTHLY_SALES_SQL = """
    WITH days AS (
        SELECT date_key, sum(line_total) AS revenue, sum(quantity) AS units, count(DISTINCT order_id) AS orders
        FROM {fact_sales}
        GROUP BY date_key
    )
    SELECT year, month,
           CAST(sum(revenue) AS DECIMAL(34, 2)) AS total_revenue,
           sum(units) AS units_sold,
           sum(orders) AS orders_count
    FROM days JOIN {dim_date} USING (date_key)
    GROUP BY year, month
    ORDER BY year, month
"""


def monthly_sales(fact_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate the Gold sales fact table into monthly revenue, units and orders, in date order."""
    return fact_sales.sparkSession.sql(
        MONTHLY_SALES_SQL, fact_sales=fact_sales, dim_date=dim_date
    )


def monthly_sales_in_usd(fact_sales: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Compute monthly sales in USD using the latest rate as of each order date, regardless of the rate's age.

    If a day has several rates, the last published is used. Orders with no rate add no revenue and are
    counted as ``unconverted_orders``. The fact table is aggregated by day before the rate lookup.
    """
    grouped_sales = filter_dated_orders(fact_sales).groupBy(
        "currency", utc_date("order_ts").alias("day")
    )
    daily_sales = grouped_sales.agg(
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("units"),
        count_distinct("order_id").alias("orders"),
    )
    quote = struct("rate_date", "rate_id", "usd_per_unit").alias("quote")
    quotes = exchange_rates.filter(col("currency") != "").select(
        "currency", col("rate_date").alias("day"), quote
    )
    daily_quotes = quotes.groupBy("currency", "day").agg(F.max("quote").alias("quote"))
    # Each currency has at most two rows per day, so the date range bounds the window partition size.
    latest_quote = F.max("quote").over(Window.partitionBy("currency").orderBy("day"))
    rate = when(col("currency") == "USD", 1).otherwise(latest_quote["usd_per_unit"])
    sales_with_rates = daily_sales.unionByName(
        daily_quotes, allowMissingColumns=True
    ).withColumn("rate", rate)
    # Whole cents times a rate has a decimal scale of 6, the most Spark keeps for a product of this precision.
    usd_cents = F.sum((col("revenue") * 100).cast("decimal(38,0)") * col("rate"))
    return (
        sales_with_rates.filter(col("orders").isNotNull())
        .groupBy(year("day").alias("year"), month("day").alias("month"))
        .agg(
            (F.round(zero_if_null(usd_cents)) * Decimal("0.01"))
            .cast(MONEY)
            .alias("revenue_usd"),
            F.sum("units").alias("units_sold"),
            F.sum("orders").alias("orders_count"),
            zero_if_null(F.sum(when(col("rate").isNull(), col("orders")))).alias(
                "unconverted_orders"
            ),
        )
        .orderBy("year", "month")
    )


def daily_sales_trend(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute daily revenue per currency, with a rolling sum over seven calendar days and a running total."""
    daily_sales = (
        orders_with_totals(order_items, filter_dated_orders(orders))
        .groupBy("currency", utc_date("order_ts").alias("sales_date"))
        .agg(count("*").alias("orders_count"), money_sum("revenue").alias("revenue"))
    )
    currency_window = Window.partitionBy("currency").orderBy(unix_date("sales_date"))
    return daily_sales.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(
                currency_window.rangeBetween(-6, Window.currentRow)
            ),
            "revenue_to_date": F.sum("revenue").over(currency_window),
        }
    )


def sales_by_geography(
    order_items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Roll up buyers, orders and revenue by the customer's current country and city, with a grand total.

    Each customer has one location, so after aggregating sales per customer, buyers need no distinct count.
    """
    customer_sales = (
        orders_with_totals(order_items, orders)
        .groupBy("customer_id")
        .agg(count("*").alias("orders_count"), F.sum("revenue").alias("revenue"))
    )
    geo_level = (
        when(grouping("country") == 1, "total")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    return (
        customer_sales.join(_get_latest_locations(customers), "customer_id", "left")
        .rollup("country", "city")
        .agg(
            geo_level.alias("geo_level"),
            count("customer_id").alias("buyers"),
            F.sum("orders_count").alias("orders_count"),
            money_sum("revenue").alias("revenue"),
        )
        .select("geo_level", "country", "city", "buyers", "orders_count", "revenue")
    )


def _get_latest_locations(customers: DataFrame) -> DataFrame:
    """Return each customer's latest country and city, breaking ties by country, then city (ascending, nulls last)."""
    sort_keys = {
        "age": -unix_micros("updated_at"),
        "country": as_code("country"),
        "city": as_code("city"),
    }
    nulls_last_fields = [
        field
        for name, value in sort_keys.items()
        for field in (value.isNull(), value.alias(name))
    ]
    latest = customers.groupBy("customer_id").agg(
        F.min(struct(*nulls_last_fields)).alias("place")
    )
    return latest.select("customer_id", "place.country", "place.city")


def sales_by_country_at_order(
    order_items: DataFrame, orders: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Compute monthly revenue by the customer's country at order time, so address changes do not restate history."""
    country_history = customer_changes.select(
        "customer_id",
        "changed_at",
        "change_id",
        when(~is_delete(), as_code("country")).alias("country"),
    )
    # A bulk import can give a customer many orders with the same timestamp; pre-aggregate to look them up once.
    sales = (
        orders_with_totals(order_items, filter_dated_orders(orders))
        .groupBy("customer_id", "order_ts")
        .agg(count("*").alias("orders_count"), F.sum("revenue").alias("revenue"))
    )
    return (
        asof_join(sales, country_history, ["customer_id"], "order_ts", "changed_at")
        .groupBy(month_key("order_ts").alias("month_key"), "country")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            money_sum("revenue").alias("revenue"),
        )
    )


def daily_activity(
    order_items: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Aggregate orders, revenue, payments, shipments and web events for each day with any activity."""

    def aggregate_daily(
        df: DataFrame, ts_col: str, count_alias: str, *extra_aggs: Column
    ) -> DataFrame:
        return df.groupBy(utc_date(ts_col).alias("day")).agg(
            count("*").alias(count_alias), *extra_aggs
        )

    sales = orders_with_totals(
        order_items, filter_dated_orders(orders), keep_empty=True
    )
    daily_metrics = (
        aggregate_daily(
            sales, "order_ts", "orders_count", money_sum("revenue").alias("revenue")
        )
        .join(aggregate_daily(payments, "payment_ts", "payment_rows"), "day", "full")
        .join(aggregate_daily(shipments, "shipped_ts", "shipment_rows"), "day", "full")
        .join(aggregate_daily(events, "event_ts", "event_rows"), "day", "full")
        .fillna(0)
    )
    return daily_metrics.select(
        to_date_key("day").alias("date_key"), is_weekend("day").alias("is_weekend"), "*"
    ).drop("day")
