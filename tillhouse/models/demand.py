"""Daily order forecasting by product category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
)

from tillhouse.functions.times import utc_midnight, utc_date
from tillhouse.operators.joins import skew_join
from tillhouse.plans.orders import order_lines, product_attributes
from tillhouse.runtime import checkpoint

# Exponential decay factor per week, giving a half-life of about four weeks.
WEEKLY_DECAY = 0.85

# Pseudocount added to every weekday, so that a short history gives near-uniform weekday shares.
PRIOR_WEEKDAY_ORDERS = 20


def daily_demand(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Count distinct ``orders`` per category and ``day``; days without orders are omitted."""
    categories = product_attributes(products.filter(col("category") != "")).select(
        "product_id", "category"
    )
    return (
        skew_join(order_lines(order_items, orders), categories, "product_id")
        .groupBy("category", utc_date("order_ts").alias("day"))
        .agg(count_distinct("order_id").alias("orders"))
    )


def forecast_category_demand(
    order_items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Return ``predicted_orders`` for each category with past demand, for ``horizon_days`` days from ``cutoff``.

    A category's weekly level is an exponentially weighted mean of its past weeks. It is distributed
    over the weekdays using shop-wide seasonality, which is far less noisy than the category's own.
    """
    history = daily_demand(
        order_items, orders.filter(col("order_ts") < utc_midnight(cutoff)), products
    )
    history = checkpoint(history.withColumn("age", datediff(lit(cutoff), "day")))
    weekday_stats = (
        history.groupBy(F.weekday("day")).agg(F.sum("orders"), F.max("age")).collect()
    )
    orders_by_weekday = {weekday: count for weekday, count, _ in weekday_stats}
    history_days = max((age for _, _, age in weekday_stats), default=1)

    def weekday_share(day: date) -> float:
        smoothed_count = orders_by_weekday.get(day.weekday(), 0) + PRIOR_WEEKDAY_ORDERS
        return smoothed_count / (
            sum(orders_by_weekday.values()) + 7 * PRIOR_WEEKDAY_ORDERS
        )

    weight = F.pow(WEEKLY_DECAY, floor((col("age") - 1) / 7))
    weighted_weeks = sum(WEEKLY_DECAY ** (day // 7) for day in range(history_days)) / 7
    levels = history.groupBy("category").agg(
        (F.sum(col("orders") * weight) / weighted_weeks).alias("weekly")
    )
    shares = lit(
        [
            weekday_share(cutoff + timedelta(days=days_ahead))
            for days_ahead in range(horizon_days)
        ]
    )
    return levels.select("*", posexplode(shares).alias("ahead", "share")).select(
        "category",
        date_add(lit(cutoff), "ahead").alias("forecast_date"),
        (col("weekly") * col("share")).alias("predicted_orders"),
    )
