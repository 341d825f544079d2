"""Approximate reports that use fixed-size sketches to avoid shuffling every distinct value."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    when,
)

from tillhouse.functions.times import month_key, utc_date
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import skew_join
from tillhouse.plans.orders import filter_dated_orders, order_lines, orders_with_totals
from tillhouse.runtime import materialize

# HyperLogLog sketches have 2**14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

VISITOR_WINDOW_DAYS = (1, 7, 30)
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_distincts(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each month's exact order line count and approximate distinct orders, buyers and products."""
    columns = {
        "approx_orders": "order_id",
        "approx_buyers": "customer_id",
        "approx_products": "product_id",
    }
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS)).alias(name)
        for name, column in columns.items()
    )
    return (
        order_lines(order_items, filter_dated_orders(orders))
        .groupBy(month_key("order_ts").alias("month_key"))
        .agg(count("*").alias("line_count"), *estimates)
    )


def active_visitors(events: DataFrame) -> DataFrame:
    """Estimate distinct customers over trailing 1-, 7- and 30-day windows for each day with events.

    The events are scanned once to build daily sketches, which are then merged for each window.
    """
    daily_sketches = events.groupBy(utc_date("event_ts").alias("day")).agg(
        count("*").alias("events"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("visitors"),
    )
    day_offset = col("age")

    def estimate_visitors(window_days: int) -> Column:
        merged = hll_union_agg(
            when(day_offset < window_days, col("visitors")),
            allowDifferentLgConfigK=True,
        )
        return hll_sketch_estimate(merged).alias(f"visitors_{window_days}d")

    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(VISITOR_WINDOW_DAYS) - 1)))
        )
        .groupBy(date_add("day", day_offset).alias("event_date"))
        .agg(
            F.sum(when(day_offset == 0, col("events"))).alias("event_count"),
            *map(estimate_visitors, VISITOR_WINDOW_DAYS),
        )
        .filter(col("event_count").isNotNull())
    )


def order_value_quantiles(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order value per currency, for orders with items.

    The sketch stores doubles, which lose cent precision for very large values. Each estimate is
    therefore mapped back to an actual order value: among those that cast to the same double, the
    one closest to the quantile's rank.
    """
    # Wrap the currency in a struct to make the join key null-safe.
    order_values = materialize(
        orders_with_totals(order_items, orders).select(
            struct("currency").alias("group"), "revenue"
        )
    )
    revenue_double = col("revenue").cast("double")
    probabilities = list(ORDER_VALUE_QUANTILES.values())
    approx_quantiles = percentile_approx(
        revenue_double, probabilities, QUANTILE_ACCURACY
    ).alias("estimates")
    estimates = materialize(
        order_values.groupBy("group").agg(
            count("*").alias("orders_count"), approx_quantiles
        )
    )

    estimate = col("estimate")
    exploded_estimates = explode(
        map_from_arrays(lit(probabilities), "estimates")
    ).alias("fraction", "estimate")
    # Values below the estimate are grouped into a single null bucket, which sorts first.
    histogram = (
        skew_join(order_values, estimates, "group")
        .select("*", exploded_estimates)
        .filter(revenue_double <= estimate)
        .groupBy(
            "group",
            "orders_count",
            "fraction",
            when(revenue_double == estimate, col("revenue")).alias("value"),
        )
        .count()
    )
    ranked = histogram.withColumn(
        "rank",
        F.sum("count").over(Window.partitionBy("group", "fraction").orderBy("value")),
    )

    def resolve_quantile(probability: float) -> Column:
        value = when(col("fraction") == probability, col("value"))
        return coalesce(
            F.min(when(col("rank") >= col("orders_count") * probability, value)),
            F.max(value),
        )

    quantiles = (
        resolve_quantile(probability).alias(name)
        for name, probability in ORDER_VALUE_QUANTILES.items()
    )
    return ranked.groupBy("group.currency", "orders_count").agg(*quantiles)


def heavy_hitters(
    df: DataFrame, columns: tuple[str, ...], min_share: float = 0.01
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of a column's non-null rows.

    Values below half that share are never returned. The frequent-items sketch tracks enough values
    to keep the error under a tenth of ``min_share``, and the threshold is midway between the two bounds.
    """
    threshold = 0.75 * min_share
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)

    def find_frequent_values(name: str) -> DataFrame:
        top_k = call_function("approx_top_k", col(name), lit(k), lit(max_items_tracked))
        summary = df.filter(col(name).isNotNull()).agg(
            count("*").alias("rows"), top_k.alias("top")
        )
        return (
            summary.select("rows", inline("top").alias("key_value", "approx_rows"))
            .filter(col("approx_rows") >= col("rows") * threshold)
            .select(lit(name).alias("column_name"), "key_value", "approx_rows")
        )

    return union_all(find_frequent_values(name) for name in columns)
