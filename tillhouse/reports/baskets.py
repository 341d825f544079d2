"""Market basket analysis. A basket is the set of distinct products in one order."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, size

from tillhouse.operators.itemsets import Baskets, find_frequent_pairs, frequent_sets


def product_pairs(order_items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    baskets = Baskets.of(order_items, "order_id", "product_id", min_baskets)
    pair_count, a_count, b_count = (
        col(name).cast("double") for name in ("baskets", "a_baskets", "b_baskets")
    )
    return find_frequent_pairs(baskets).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("baskets").alias("pair_baskets"),
        (pair_count / a_count).alias("confidence_ab"),
        (pair_count / b_count).alias("confidence_ba"),
        (pair_count * baskets.count / (a_count * b_count)).alias("lift"),
    )


def frequent_product_sets(
    order_items: DataFrame,
    max_size: int = 4,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Return bundle candidates: frequent itemsets that meet both ``min_baskets`` and ``min_support``."""
    baskets = Baskets.of(
        order_items, "order_id", "product_id", min_baskets, min_support
    )
    return frequent_sets(baskets, max_size).select(
        array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
    )
