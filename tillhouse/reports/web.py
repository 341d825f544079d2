"""Clickstream reports. Events may be heavily skewed towards a single session or customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tillhouse.functions.numbers import fraction_where
from tillhouse.functions.text import as_code
from tillhouse.functions.times import DAY, elapsed_micros
from tillhouse.operators.graphs import page_rank
from tillhouse.operators.joins import skew_join
from tillhouse.operators.timeline import asof_join, with_previous
from tillhouse.plans.codes import ADD_TO_CART, CHECKOUT, PURCHASE, VIEW, has_event_type
from tillhouse.runtime import materialize


def _filter_session_events(events: DataFrame) -> DataFrame:
    return events.filter(col("session_id").isNotNull())


def session_summary(events: DataFrame) -> DataFrame:
    """Return each session's time range, distinct event, product and customer counts, entry product and purchase flag."""
    count_aliases = {
        "event_id": "events_count",
        "product_id": "products_count",
        "customer_id": "customers_count",
    }
    # One row per session and distinct value. Explicit grouping sets avoid a sort in the large first aggregation.
    distinct_values = (
        _filter_session_events(events)
        .withColumn("purchased", has_event_type(PURCHASE).eqNullSafe(True))
        .groupingSets(
            [["session_id", name] for name in count_aliases],
            "session_id",
            *count_aliases,
        )
        .agg(
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.max("purchased").alias("purchased"),
        )
    )
    product_first_seen = when(
        col("product_id").isNotNull(), struct("first_ts", "product_id")
    )
    return distinct_values.groupBy("session_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(
            count(name).alias(count_alias)
            for name, count_alias in count_aliases.items()
        ),
        F.min(product_first_seen)["product_id"].alias("entry_product_id"),
        F.max("purchased").alias("purchased"),
    )


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per device that reach each funnel step in order: view, add to cart, checkout, purchase.

    Two aggregation passes avoid sorting each session. The first finds its first view and last purchase.
    The second checks the middle steps: all four are in order if and only if the first cart addition
    after that view is no later than the last checkout before that purchase.
    """

    def event_ts_when(condition: Column) -> Column:
        return when(condition, col("event_ts"))

    events = _filter_session_events(events)
    sessions = materialize(
        events.groupBy("session_id").agg(
            F.min(as_code("device")).alias("device"),
            F.min(event_ts_when(has_event_type(VIEW))).alias("first_view"),
            F.max(event_ts_when(has_event_type(PURCHASE))).alias("last_purchase"),
        )
    )
    mid_funnel_events = events.filter(has_event_type(ADD_TO_CART, CHECKOUT)).select(
        "session_id", "event_type", "event_ts"
    )
    after_view = col("event_ts") >= col("first_view")
    before_purchase = col("event_ts") <= col("last_purchase")
    mid_funnel_times = (
        skew_join(mid_funnel_events, sessions, "session_id")
        .groupBy("session_id", "device")
        .agg(
            F.min(event_ts_when(has_event_type(ADD_TO_CART) & after_view)).alias(
                "first_cart"
            ),
            F.max(event_ts_when(has_event_type(CHECKOUT))).alias("last_checkout"),
            F.max(event_ts_when(has_event_type(CHECKOUT) & before_purchase)).alias(
                "last_paid_checkout"
            ),
        )
    )
    funnel_entries = sessions.select(
        "device", "first_view", lit(True).alias("is_session")
    )
    return (
        funnel_entries.unionByName(mid_funnel_times, allowMissingColumns=True)
        .groupBy("device")
        .agg(
            count("is_session").alias("sessions"),
            count("first_view").alias("viewed"),
            count("first_cart").alias("carted"),
            count_if(col("first_cart") <= col("last_checkout")).alias("checked_out"),
            count_if(col("first_cart") <= col("last_paid_checkout")).alias("purchased"),
        )
    )


def last_view_attribution(
    events: DataFrame, lookback_micros: int = 7 * DAY
) -> DataFrame:
    """Attribute each purchase to the customer's last view of that product within ``lookback_micros``."""
    join_keys = ["customer_id", "product_id"]
    purchases = materialize(
        events.filter(has_event_type(PURCHASE))
        .select("event_id", *join_keys, col("event_ts").alias("purchase_ts"))
        .distinct()
    )
    # Most views are of products the customer never buys, so filter them out before sorting by time.
    views = skew_join(
        events.filter(has_event_type(VIEW)),
        purchases.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    ).select(
        *join_keys,
        col("event_ts").alias("view_ts"),
        col("event_id").alias("view_event_id"),
    )
    is_recent = elapsed_micros("view_ts", "purchase_ts") <= lookback_micros
    attribution_cols = (
        when(is_recent, col(name)).alias(name) for name in ("view_event_id", "view_ts")
    )
    # Deduplicate purchases that differ only by id before the as-of join, since they would all share a time bucket.
    purchase_keys = [*join_keys, "purchase_ts"]
    last_views = asof_join(
        purchases.select(*purchase_keys).distinct(),
        views,
        join_keys,
        "purchase_ts",
        "view_ts",
    )
    return skew_join(purchases, last_views, purchase_keys, "left").select(
        *purchases.columns, *attribution_cols
    )


def abandoned_carts(events: DataFrame, timeout_micros: int = DAY) -> DataFrame:
    """Count each product's cart additions that the customer did not purchase within ``timeout_micros``."""
    join_keys = ["customer_id", "product_id"]
    cart_additions = (
        events.filter(has_event_type(ADD_TO_CART))
        .select(*join_keys, "event_ts")
        .distinct()
    )
    purchases = events.filter(has_event_type(PURCHASE)).select(
        *join_keys, col("event_ts").alias("purchase_ts")
    )
    is_abandoned = col("purchase_ts").isNull() | (
        elapsed_micros("event_ts", "purchase_ts") > timeout_micros
    )
    return (
        asof_join(
            cart_additions,
            purchases,
            join_keys,
            "event_ts",
            "purchase_ts",
            forward=True,
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("cart_additions"),
            count_if(is_abandoned).alias("abandoned"),
            fraction_where(is_abandoned).alias("abandon_rate"),
        )
    )


def product_browse_rank(
    events: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each viewed product, using consecutive product views within a session as edges."""
    views = (
        _filter_session_events(events)
        .filter(has_event_type(VIEW))
        .select("session_id", "event_ts", "product_id")
        .distinct()
    )
    transitions = materialize(
        with_previous(
            views, ["session_id"], ["event_ts", "product_id"], "product_id", "source"
        )
        .groupBy("source", col("product_id").alias("target"))
        .agg(count("*").alias("weight"))
    )
    nodes = transitions.select(col("target").alias("node")).distinct()
    edges = transitions.filter(col("source") != col("target"))
    return page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "product_id"
    )
