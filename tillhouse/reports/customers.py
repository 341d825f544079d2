"""Customer segmentation, retention and identity resolution reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    first,
    inline,
    lag,
    lead,
    lit,
    months_between,
    struct,
    when,
)

from tillhouse.functions.numbers import MONEY, money_sum
from tillhouse.functions.text import as_code
from tillhouse.functions.times import to_month_key, utc_month
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import cumulative_value_counts
from tillhouse.plans.orders import buyer_orders, buyer_totals, orders_with_totals
from tillhouse.runtime import materialize

RFM_LEVELS = 5


def customer_rfm(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and revenue from 1 to 5, based on the share of buyers ranked lower.

    Only the minimum value for each score is collected (at most 15 thresholds), so all buyers
    can then be scored without a join.
    """
    buyers = materialize(buyer_totals(order_items, orders).drop("line_count"))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("orders_count"),
        "m_score": col("revenue"),
    }
    values = buyers.select(
        *(metric.cast(MONEY).alias(name) for name, metric in metrics.items())
    )
    cumulative_counts = cumulative_value_counts(
        values.unpivot([], list(metrics), "measure", "value"), ["measure"], "value"
    )
    score = expr(f"1 + ({RFM_LEVELS} * below) div size").alias("score")
    thresholds = (
        cumulative_counts.groupBy("measure", score)
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = (
            when(metrics[name] >= row.least, row.score)
            for row in thresholds
            if row.measure == name
        )
        return array_max(array(lit(1), *candidate_scores))

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort of first-time buyers that orders in each later month."""
    # The collected set is bounded: at most one entry per calendar month, regardless of order volume.
    customers = (
        buyer_orders(orders)
        .groupBy("customer_id")
        .agg(collect_set(utc_month("order_ts")).alias("months"))
    )
    cohort_activity = (
        customers.select(
            array_min("months").alias("first"), explode("months").alias("month")
        )
        .groupBy(
            to_month_key("first").alias("cohort_month"),
            months_between("month", "first").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return cohort_activity.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_customers") / cohort_size}
    )


def revenue_bridge(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Break down the month-over-month change in buyer revenue by type of movement.

    A buyer's ``movement`` is ``new``, ``returned`` after a month without orders, ``spent_more`` (or
    the same), ``spent_less``, or ``lapsed``. A month's ``revenue_change`` values sum exactly to
    its revenue minus the previous month's.
    """
    orders = buyer_orders(orders)
    monthly_revenue = (
        orders_with_totals(order_items, orders, keep_empty=True)
        .groupBy("customer_id", utc_month("order_ts").alias("month"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    # Each window partition has at most one row per calendar month, regardless of order volume.
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    revenue = col("revenue")
    next_month = add_months("month", 1)
    is_retained = lag(next_month).over(customer_window) == col("month")
    change = revenue - when(is_retained, lag(revenue).over(customer_window)).otherwise(
        0
    )
    movement = (
        when(is_retained.isNull(), "new")
        .when(~is_retained, "returned")
        .when(change < 0, "spent_less")
        .otherwise("spent_more")
    )
    churn_month = when(
        ~lead("month").over(customer_window).eqNullSafe(next_month), next_month
    )
    bridge_entries = array(
        struct("month", movement.alias("movement"), change.alias("change")),
        struct(
            churn_month.alias("month"),
            lit("lapsed").alias("movement"),
            (-revenue).alias("change"),
        ),
    )
    return (
        monthly_revenue.select(bridge_entries.alias("steps"))
        .select(inline("steps"))
        .filter(col("month") <= orders.agg(utc_month(F.max("order_ts"))).scalar())
        .groupBy(to_month_key("month").alias("month_key"), "movement")
        .agg(count("*").alias("buyers"), money_sum("change").alias("revenue_change"))
    )


def customer_overview(
    customers: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Summarize orders, payments, shipments and web activity in one row per known customer.

    Each source is aggregated by customer first, so the joins do not fan out and share the same partitioning.
    """
    order_totals = orders_with_totals(order_items, orders, keep_empty=True)
    summaries = [
        order_totals.groupBy("customer_id").agg(
            count("*").alias("orders_count"),
            F.max("order_ts").alias("last_order_ts"),
            money_sum("revenue").alias("revenue"),
        ),
        payments.groupBy("customer_id").agg(
            count_distinct("payment_id").alias("payments_count")
        ),
        shipments.groupBy("customer_id").agg(
            count_distinct("shipment_id").alias("shipments_count")
        ),
        events.groupBy("customer_id").agg(
            count_distinct("event_id").alias("events_count"),
            F.max("event_ts").alias("last_event_ts"),
        ),
    ]
    overview = customers.select("customer_id").distinct()
    for summary in summaries:
        overview = overview.join(summary, "customer_id", "left")
    return overview.fillna(
        0,
        [
            "orders_count",
            "revenue",
            "payments_count",
            "shipments_count",
            "events_count",
        ],
    )


def linked_accounts(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Group accounts that share an email address or a web session, directly or transitively.

    Accounts that share an identifier are linked to the one with the lowest ID rather than pairwise,
    which yields the same connected components with one edge per account.
    """
    emails = customers.select(
        "customer_id", lit("email").alias("kind"), as_code("email").alias("clue")
    )
    sessions = events.select(
        "customer_id", lit("session").alias("kind"), col("session_id").alias("clue")
    )
    identifiers = materialize(emails.unionByName(sessions).distinct())
    shared_identifiers = (
        identifiers.filter(col("clue") != "")
        .groupBy("kind", "clue")
        .agg(F.min("customer_id").alias("least"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = (
        skew_join(identifiers, shared_identifiers, ["kind", "clue"])
        .select("customer_id", "least")
        .toDF("a", "b")
    )
    non_root_members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    accounts = (
        identifiers.select("customer_id")
        .distinct()
        .join(non_root_members, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
    )
    with_group_size = skew_join(accounts, group_sizes, "group_id", "left").fillna(
        1, ["group_size"]
    )
    return with_group_size.select("customer_id", "group_id", "group_size")
