"""Order fulfilment and delivery reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    explode,
    inline,
    lead,
    least,
    product,
    sequence,
    struct,
    when,
)

from tillhouse.functions.text import null_if_empty
from tillhouse.functions.times import HOUR, elapsed_micros, month_key, utc_date
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import exact_percentiles
from tillhouse.operators.timeline import with_previous
from tillhouse.plans.codes import SUCCESS, is_delete, has_payment_status
from tillhouse.runtime import checkpoint


def delivery_hours() -> Column:
    """Return the delivery time in hours, or null if undelivered or ``delivered_ts`` precedes ``shipped_ts``."""
    return when(
        col("delivered_ts") >= col("shipped_ts"),
        elapsed_micros("shipped_ts", "delivered_ts") / HOUR,
    )


def carrier_delivery_times(shipments: DataFrame) -> DataFrame:
    """Compute shipment volume and the mean, exact median and exact p90 delivery hours per carrier and month."""
    # A struct join key still matches when the carrier is null.
    group_key = struct("carrier", month_key("shipped_ts").alias("month_key"))
    durations = shipments.select(
        group_key.alias("group"), delivery_hours().alias("hours")
    )
    volumes = durations.groupBy("group").agg(
        count("*").alias("shipments_count"),
        count("hours").alias("delivered_count"),
        avg("hours").alias("mean_hours"),
    )
    percentiles = exact_percentiles(
        durations, ["group"], "hours", {"median_hours": 0.5, "p90_hours": 0.9}
    )
    return (
        volumes.join(percentiles, "group", "left").select("group.*", "*").drop("group")
    )


def order_fulfilment_timeline(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Return each order's first payment, first shipment and last delivery times, and the furthest stage reached."""
    paid = (
        payments.filter(has_payment_status(SUCCESS))
        .groupBy("order_id")
        .agg(F.min("payment_ts").alias("paid_ts"))
    )
    shipped = shipments.groupBy("order_id").agg(
        F.min("shipped_ts").alias("shipped_ts"),
        F.max("delivered_ts").alias("delivered_ts"),
        count_distinct("shipment_id").alias("parcels"),
    )
    stage = (
        when(col("delivered_ts").isNotNull(), "delivered")
        .when(col("shipped_ts").isNotNull(), "shipped")
        .when(col("paid_ts").isNotNull(), "paid")
        .otherwise("ordered")
    )
    timeline = (
        orders.select("order_id", "order_ts")
        .join(paid, "order_id", "left")
        .join(shipped, "order_id", "left")
    )
    return timeline.fillna(0, ["parcels"]).withColumn("stage", stage)


def order_status_transitions(orders: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Count each status transition in the change log and compute the mean order age at that transition.

    ``orders`` is the snapshot that the log starts from, and changes are ordered by log position.
    An order with no prior state in either has ``from_status`` ``(new)``; a delete has ``to_status`` ``(deleted)``.
    Useful for spotting invalid transitions, such as a return to pending.
    """
    status = when(is_delete(), "(deleted)").otherwise(col("status")).alias("status")
    changes = order_changes.select(
        "order_id", "change_id", "op", "changed_at", status, "order_ts"
    ).distinct()
    state = struct("status", "order_ts")
    transitions = with_previous(
        changes, ["order_id"], ["change_id"], state, "logged", bursts=True
    )
    previous_state = coalesce("logged", "extracted")
    # Delete records contain only the key, so take order_ts from the previous state.
    order_ts = when(is_delete(), previous_state["order_ts"]).otherwise(col("order_ts"))
    from_status = when(previous_state.isNull(), "(new)").otherwise(
        previous_state["status"]
    )
    return (
        skew_join(
            transitions,
            orders.select("order_id", state.alias("extracted")),
            "order_id",
            "left",
        )
        .withColumn("age", elapsed_micros(order_ts, "changed_at") / HOUR)
        .groupBy(from_status.alias("from_status"), col("status").alias("to_status"))
        .agg(count("*").alias("changes"), avg("age").alias("mean_order_age_hours"))
    )


def parcels_in_transit(shipments: DataFrame) -> DataFrame:
    """Count each carrier's parcels in transit at the end of each day, up to the latest ship date.

    Uses a running sum of deltas: +1 on the ship date and -1 on the delivery date. This avoids
    exploding each parcel into one row per day, which would be unbounded for lost parcels.
    """
    parcel_counts = _count_parcels_by_dates(shipments)
    last_ship_date = parcel_counts.agg(F.max("left_on")).scalar()
    deltas = array(
        struct(col("left_on").alias("day"), col("count").alias("change")),
        struct(col("arrived_on").alias("day"), (-col("count")).alias("change")),
    )
    daily_deltas = (
        parcel_counts.filter(
            col("arrived_on").isNull() | (col("arrived_on") > col("left_on"))
        )
        .select("carrier", inline(deltas))
        .filter(col("day") <= last_ship_date)
        .groupBy("carrier", "day")
        .agg(F.sum("change").alias("change"))
    )
    carrier_window = Window.partitionBy("carrier").orderBy("day")
    running_counts = daily_deltas.withColumns(
        {
            "parcels": F.sum("change").over(carrier_window),
            "until": coalesce(
                date_sub(lead("day").over(carrier_window), 1), last_ship_date
            ),
        }
    )
    transit_date = explode(sequence("day", "until")).alias("transit_date")
    return running_counts.filter(col("parcels") > 0).select(
        "carrier", transit_date, "parcels"
    )


def delivery_curves(shipments: DataFrame) -> DataFrame:
    """Estimate each carrier's ``delivered_share`` of parcels within each number of ``days`` (Kaplan and Meier, 1958).

    Averaging only delivered parcels is biased towards carriers that lose the slow ones. Parcels still
    undelivered on the latest ship date are right-censored: they count as ``under_way`` up to that date.
    """
    parcel_counts = _count_parcels_by_dates(shipments)
    last_ship_date = parcel_counts.agg(F.max("left_on")).scalar()
    outcomes = (
        parcel_counts.withColumn("ended_on", least("arrived_on", last_ship_date))
        .filter(col("ended_on") >= col("left_on"))
        .groupBy("carrier", datediff("ended_on", "left_on").alias("days"))
        .agg(
            F.sum("count").alias("ended"),
            F.sum(when(col("arrived_on") == col("ended_on"), col("count"))).alias(
                "delivered"
            ),
        )
    )
    carrier_window = Window.partitionBy("carrier").orderBy("days")
    at_risk = F.sum("ended").over(Window.partitionBy("carrier").orderBy(desc("days")))
    risk_table = outcomes.select(
        "carrier", "days", at_risk.alias("under_way"), "delivered"
    ).filter(col("delivered") > 0)
    return risk_table.withColumn(
        "delivered_share",
        1 - product(1 - col("delivered") / col("under_way")).over(carrier_window),
    )


def _count_parcels_by_dates(shipments: DataFrame) -> DataFrame:
    """Count parcels per carrier, ``left_on`` and ``arrived_on``, after deduplicating by shipment id."""
    parcels = shipments.groupBy("shipment_id").agg(
        F.min(null_if_empty(col("carrier"))).alias("carrier"),
        utc_date(F.min("shipped_ts")).alias("left_on"),
        utc_date(F.min("delivered_ts")).alias("arrived_on"),
    )
    return checkpoint(parcels.groupBy("carrier", "left_on", "arrived_on").count())
