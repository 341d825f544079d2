"""Delivery time prediction for shipments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, dayofweek, grouping, percentile_approx

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.times import utc_midnight, utc_date
from tillhouse.models.smoothing import smoothed_mean
from tillhouse.operators.joins import skew_join
from tillhouse.reports.fulfilment import delivery_hours
from tillhouse.runtime import materialize

# Prior weight: with this many deliveries, a group's median counts as much as that of its parent group.
PRIOR_DELIVERIES = 10


def predict_delivery_hours(shipments: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_hours`` for each shipment on or after ``cutoff``, trained on deliveries before it.

    The prediction is the median by carrier and shipping weekday, since parcels do not move on
    weekends; a median minimizes the absolute error. Sparse groups are smoothed toward the carrier's
    median, and rare or new carriers toward the global median. With no history the prediction is 0.
    """
    shipments = shipments.withColumn("weekday", dayofweek(utc_date("shipped_ts")))
    history = shipments.filter(col("delivered_ts") < utc_midnight(cutoff)).withColumn(
        "hours", delivery_hours()
    )
    medians = materialize(
        history.rollup("carrier", "weekday").agg(
            (2 - grouping("carrier") - grouping("weekday")).alias("depth"),
            count("hours").alias("deliveries"),
            percentile_approx("hours", 0.5).alias("median"),
        )
    )
    global_median = medians.filter(col("depth") == 0).select("median").scalar()
    predictions = shipments.filter(
        col("shipped_ts") >= utc_midnight(cutoff)
    ).withColumn("predicted_hours", zero_if_null(global_median))
    deliveries = col("deliveries")
    smoothed_hours = smoothed_mean(
        col("median") * deliveries, deliveries, col("predicted_hours"), PRIOR_DELIVERIES
    )
    for group_cols in (["carrier"], ["carrier", "weekday"]):
        group_medians = medians.filter(col("depth") == len(group_cols)).select(
            *group_cols, "deliveries", "median"
        )
        predictions = skew_join(
            predictions, group_medians, group_cols, "left"
        ).withColumn("predicted_hours", smoothed_hours)
        predictions = predictions.drop("deliveries", "median")
    return predictions.select("shipment_id", "shipped_ts", "carrier", "predicted_hours")
