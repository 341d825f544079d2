"""Entry points that train and apply each model on a ``source``: a data lake root or a folder of raw extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
    WEB_EVENTS,
)
from tillhouse.models.anomalies import score_payments
from tillhouse.models.delivery_time import predict_delivery_hours
from tillhouse.models.demand import forecast_category_demand
from tillhouse.models.recommendations import NUM_TASTE_CLUSTERS, recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_customers
from tillhouse.shop import load, load_all

# Default cutoffs; data on or after these dates is excluded from training.
TRAINING_CUTOFF = date(2026, 8, 1)
FORECAST_START = date(2026, 10, 1)


def product_recommendations(
    spark: SparkSession,
    source: str,
    cutoff: date = TRAINING_CUTOFF,
    tastes: int = NUM_TASTE_CLUSTERS,
) -> DataFrame:
    """Recommend ten new products to each buyer."""
    return recommend_products(
        *load_all(spark, source, ORDER_ITEMS, ORDERS), cutoff, tastes=tastes
    )


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Group buyers into five segments by ordering behaviour."""
    return segment_customers(*load_all(spark, source, ORDER_ITEMS, ORDERS))


def repeat_purchase_prediction(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each buyer's probability of ordering again within 90 days."""
    return predict_repeat_purchases(load(spark, source, ORDERS), cutoff)


def delivery_time_prediction(
    spark: SparkSession, source: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the delivery time in hours for each shipment on or after ``cutoff``."""
    return predict_delivery_hours(load(spark, source, SHIPMENTS), cutoff)


def category_demand_forecast(
    spark: SparkSession, source: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Forecast each category's daily orders for four weeks."""
    return forecast_category_demand(
        *load_all(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS), cutoff
    )


def payment_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank payments by anomaly score."""
    return score_payments(*load_all(spark, source, PAYMENTS, ORDERS, WEB_EVENTS))
