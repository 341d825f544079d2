"""Repeat purchase prediction, used to target win-back campaigns at buyers unlikely to reorder."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit, log1p, when

from tillhouse.functions.times import DAY, elapsed_micros, utc_midnight
from tillhouse.plans.orders import buyer_orders
from tillhouse.runtime import materialize


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict each existing buyer's ``probability`` of ordering in the ``horizon_days`` from ``cutoff``.

    A logistic regression is trained on the latest fully observed horizon, with features as of its
    start and labels from the orders placed during it. If the training data does not contain both
    classes, all buyers get the smoothed repeat rate.
    """
    history = buyer_orders(orders).filter(col("order_ts") < utc_midnight(cutoff))
    examples = materialize(
        _build_buyer_features(
            history, cutoff - timedelta(days=horizon_days), horizon_days
        )
    )
    num_examples, num_positives = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_positives < num_examples:
        training = examples.select(
            "label", array_to_vector(col("habits")).alias("features")
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        terms = (
            col("habits")[index] * weight
            for index, weight in enumerate(model.coefficients.toArray().tolist())
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        probability = lit((num_positives + 1) / (num_examples + 2))
    buyers = _build_buyer_features(history, cutoff, horizon_days)
    return buyers.select(
        "customer_id", "prior_orders", "last_order_ts", probability.alias("probability")
    )


def _build_buyer_features(
    orders: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build features (``habits``) and a repeat purchase ``label`` for buyers with orders before ``as_of_date``."""
    age_days = elapsed_micros("order_ts", utc_midnight(as_of_date)) / DAY
    is_prior = age_days > 0
    features = [
        F.min(when(is_prior, age_days)),
        count_if(is_prior & (age_days <= horizon_days)),
        count_if(is_prior & (age_days <= 2 * horizon_days)),
    ]
    buyers = orders.groupBy("customer_id").agg(
        count_if(is_prior).alias("prior_orders"),
        F.max(when(is_prior, col("order_ts"))).alias("last_order_ts"),
        array(*map(log1p, features)).alias("habits"),
        F.max(~is_prior).cast("double").alias("label"),
    )
    return buyers.filter(col("prior_orders") > 0)
