"""Anomaly scoring that ranks payments for review by a fraud analyst."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    log,
    struct,
    var_pop,
    when,
)

from tillhouse.functions.numbers import is_finite
from tillhouse.models.smoothing import smoothed_mean
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import running_totals
from tillhouse.plans.codes import PURCHASE, has_event_type
from tillhouse.runtime import materialize

# Prior weight: with this many other payments, a customer's history counts as much as the population baseline.
PRIOR_PAYMENTS = 5

# Variance floor for log amounts, about 10% either way, so that a one-cent difference is never an outlier.
MIN_VARIANCE = 0.01

_PAYMENT_COLUMNS = (
    "payment_id",
    "order_id",
    "customer_id",
    "payment_ts",
    "amount",
    "payment_method",
)


def _anomaly_flags() -> dict[str, Column]:
    return {
        "impossible_amount": ~is_finite("amount"),
        "no_order": col("has_order").isNull(),
        "other_customer": col("customer_id") != col("order_customer_id"),
        "other_currency": col("currency") != col("order_currency"),
        "before_order": col("payment_ts") < col("order_ts"),
        "not_seen_on_site": col("seen_on_site").isNull(),
    }


def score_payments(
    payments: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per payment and order, with its ``anomaly_score``, ``main_reason`` and ``anomaly_rank``.

    The score sums the negative log probabilities of the amount given the customer, the method given
    the customer, and each anomaly flag given the method. A flag that is common for a method, such as
    cash without a site visit, therefore contributes little. Customer baselines are leave-one-out,
    so a payment cannot bias the history it is scored against.
    """
    features = _add_baseline_stats(
        materialize(_add_anomaly_features(payments, orders, events))
    )
    score_terms = {
        "unusual_amount": _amount_anomaly_score(),
        "unusual_method": -log(
            smoothed_mean(
                col("same_method") - 1,
                col("own_payments") - 1,
                col("method_share"),
                PRIOR_PAYMENTS,
            )
        ),
        **{
            flag: when(col(flag), -log(f"{flag}_rate")).otherwise(0.0)
            for flag in _anomaly_flags()
        },
    }
    reasons = [
        struct(value.alias("weight"), lit(name).alias("name"))
        for name, value in score_terms.items()
    ]
    scored = features.select(
        *_PAYMENT_COLUMNS,
        F.round(sum(score_terms.values()), 6).alias("anomaly_score"),
        greatest(*reasons)["name"].alias("main_reason"),
    )
    rank_order = [desc("anomaly_score"), asc("payment_id"), asc("order_id")]
    return running_totals(scored, [], rank_order, {"anomaly_rank": lit(1)}).drop(
        "anomaly_rank_total"
    )


def _add_anomaly_features(
    payments: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Keep each payment's earliest record and add ``log_amount``, ``method`` and a column per anomaly flag."""
    deduplicated = keep_first(
        payments.select(*_PAYMENT_COLUMNS, "currency"),
        ["payment_id", "order_id"],
        by=["payment_ts"],
    )
    order_details = orders.select(
        "order_id",
        "order_ts",
        lit(True).alias("has_order"),
        col("customer_id").alias("order_customer_id"),
        col("currency").alias("order_currency"),
    )
    web_orders = (
        events.filter(has_event_type(PURCHASE))
        .select("order_id", lit(True).alias("seen_on_site"))
        .distinct()
    )
    return skew_join(
        skew_join(deduplicated, order_details, "order_id", "left"),
        web_orders,
        "order_id",
        "left",
    ).select(
        *_PAYMENT_COLUMNS,
        when(is_finite("amount"), log("amount")).alias("log_amount"),
        coalesce("payment_method", lit("")).alias("method"),
        *(
            condition.eqNullSafe(True).alias(flag)
            for flag, condition in _anomaly_flags().items()
        ),
    )


def _add_baseline_stats(payments: DataFrame) -> DataFrame:
    """Add per-method baseline statistics and per-customer totals to each payment."""
    method_stats = materialize(
        payments.groupBy("method").agg(
            (count("*") / payments.agg(count("*")).scalar()).alias("method_share"),
            avg("log_amount").alias("method_mean"),
            var_pop("log_amount").alias("method_variance"),
            *(
                ((count_if(flag) + 1) / (count("*") + 2)).alias(f"{flag}_rate")
                for flag in _anomaly_flags()
            ),
        )
    )
    centered = skew_join(payments, method_stats, "method").withColumn(
        "offset", col("log_amount") - col("method_mean")
    )
    customer_method_stats = centered.groupBy("customer_id", "method").agg(
        count("*").alias("same_method"),
        count("offset").alias("amounts"),
        F.sum("offset").alias("offsets"),
        F.sum(col("offset") ** 2).alias("squares"),
    )
    customer_stats = customer_method_stats.groupBy("customer_id").agg(
        F.sum("same_method").alias("own_payments"),
        *(
            F.sum(name).alias(f"own_{name}")
            for name in ("amounts", "offsets", "squares")
        ),
    )
    return skew_join(
        centered,
        customer_method_stats.join(customer_stats, "customer_id"),
        ["customer_id", "method"],
    )


def _amount_anomaly_score() -> Column:
    """Return half the squared z-score of the log amount, relative to the customer's other payments."""
    residual = col("offset")
    other_count = col("own_amounts") - 1
    total = col("own_offsets") - residual
    sum_squares = col("own_squares") - residual**2
    mean = smoothed_mean(total, other_count, 0.0, PRIOR_PAYMENTS)
    variance = smoothed_mean(
        sum_squares - mean * total, other_count, col("method_variance"), PRIOR_PAYMENTS
    )
    return coalesce(
        (residual - mean) ** 2 / greatest(variance, lit(MIN_VARIANCE)) / 2, lit(0.0)
    )
