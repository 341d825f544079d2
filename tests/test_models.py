"""Test that models beat a naive baseline on holdout data, avoid data leakage, and handle edge-case input."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    get_sample_extracts_dir,
    create_silver_df,
    query_duckdb,
    parse_utc,
)
from tillhouse import datasets as d
from tillhouse.functions.times import utc_midnight
from tillhouse.models import queries
from tillhouse.models.anomalies import score_payments
from tillhouse.models.delivery_time import predict_delivery_hours
from tillhouse.models.demand import forecast_category_demand
from tillhouse.models.queries import FORECAST_START, TRAINING_CUTOFF
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchases
from tillhouse.models.segments import segment_customers
from tillhouse.shop import load, load_all

pytestmark = pytest.mark.usefixtures("only_scalable_plans")


def get_purchases(extracts_dir, cutoff_operator):
    purchases = defaultdict(set)
    query = f"SELECT customer_id, product_id FROM order_lines WHERE order_ts {cutoff_operator} '{TRAINING_CUTOFF}'"
    for customer, product in query_duckdb(extracts_dir, query):
        if customer is not None and product is not None:
            purchases[customer].add(product)
    return purchases


def get_validated_recommendations(spark, extracts_dir):
    """Return recommendations per customer, asserting they are complete, ranked and exclude past purchases."""
    purchases = get_purchases(extracts_dir, "<")
    recommendations = defaultdict(list)
    for customer, *entry in collect_sorted_rows(
        queries.product_recommendations(spark, extracts_dir)
    ):
        recommendations[customer].append(entry)
    assert set(recommendations) <= set(purchases)
    sold_products = set().union(*purchases.values())
    for customer, purchased in purchases.items():
        ranks, products, scores = (
            [entry[field] for entry in recommendations[customer]] for field in range(3)
        )
        assert ranks == list(range(1, min(10, len(sold_products - purchased)) + 1))
        assert len(set(products) & (sold_products - purchased)) == len(products)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {
        customer: {product for _, product, _ in entries}
        for customer, entries in recommendations.items()
    }


def test_recommendations_beat_popularity_baseline(spark, sample):
    train = get_purchases(sample, "<")
    holdout = get_purchases(sample, ">=")
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        customer: set([item for item in popular if item not in purchased][:10])
        for customer, purchased in train.items()
    }

    def count_hits(recommendations):
        return sum(
            len(products & holdout[customer])
            for customer, products in recommendations.items()
        )

    assert count_hits(get_validated_recommendations(spark, sample)) > 1.25 * count_hits(
        baseline
    )


@pytest.mark.parametrize("source", ["messy", "empty"])
def test_recommendations_are_complete_on_messy_or_empty_input(
    spark, request, as_on_a_cluster, source
):
    get_validated_recommendations(spark, request.getfixturevalue(source))


def test_segments_are_nonempty_with_low_inertia(spark, sample):
    rows = np.array(collect_sorted_rows(queries.customer_segments(spark, sample)))
    features, segments = np.log1p(rows[:, 1:4]), rows[:, 4]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    inertia = sum(
        ((features[segments == n] - features[segments == n].mean(axis=0)) ** 2).sum()
        for n in range(5)
    )
    assert set(segments) == set(range(5))
    assert inertia <= 0.35 * (features**2).sum()


def test_segment_features_match_sql_and_identical_features_share_a_segment(
    spark, extracts
):
    features_query = """
        SELECT customer_id, max(max(order_ts::DATE)) OVER () - max(order_ts::DATE),
               count(DISTINCT order_id), count(order_item_id)
        FROM silver_orders LEFT JOIN order_items USING (order_id)
        WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY customer_id
    """
    rows = collect_sorted_rows(queries.customer_segments(spark, extracts))
    assert [row[:4] for row in rows] == query_duckdb(extracts, features_query)
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})


def test_identical_buyers_form_one_segment(spark):
    orders = [
        {"order_id": n, "customer_id": n, "order_ts": parse_utc("2026-01-01")}
        for n in range(3)
    ]
    segments_df = segment_customers(
        create_silver_df(spark, d.ORDER_ITEMS, []),
        create_silver_df(spark, d.ORDERS, orders),
    )
    assert collect_sorted_rows(segments_df, "segment") == [(0,)] * 3


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, sample):
    horizon_filter = f"order_ts >= '{TRAINING_CUTOFF}' AND order_ts < '{TRAINING_CUTOFF + timedelta(days=90)}'"
    repeat_buyers = set(
        query_duckdb(
            sample, f"SELECT customer_id FROM silver_orders WHERE {horizon_filter}"
        )
    )
    probabilities = dict(
        collect_sorted_rows(
            queries.repeat_purchase_prediction(spark, sample),
            "customer_id",
            "probability",
        )
    )
    positives = np.array(
        [
            prob
            for customer, prob in probabilities.items()
            if (customer,) in repeat_buyers
        ]
    )
    negatives = np.array(
        [
            prob
            for customer, prob in probabilities.items()
            if (customer,) not in repeat_buyers
        ]
    )
    auc = (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2
    assert auc >= 0.75
    assert (
        abs(fmean(probabilities.values()) - len(positives) / len(probabilities)) <= 0.05
    )


def test_every_buyer_before_cutoff_gets_a_probability(spark, extracts):
    history_query = f"""
        SELECT customer_id, count(*), max(order_ts) FROM silver_orders
        WHERE customer_id IS NOT NULL AND order_ts < '{TRAINING_CUTOFF}' GROUP BY customer_id
    """
    rows = collect_sorted_rows(queries.repeat_purchase_prediction(spark, extracts))
    assert [row[:3] for row in rows] == query_duckdb(extracts, history_query)
    assert all(0 <= row[3] <= 1 for row in rows)


def test_delivery_predictions_beat_mean_baseline(spark, sample):
    deliveries = query_duckdb(
        sample,
        """
        SELECT shipment_id, shipped_ts, carrier, delivered_ts, epoch(delivered_ts - shipped_ts) / 3600
        FROM silver_shipments WHERE delivered_ts >= shipped_ts
        """,
    )
    cutoff = parse_utc(str(TRAINING_CUTOFF))
    mean_hours = fmean(
        hours for *_, delivered_ts, hours in deliveries if delivered_ts < cutoff
    )
    predictions = {
        row[:3]: row[3]
        for row in collect_sorted_rows(queries.delivery_time_prediction(spark, sample))
    }
    holdout = [(predictions[row[:3]], row[4]) for row in deliveries if row[1] >= cutoff]
    assert sum(abs(predicted - hours) for predicted, hours in holdout) <= 0.7 * sum(
        abs(mean_hours - hours) for _, hours in holdout
    )


def test_every_holdout_shipment_gets_a_prediction(spark, extracts):
    holdout_query = f"SELECT shipment_id, shipped_ts, carrier FROM silver_shipments WHERE shipped_ts >= '{TRAINING_CUTOFF}'"
    rows = collect_sorted_rows(queries.delivery_time_prediction(spark, extracts))
    assert [row[:3] for row in rows] == query_duckdb(extracts, holdout_query)
    assert all(0 <= row[3] < math.inf for row in rows)


def test_shipment_without_history_gets_a_prediction(spark):
    shipment = {
        "shipment_id": "s",
        "carrier": "NEW",
        "shipped_ts": parse_utc("2026-09-01"),
    }
    shipments_df = create_silver_df(spark, d.SHIPMENTS, [shipment])
    assert collect_sorted_rows(
        predict_delivery_hours(shipments_df, TRAINING_CUTOFF), "predicted_hours"
    ) == [(0.0,)]


def get_daily_demand(extracts_dir):
    query = """
        SELECT category, order_ts::DATE, count(DISTINCT order_id)
        FROM order_lines
        JOIN (SELECT product_id, min(upper(replace(category, 'ß', 'SS'))) AS category
              FROM silver_products WHERE category <> '' GROUP BY product_id) USING (product_id)
        WHERE order_ts IS NOT NULL GROUP BY ALL
    """
    return Counter(
        {
            (category, day): order_count
            for category, day, order_count in query_duckdb(extracts_dir, query)
        }
    )


# With only one or two orders per category per day, noise leaves little room to improve on the baseline.
@pytest.mark.parametrize(("scale", "error_ratio"), [("sf0.01", 1.0), ("sf0.1", 0.8)])
def test_forecast_beats_trailing_four_week_mean(spark, scale, error_ratio):
    actual = get_daily_demand(get_sample_extracts_dir(scale))
    model_error = 0
    baseline_error = 0
    for category, day, predicted in collect_sorted_rows(
        queries.category_demand_forecast(spark, get_sample_extracts_dir(scale))
    ):
        baseline = fmean(
            actual[category, FORECAST_START - timedelta(days=lag)]
            for lag in range(1, 29)
        )
        model_error += abs(predicted - actual[category, day])
        baseline_error += abs(baseline - actual[category, day])
    assert model_error <= error_ratio * baseline_error


def test_forecast_covers_four_weeks_for_every_category_with_history(spark, extracts):
    categories = {
        category for category, day in get_daily_demand(extracts) if day < FORECAST_START
    }
    forecast_days = [FORECAST_START + timedelta(days=offset) for offset in range(28)]
    rows = collect_sorted_rows(queries.category_demand_forecast(spark, extracts))
    assert [row[:2] for row in rows] == [
        (category, day) for category in sorted(categories) for day in forecast_days
    ]
    assert all(0 <= row[2] < math.inf for row in rows)


@pytest.mark.parametrize(
    "model",
    [
        lambda items_df, orders_df, _: recommend_products(
            items_df, orders_df, TRAINING_CUTOFF
        ),
        lambda _, orders_df, __: predict_repeat_purchases(orders_df, TRAINING_CUTOFF),
        lambda items_df, orders_df, products_df: forecast_category_demand(
            items_df, orders_df, products_df, TRAINING_CUTOFF
        ),
    ],
    ids=["recommendations", "repeat_purchases", "demand"],
)
def test_holdout_orders_do_not_leak_into_models(spark, sample, model):
    items_df, orders_df, products_df = load_all(
        spark, sample, d.ORDER_ITEMS, d.ORDERS, d.PRODUCTS
    )
    train_orders_df = orders_df.filter(col("order_ts") < utc_midnight(TRAINING_CUTOFF))
    assert_same_rows(
        collect_sorted_rows(model(items_df, orders_df, products_df)),
        collect_sorted_rows(model(items_df, train_orders_df, products_df)),
    )


def test_holdout_deliveries_do_not_leak_into_predictions(spark, sample):
    shipments_df = load(spark, sample, d.SHIPMENTS)
    known_delivered_ts = when(
        col("delivered_ts") < utc_midnight(TRAINING_CUTOFF), col("delivered_ts")
    )
    masked_df = shipments_df.withColumn("delivered_ts", known_delivered_ts).drop(
        "shipment_status"
    )
    expected = collect_sorted_rows(
        predict_delivery_hours(shipments_df, TRAINING_CUTOFF)
    )
    assert_same_rows(
        collect_sorted_rows(predict_delivery_hours(masked_df, TRAINING_CUTOFF)),
        expected,
    )


def test_injected_anomalies_rank_first_with_correct_reasons(spark):
    """Each synthetic customer has a different typical amount. Cash payments are common but have no web events."""
    rng = random.Random(3)
    order_ts = parse_utc("2026-01-01")
    payments, orders, events = [], [], []
    for order_id in range(1200):
        customer_id = order_id % 4
        shared_fields = {
            "order_id": order_id,
            "customer_id": customer_id,
            "currency": "USD",
        }
        typical_payment = {
            "amount": 10 * 3**customer_id * rng.uniform(0.9, 1.1),
            "payment_method": "CARD" if customer_id else "CASH",
        }
        payments.append(
            shared_fields
            | typical_payment
            | {"payment_id": str(order_id), "payment_ts": order_ts + timedelta(hours=1)}
        )
        orders.append(shared_fields | {"order_ts": order_ts})
        events += (
            [{"order_id": order_id, "event_type": "purchase"}]
            if customer_id and order_id != 6
            else []
        )
    payments[1]["amount"] = 270.0
    payments[2]["payment_method"] = "VOUCHER"
    payments[3]["currency"] = "EUR"
    payments[5]["payment_ts"] = order_ts - timedelta(days=1)
    scores_df = score_payments(
        create_silver_df(spark, d.PAYMENTS, payments),
        create_silver_df(spark, d.ORDERS, orders),
        create_silver_df(spark, d.WEB_EVENTS, events),
    )
    assert collect_sorted_rows(
        scores_df.filter("anomaly_rank <= 5"), "order_id", "main_reason"
    ) == [
        (1, "unusual_amount"),
        (2, "unusual_method"),
        (3, "other_currency"),
        (5, "before_order"),
        (6, "not_seen_on_site"),
    ]


def test_every_payment_is_scored_and_ranked_once(spark, extracts):
    ranked_df = queries.payment_anomaly_scores(spark, extracts)
    rows = collect_sorted_rows(
        ranked_df, "anomaly_rank", "anomaly_score", "payment_id", "order_id"
    )
    scores = [row[1] for row in rows]
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    assert scores == sorted(scores, reverse=True) and all(
        0 <= score < math.inf for score in scores
    )
    expected = query_duckdb(
        extracts, "SELECT DISTINCT payment_id, order_id FROM silver_payments"
    )
    assert sorted(row[2:] for row in rows) == expected
