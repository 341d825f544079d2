"""Test that data quality checks and reports detect seeded anomalies and patterns. All rows are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    create_raw_df,
    collect_sorted_rows,
    create_silver_df,
    parse_utc,
)
from tillhouse import datasets as d
from tillhouse.operators.timeline import asof_join
from tillhouse.quality.consistency import customer_log_drift
from tillhouse.quality.timeliness import daily_volume_check
from tillhouse.quality.validation import repair_rejected_rows
from tillhouse.reports import web
from tillhouse.reports.customers import revenue_bridge
from tillhouse.reports.estimates import order_value_quantiles
from tillhouse.reports.fulfilment import delivery_curves, order_status_transitions
from tillhouse.reports.products import discount_bands


def timestamp_for_day(day_offset: int):
    return parse_utc("2026-01-01") + timedelta(days=day_offset)


def test_volume_check_flags_missing_low_and_high_days_but_not_weekend_peaks(spark):
    volumes = {
        day: 300 if timestamp_for_day(day).weekday() >= 5 else 100 for day in range(40)
    } | {28: 0, 29: 30, 30: 600}
    orders = [
        {"order_ts": timestamp_for_day(day)}
        for day, count in volumes.items()
        for _ in range(count)
    ]
    result_df = daily_volume_check(
        {d.ORDERS: create_silver_df(spark, d.ORDERS, orders)}
    )
    assert collect_sorted_rows(
        result_df.filter("verdict NOT IN ('usual', 'no_history')"), "day", "verdict"
    ) == [
        (date(2026, 1, 29), "missing"),
        (date(2026, 1, 30), "low"),
        (date(2026, 1, 31), "high"),
    ]


@pytest.mark.parametrize("daily_rows", [3, 100])
def test_volume_check_flags_every_outage_day_even_when_no_source_has_data(
    spark, daily_rows
):
    orders = [
        {"order_ts": timestamp_for_day(day)} for day in (*range(28), *range(70, 75))
    ] * daily_rows
    result_df = daily_volume_check(
        {d.ORDERS: create_silver_df(spark, d.ORDERS, orders)},
        as_of=timestamp_for_day(84).date(),
    )
    expected = (
        ["no_history"] * 21
        + ["usual"] * 7
        + ["missing"] * 42
        + ["usual"] * 5
        + ["missing"] * 10
    )
    assert collect_sorted_rows(result_df, "day", "verdict") == [
        (timestamp_for_day(day).date(), verdict) for day, verdict in enumerate(expected)
    ]


def test_drift_ignores_changes_after_extract(spark):
    extract = [
        {"customer_id": customer_id, "city": "Ash", "updated_at": timestamp_for_day(5)}
        for customer_id in (1, 2, 3, 4)
    ]
    change_log = [
        (1, "I", 1, "Ash"),
        (1, "U", 9, "Oak"),
        (2, "U", 1, "Oak"),
        (3, "D", 1, None),
        (5, "I", 1, None),
    ]
    changes = [
        {
            "change_id": change_id,
            "customer_id": customer_id,
            "op": op,
            "changed_at": timestamp_for_day(day),
            "city": city,
        }
        for change_id, (customer_id, op, day, city) in enumerate(
            [*change_log, (6, "D", 1, None)]
        )
    ]
    drift = customer_log_drift(
        create_raw_df(spark, d.CUSTOMERS, extract),
        create_raw_df(spark, d.CUSTOMER_CHANGES, changes),
    )
    assert collect_sorted_rows(drift.drop("last_change_id")) == [
        (2, "other_details", "city"),
        (3, "deleted_in_log", None),
        (4, "not_in_log", None),
        (5, "not_in_extract", None),
    ]


def test_repair_recovers_rows_missing_only_customer_id(spark):
    base_shipment = {"order_id": 1, "shipped_ts": "2026-01-01"}
    shipments = [
        base_shipment | {"shipment_id": "recoverable"},
        base_shipment | {"shipment_id": "already valid", "customer_id": 8},
        base_shipment | {"shipment_id": "no time either", "shipped_ts": "soon"},
        base_shipment | {"shipment_id": "unknown order", "order_id": 2},
    ]
    orders = create_silver_df(spark, d.ORDERS, [{"order_id": 1, "customer_id": 7}])
    repaired_df = repair_rejected_rows(
        create_raw_df(spark, d.SHIPMENTS, shipments), d.SHIPMENTS, orders
    )
    assert collect_sorted_rows(repaired_df, "shipment_id", "customer_id") == [
        ("recoverable", 7)
    ]


def test_revenue_bridge_tracks_customer_churn_and_reactivation(spark):
    monthly_spend = {1: 10, 2: 25, 3: 5, 5: 40}
    orders = [
        {
            "order_id": month,
            "customer_id": 1,
            "order_ts": parse_utc(f"2026-0{month}-28"),
        }
        for month in monthly_spend
    ]
    items = [
        {"order_id": month, "quantity": 1, "unit_price": Decimal(amount)}
        for month, amount in monthly_spend.items()
    ]
    assert collect_sorted_rows(
        revenue_bridge(
            create_raw_df(spark, d.ORDER_ITEMS, items),
            create_raw_df(spark, d.ORDERS, orders),
        )
    ) == [
        (202601, "new", 1, 10),
        (202602, "spent_more", 1, 15),
        (202603, "spent_less", 1, -20),
        (202604, "lapsed", 1, -5),
        (202605, "returned", 1, 40),
    ]


def test_delivery_curve_counts_lost_shipments_and_censors_recent_ones(spark):
    shipment_days = [(0, 1), (0, 1), (0, 3), (0, None), (10, None)]
    shipments = [
        {
            "shipment_id": str(i),
            "carrier": "ROAD",
            "shipped_ts": timestamp_for_day(ship_day),
            "delivered_ts": delivery_day and timestamp_for_day(delivery_day),
        }
        for i, (ship_day, delivery_day) in enumerate(shipment_days)
    ]
    curve = delivery_curves(create_silver_df(spark, d.SHIPMENTS, shipments))
    assert_same_rows(
        collect_sorted_rows(curve), [("ROAD", 1, 4, 2, 0.5), ("ROAD", 3, 2, 1, 0.75)]
    )


def test_transitions_start_from_extract_and_deduplicate_changes(spark):
    order = {"order_id": 1, "order_ts": timestamp_for_day(0)}
    changes = [
        order
        | {
            "change_id": 1,
            "op": "U",
            "changed_at": timestamp_for_day(1),
            "status": "SHIPPED",
        },
        {"order_id": 1, "change_id": 2, "op": "D", "changed_at": timestamp_for_day(2)},
    ]
    extract = create_raw_df(spark, d.ORDERS, [order | {"status": "PAID"}])
    transitions = order_status_transitions(
        extract, create_raw_df(spark, d.ORDER_CHANGES, changes * 2)
    )
    assert collect_sorted_rows(transitions) == [
        ("PAID", "SHIPPED", 1, 24.0),
        ("SHIPPED", "(deleted)", 1, 48.0),
    ]


def test_transitions_are_ordered_by_change_id_not_commit_time(spark):
    change_log = [
        (1, "I", 5, 1, "PENDING"),
        (1, "D", 3, None, None),
        (1, "I", 4, 2, "PAID"),
        (2, "D", 1, None, None),
    ]
    changes = [
        {
            "change_id": change_id,
            "order_id": order_id,
            "op": op,
            "changed_at": timestamp_for_day(change_day),
            "order_ts": order_day and timestamp_for_day(order_day),
        }
        | {"status": status}
        for change_id, (order_id, op, change_day, order_day, status) in enumerate(
            change_log
        )
    ]
    extract = create_raw_df(
        spark, d.ORDERS, [{"order_id": 2, "order_ts": timestamp_for_day(0)}]
    )
    assert collect_sorted_rows(
        order_status_transitions(
            extract, create_raw_df(spark, d.ORDER_CHANGES, changes)
        )
    ) == [
        (None, "(deleted)", 1, 24.0),
        ("(deleted)", "PAID", 1, 48.0),
        ("(new)", "PENDING", 1, 96.0),
        ("PENDING", "(deleted)", 1, 48.0),
    ]


def test_quantiles_are_exact_beyond_double_precision(spark):
    max_item = {"quantity": 2**31 - 1, "unit_price": Decimal("9999999999.99")}
    small_items = [
        {"order_id": n, "quantity": n, "unit_price": Decimal("0.01")}
        for n in range(1, 101)
    ]
    items = create_raw_df(
        spark, d.ORDER_ITEMS, [*small_items, *(item | max_item for item in small_items)]
    )
    base_amount = max_item["quantity"] * max_item["unit_price"]
    quantiles = order_value_quantiles(
        items, create_raw_df(spark, d.ORDERS, small_items)
    )
    assert collect_sorted_rows(quantiles) == [
        (
            None,
            100,
            *(base_amount + Decimal(offset) for offset in ("0.50", "0.90", "0.99")),
        )
    ]


def test_tied_purchases_share_one_lookup_and_are_all_attributed(spark, monkeypatch):
    def spy_asof_join(df, *args):
        lookup_row_counts.append(df.count())
        return asof_join(df, *args)

    lookup_row_counts = []
    join_keys = {"customer_id": 1, "product_id": 1}
    monkeypatch.setattr(web, "asof_join", spy_asof_join)
    purchases = [
        join_keys
        | {
            "event_id": str(n),
            "event_type": "purchase",
            "event_ts": timestamp_for_day(1),
        }
        for n in range(500)
    ]
    view = join_keys | {
        "event_id": "view",
        "event_type": "product_view",
        "event_ts": timestamp_for_day(0),
    }
    attributed_df = web.last_view_attribution(
        create_silver_df(spark, d.WEB_EVENTS, [view, *purchases])
    )
    assert collect_sorted_rows(attributed_df, "view_event_id") == [
        ("view",)
    ] * 500 and lookup_row_counts == [1]


def test_rounding_to_cents_does_not_change_discount_band(spark):
    base_item = {"order_id": 1, "product_id": 1, "quantity": 2}
    items = [
        base_item | {"unit_price": Decimal(price)}
        for price in ("17.99", "18.00", "19.99")
    ]
    bands = discount_bands(
        create_raw_df(spark, d.ORDER_ITEMS, items),
        create_raw_df(spark, d.ORDERS, [{"order_id": 1}]),
        create_raw_df(
            spark, d.PRODUCTS, [{"product_id": 1, "unit_price": Decimal("19.99")}] * 2
        ),
    )
    assert collect_sorted_rows(
        bands, "discount_percent", "line_count", "revenue_given_up"
    ) == [(0, 1, 0), (10, 2, Decimal("7.98"))]
