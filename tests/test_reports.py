"""Test reports with no SQL definition: graph results against brute force, approximations against error bounds."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from itertools import pairwise, product

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    create_silver_df,
    query_duckdb,
    parse_utc,
)
from tillhouse.datasets import WEB_EVENTS
from tillhouse.reports import queries
from tillhouse.reports.web import conversion_funnel

pytestmark = pytest.mark.usefixtures("only_scalable_plans")


def assert_approx_counts(actual, expected):
    """Compare (key, exact count, *distinct counts) rows, allowing distinct counts to differ by up to max(2, 5%)."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for estimate, count in zip(actual_row[2:], expected_row[2:], strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_linked_accounts(spark, extracts):
    identifiers = query_duckdb(
        extracts,
        """
        SELECT 'email', upper(replace(email, 'ß', 'SS')), customer_id FROM silver_customers
        UNION SELECT 'session', session_id, customer_id FROM silver_events
        """,
    )
    edges = [
        (first[2], second[2])
        for first, second in pairwise(identifiers)
        if first[1] and first[:2] == second[:2]
    ]
    components = brute_force.find_connected_components(
        {customer for *_, customer in identifiers}, edges
    )
    sizes = Counter(components.values())
    expected = [
        (customer, component, sizes[component])
        for customer, component in components.items()
    ]
    assert_same_rows(
        collect_sorted_rows(queries.linked_accounts(spark, extracts)), expected
    )


def test_product_browse_rank(spark, extracts):
    views = query_duckdb(
        extracts,
        """
        SELECT DISTINCT session_id, event_ts, product_id FROM landed_events
        WHERE event_code = 'PRODUCT_VIEW' AND session_id IS NOT NULL
        """,
    )
    transitions = Counter(
        (a[2], b[2]) for a, b in pairwise(views) if a[0] == b[0] and a[2] != b[2]
    )
    expected = brute_force.page_rank(
        {view[2] for view in views}, transitions, iterations=10
    )
    assert_same_rows(
        collect_sorted_rows(queries.product_browse_rank(spark, extracts)),
        expected.items(),
    )


def test_conversion_funnel_matches_brute_force_for_all_five_event_sessions(spark):
    steps = ("product_view", "add_to_cart", "checkout", "purchase")
    events, expected = [], []
    for session_id, event_types in enumerate(product(steps, repeat=5)):
        steps_reached = 0
        for minute, event_type in enumerate(event_types):
            event_ts = parse_utc("2026-01-01") + timedelta(minutes=minute)
            events.append(
                {
                    "session_id": str(session_id),
                    "device": str(session_id),
                    "event_type": event_type,
                    "event_ts": event_ts,
                }
            )
            steps_reached += steps[steps_reached : steps_reached + 1] == (event_type,)
        expected.append(
            (str(session_id), 1, *(int(steps_reached > step) for step in range(4)))
        )
    assert_same_rows(
        collect_sorted_rows(
            conversion_funnel(create_silver_df(spark, WEB_EVENTS, events))
        ),
        expected,
    )


def test_monthly_distincts(spark, extracts):
    exact_query = """
        SELECT strftime(order_ts, '%Y%m')::INT, count(*),
               count(DISTINCT order_id), count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM order_lines WHERE order_ts IS NOT NULL GROUP BY 1
    """
    assert_approx_counts(
        collect_sorted_rows(queries.approx_monthly_distincts(spark, extracts)),
        query_duckdb(extracts, exact_query),
    )


def test_active_visitors(spark, extracts):
    exact_query = """
        SELECT day, count(*) FILTER (event_ts::DATE = day), count(DISTINCT customer_id) FILTER (event_ts::DATE = day),
               count(DISTINCT customer_id) FILTER (event_ts::DATE > day - 7), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT event_ts::DATE AS day FROM silver_events)
        JOIN silver_events ON event_ts::DATE BETWEEN day - 29 AND day
        GROUP BY day
    """
    assert_approx_counts(
        collect_sorted_rows(queries.approx_active_visitors(spark, extracts)),
        query_duckdb(extracts, exact_query),
    )


def test_order_value_quantiles(spark, extracts):
    query = """
        SELECT currency, list(value ORDER BY value)
        FROM (SELECT currency, coalesce(sum(line_total), 0) AS value FROM order_lines GROUP BY currency, order_id)
        GROUP BY currency
    """
    actual = collect_sorted_rows(queries.approx_order_value_quantiles(spark, extracts))
    expected = query_duckdb(extracts, query)
    assert [row[:2] for row in actual] == [
        (currency, len(values)) for currency, values in expected
    ]
    for (_, count, *estimates), (_, values) in zip(actual, expected, strict=True):
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_heavy_hitters(spark, extracts):
    actual = collect_sorted_rows(queries.approx_heavy_hitters(spark, extracts))
    for key_column in ("customer_id", "product_id"):
        exact_query = f"SELECT {key_column}, count(*) FROM web_events WHERE {key_column} IS NOT NULL GROUP BY 1"
        exact_counts = dict(query_duckdb(extracts, exact_query))
        estimates, total = {
            value: estimate
            for column, value, estimate in actual
            if column == key_column
        }, sum(exact_counts.values())
        assert {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        } <= set(estimates)
        for value, estimate in estimates.items():
            assert (
                abs(estimate - exact_counts[value])
                <= 0.005 * total
                <= exact_counts[value]
            )
