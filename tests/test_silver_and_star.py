"""Test cleaning, validation and star schema rules on small synthetic datasets."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tests.support import (
    assert_same_rows,
    create_raw_df,
    collect_sorted_rows,
    create_silver_df,
    parse_utc,
)
from tillhouse import datasets as d
from tillhouse.plans import star
from tillhouse.plans.silver import broken_rules, clean, rejected_rows, valid_rows
from tillhouse.shop import load_all
from tillhouse.sources.files import read_extract

PAYMENT = {
    "payment_id": "p",
    "order_id": 1,
    "customer_id": 1,
    "payment_ts": "2026-01-01 10:00:00",
    "amount": 5.0,
}
SHIPMENT = {
    "shipment_id": "s",
    "order_id": 1,
    "customer_id": 1,
    "shipped_ts": "2026-01-02",
}
EVENT = {"event_id": "e", "customer_id": 1, "product_id": 1, "event_ts": "2026-01-01"}


@pytest.mark.parametrize(
    ("dataset", "record", "harmless", "fatal"),
    [
        (
            d.PAYMENTS,
            PAYMENT,
            [{"amount": 0.01}, {"amount": float("nan")}, {"payment_id": " "}],
            [
                {"amount": 0.0},
                {"amount": -1.0},
                {"amount": None},
                {"payment_id": ""},
                {"payment_ts": "junk"},
            ],
        ),
        (
            d.SHIPMENTS,
            SHIPMENT,
            [{"delivered_ts": "junk"}, {"delivered_ts": "2026-01-01"}],
            [{"shipment_id": ""}, {"order_id": None}, {"shipped_ts": "2026-02-30"}],
        ),
        (
            d.WEB_EVENTS,
            EVENT,
            [{"event_id": ""}, {"order_id": None}],
            [{"product_id": None}, {"event_ts": ""}],
        ),
    ],
    ids=["payments", "shipments", "web_events"],
)
def test_each_row_is_either_valid_or_rejected(spark, dataset, record, harmless, fatal):
    valid_df = create_raw_df(
        spark, dataset, [record | overrides for overrides in harmless]
    )
    invalid_df = create_raw_df(
        spark, dataset, [record | overrides for overrides in fatal]
    )
    assert_same_rows(
        collect_sorted_rows(valid_rows(valid_df.union(invalid_df), dataset)),
        collect_sorted_rows(clean(valid_df, dataset)),
    )
    assert_same_rows(
        collect_sorted_rows(rejected_rows(valid_df.union(invalid_df), dataset)),
        collect_sorted_rows(clean(invalid_df, dataset)),
    )


def test_row_failing_two_rules_is_rejected_once_with_both_reasons(spark):
    rejected_df = rejected_rows(
        create_raw_df(spark, d.PAYMENTS, [PAYMENT | {"order_id": None, "amount": 0.0}]),
        d.PAYMENTS,
    )
    assert collect_sorted_rows(rejected_df.select(broken_rules(d.PAYMENTS))) == [
        (["order_id", "amount"],)
    ]


@pytest.mark.parametrize(
    "dataset", [*d.DATABASE_DATASETS, d.WEB_EVENTS], ids=lambda dataset: dataset.name
)
def test_cleaning_is_idempotent(spark, messy, dataset):
    cleaned_df = clean(read_extract(spark, messy, dataset), dataset)
    assert collect_sorted_rows(clean(cleaned_df, dataset)) == collect_sorted_rows(
        cleaned_df
    )


def test_cleaning_treats_naive_timestamps_as_utc_and_rejects_numeric_timestamps(spark):
    raw_df = create_raw_df(spark, d.WEB_EVENTS, [EVENT])
    ntz_df = raw_df.withColumn("event_ts", col("event_ts").cast("timestamp_ntz"))
    assert collect_sorted_rows(clean(ntz_df, d.WEB_EVENTS), "event_ts") == [
        (parse_utc("2026-01-01"),)
    ]
    with pytest.raises(TypeError, match="event_ts"):
        clean(raw_df.withColumn("event_ts", lit(1_767_225_600_000)), d.WEB_EVENTS)


@pytest.mark.parametrize("table", star.GOLD_TABLES, ids=lambda table: table.name)
def test_gold_tables_match_declared_schemas(spark, sample, table):
    gold_df = table.plan(*load_all(spark, sample, *table.inputs))
    assert (
        gold_df.schema.simpleString() == StructType.fromDDL(table.schema).simpleString()
    )


def test_dim_customer_keeps_latest_record_including_nulls(spark):
    versions = [
        {
            "customer_id": 1,
            "city": "Zed",
            "email": "old@example.test",
            "updated_at": parse_utc("2026-01-01"),
        },
        {"customer_id": 1, "city": "Ash", "updated_at": parse_utc("2026-02-01")},
        {"customer_id": 1, "city": "Undated"},
    ]
    assert collect_sorted_rows(
        star.dim_customer(create_silver_df(spark, d.CUSTOMERS, versions)),
        "city",
        "email",
    ) == [("Ash", None)]


def test_fact_sales_inner_joins_orders_and_left_joins_products(spark):
    base_item = {"order_id": 1, "quantity": 3, "unit_price": Decimal("19.99")}
    items = [
        base_item | {"order_item_id": 1, "product_id": 10},
        base_item | {"order_item_id": 2, "product_id": 99},
        base_item | {"order_item_id": 3, "product_id": 10, "order_id": 99},
    ]
    duplicate_products = [
        {"product_id": 10, "supplier_id": supplier_id, "unit_price": Decimal(25)}
        for supplier_id in (7, 8)
    ]
    sales_df = star.fact_sales(
        create_silver_df(spark, d.ORDER_ITEMS, items),
        create_silver_df(spark, d.ORDERS, [{"order_id": 1}]),
        create_silver_df(spark, d.PRODUCTS, duplicate_products),
    )
    line_total = Decimal("59.97")
    expected = [
        (1, 7, line_total, None),
        (1, 8, line_total, None),
        (2, None, line_total, None),
    ]
    assert (
        collect_sorted_rows(
            sales_df, "order_item_id", "supplier_id", "line_total", "date_key"
        )
        == expected
    )


def test_calendar_contains_only_observed_dates(spark):
    timestamps = [
        (parse_utc("2026-09-20 00:30"),),
        (parse_utc("2026-09-20 23:30"),),
        (parse_utc("2026-10-02"),),
        (None,),
    ]
    assert collect_sorted_rows(
        star.build_calendar(spark.createDataFrame(timestamps, "at timestamp"))
    ) == [
        (date(2026, 9, 20), 20260920, 2026, 3, 9, 20, 1, True),
        (date(2026, 10, 2), 20261002, 2026, 4, 10, 2, 6, False),
    ]
