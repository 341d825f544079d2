"""Test physical plans for column pruning, predicate pushdown and minimal shuffles."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.support import get_executed_plan
from tillhouse import datasets as d
from tillhouse.functions.times import utc_midnight
from tillhouse.operators.joins import filter_to_key_range
from tillhouse.plans import star
from tillhouse.plans.silver import rejected_rows
from tillhouse.reports import queries
from tillhouse.shop import load, load_all, load_raw

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


def get_scanned_columns(df) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_executed_plan(df))
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


@pytest.mark.parametrize("dataset", d.FILE_DATASETS, ids=lambda dataset: dataset.name)
def test_validation_avoids_shuffles_and_parses_each_timestamp_once(
    spark, sample, dataset
):
    for df in (
        load(spark, sample, dataset),
        rejected_rows(load_raw(spark, sample, dataset), dataset),
    ):
        assert count_shuffles(df) == 0
        assert get_executed_plan(df).count("RLIKE") == len(dataset.times)


def test_validation_and_timestamp_filters_are_pushed_down(spark, sample):
    assert "PushedFilters: [IsNotNull(event_id)" in get_executed_plan(
        load(spark, sample, d.WEB_EVENTS)
    )
    orders_df = load(spark, sample, d.ORDERS)
    assert "LessThan(order_ts" in get_executed_plan(
        orders_df.filter(orders_df.order_ts < utc_midnight(date(2026, 1, 1)))
    )


def test_order_key_range_is_pushed_down_to_items_scan(spark, sample):
    items_df, orders_df = load_all(spark, sample, d.ORDER_ITEMS, d.ORDERS)
    filtered_df = filter_to_key_range(
        items_df, orders_df.filter("order_id IN (70, 90)"), "order_id"
    )
    assert (
        "GreaterThanOrEqual(order_id,70), LessThanOrEqual(order_id,90)"
        in get_executed_plan(filtered_df)
    )
    assert filter_to_key_range(
        items_df, orders_df.filter("false"), "order_id"
    ).isEmpty()


@pytest.mark.parametrize(
    ("table", "expected"),
    [
        (star.DIM_CUSTOMER, 1),
        (star.DIM_DATE, 1),
        (star.FACT_EVENTS, 0),
        (star.FACT_PAYMENTS, 0),
        (star.FACT_SALES, 4),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_gold_table_shuffle_counts_without_broadcast_joins(
    spark, sample, table, expected
):
    assert (
        count_shuffles(table.plan(*load_all(spark, sample, *table.inputs))) == expected
    )


def test_monthly_sales_scans_only_required_columns(spark, sample):
    required_columns = {"order_id", "order_ts", "product_id", "quantity", "unit_price"}
    assert (
        set().union(*get_scanned_columns(queries.monthly_sales(spark, sample)))
        == required_columns
    )


def test_plan_scalability_check_detects_cross_join(
    spark, tmp_path, only_scalable_plans
):
    with pytest.raises(AssertionError, match="CartesianProduct"):
        spark.range(3).crossJoin(spark.range(3).toDF("other")).write.parquet(
            str(tmp_path / "pairs")
        )


def test_top_n_applies_partial_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(queries.top_products_by_category(spark, sample)),
    )
