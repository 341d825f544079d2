"""Test that incremental jobs are idempotent, recover from failures and avoid unnecessary rewrites."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_raw_df,
    collect_sorted_rows,
    query_duckdb,
    parse_utc,
)
from tillhouse import datasets as d
from tillhouse.incremental.compaction import compact
from tillhouse.incremental.customers import (
    build_customer_versions,
    load_changed_customers,
)
from tillhouse.incremental.events import append_new_events, describe_event_files
from tillhouse.incremental.marks import HighWaterMark
from tillhouse.incremental.orders import apply_order_changes
from tillhouse.incremental.payments import upsert_payment_files
from tillhouse.incremental.sales import MonthlySalesFact
from tillhouse.jobs import sandbox
from tillhouse.plans.silver import rejected_rows
from tillhouse.plans.star import build_calendar, dim_customer, fact_sales
from tillhouse.reports.queries import monthly_sales
from tillhouse.shop import load, load_all, load_raw, read_silver
from tillhouse.sources.csv_files import parse_csv_lines
from tillhouse.sources.table import VersionedTable

JULY_START = parse_utc("2026-07-01")


def filter_before_july(df, timestamp_col):
    return df.filter(col(timestamp_col).isNull() | (col(timestamp_col) < JULY_START))


def test_incremental_customer_loads_match_full_dimension_build(spark, messy, tmp_path):
    source_df = load_raw(spark, messy, d.CUSTOMERS)
    path = str(tmp_path)
    load_changed_customers(filter_before_july(source_df, "updated_at"), path)
    second_load_rows = collect_sorted_rows(load_changed_customers(source_df, path))
    expected_run = when(col("updated_at") >= JULY_START, 2).otherwise(1)
    assert second_load_rows == collect_sorted_rows(
        dim_customer(load(spark, messy, d.CUSTOMERS)).withColumn(
            "load_run", expected_run
        )
    )
    assert (
        collect_sorted_rows(load_changed_customers(source_df, path)) == second_load_rows
    )


def test_rerun_without_high_water_mark_loads_only_timestamped_customers(
    spark, tmp_path
):
    undated = {"customer_id": 1}
    dated = {"customer_id": 2, "updated_at": JULY_START}
    load_changed_customers(create_raw_df(spark, d.CUSTOMERS, [undated]), str(tmp_path))
    result_df = load_changed_customers(
        create_raw_df(spark, d.CUSTOMERS, [undated, dated]), str(tmp_path)
    )
    assert collect_sorted_rows(result_df, "customer_id", "load_run") == [(1, 1), (2, 2)]


def test_customer_update_does_not_rewrite_existing_files(spark, tmp_path):
    customers = [
        {"customer_id": customer_id, "city": "Ash", "updated_at": JULY_START}
        for customer_id in range(3)
    ]
    initial_files = set(
        load_changed_customers(
            create_raw_df(spark, d.CUSTOMERS, customers), str(tmp_path)
        ).inputFiles()
    )
    updated_customer = {
        "customer_id": 1,
        "city": "Oak",
        "updated_at": parse_utc("2026-08-01"),
    }
    result_df = load_changed_customers(
        create_raw_df(spark, d.CUSTOMERS, [*customers, updated_customer]), str(tmp_path)
    )
    assert collect_sorted_rows(result_df, "customer_id", "city") == [
        (0, "Ash"),
        (1, "Oak"),
        (2, "Ash"),
    ]
    assert initial_files < set(result_df.inputFiles())


def test_orders_with_tied_late_or_null_timestamps_load_exactly_once(spark, tmp_path):
    timestamps = [
        JULY_START,
        JULY_START,
        parse_utc("2026-06-30 23:59"),
        None,
        parse_utc("2026-07-02"),
        parse_utc("2020-01-01"),
    ]
    orders = [
        {"order_id": order_id, "order_ts": ts} for order_id, ts in enumerate(timestamps)
    ]
    items = create_raw_df(spark, d.ORDER_ITEMS, orders)
    products = create_raw_df(spark, d.PRODUCTS, [])
    fact = MonthlySalesFact(spark, str(tmp_path))
    for order_count in (1, 5, 6, 6):
        fact.load(items, create_raw_df(spark, d.ORDERS, orders[:order_count]), products)
    assert collect_sorted_rows(fact.read(), "order_id", "load_run") == [
        (0, 1),
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 2),
        (5, 3),
    ]

    changes = [
        {"change_id": 1, "op": "D", "order_id": 1},
        orders[2] | {"change_id": 2, "op": "U"},
    ]
    fact.refresh(create_raw_df(spark, d.ORDER_CHANGES, changes), items, products)
    fact.load(items, create_raw_df(spark, d.ORDERS, orders), products)
    assert collect_sorted_rows(fact.read(), "order_id") == [
        (0,),
        (2,),
        (3,),
        (4,),
        (5,),
    ]


def test_incremental_load_after_full_build_extends_date_dimension(spark, messy):
    items, orders, products = load_all(
        spark, messy, d.ORDER_ITEMS, d.ORDERS, d.PRODUCTS
    )
    lake = sandbox.create_empty_lake(spark)
    initial_orders = filter_before_july(orders, "order_ts")
    fact_sales(items, initial_orders, products).write.parquet(lake.gold("fact_sales"))
    build_calendar(initial_orders.select("order_ts")).write.parquet(
        lake.gold("dim_date")
    )
    MonthlySalesFact.in_gold(spark, lake).load(items, orders, products)
    assert collect_sorted_rows(
        monthly_sales(spark, lake.gold_zone.rpartition("/")[0])
    ) == collect_sorted_rows(monthly_sales(spark, messy))


def test_failed_write_does_not_advance_high_water_mark(
    spark, messy, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError

    source_df = load_raw(spark, messy, d.CUSTOMERS)
    load_changed_customers(filter_before_july(source_df, "updated_at"), str(tmp_path))
    high_water_mark = HighWaterMark.of(VersionedTable(spark, str(tmp_path)))
    monkeypatch.setattr(VersionedTable, "draft", fail_write)
    with pytest.raises(OSError):
        load_changed_customers(source_df, str(tmp_path))
    assert HighWaterMark.of(VersionedTable(spark, str(tmp_path))) == high_water_mark


def test_interrupted_sales_load_resumes_without_duplicates_or_rewrites(
    spark, sample, tmp_path
):
    items, orders, products = load_all(
        spark, sample, d.ORDER_ITEMS, d.ORDERS, d.PRODUCTS
    )

    def open_fact_table():
        return MonthlySalesFact(spark, str(tmp_path))

    open_fact_table().load(items, filter_before_july(orders, "order_ts"), products)
    initial_files = set(open_fact_table().read().inputFiles())
    open_fact_table().write_new(items, orders, products)
    open_fact_table().load(items, orders, products)
    open_fact_table().load(items, orders, products)
    assert collect_sorted_rows(
        open_fact_table().read().drop("load_run", "month_key")
    ) == collect_sorted_rows(fact_sales(items, orders, products))
    assert initial_files < set(open_fact_table().read().inputFiles())
    assert "PartitionFilters: [isnotnull(month_key" in get_executed_plan(
        open_fact_table().read().filter("month_key = 202601")
    )


def test_refresh_rewrites_or_clears_only_affected_partitions(spark, tmp_path):
    line_items = [
        {"order_id": n, "quantity": 1, "unit_price": Decimal(n)} for n in range(5)
    ]
    items = create_raw_df(spark, d.ORDER_ITEMS, line_items)
    products = create_raw_df(spark, d.PRODUCTS, [])
    orders = [
        {"order_id": 0},
        *({"order_id": n, "order_ts": parse_utc(f"2026-0{n}-15")} for n in (1, 2, 3)),
    ]
    changes = [
        {"change_id": 1, "op": "D", "order_id": 0},
        {"change_id": 3, "op": "U", "order_id": 2, "order_ts": parse_utc("2026-03-01")},
        {"change_id": 2, "op": "U", "order_id": 2, "order_ts": parse_utc("2026-01-01")},
        {"change_id": 4, "op": "I", "order_id": 4, "order_ts": parse_utc("2026-04-01")},
    ]
    fact = MonthlySalesFact(spark, str(tmp_path))
    fact.load(items, create_raw_df(spark, d.ORDERS, orders), products)
    january_files = fact.table.read_partitions({202601}).inputFiles()
    for _ in range(2):
        fact.refresh(create_raw_df(spark, d.ORDER_CHANGES, changes), items, products)
        assert collect_sorted_rows(fact.read(), "order_id", "month_key") == [
            (1, 202601),
            (2, 202603),
            (3, 202603),
            (4, 202604),
        ]
        assert fact.table.read_partitions({202601}).inputFiles() == january_files


def test_order_changes_can_be_applied_in_batches_and_replayed(spark, messy):
    changes = load(spark, messy, d.ORDER_CHANGES)
    expected = collect_sorted_rows(
        apply_order_changes(
            changes, sandbox.create_silver_lake(spark, messy, [d.ORDERS])
        )
    )
    lake = sandbox.create_silver_lake(spark, messy, [d.ORDERS])
    initial_snapshot = read_silver(spark, lake, d.ORDERS)
    apply_order_changes(changes.filter("change_id < 40"), lake)
    assert (
        collect_sorted_rows(
            apply_order_changes(changes.filter("change_id >= 40"), lake)
        )
        == expected
    )
    assert collect_sorted_rows(apply_order_changes(changes, lake)) == expected
    assert collect_sorted_rows(read_silver(spark, lake, d.ORDERS)) == [
        row[:-1] for row in expected
    ]
    assert collect_sorted_rows(initial_snapshot) == collect_sorted_rows(
        load(spark, messy, d.ORDERS)
    )


def test_late_order_changes_do_not_overwrite_newer_changes(spark, messy):
    changes = load(spark, messy, d.ORDER_CHANGES)
    lake = sandbox.create_silver_lake(spark, messy, [d.ORDERS])
    apply_order_changes(changes.filter("change_id >= 40"), lake)
    merged_df = apply_order_changes(changes.filter("change_id < 40"), lake)
    assert collect_sorted_rows(merged_df) == query_duckdb(
        messy, "SELECT * FROM changed_orders"
    )


def test_late_payment_file_does_not_overwrite_newer_corrections(spark, messy):
    lines = load_raw(spark, messy, d.PAYMENT_FILE_LINES)
    expected = collect_sorted_rows(
        upsert_payment_files(
            lines, sandbox.create_silver_lake(spark, messy, [d.PAYMENTS])
        )
    )
    lake = sandbox.create_silver_lake(spark, messy, [d.PAYMENTS])
    upsert_payment_files(lines.filter("file_id > 1"), lake)
    assert_same_rows(
        collect_sorted_rows(upsert_payment_files(lines.filter("file_id = 1"), lake)),
        expected,
    )


def test_payment_upsert_is_idempotent_for_valid_and_rejected_rows(spark, messy):
    lake = sandbox.create_silver_lake(spark, messy, [d.PAYMENTS])
    lines = load_raw(spark, messy, d.PAYMENT_FILE_LINES)
    assert_same_rows(
        collect_sorted_rows(upsert_payment_files(lines, lake)),
        collect_sorted_rows(upsert_payment_files(lines, lake)),
    )
    key_cols = ("file_id", "line_no", "line_text")
    rejected_lines = collect_sorted_rows(
        spark.read.parquet(lake.rejected(d.PAYMENT_FILE_LINES)), *key_cols
    )
    assert (
        rejected_lines
        == collect_sorted_rows(
            rejected_rows(parse_csv_lines(lines, d.PAYMENTS), d.PAYMENTS), *key_cols
        )
        != []
    )


def test_event_loads_are_append_only_and_compaction_preserves_rows(
    spark, messy, tmp_path
):
    events = load(spark, messy, d.LANDED_EVENTS)
    path = str(tmp_path)
    first_load_rows = collect_sorted_rows(
        append_new_events(events.filter("landed_on < '2026-08-01'"), path, 1)
    )
    second_load_rows = collect_sorted_rows(append_new_events(events, path, 2))
    assert (
        set(first_load_rows) < set(second_load_rows)
        and len(second_load_rows) == events.select("event_id").distinct().count()
    )
    assert collect_sorted_rows(append_new_events(events, path, 3)) == second_load_rows

    table = VersionedTable(spark, path)
    compact(table)
    assert collect_sorted_rows(table.read()) == second_load_rows
    assert all(
        row_count == distinct_count and file_count == 1
        for _, row_count, distinct_count, file_count in collect_sorted_rows(
            describe_event_files(table)
        )
    )


def test_reinserted_customer_starts_new_version_even_if_unchanged(spark):
    change_log = [
        ("I", 1, "Ash"),
        ("U", 2, "Ash"),
        ("U", 3, "Oak"),
        ("U", 3, "Elm"),
        ("D", 4, None),
        ("I", 5, "Elm"),
    ]
    changes = [
        {
            "change_id": change_id,
            "op": op,
            "changed_at": parse_utc(f"2026-01-0{day}"),
            "customer_id": 1,
            "city": city,
        }
        for change_id, (op, day, city) in enumerate(change_log)
    ]
    versions = build_customer_versions(
        create_raw_df(spark, d.CUSTOMER_CHANGES, changes * 2)
    )
    assert collect_sorted_rows(
        versions, "valid_from", "valid_to", "is_current", "city"
    ) == [
        (parse_utc("2026-01-01"), parse_utc("2026-01-03"), False, "Ash"),
        (parse_utc("2026-01-03"), parse_utc("2026-01-04"), False, "Elm"),
        (parse_utc("2026-01-05"), None, True, "Elm"),
    ]
