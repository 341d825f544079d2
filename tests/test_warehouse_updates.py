"""Tests for incremental warehouse updates and delivery validation, using synthetic events."""

from __future__ import annotations

from datetime import date
from fractions import Fraction
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    counting_shuffled_rows,
    create_raw_df,
    collect_sorted_rows,
    parse_utc,
)
from tillhouse import datasets as d
from tillhouse.cli import main
from tillhouse.errors import UnfinishedLoad
from tillhouse.functions.numbers import finite_sum
from tillhouse.incremental.deliveries import (
    DeliveryThresholds,
    validate_and_publish_deliveries,
)
from tillhouse.incremental.warehouse import ChangeBatch, update_warehouse
from tillhouse.jobs import sandbox
from tillhouse.jobs.end_to_end import run_warehouse
from tillhouse.jobs.warehouse import query_warehouse
from tillhouse.plans.star import GOLD_TABLES
from tillhouse.shop import load, read_gold, read_silver
from tillhouse.sources.files import overwrite_parquet
from tillhouse.sources.table import VersionedTable


def inject_commit_failure(monkeypatch, path_suffix: str) -> None:
    original_commit = VersionedTable.commit

    def failing_commit(table, *args):
        if table.path.endswith(path_suffix):
            raise InterruptedError
        original_commit(table, *args)

    monkeypatch.setattr(VersionedTable, "commit", failing_commit)


def list_gold_files(spark, lake) -> set[str]:
    return {
        file
        for table in GOLD_TABLES
        for file in read_gold(spark, lake, table).inputFiles()
    }


def create_order_changes(spark, records) -> ChangeBatch:
    datasets = (
        d.CUSTOMER_CHANGES,
        d.ORDER_CHANGES,
        d.PAYMENT_FILE_LINES,
        d.LANDED_EVENTS,
    )
    return ChangeBatch(
        *(
            create_raw_df(spark, dataset, records if dataset is d.ORDER_CHANGES else [])
            for dataset in datasets
        )
    )


def test_interrupted_update_resumes_and_small_update_rewrites_only_affected_month(
    spark, messy, monkeypatch
):
    lake = sandbox.create_gold_lake(spark, messy)
    database = sandbox.generate_database_name()
    older_events_df = (
        load(spark, messy, d.LANDED_EVENTS)
        .filter("landed_on < '2026-10-01'")
        .drop("landed_on")
    )
    overwrite_parquet(older_events_df, lake.silver(d.WEB_EVENTS))
    lake_root = lake.gold_zone.rpartition("/")[0]
    command = f"update-warehouse --extracts {messy} --lake {lake_root} --database {database} --landed 2026-10-01 2099-01-01"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, "gold/fact_events")
        main(command.split())
    main(command.split())
    assert collect_sorted_rows(
        read_silver(spark, lake, d.WEB_EVENTS)
    ) == collect_sorted_rows(load(spark, messy, d.WEB_EVENTS))

    previous_files = list_gold_files(spark, lake)
    new_order = {
        "change_id": 2**62,
        "op": "I",
        "order_id": 77_777,
        "order_ts": parse_utc("2026-03-20"),
    }
    update_warehouse(spark, lake, create_order_changes(spark, [new_order]), database)
    replaced_files = previous_files - list_gold_files(spark, lake)
    assert {file.split("/")[-2] for file in replaced_files} == {
        "dim_date",
        "month_key=202603",
    }
    for table in GOLD_TABLES:
        expected_df = table.plan(
            *(read_silver(spark, lake, dataset) for dataset in table.inputs)
        )
        actual_df = query_warehouse(spark, f"SELECT * FROM {table.name}", database)
        assert_same_rows(
            collect_sorted_rows(actual_df, *expected_df.columns),
            collect_sorted_rows(expected_df),
        )


def test_update_shuffles_new_events_and_payments_but_not_history(
    spark, lake, as_on_a_cluster
):
    foreign_keys = {"order_id": 1, "customer_id": 1, "product_id": 1}
    days = {i: f"2026-0{i % 3 + 1}-15" for i in range(3000)}
    history = {
        d.WEB_EVENTS: [
            foreign_keys | {"event_id": f"e{i}", "event_ts": day}
            for i, day in days.items()
        ],
        d.PAYMENTS: [
            foreign_keys | {"payment_id": f"p{i}", "payment_ts": day, "amount": 1.0}
            for i, day in days.items()
        ],
    }
    sources = {
        dataset: create_raw_df(spark, dataset, history.get(dataset, []))
        for dataset in d.SILVER_DATASETS
    }
    database = sandbox.generate_database_name()
    run_warehouse(spark, sources, lake, database)

    late_event = foreign_keys | {
        "event_id": "late",
        "event_ts": "2026-03-31",
        "landed_on": date(2026, 4, 1),
    }
    payment_line = {
        "file_id": 1,
        "line_no": 2,
        "line_text": "p0,1,1,2026-02-15 10:00:00,5.0,USD,CARD,SUCCESS,t",
    }
    changes = create_order_changes(spark, [])._replace(
        payment_lines=create_raw_df(spark, d.PAYMENT_FILE_LINES, [payment_line]),
        landed_events=create_raw_df(spark, d.LANDED_EVENTS, [late_event]),
    )
    with counting_shuffled_rows() as shuffled_row_counts:
        update_warehouse(spark, lake, changes, database)

    def count_rows_by_month(table):
        return collect_sorted_rows(
            query_warehouse(
                spark, f"SELECT month_key, count(*) FROM {table} GROUP BY 1", database
            )
        )

    assert count_rows_by_month("fact_events") == [
        (202601, 1000),
        (202602, 1000),
        (202603, 1001),
    ]
    assert count_rows_by_month("fact_payments") == [
        (202601, 999),
        (202602, 1001),
        (202603, 1000),
    ]
    assert 0 < sum(shuffled_row_counts) < 300


@pytest.mark.parametrize("tasks", [1, 7])
def test_finite_sum_is_independent_of_partitioning(spark, tasks):
    monthly_amounts = [
        [0.1] * 1000,
        [0.125, float("inf")],
        [1e300],
        [float("nan"), None],
    ]
    rows = [
        (month, amount)
        for month, amounts in enumerate(monthly_amounts)
        for amount in amounts
    ]
    payments_df = spark.createDataFrame(rows, "month int, amount double").repartition(
        tasks
    )
    totals_df = payments_df.groupBy("month").agg(finite_sum(payments_df.amount))
    assert collect_sorted_rows(totals_df) == [
        (0, 100.0),
        (1, 0.125),
        (2, 1e300),
        (3, None),
    ]


def test_update_fails_before_writing_if_silver_load_is_incomplete(spark, messy):
    lake = sandbox.create_silver_lake(spark, messy, d.SILVER_DATASETS)
    Path(lake.silver(d.SHIPMENTS), "_temporary").mkdir()
    with pytest.raises(UnfinishedLoad):
        update_warehouse(
            spark,
            lake,
            create_order_changes(spark, [{"change_id": 1, "op": "D", "order_id": 1}]),
        )
    assert (
        VersionedTable(spark, lake.silver(d.ORDERS)).is_plain
        and not Path(lake.gold_zone).exists()
    )


def test_deliveries_are_validated_against_history_and_each_row_is_routed_to_one_zone(
    spark, lake, monkeypatch
):
    def create_delivery(day: int, *event_ids, **overrides) -> list[dict]:
        defaults = {
            "customer_id": 1,
            "product_id": 1,
            "event_ts": f"2026-01-0{day}",
            "landed_on": date(2026, 1, day),
        }
        return [defaults | overrides | {"event_id": event_id} for event_id in event_ids]

    def process_deliveries(*deliveries):
        raw_df = create_raw_df(
            spark, d.LANDED_EVENTS, [row for rows in deliveries for row in rows]
        )
        return validate_and_publish_deliveries(
            raw_df, lake, DeliveryThresholds(invalid_rows=Fraction(1, 3))
        )

    overwrite_parquet(
        create_raw_df(spark, d.PRODUCTS, [{"product_id": 1}]), lake.silver(d.PRODUCTS)
    )
    first_delivery = create_delivery(1, "a", "b", None)
    orphan_delivery = create_delivery(2, "c", product_id=9, device=" raw ")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, "quarantine/web_events")
        process_deliveries(first_delivery, orphan_delivery)
    process_deliveries(first_delivery, orphan_delivery)
    decisions_df = process_deliveries(
        create_delivery(3, "c"),
        create_delivery(4, "a"),
        create_delivery(5, "d"),
        create_delivery(9, "e", event_ts="2026-01-05"),
    )
    expected_failures = [
        [],
        ["orphan_rows"],
        ["repeated_rows"],
        ["repeated_rows"],
        [],
        ["late_rows"],
    ]
    assert [
        failed_checks
        for _, failed_checks in collect_sorted_rows(
            decisions_df, "landed_on", "failed_checks"
        )
    ] == expected_failures

    def collect_zone_rows(zone):
        return collect_sorted_rows(
            VersionedTable(spark, zone(d.WEB_EVENTS)).read(), "event_id", "device"
        )

    assert collect_zone_rows(lake.silver) == [
        ("a", None),
        ("b", None),
        ("d", None),
    ] and collect_zone_rows(lake.rejected) == [(None, None)]
    assert collect_zone_rows(lake.quarantine) == [
        ("a", None),
        ("c", None),
        ("c", " raw "),
        ("e", None),
    ]
    with pytest.raises(ValueError, match="other rows"):
        process_deliveries(create_delivery(5, "d", "f"))
