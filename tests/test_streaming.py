"""Streaming jobs match their batch equivalents regardless of arrival order, batching and restarts."""

from __future__ import annotations

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff

from tests.support import (
    assert_same_rows,
    create_raw_df,
    collect_sorted_rows,
    parse_utc,
)
from tillhouse import datasets as d
from tillhouse.functions.text import as_code
from tillhouse.functions.times import date_key, hour_start, utc_date
from tillhouse.plans.silver import rejected_rows
from tillhouse.shop import load, read_silver
from tillhouse.sources.files import AVRO, read_extract
from tillhouse.sources.table import VersionedTable
from tillhouse.streaming.counts import start_category_activity, start_hourly_counts
from tillhouse.streaming.customers import (
    read_customer_dimension,
    start_customer_dimension,
)
from tillhouse.streaming.events import (
    read_events,
    start_event_dedup,
    start_event_ingest,
)
from tillhouse.streaming.payment_match import read_payment_matches, start_payment_match
from tillhouse.streaming.runner import (
    PartitionGranularity,
    await_all,
    read_file_stream,
    read_stream_output,
)
from tillhouse.streaming.visits import start_customer_visits


def backdate_files(folder: Path, modified_at: str) -> None:
    for file in folder.glob("*.avro"):
        os.utime(file, (0, parse_utc(modified_at).timestamp()))


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def replay(spark, messy, tmp_path):
    """Split the messy rows into three batches of Avro files and restart the job after writing each."""

    def run(job, *datasets):
        for batch_index in range(3):
            streams = []
            for dataset in datasets:
                input_path = str(tmp_path / "inbox" / dataset.name)
                batch_df = read_extract(spark, messy, dataset).filter(
                    col("_metadata.row_index") % 3 == batch_index
                )
                batch_df.write.save(input_path, AVRO, mode="append")
                streams.append(read_file_stream(spark, input_path, dataset))
            job(*streams)

    return run


def test_ingest_writes_silver_and_rejected_zones(spark, messy, lake, replay):
    replay(lambda stream: await_all(*start_event_ingest(stream, lake)), d.WEB_EVENTS)
    assert collect_sorted_rows(
        read_silver(spark, lake, d.WEB_EVENTS)
    ) == collect_sorted_rows(load(spark, messy, d.WEB_EVENTS))
    rejected_df = rejected_rows(read_extract(spark, messy, d.WEB_EVENTS), d.WEB_EVENTS)
    assert collect_sorted_rows(
        read_events(spark, lake.rejected(d.WEB_EVENTS))
    ) == collect_sorted_rows(rejected_df)


def test_ingest_reads_late_file_with_old_modification_time(spark, lake, tmp_path):
    event = {"customer_id": 1, "product_id": 1, "event_ts": "2020-01-01"}
    for name, modified_at in (("fresh", "2026-01-01"), ("stale", "2020-01-02")):
        create_raw_df(spark, d.WEB_EVENTS, [event | {"event_id": name}]).write.save(
            str(tmp_path / "inbox" / name), AVRO
        )
        backdate_files(tmp_path / "inbox" / name, modified_at)
        await_all(
            *start_event_ingest(
                read_file_stream(spark, str(tmp_path / "inbox"), d.WEB_EVENTS), lake
            )
        )
    assert collect_sorted_rows(read_silver(spark, lake, d.WEB_EVENTS), "event_id") == [
        ("fresh",),
        ("stale",),
    ]


def test_ingest_fails_if_sink_contains_batch_output(spark, messy, lake, tmp_path):
    load(spark, messy, d.WEB_EVENTS).write.parquet(lake.rejected(d.WEB_EVENTS))
    (tmp_path / "inbox").mkdir()
    with pytest.raises(ValueError, match="batch job"):
        start_event_ingest(
            read_file_stream(spark, str(tmp_path / "inbox"), d.WEB_EVENTS), lake
        )
    assert not spark.streams.active and not Path(lake.silver(d.WEB_EVENTS)).exists()


def test_dedup_keeps_one_intact_row_per_id_without_state_store(
    spark, messy, path, replay
):
    replay(lambda stream: await_all(start_event_dedup(stream, path)), d.WEB_EVENTS)
    events = collect_sorted_rows(load(spark, messy, d.WEB_EVENTS))
    deduplicated = collect_sorted_rows(read_events(spark, path))
    assert [row[0] for row in deduplicated] == sorted({row[0] for row in events})
    assert set(deduplicated) <= set(events)
    assert not Path(path, "_checkpoint", "state").exists()


@pytest.mark.parametrize("crash", ["before its commit", "after its commit"])
def test_hourly_counts_are_exactly_once_after_batch_failure(
    spark, messy, path, tmp_path, replay, monkeypatch, crash
):
    original_commit = VersionedTable.commit
    crashes = []
    late_events_path = str(tmp_path / "too_late")

    def crash_once(table, draft, keep, progress):
        if crashes or progress["batch_id"] != 1:
            return original_commit(table, draft, keep, progress)
        crashes.append(progress)
        if crash == "after its commit":
            original_commit(table, draft, keep, progress)
        raise OSError("made-up failure")

    def run_with_retry(stream):
        try:
            await_all(start_hourly_counts(stream, path, late_events_path))
        except StreamingQueryException:
            await_all(start_hourly_counts(stream, path, late_events_path))

    monkeypatch.setattr(VersionedTable, "commit", crash_once)
    replay(run_with_retry, d.LANDED_EVENTS)
    events_df = load(spark, messy, d.LANDED_EVENTS)
    is_too_late = datediff("landed_on", utc_date("event_ts")) > 3
    expected_df = (
        events_df.filter(~is_too_late)
        .groupBy(hour_start("event_ts"), as_code("event_type"))
        .count()
    )
    assert crashes and collect_sorted_rows(
        read_stream_output(spark, path)
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(
        spark.read.parquet(late_events_path).drop("batch_id")
    ) == collect_sorted_rows(events_df.filter(is_too_late))


def test_missing_landing_date_defaults_to_file_modification_date(spark, path, tmp_path):
    input_path = tmp_path / "inbox"
    late_events_path = str(tmp_path / "too_late")
    foreign_keys = {"customer_id": 1, "product_id": 1}
    events = [
        foreign_keys | {"event_id": day, "event_ts": f"2026-01-{day}"}
        for day in ("06", "07")
    ]
    create_raw_df(spark, d.WEB_EVENTS, events).write.save(str(input_path), AVRO)
    backdate_files(input_path, "2026-01-10 23:59")
    await_all(
        start_hourly_counts(
            read_file_stream(spark, str(input_path), d.LANDED_EVENTS),
            path,
            late_events_path,
        )
    )
    assert collect_sorted_rows(read_stream_output(spark, path)) == [
        (parse_utc("2026-01-07"), None, 1)
    ]
    assert collect_sorted_rows(spark.read.parquet(late_events_path), "event_id") == [
        ("06",)
    ]


def test_category_activity_counts_each_event_once(spark, messy, path, replay):
    products_df = load(spark, messy, d.PRODUCTS)
    replay(
        lambda stream: await_all(start_category_activity(stream, products_df, path)),
        d.WEB_EVENTS,
    )
    categories_df = products_df.groupBy("product_id").agg(
        F.min(as_code("category")).alias("category")
    )
    counts_by_type = (
        count_if(as_code("event_type") == event_type)
        for event_type in ("PRODUCT_VIEW", "ADD_TO_CART", "PURCHASE")
    )
    events_df = load(spark, messy, d.WEB_EVENTS).join(
        categories_df, "product_id", "left"
    )
    expected_df = events_df.groupBy(date_key("event_ts"), "category").agg(
        count("*"), *counts_by_type
    )
    assert collect_sorted_rows(read_stream_output(spark, path)) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("period", PartitionGranularity)
def test_late_events_extend_and_merge_visits_across_partitions(
    spark, messy, path, replay, period
):
    replay(
        lambda stream: await_all(start_customer_visits(stream, path, period=period)),
        d.WEB_EVENTS,
    )
    visits = []
    for customer_id, event_ts in collect_sorted_rows(
        load(spark, messy, d.WEB_EVENTS), "customer_id", "event_ts"
    ):
        if (
            visits
            and visits[-1][0] == customer_id
            and event_ts - visits[-1][2] <= timedelta(minutes=30)
        ):
            visits[-1][2:] = event_ts, visits[-1][3] + 1
        else:
            visits.append([customer_id, event_ts, event_ts, 1])
    assert_same_rows(collect_sorted_rows(read_stream_output(spark, path)), visits)


@pytest.mark.parametrize("period", PartitionGranularity)
def test_payments_match_orders_regardless_of_arrival_order(
    spark, messy, path, replay, period
):
    replay(
        lambda *streams: await_all(start_payment_match(*streams, path, period)),
        d.ORDERS,
        d.PAYMENTS,
    )
    successful_df = load(spark, messy, d.PAYMENTS).filter("payment_status = 'SUCCESS'")
    payments = collect_sorted_rows(
        successful_df, "order_id", "payment_id", "payment_ts"
    )
    expected = []
    for order_id, order_ts in collect_sorted_rows(
        load(spark, messy, d.ORDERS).select("order_id", "order_ts").dropna()
    ):
        deadline = order_ts + timedelta(days=1)
        matches = [
            (payment_id, ts)
            for paid_order_id, payment_id, ts in payments
            if paid_order_id == order_id and order_ts <= ts <= deadline
        ]
        expected.append(
            (
                order_id,
                order_ts,
                len(dict(matches)),
                min((ts for _, ts in matches), default=None),
                bool(matches),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_sorted_rows(read_payment_matches(spark, path)), expected)


def test_payment_matches_only_its_order_and_is_deduplicated(spark, path, tmp_path):
    orders = [
        {"order_id": order_id, "order_ts": parse_utc("2026-01-15")}
        for order_id in range(50)
    ]
    create_raw_df(spark, d.ORDERS, orders).write.save(str(tmp_path / "orders"), AVRO)
    payment = {
        "payment_id": "p",
        "order_id": 7,
        "customer_id": 1,
        "payment_ts": "2026-01-15",
        "amount": 1.0,
    }
    previous_files = set()
    for payments, expected_count in (([], 50), ([payment] * 3, 52), ([payment], 53)):
        payments_df = create_raw_df(
            spark, d.PAYMENTS, [row | {"payment_status": "SUCCESS"} for row in payments]
        )
        payments_df.write.save(str(tmp_path / "payments"), AVRO, mode="append")
        streams = (
            read_file_stream(spark, str(tmp_path / dataset.name), dataset)
            for dataset in (d.ORDERS, d.PAYMENTS)
        )
        await_all(start_payment_match(*streams, path, PartitionGranularity.MONTH))
        stored_df = VersionedTable(spark, path).read()
        assert stored_df.count() == expected_count and previous_files < set(
            stored_df.inputFiles()
        )
        previous_files = set(stored_df.inputFiles())
    assert collect_sorted_rows(
        read_payment_matches(spark, path).filter("paid_in_time"),
        "order_id",
        "payments_count",
    ) == [(7, 1)]


def test_restart_fails_on_changed_partitioning_or_missing_checkpoint(
    spark, path, tmp_path
):
    event = {
        "event_id": "e",
        "customer_id": 1,
        "product_id": 1,
        "event_ts": "2026-01-01",
    }
    create_raw_df(spark, d.WEB_EVENTS, [event]).write.save(
        str(tmp_path / "inbox"), AVRO
    )
    stream = read_file_stream(spark, str(tmp_path / "inbox"), d.WEB_EVENTS)
    await_all(start_customer_visits(stream, path, period=PartitionGranularity.DAY))
    with pytest.raises(ValueError, match="partitioned by date_key"):
        start_customer_visits(stream, path, period=PartitionGranularity.MONTH)
    Path(path, "_checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(ValueError, match="no checkpoint"):
        start_customer_visits(stream, path, period=PartitionGranularity.DAY)


def test_out_of_order_change_does_not_restore_deleted_customer(
    spark, messy, path, replay
):
    replay(
        lambda stream: await_all(start_customer_dimension(stream, path)),
        d.CUSTOMER_CHANGES,
    )
    customers = {}
    for change_id, op, changed_at, customer_id, *attributes in collect_sorted_rows(
        load(spark, messy, d.CUSTOMER_CHANGES)
    ):
        customers[customer_id] = (
            None if op == "D" else (customer_id, *attributes, changed_at, change_id)
        )
    assert None in customers.values()
    assert_same_rows(
        collect_sorted_rows(read_customer_dimension(spark, path)),
        filter(None, customers.values()),
    )
