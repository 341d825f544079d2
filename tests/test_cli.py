"""End-to-end CLI tests that run subcommands in sequence against the same lake."""

from __future__ import annotations

import json
import shlex

import pytest

from tests.support import collect_sorted_rows, query_duckdb
from tillhouse import datasets as d
from tillhouse.cli import main
from tillhouse.shop import load, load_raw
from tillhouse.sources.table import VersionedTable
from tillhouse.streaming.customers import read_customer_dimension
from tillhouse.streaming.payment_match import read_payment_matches


def run(command: str) -> None:
    main(shlex.split(command))


def test_only_model_queries_accept_cutoff(spark, messy, tmp_path):
    run(
        f"query category_demand_forecast --source {messy} --cutoff 2026-03-01 --output {tmp_path}/result"
    )
    assert (
        str(
            collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/result"), "forecast_date"
            )[0][0]
        )
        == "2026-03-01"
    )
    with pytest.raises(SystemExit, match="cutoff"):
        run(f"query monthly_sales --source {messy} --cutoff 2026-03-01")


def test_compaction_leaves_unreferenced_files_for_retention_job(
    spark, messy, tmp_path, capsys
):
    run(
        f"load-events --extracts {messy} --table {tmp_path} --landed 2000-01-01 2026-07-31 --load-no 1"
    )
    run(
        f"load-events --extracts {messy} --table {tmp_path} --landed 2026-08-01 2030-01-01 --load-no 2"
    )
    run(f"compact --table {tmp_path}")
    capsys.readouterr()
    run(f"list-unused --table {tmp_path}")
    unused_dirs = capsys.readouterr().out.split()
    events = VersionedTable(spark, str(tmp_path)).read()
    assert unused_dirs and not any(
        folder in file for folder in unused_dirs for file in events.inputFiles()
    )
    assert collect_sorted_rows(events, "event_id") == query_duckdb(
        messy, "SELECT DISTINCT event_id FROM silver_events"
    )


def test_compacting_unversioned_table_requires_timestamp_column(spark, messy, tmp_path):
    orders = load(spark, messy, d.ORDERS)
    orders.write.option("maxRecordsPerFile", 10).parquet(f"{tmp_path}/orders")
    with pytest.raises(SystemExit, match="--by-month-of"):
        run(f"compact --table {tmp_path}/orders")
    run(f"compact --table {tmp_path}/orders --by-month-of order_ts")
    assert collect_sorted_rows(
        VersionedTable(spark, f"{tmp_path}/orders").read().drop("month_key")
    ) == collect_sorted_rows(orders)


def test_streaming_jobs_read_parquet_extracts(spark, messy, tmp_path):
    for dataset in (d.ORDERS, d.PAYMENTS, d.CUSTOMER_CHANGES):
        load_raw(spark, messy, dataset).write.parquet(f"{tmp_path}/{dataset.name}")
    source_args = f"--format parquet --arrivals {tmp_path}"
    run(
        f"stream-payment-match {source_args}/orders --payments {tmp_path}/payments --table {tmp_path}/matches"
    )
    expected_ids = query_duckdb(
        messy, "SELECT order_id FROM silver_orders WHERE order_ts IS NOT NULL"
    )
    assert (
        collect_sorted_rows(
            read_payment_matches(spark, f"{tmp_path}/matches"), "order_id"
        )
        == expected_ids
    )
    run(f"stream-customers {source_args}/customer_changes --table {tmp_path}/customers")
    assert read_customer_dimension(spark, f"{tmp_path}/customers").count() > 0
