"""Tests for customer data erasure. The CSV lines are synthetic, and some are deliberately malformed."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, format_string, when

from tests.support import create_raw_df, collect_sorted_rows
from tillhouse import datasets as d
from tillhouse.cli import main
from tillhouse.errors import IncompleteErasure, UnfinishedLoad
from tillhouse.incremental.change_logs import get_change_state_table
from tillhouse.jobs import sandbox
from tillhouse.jobs.erasure import get_deleted_accounts, erase_customers
from tillhouse.jobs.gold import build_gold, is_stored_by_date
from tillhouse.jobs.warehouse import register_warehouse, report_monthly_sales
from tillhouse.plans.star import FACT_EVENTS, FACT_SALES
from tillhouse.shop import read_gold
from tillhouse.sources.csv_files import read_csv_text
from tillhouse.sources.folder import Folder
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import VersionedTable


@pytest.fixture
def successor(tmp_path) -> Lake:
    return Lake.at(str(tmp_path / "successor"))


def ids(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "customer_id long")


def get_file_mtimes(folder: str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def test_erases_only_accounts_whose_latest_change_is_delete(spark):
    change_log = [
        (1, "D", 1),
        (2, "I", 1),
        (4, "D", 2),
        (3, "U", 2),
        (4, "D", 2),
        (5, "d", 3),
        (6, "D", 4),
        (7, None, 4),
    ]
    records = (
        dict(zip(("change_id", "op", "customer_id"), entry, strict=True))
        for entry in change_log
    )
    assert collect_sorted_rows(
        get_deleted_accounts(create_raw_df(spark, d.CUSTOMER_CHANGES, records))
    ) == [(2,)]


def test_interrupted_erasure_resumes_and_preserves_sales_report(
    spark, messy, successor, monkeypatch
):
    lake = sandbox.create_silver_lake(spark, messy, d.SILVER_DATASETS)
    database = sandbox.generate_database_name()
    build_gold(spark, lake, by_date=True)
    register_warehouse(spark, lake, database)
    original_report = collect_sorted_rows(report_monthly_sales(spark, database))
    mtimes = get_file_mtimes(lake.gold_zone)
    sales, events = (
        read_gold(spark, lake, table) for table in (FACT_SALES, FACT_EVENTS)
    )
    is_target_customer = col("customer_id").eqNullSafe(1)
    assert (
        mtimes
        and sales.filter(is_target_customer).count()
        and events.filter(is_target_customer).count()
    )

    original_rename = Folder.rename

    def failing_rename(folder, name, new_name):
        if new_name == FACT_EVENTS.name:
            raise InterruptedError
        original_rename(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", failing_rename)
        erase_customers(spark, lake, ids(spark, 1, 1, None), successor, database)
    assert spark.table(f"{database}.fact_sales").filter(is_target_customer).count()
    erase_customers(spark, lake, ids(spark, 1, 1, None), successor, database)

    masked_sales = sales.withColumn(
        "customer_id", when(is_target_customer, -1).otherwise(col("customer_id"))
    )
    assert collect_sorted_rows(
        spark.table(f"{database}.fact_sales"), *sales.columns
    ) == collect_sorted_rows(masked_sales)
    assert collect_sorted_rows(
        spark.table(f"{database}.fact_events"), *events.columns
    ) == collect_sorted_rows(events.filter(~is_target_customer))
    assert collect_sorted_rows(report_monthly_sales(spark, database)) == original_report
    assert (
        is_stored_by_date(spark, successor, FACT_SALES)
        and get_file_mtimes(lake.gold_zone) == mtimes
    )


def test_csv_erasure_preserves_invalid_values_extra_columns_and_malformed_lines(
    spark, lake, successor, tmp_path
):
    landing_dir = Path(lake.landing(d.PAYMENTS))
    landing_dir.mkdir(parents=True)
    lines = [
        "payment_id,customer_id,amount,note",
        'p1, 7 ,junk,"a, b"',
        "p2,8,1.50, x ",
        "p3,8",
        "p4,,2,",
    ]
    (landing_dir / "a.csv").write_text("\n".join(lines))
    ids(spark, 7).write.parquet(str(tmp_path / "ids"))
    main(
        f"erase-customers --lake {tmp_path}/lake --successor {tmp_path}/successor --customers {tmp_path}/ids".split()
    )
    assert collect_sorted_rows(
        read_csv_text(spark, successor.landing(d.PAYMENTS), "payment_id")
    ) == [
        (None, None, None, None, "p3,8"),
        ("p1", "-1", "junk", "a, b", None),
        ("p2", "8", "1.50", " x ", None),
        ("p4", None, "2", None, None),
    ]
    rerun_summary = erase_customers(
        spark, successor, ids(spark, 7), Lake.at(str(tmp_path / "third"))
    )
    assert collect_sorted_rows(rerun_summary) == [("landing", "payments", 0, 0, 4)]
    with pytest.raises(IncompleteErasure):
        erase_customers(spark, lake, ids(spark, 8), successor)


def test_erasure_covers_old_versions_auxiliary_tables_and_raw_lines(
    spark, lake, successor, as_on_a_cluster
):
    df = spark.createDataFrame(
        [(7, 1, 0), (8, 2, 0)], "customer_id long, month_key int, id_block int"
    )
    orders = VersionedTable(spark, lake.silver(d.ORDERS), "month_key")
    for run in (1, 2):
        orders.overwrite(df, {"runs": run})
    get_change_state_table(orders).overwrite(df)
    VersionedTable(spark, lake.quarantine(d.WEB_EVENTS), "month_key").overwrite(df)
    lines = df.withColumn("line_text", format_string("p7,77,%d,late", "customer_id"))
    lines.write.partitionBy("month_key").parquet(lake.rejected(d.PAYMENT_FILE_LINES))

    assert collect_sorted_rows(
        erase_customers(spark, lake, ids(spark, 7), successor)
    ) == [
        ("rejected", "payment_file_lines", 0, 1, 2),
        ("rejected", "quarantine/web_events", 1, 0, 1),
        ("silver", "orders", 0, 1, 2),
    ]
    all_files_df = spark.read.parquet(
        *map(str, Path(successor.silver_zone).parent.rglob("*.parquet"))
    )
    assert set(collect_sorted_rows(all_files_df, "customer_id")) == {(-1,), (8,)}
    rejected_lines = spark.read.parquet(successor.rejected(d.PAYMENT_FILE_LINES))
    assert collect_sorted_rows(rejected_lines, "line_text") == [
        ("p7,77,-1,late",),
        ("p7,77,8,late",),
    ]
    migrated_orders = VersionedTable(spark, successor.silver(d.ORDERS))
    assert migrated_orders.progress == {"runs": 2} and collect_sorted_rows(
        get_change_state_table(migrated_orders).read()
    ) == [(-1, 1, 0), (8, 2, 0)]


@pytest.mark.parametrize(
    ("stray", "error"),
    [
        ("standardized/orders/half.parquet", UnfinishedLoad),
        ("landing/csv/refunds/a.csv", ValueError),
    ],
)
def test_erasure_rejects_lake_with_unfinished_load_or_unknown_dataset(
    spark, lake, successor, tmp_path, stray, error
):
    file = tmp_path / "lake" / stray
    file.parent.mkdir(parents=True)
    file.touch()
    with pytest.raises(error):
        erase_customers(spark, lake, ids(spark, 7), successor)
    assert not (tmp_path / "successor").exists()
