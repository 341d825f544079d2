"""Incrementally update an existing warehouse in a single run that can be safely interrupted and retried."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, when

from tillhouse.datasets import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    SILVER_DATASETS,
    WEB_EVENTS,
)
from tillhouse.functions.numbers import finite_sum, id_block, zero_if_null
from tillhouse.functions.times import month_key
from tillhouse.incremental.customers import apply_customer_changes
from tillhouse.incremental.deliveries import publish_deliveries
from tillhouse.incremental.marks import HighWaterMark
from tillhouse.incremental.orders import apply_order_changes
from tillhouse.incremental.payments import upsert_payment_files
from tillhouse.jobs.gold import build_gold, is_stored_by_date
from tillhouse.jobs.warehouse import DEFAULT_DATABASE, register_warehouse
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import filter_to_key_range
from tillhouse.plans import star
from tillhouse.plans.silver import clean
from tillhouse.runtime import checkpoint, materialize, overridden, run_concurrently
from tillhouse.sources.catalog import sql_name
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import VersionedTable, partition_of

# These tables are partitioned like their Silver source: each row has the same partition value as its source row.
_SOURCE_DATASETS = {
    star.DIM_CUSTOMER: CUSTOMERS,
    star.FACT_SALES: ORDERS,
    star.FACT_PAYMENTS: PAYMENTS,
    star.FACT_EVENTS: WEB_EVENTS,
}
# These facts are row-level transforms, so the task that reads a month's Silver file can write its Gold file without a shuffle.
_ONE_TO_ONE_FACTS = (star.FACT_PAYMENTS, star.FACT_EVENTS)
_AMOUNT_COLUMNS = {
    star.FACT_SALES.name: "line_total",
    star.FACT_PAYMENTS.name: "amount",
}

# Let each task keep one writer open per month (about three years' worth) to avoid sorting and spilling its input.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "40"}


class ChangeBatch(NamedTuple):
    """Incremental inputs: two cleaned change logs, lines from new payment files, and raw events with ``landed_on``."""

    customers: DataFrame
    orders: DataFrame
    payment_lines: DataFrame
    landed_events: DataFrame


def update_warehouse(
    spark: SparkSession,
    lake: Lake,
    changes: ChangeBatch,
    database: str = DEFAULT_DATABASE,
) -> None:
    """Merge the changes into Silver, propagate them to Gold, and re-register the SQL tables.

    Fails before writing if any Silver dataset is incomplete. Each step tracks progress in its own
    commits, so an interrupted run can be retried with the same changes. Events must cover complete
    landing days that were not included in the last full load.
    """
    for dataset in SILVER_DATASETS:
        VersionedTable(spark, lake.silver(dataset)).finished()
    step_inputs = {
        apply_customer_changes: changes.customers,
        apply_order_changes: changes.orders,
        upsert_payment_files: changes.payment_lines,
        publish_deliveries: materialize(clean(changes.landed_events, WEB_EVENTS)),
    }
    with overridden(spark, _WRITE_SETTINGS):
        run_concurrently(
            spark,
            lambda step: step(step_inputs[step], lake),
            [step for step in step_inputs if not step_inputs[step].isEmpty()],
        )
        refresh_gold(spark, lake)
    register_warehouse(spark, lake, database)


def refresh_gold(spark: SparkSession, lake: Lake) -> None:
    """Refresh Gold to match the output of :func:`build_gold`, rewriting only partitions whose Silver rows changed.

    A table is fully rewritten on its first refresh, to partition it, and after a full load of any of its inputs.
    """

    def refresh_table(table: star.GoldTable) -> None:
        if (
            table in _SOURCE_DATASETS
            and VersionedTable(spark, lake.silver(_SOURCE_DATASETS[table])).partition_by
        ):
            _refresh_partitions(spark, lake, table)
        else:
            build_gold(
                spark, lake, [table], by_date=is_stored_by_date(spark, lake, table)
            )

    run_concurrently(spark, refresh_table, star.DIMENSIONS)
    run_concurrently(spark, refresh_table, star.FACTS)


def _refresh_partitions(spark: SparkSession, lake: Lake, table: star.GoldTable) -> None:
    """Rebuild the partitions whose Silver folders differ from those recorded in the last Gold commit."""
    silver_tables = {
        dataset: VersionedTable(spark, lake.silver(dataset)).finished()
        for dataset in table.inputs
    }
    source_dataset = _SOURCE_DATASETS[table]
    source_table = silver_tables[source_dataset]
    target_table = VersionedTable(
        spark, lake.gold(table.name), source_table.partition_by
    )
    other_fingerprints = [
        silver_table.fingerprint()
        for silver_table in silver_tables.values()
        if silver_table is not source_table
    ]
    input_dfs = {
        dataset: silver_table.read(dataset.silver_schema)
        for dataset, silver_table in silver_tables.items()
    }
    unchanged_folders = []
    if target_table.progress.get("other_inputs") == other_fingerprints:
        changed_partitions = set(
            map(
                partition_of,
                set(target_table.progress["silver_folders"])
                ^ set(source_table.folders),
            )
        )
        if not changed_partitions:
            return
        unchanged_folders = target_table.folders_outside(changed_partitions)
        input_dfs[source_dataset] = source_table.read_partitions(
            changed_partitions
        ).select(*source_dataset.columns)
        if ORDER_ITEMS in input_dfs:
            input_dfs[ORDER_ITEMS] = filter_to_key_range(
                input_dfs[ORDER_ITEMS], input_dfs[ORDERS], "order_id"
            )
    partition_expr = (
        month_key(source_dataset.happened_at)
        if source_dataset.happened_at
        else id_block(source_dataset.key)
    )
    write_draft = (
        target_table.draft_unshuffled
        if table in _ONE_TO_ONE_FACTS
        else target_table.draft
    )
    draft = write_draft(
        table.plan(*input_dfs.values()).withColumn(
            source_table.partition_by, partition_expr
        )
    )
    # Reset the high-water mark, since the value from an earlier load no longer bounds the stored rows.
    target_table.commit(
        draft,
        unchanged_folders,
        {
            "silver_folders": source_table.folders,
            "other_inputs": other_fingerprints,
            **HighWaterMark().progress,
        },
    )


def compute_monthly_metrics(
    spark: SparkSession, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Return a checkpointed snapshot of the row count and sum of finite amounts per SQL table and month."""

    def compute_table_metrics(table: star.GoldTable) -> DataFrame:
        df = spark.table(sql_name(database, table.name))
        month = floor(col("date_key") / 100) if "date_key" in df.columns else lit(None)
        amount = (
            col(_AMOUNT_COLUMNS[table.name])
            if table.name in _AMOUNT_COLUMNS
            else lit(None).cast("double")
        )
        return df.groupBy(
            lit(table.name).alias("table_name"), month.cast("int").alias("month_key")
        ).agg(count("*").alias("rows"), finite_sum(amount).alias("amount"))

    return checkpoint(union_all(map(compute_table_metrics, star.GOLD_TABLES)))


def compare_monthly_metrics(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Build a before/after report for an update from two :func:`compute_monthly_metrics` results."""
    combined_df = before_df.select(
        "table_name", "month_key", col("rows").alias("earlier")
    ).unionByName(after_df, True)
    return combined_df.groupBy("table_name", "month_key").agg(
        zero_if_null(F.sum("earlier")).alias("rows_before"),
        zero_if_null(F.sum("rows")).alias("rows_after"),
        when(
            col("table_name").isin(*_AMOUNT_COLUMNS), zero_if_null(F.sum("amount"))
        ).alias("amount_after"),
    )
