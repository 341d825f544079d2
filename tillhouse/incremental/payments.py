"""Upserts of new and corrected payments from incremental files into Silver payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.datasets import PAYMENT_FILE_LINES, PAYMENTS
from tillhouse.functions.times import month_key
from tillhouse.operators.dedup import keep_last
from tillhouse.plans.silver import broken_rules, clean, is_valid
from tillhouse.runtime import materialize
from tillhouse.sources.csv_files import parse_csv_lines
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import VersionedTable


def upsert_payment_files(lines: DataFrame, lake: Lake) -> DataFrame:
    """Upsert the valid records from raw CSV lines, and return the Silver payments with their ``file_id``.

    The latest valid record per payment id, ordered by file and then line, replaces all existing rows with
    that id, regardless of the order in which whole files are merged. Invalid lines are not merged: they are
    written to the rejected zone with their raw text and failed rules, partitioned by file, so that
    reprocessing a file does not duplicate them.
    """
    table = VersionedTable(
        lines.sparkSession, lake.silver(PAYMENTS), partition_by="month_key"
    ).finished()
    records = materialize(clean(parse_csv_lines(lines, PAYMENTS), PAYMENTS))
    rejected = records.filter(~is_valid(PAYMENTS)).withColumn(
        "broken_rules", broken_rules(PAYMENTS)
    )
    writer = (
        rejected.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_id")
    )
    writer.parquet(lake.rejected(PAYMENT_FILE_LINES))

    valid = records.filter(is_valid(PAYMENTS)).select(
        *PAYMENTS.columns, "file_id", "line_no"
    )
    upserts = keep_last(valid, ["payment_id"], by=["file_id", "line_no"]).drop(
        "line_no"
    )
    upserts = _drop_superseded(upserts, table.read())
    table.merge(upserts.select("payment_id"), upserts, month_key("payment_ts"))
    return table.read().drop("month_key")


def _drop_superseded(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop records whose payment id has already been merged from a later file."""
    if "file_id" not in existing.columns:
        return records
    merged = existing.select(
        col("payment_id").alias("stored_id"), col("file_id").alias("stored_file")
    ).dropna()
    is_superseded = (col("payment_id") == col("stored_id")) & (
        col("file_id") < col("stored_file")
    )
    return records.join(merged, is_superseded, "left_anti")
