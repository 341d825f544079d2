"""Erase customers from every zone of a lake while retaining their sales, payments and shipments for reporting.

Data files are immutable, and any of them may contain an erased customer. The job therefore rewrites
the whole lake to a new location, validates it, and repoints the SQL tables. The source lake is never
modified, so an interruption cannot lose data. Erasure is complete only once its owner deletes the source lake.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, format_string, lit, regexp_replace, when

from tillhouse.datasets import CUSTOMERS, FILE_DATASETS, WEB_EVENTS, Dataset
from tillhouse.errors import IncompleteErasure, RowCountMismatch
from tillhouse.incremental.change_logs import get_change_state_table
from tillhouse.jobs.gold import LAYOUT_MARKER
from tillhouse.jobs.warehouse import DEFAULT_DATABASE, move_warehouse
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.frames import literal_table
from tillhouse.operators.joins import skew_join
from tillhouse.plans.codes import is_delete
from tillhouse.plans.star import DIM_CUSTOMER, DIM_CUSTOMER_COMPLETE, FACT_EVENTS
from tillhouse.runtime import materialize, run_concurrently
from tillhouse.sources.csv_files import MALFORMED_LINE, read_csv_text, write_csv
from tillhouse.sources.files import AVRO, ROWS_PER_FILE, read_avro
from tillhouse.sources.folder import Folder
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import VersionedTable

PLACEHOLDER_ID = -1

# These datasets hold personal data, so an erased customer's rows are deleted. Elsewhere the ID is masked with the placeholder.
PII_DATASETS = {
    dataset.name
    for dataset in (
        CUSTOMERS,
        WEB_EVENTS,
        DIM_CUSTOMER,
        DIM_CUSTOMER_COMPLETE,
        FACT_EVENTS,
    )
}

_ZONES = ("landing", "silver", "rejected", "gold")
_AUDIT_COLUMNS = {
    "zone": "string",
    "dataset": "string",
    "rows_deleted": "bigint",
    "rows_masked": "bigint",
    "rows_after": "bigint",
}

ErasureTransform = Callable[[DataFrame], DataFrame]


def get_deleted_accounts(customer_changes_df: DataFrame) -> DataFrame:
    """Return each ``customer_id`` whose latest change is a delete. Reinserted customers are excluded."""
    latest_df = keep_last(
        customer_changes_df.select("customer_id", "change_id", "op"),
        ["customer_id"],
        by=["change_id"],
    )
    return latest_df.filter(is_delete()).select("customer_id")


def erase_customers(
    spark: SparkSession,
    source_lake: Lake,
    customers_df: DataFrame,
    target_lake: Lake,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Copy ``source_lake`` to ``target_lake`` with the customers erased, repoint the SQL tables, and return audit counts.

    Rows are matched on their own ``customer_id``; null IDs and malformed CSV lines never match.
    Every dataset keeps its format, columns, partitions and progress. Each is published atomically,
    so a retry writes only the missing datasets. All are read back, and the job fails before repointing
    the SQL tables if an erased customer remains or the row counts do not reconcile.

    No other job may write to ``source_lake`` during the run. Streaming checkpoints and file timestamps are not preserved.
    """
    erased_ids_df = materialize(
        customers_df.select(col("customer_id").cast("long").alias("_id"))
        .dropna()
        .distinct()
    )

    def erase_from_dataset(
        entry: tuple[str, str, _LandedDataset | _ParquetDataset, str],
    ) -> tuple | None:
        zone, name, dataset, target_path = entry
        counts = _rewrite_dataset(
            dataset,
            target_path,
            erased_ids_df,
            deletes=name.rpartition("/")[2] in PII_DATASETS,
        )
        return counts and (zone, name, *counts)

    audit_rows = run_concurrently(
        spark,
        erase_from_dataset,
        list(_discover_datasets(spark, source_lake, target_lake)),
    )
    move_warehouse(spark, source_lake, target_lake, database)
    return literal_table(spark, _AUDIT_COLUMNS, filter(None, audit_rows))


def _rewrite_dataset(
    dataset: _LandedDataset | _ParquetDataset,
    target_path: str,
    erased_ids_df: DataFrame,
    deletes: bool,
) -> tuple[int, int, int] | None:
    """Rewrite and validate a dataset. Return the deleted, masked and remaining row counts if it has ``customer_id``."""
    parent_path, _, name = target_path.rpartition("/")
    parent = Folder(erased_ids_df.sparkSession, parent_path)
    source_df = dataset.read(dataset.path)
    if not parent.holds(name):
        staging_name = f"_draft-{uuid.uuid4().hex}"
        dataset.write(
            source_df,
            lambda df: _delete_or_mask_rows(df, erased_ids_df, deletes),
            f"{parent.path}/{staging_name}",
        )
        parent.rename(staging_name, name)

    source_count, matched_count = (
        _flag_erased_rows(source_df, erased_ids_df)
        .agg(count("*"), count("_erased"))
        .first()
    )
    deleted_count = matched_count if deletes else 0
    non_placeholder_ids_df = erased_ids_df.filter(col("_id") != PLACEHOLDER_ID)
    target_count, unerased_count = (
        _flag_erased_rows(dataset.read(target_path), non_placeholder_ids_df)
        .agg(count("*"), count("_erased"))
        .first()
    )
    if unerased_count:
        raise IncompleteErasure(target_path, unerased_count)
    if target_count != source_count - deleted_count:
        raise RowCountMismatch(
            target_path, expected=source_count - deleted_count, found=target_count
        )
    return (
        (deleted_count, matched_count - deleted_count, target_count)
        if "customer_id" in source_df.columns
        else None
    )


def _flag_erased_rows(df: DataFrame, erased_ids_df: DataFrame) -> DataFrame:
    """Add an ``_erased`` column that is true for rows of erased customers and null otherwise."""
    if "customer_id" not in df.columns:
        return df.withColumn("_erased", lit(None))
    keyed_df = df.withColumn("_id", col("customer_id").try_cast("long"))
    return skew_join(
        keyed_df, erased_ids_df.withColumn("_erased", lit(True)), "_id", "left"
    ).drop("_id")


def _delete_or_mask_rows(
    df: DataFrame, erased_ids_df: DataFrame, deletes: bool
) -> DataFrame:
    if "customer_id" not in df.columns:
        return df
    flagged_df = _flag_erased_rows(df, erased_ids_df)
    is_erased = col("_erased")
    customer_id = col("customer_id")
    if deletes:
        return flagged_df.filter(is_erased.isNull()).drop("_erased")
    masks = {"customer_id": lit(PLACEHOLDER_ID).cast(df.schema["customer_id"].dataType)}
    # Rejected payment records store the raw line alongside the parsed fields, so mask the ID there too.
    if "line_text" in df.columns:
        id_pattern = format_string(r'(?<=[," +])0*%d(?=[," ])', customer_id)
        masks["line_text"] = regexp_replace(
            "line_text", id_pattern, str(PLACEHOLDER_ID)
        )
    masked_columns = {
        name: when(is_erased, mask).otherwise(col(name)) for name, mask in masks.items()
    }
    return flagged_df.withColumns(masked_columns).drop("_erased")


@dataclass(frozen=True)
class _LandedDataset:
    """A landing zone dataset. CSV fields are handled as strings to preserve values that do not match their declared type."""

    spark: SparkSession
    path: str
    dataset: Dataset

    def read(self, path: str) -> DataFrame:
        if self.dataset.file_format == "avro":
            return read_avro(self.spark, path)
        return read_csv_text(self.spark, path, self.dataset.key)

    def write(self, df: DataFrame, transform: ErasureTransform, path: str) -> None:
        if self.dataset.file_format == "avro":
            transform(df).write.option("maxRecordsPerFile", ROWS_PER_FILE).format(
                AVRO
            ).save(path)
            return
        write_csv(
            transform(df.filter(col(MALFORMED_LINE).isNull()).drop(MALFORMED_LINE)),
            path,
            "error",
        )
        # Write malformed lines verbatim to headerless files so that they are still read as malformed.
        malformed_df = df.select(MALFORMED_LINE).dropna()
        if not malformed_df.isEmpty():
            malformed_df.write.mode("append").text(path)


@dataclass(frozen=True)
class _ParquetDataset:
    """A Parquet dataset stored as a plain folder or a versioned table. Only the current snapshot is copied."""

    spark: SparkSession
    path: str

    def read(self, path: str) -> DataFrame:
        table = VersionedTable(self.spark, path)
        # An empty partitioned dataset has no files to infer a schema from.
        return table.read() if table.exists else self.spark.range(0)

    def write(self, df: DataFrame, transform: ErasureTransform, path: str) -> None:
        table = VersionedTable(self.spark, self.path)
        source_folder = Folder(self.spark, self.path)
        target_folder = Folder(self.spark, path)
        if table.partition_by:
            VersionedTable(self.spark, path, table.partition_by).overwrite(
                transform(df), table.progress
            )
        elif table.exists:
            partition_by = {
                name.partition("=")[0] for name in source_folder.names() if "=" in name
            }
            transform(df).write.partitionBy(*partition_by).parquet(path)
        else:
            target_folder.publish_text("_SUCCESS", "")
        if (state_table := get_change_state_table(table)).exists:
            get_change_state_table(VersionedTable(self.spark, path)).overwrite(
                transform(state_table.read()), state_table.progress
            )
        if source_folder.holds(LAYOUT_MARKER):
            target_folder.publish_text(
                LAYOUT_MARKER, source_folder.read_text(LAYOUT_MARKER)
            )


def _discover_datasets(
    spark: SparkSession, source_lake: Lake, target_lake: Lake
) -> Iterator[tuple[str, str, _LandedDataset | _ParquetDataset, str]]:
    """Yield ``(zone, name, dataset, target_path)`` for every dataset in the source lake. Raise if one cannot be copied."""
    landing_datasets = {
        source_lake.landing(dataset): dataset for dataset in FILE_DATASETS
    }
    for zone, source_root, target_root in zip(
        _ZONES, astuple(source_lake), astuple(target_lake), strict=True
    ):
        for name in _list_dataset_folders(spark, source_root):
            path = f"{source_root}/{name}"
            target_path = f"{target_root}/{name}"
            if zone in ("silver", "gold"):
                VersionedTable(spark, path).finished()
            if zone != "landing":
                yield zone, name, _ParquetDataset(spark, path), target_path
            elif path in landing_datasets and not Folder(spark, path).count("*/*"):
                yield zone, landing_datasets[path].name, _LandedDataset(
                    spark, path, landing_datasets[path]
                ), target_path
            else:
                raise ValueError(
                    f"{path} is not a flat folder of a known dataset's files"
                )


def _list_dataset_folders(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield dataset paths relative to ``root``, recursing into folders whose entries are all plain identifiers."""
    for name in Folder(spark, root).names():
        if name[0] in "_.":
            continue
        entries = Folder(spark, f"{root}/{name}").names()
        if entries and all(
            entry[0] != "_" and entry.isidentifier() and entry != name
            for entry in entries
        ):
            yield from (
                f"{name}/{subpath}"
                for subpath in _list_dataset_folders(spark, f"{root}/{name}")
            )
        else:
            yield name
