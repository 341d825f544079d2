"""Build the Gold star schema from Silver. The build can be interrupted at any point and resumed."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillhouse import __version__
from tillhouse.operators.frames import column_signatures, union_all
from tillhouse.plans.star import GOLD_TABLES, GoldTable
from tillhouse.runtime import run_concurrently
from tillhouse.shop import read_gold
from tillhouse.sources.catalog import TableFiles
from tillhouse.sources.files import overwrite_parquet
from tillhouse.sources.folder import Folder
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import WRITE_COLUMN, VersionedTable

log = logging.getLogger(__name__)

DATE_PARTITION = "date_key"

# Marker files that the build writes to a table's folder.
_BUILD_MARKER = "_BUILT_FROM"
LAYOUT_MARKER = "_PARTITIONED_BY"


def build_gold(
    spark: SparkSession,
    lake: Lake,
    tables: Sequence[GoldTable] = GOLD_TABLES,
    rebuild: bool = False,
    by_date: bool = False,
    on_built: Callable[[str], None] | None = None,
) -> list[str]:
    """Bring the Gold tables up to date with Silver and return the names of the tables written.

    Fails before writing to Gold if any required Silver dataset is incomplete.

    Each completed table gets a build marker containing a fingerprint of its Silver inputs. On a rerun,
    tables with a matching marker are skipped, while partially written tables (no marker) and stale ones
    (different marker) are overwritten. ``rebuild`` ignores the markers. Dimensions are built first, so new
    facts never reference rows not yet written. ``on_built`` is called with each table's name as it completes.

    ``by_date`` partitions the fact tables by ``date_key``. This requires a shuffle, but enables partition
    pruning for date range queries, including those that filter through the date dimension.
    """
    datasets = list(
        dict.fromkeys(dataset for table in tables for dataset in table.inputs)
    )
    silver_tables = {
        dataset: VersionedTable(spark, lake.silver(dataset)).finished()
        for dataset in datasets
    }
    input_fingerprints = dict(
        zip(
            datasets,
            run_concurrently(spark, VersionedTable.fingerprint, silver_tables.values()),
            strict=True,
        )
    )

    def build_table(table: GoldTable) -> bool:
        partition_by = [DATE_PARTITION] if by_date and not table.is_dimension else []
        fingerprint = [
            __version__,
            table.schema,
            *partition_by,
            *(input_fingerprints[dataset] for dataset in table.inputs),
        ]
        folder = Folder(spark, lake.gold(table.name))
        if (
            not rebuild
            and folder.holds(_BUILD_MARKER)
            and folder.read_text(_BUILD_MARKER)
            == _format_build_marker(fingerprint, folder)
        ):
            log.info("%s is up to date", table.name)
            return False
        input_dfs = (
            silver_tables[dataset].read(dataset.silver_schema)
            for dataset in table.inputs
        )
        overwrite_parquet(table.plan(*input_dfs), folder.path, partition_by)
        if partition_by:
            folder.publish_text(LAYOUT_MARKER, DATE_PARTITION)
        folder.publish_text(_BUILD_MARKER, _format_build_marker(fingerprint, folder))
        log.info("%s is built", table.name)
        if on_built:
            on_built(table.name)
        return True

    dimensions = [table for table in tables if table.is_dimension]
    facts = [table for table in tables if not table.is_dimension]
    build_results = run_concurrently(spark, build_table, dimensions) + run_concurrently(
        spark, build_table, facts
    )
    return [
        table.name
        for table, was_built in zip(dimensions + facts, build_results, strict=True)
        if was_built
    ]


def check_gold(spark: SparkSession, lake: Lake, table: GoldTable) -> TableFiles:
    """Validate that a table is complete and has its declared columns, and return the location of its current data."""
    stored_table = VersionedTable(spark, lake.gold(table.name)).finished()
    declared_schema = StructType.fromDDL(table.schema)
    if stored_table.partition_by:
        _require_columns(table, stored_table.read().schema)
        schema_ddl = f"{table.schema}, {WRITE_COLUMN} string"
        if stored_table.partition_by not in declared_schema.names:
            schema_ddl += f", {stored_table.partition_by} int"
        return TableFiles(
            schema_ddl,
            stored_table.path,
            (WRITE_COLUMN, stored_table.partition_by),
            stored_table.folder_paths,
        )
    partition_by = (DATE_PARTITION,) if is_stored_by_date(spark, lake, table) else ()
    # An empty partitioned table has no files to infer a schema from.
    if not partition_by or _count_files(Folder(spark, stored_table.path)):
        _require_columns(table, stored_table.read().schema)
    return TableFiles(table.schema, stored_table.path, partition_by)


def is_stored_by_date(spark: SparkSession, lake: Lake, table: GoldTable) -> bool:
    """Return whether the table was last built with ``by_date``."""
    return Folder(spark, lake.gold(table.name)).holds(LAYOUT_MARKER)


def describe_gold(
    spark: SparkSession, lake: Lake, tables: Sequence[GoldTable] = GOLD_TABLES
) -> DataFrame:
    """Return the row count and date key range of each stored Gold table."""

    def describe_table(table: GoldTable) -> DataFrame:
        df = read_gold(spark, lake, table)
        date_key = (
            col("date_key") if "date_key" in df.columns else lit(None).cast("int")
        )
        return df.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(date_key).alias("min_date_key"),
            F.max(date_key).alias("max_date_key"),
        )

    return union_all(describe_table(table) for table in tables)


def _require_columns(table: GoldTable, actual_schema: StructType) -> None:
    if not column_signatures(StructType.fromDDL(table.schema)) <= column_signatures(
        actual_schema
    ):
        raise ValueError(
            f"The files of {table.name} hold {actual_schema.simpleString()}, not {table.schema}"
        )


def _format_build_marker(fingerprint: Sequence[str], folder: Folder) -> str:
    """Hash the fingerprint with the table's file count, to detect a folder partially cleared by an interrupted run."""
    return hashlib.sha256(
        "\n".join([*fingerprint, str(_count_files(folder))]).encode()
    ).hexdigest()


def _count_files(folder: Folder) -> int:
    return folder.count("*.parquet") + folder.count(f"{DATE_PARTITION}=*/*.parquet")
