"""Compaction of the small files produced by frequent incremental loads."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from tillhouse.errors import RowCountMismatch
from tillhouse.operators.frames import literal_table
from tillhouse.sources.files import ROWS_PER_FILE
from tillhouse.sources.table import Partition, VersionedTable


@dataclass(frozen=True)
class _PartitionStats:
    """A partition's file count, its total row count, and the row count of its largest file."""

    count: int
    rows: int
    largest: int

    def needed(self, rows_per_file: int) -> int:
        return math.ceil(self.rows / rows_per_file)

    def are_tidy(self, rows_per_file: int) -> bool:
        return (
            self.count < 2 * self.needed(rows_per_file)
            and self.largest <= rows_per_file
        )


def compact(
    table: VersionedTable,
    partition_expr: Column | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Rewrite partitions that have at least twice their target file count, or an oversized file.

    ``partition_expr`` computes the partition column for an unversioned directory, which is fully rewritten.
    The new files are committed only after their row count is verified; until then, and after
    an interruption or a count mismatch, readers still see the old files.
    """
    partition_col = table.partition_by
    df = _with_row_positions(table.read())
    if partition_expr is not None:
        df = df.withColumn(partition_col, partition_expr)

    partitions = _collect_partition_stats(df, partition_col)
    if not table.is_plain:
        partitions = {
            value: stats
            for value, stats in partitions.items()
            if not stats.are_tidy(rows_per_file)
        }
        if not partitions:
            return
        df = _with_row_positions(table.read_partitions(partitions))

    file_counts = {
        value: stats.needed(rows_per_file) for value, stats in partitions.items()
    }
    staged = table.draft(
        _repartition_for_compaction(df, partition_col, file_counts), rows_per_file
    )
    expected_count = sum(stats.rows for stats in partitions.values())
    written_count = staged.rows.count()
    if written_count != expected_count:
        raise RowCountMismatch(table.path, expected_count, written_count)
    table.commit(staged, keep=table.folders_outside(partitions))


def _with_row_positions(df: DataFrame) -> DataFrame:
    """Add a file path hash and row index, which distinguish duplicate rows and are stable across task retries."""
    return df.withColumns(
        {"_file": xxhash64("_metadata.file_path"), "_row": col("_metadata.row_index")}
    )


def _collect_partition_stats(
    df: DataFrame, partition_col: str
) -> dict[Partition, _PartitionStats]:
    per_file = df.groupBy(partition_col, "_file").count()
    per_partition = per_file.groupBy(partition_col).agg(
        F.count("*"), F.sum("count"), F.max("count")
    )
    return {value: _PartitionStats(*stats) for value, *stats in per_partition.collect()}


def _repartition_for_compaction(
    df: DataFrame, partition_col: str, file_counts: Mapping[Partition, int]
) -> DataFrame:
    """Distribute each partition's rows over one task per target file, so large partitions are written in parallel."""
    task_ranges = zip(
        file_counts,
        file_counts.values(),
        accumulate(file_counts.values(), initial=0),
        strict=False,
    )
    # Safe to broadcast: one row per partition, all already in driver memory.
    lookup = literal_table(
        df.sparkSession,
        {"_partition": "int", "_files": "int", "_first_task": "int"},
        task_ranges,
    )
    joined = df.join(
        broadcast(lookup), col(partition_col).eqNullSafe(col("_partition"))
    )
    task_id = (col("_first_task") + pmod(xxhash64("_file", "_row"), "_files")).cast(
        "int"
    )
    return joined.repartitionById(max(1, sum(file_counts.values())), task_id).drop(
        "_file", "_row", *lookup.columns
    )
