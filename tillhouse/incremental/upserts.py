"""Merge-on-read upserts: append new record versions and resolve them per key on read, so write cost scales with the batch."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.sources.table import Progress, VersionedTable, partition_of

MAX_APPENDS = 32


def append_versions(
    table: VersionedTable,
    df: DataFrame,
    resolve_versions: Callable[[DataFrame], DataFrame],
    progress: Progress,
    most_appends: int = MAX_APPENDS,
) -> None:
    """Append ``resolve_versions(df)``. Readers get the current records with ``resolve_versions(table.read())``.

    Existing files are left untouched until a partition exceeds ``most_appends`` appends. The partition
    is then compacted to remove superseded versions, which does not change query results.
    """
    table.append(table.draft(resolve_versions(df)), progress)
    partitions_to_compact = {
        partition
        for partition, append_count in Counter(map(partition_of, table.folders)).items()
        if append_count > most_appends
    }
    if partitions_to_compact:
        table.replace_partitions(
            resolve_versions(table.read_partitions(partitions_to_compact)),
            partitions_to_compact,
        )
