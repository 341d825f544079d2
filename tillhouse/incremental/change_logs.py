"""Per-table CDC state tracking, so that a change log can arrive in batches and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import id_block
from tillhouse.incremental.upserts import append_versions
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import skew_join
from tillhouse.runtime import materialize
from tillhouse.sources.table import VersionedTable


def get_change_state_table(table: VersionedTable) -> VersionedTable:
    """Return the state table of changes received for ``table``, including the latest change per key."""
    return VersionedTable(
        table.spark, f"{table.path}/_last_changes", partition_by="id_block"
    )


def get_latest_changes(
    changes: DataFrame, table: VersionedTable, key: str
) -> DataFrame:
    """Record a batch of changes and return, for each of its keys, the latest change across all batches.

    Changes are ordered by log position, since commit times can tie. They are persisted in the state table
    of ``table``, so that a late-arriving change cannot overwrite a newer one or restore a deleted row.
    """

    def keep_latest_per_key(df: DataFrame) -> DataFrame:
        return keep_last(df, [key], by=["change_id"])

    state_table = get_change_state_table(table)
    batch = changes.withColumn("id_block", id_block(key))
    append_versions(state_table, batch, keep_latest_per_key, {})
    state = state_table.read_partitions(state_table.partitions_in(batch))
    return materialize(
        keep_latest_per_key(
            skew_join(state, changes.select(key).distinct(), key, "left_semi")
        )
    )
