"""Sessionize streaming web events into customer visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import WEB_EVENTS
from tillhouse.functions.times import MINUTE, add_micros
from tillhouse.operators.timeline import merge_intervals
from tillhouse.plans.silver import valid_rows
from tillhouse.sources.table import Progress, VersionedTable
from tillhouse.streaming.runner import PartitionGranularity, start_foreach_batch


def start_customer_visits(
    raw_events: DataFrame,
    path: str,
    max_gap_micros: int = 30 * MINUTE,
    period: PartitionGranularity = PartitionGranularity.DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains one row per customer visit, splitting on gaps longer than ``max_gap_micros``.

    Visits are never finalized, since a late event may extend one or merge it with the next. Each
    visit is stored in the partition such events would fall in, or in the null partition if they
    could fall in more than one. A micro-batch therefore merges only with its own partitions and
    the small null partition.
    """

    def merge_visits(intervals: DataFrame) -> DataFrame:
        visits = merge_intervals(
            intervals,
            ["customer_id"],
            "visit_start",
            "visit_end",
            "event_count",
            max_gap_micros,
        )
        first_partition = period.of(add_micros("visit_start", -max_gap_micros))
        last_partition = period.of(add_micros("visit_end", max_gap_micros))
        return visits.withColumn(
            period.value, when(first_partition == last_partition, first_partition)
        )

    def apply_batch(
        table: VersionedTable, batch_df: DataFrame, progress: Progress
    ) -> None:
        table.fold(batch_df, merge_visits, progress, also=[None])

    event_intervals = valid_rows(raw_events, WEB_EVENTS).select(
        "customer_id",
        col("event_ts").alias("visit_start"),
        col("event_ts").alias("visit_end"),
        lit(1).cast("long").alias("event_count"),
        period.of("event_ts").alias(period.value),
    )
    return start_foreach_batch(event_intervals, path, period.value, apply_batch, every)
