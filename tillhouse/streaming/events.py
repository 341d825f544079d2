"""Exactly-once streaming ingestion and deduplication of web events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import WEB_EVENTS
from tillhouse.functions.times import date_key, month_key
from tillhouse.incremental.events import append_unseen
from tillhouse.operators.frames import union_all
from tillhouse.plans.silver import rejected_rows, valid_rows
from tillhouse.sources.folder import Folder
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import VersionedTable
from tillhouse.streaming.runner import (
    start_foreach_batch,
    configure_trigger_and_checkpoint,
)


def start_event_ingest(
    raw_events_df: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Append valid events to Silver and invalid events to the rejected zone, using one query per zone."""
    transforms_by_path = {
        lake.silver(WEB_EVENTS): valid_rows,
        lake.rejected(WEB_EVENTS): rejected_rows,
    }
    _check_no_batch_output(raw_events_df.sparkSession, *transforms_by_path)
    return [
        _start_append_stream(transform(raw_events_df, WEB_EVENTS), path, every)
        for path, transform in transforms_by_path.items()
    ]


def start_event_dedup(
    raw_events_df: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate valid events by ID, appending each first occurrence to a table partitioned by month.

    Duplicates can arrive arbitrarily late. IDs are checked against the target table, so the stream is stateless.
    """
    events_df = valid_rows(raw_events_df, WEB_EVENTS).select(
        *WEB_EVENTS.columns, month_key("event_ts").alias("month_key")
    )
    return start_foreach_batch(events_df, path, "month_key", append_unseen, every)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the events that a stream has committed at ``path``, ignoring files from uncommitted micro-batches."""
    return VersionedTable(spark, path).read(WEB_EVENTS.silver_schema)


def count_ingested_events(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count stored events by zone and date. The counts add up to the number of records received."""
    zone_paths = {
        "silver": lake.silver(WEB_EVENTS),
        "rejected": lake.rejected(WEB_EVENTS),
    }
    events_df = union_all(
        read_events(spark, path).withColumn("zone", lit(zone))
        for zone, path in zone_paths.items()
    )
    return events_df.groupBy("zone", date_key("event_ts").alias("date_key")).agg(
        count("*").alias("row_count")
    )


def _check_no_batch_output(spark: SparkSession, *paths: str) -> None:
    """Raise if any path contains batch output.

    Readers of a streaming file sink see only the files in its metadata log, so the batch rows would be hidden.
    """
    for path in paths:
        if Folder(spark, path).holds("_SUCCESS"):
            raise ValueError(
                f"{path} was written by a batch job; a stream needs a folder of its own"
            )


def _start_append_stream(
    events_df: DataFrame, path: str, every: str | None
) -> StreamingQuery:
    return configure_trigger_and_checkpoint(
        events_df.select(*WEB_EVENTS.columns).writeStream.format("parquet"), path, every
    ).start(path)
