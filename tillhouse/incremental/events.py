"""The events fact table, partitioned by event month and loaded incrementally as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from tillhouse.datasets import WEB_EVENTS
from tillhouse.functions.times import month_key
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.sieve import bloom_semi_join
from tillhouse.plans.star import fact_events
from tillhouse.runtime import cached
from tillhouse.sources.table import Progress, VersionedTable


def append_new_events(events: DataFrame, path: str, load_no: int) -> DataFrame:
    """Append new Silver events to the fact table, keeping the earliest row per event id.

    Late-arriving events are written as new files in their event-month partition, so existing rows are
    never rewritten and there is no lateness cutoff. Returns the fact table with each row's ``load_no``.
    """
    table = VersionedTable(events.sparkSession, path, partition_by="month_key")
    load_columns = {"load_no": lit(load_no), "month_key": month_key("event_ts")}
    append_unseen(
        table, fact_events(events.select(*WEB_EVENTS.columns)).withColumns(load_columns)
    )
    return table.read()


def append_unseen(
    table: VersionedTable, events: DataFrame, progress: Progress | None = None
) -> None:
    """Append the earliest row for each event id that is not yet in the table.

    A retry may have a different timestamp than the original, so the id column of all partitions is scanned.
    A Bloom filter of the incoming ids is applied first, so only likely matches are shuffled and compared.
    """
    with cached(keep_first(events, ["event_id"], by=["event_ts"])) as new_events:
        if table.exists:
            existing_ids = bloom_semi_join(
                table.read().select("event_id"), new_events, "event_id"
            )
            new_events = new_events.join(existing_ids, "event_id", "left_anti")
        table.append(table.draft(new_events), progress)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest row per event id. ``copies`` counts its rows, including redeliveries and retries."""
    return keep_first(events, ["event_id"], by=["event_ts"], count_as="copies")


def describe_event_loads(fact: DataFrame) -> DataFrame:
    """Count the events added per load and date, to show which daily aggregates each load affected."""
    return fact.groupBy("load_no", "date_key").agg(count("*").alias("events_added"))


def describe_event_files(table: VersionedTable) -> DataFrame:
    """Return the row, distinct event and file counts for each month of an events fact table."""
    by_month = table.read().groupBy("month_key")
    counts = by_month.agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("distinct_events"),
    )
    return counts.join(table.file_counts(), "month_key")
