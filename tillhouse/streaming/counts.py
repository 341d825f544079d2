"""Running counts of web events. Each micro-batch is aggregated separately and merged into the affected periods."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff
from pyspark.sql.streaming import StreamingQuery

from tillhouse.datasets import WEB_EVENTS
from tillhouse.functions.text import as_code
from tillhouse.functions.times import date_key, hour_start, month_key, utc_date
from tillhouse.plans.codes import ADD_TO_CART, PURCHASE, VIEW, has_event_type
from tillhouse.plans.orders import product_attributes
from tillhouse.plans.silver import valid_rows
from tillhouse.runtime import cached
from tillhouse.sources.table import Progress, VersionedTable
from tillhouse.streaming.runner import start_foreach_batch

_COUNTED_TYPES = {"views": VIEW, "cart_additions": ADD_TO_CART, "purchases": PURCHASE}


def start_hourly_counts(
    raw_events_df: DataFrame,
    path: str,
    late_events_path: str,
    max_days_late: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``event_count`` per UTC hour and event type. The events must have a ``landed_on`` column.

    Events that landed more than ``max_days_late`` days after their event date are written to ``late_events_path``
    instead of being counted. Lateness is computed per row, so it does not depend on micro-batch boundaries.
    """
    is_too_late = datediff("landed_on", utc_date("event_ts")) > max_days_late

    def process_batch(
        table: VersionedTable, batch_df: DataFrame, progress: Progress
    ) -> None:
        with cached(batch_df):
            late_events_df = batch_df.filter(is_too_late)
            late_events_df.write.mode("overwrite").parquet(
                f"{late_events_path}/batch_id={progress['batch_id']}"
            )
            hourly_groups = batch_df.filter(~is_too_late).groupBy(
                hour_start("event_ts").alias("hour_start"),
                as_code("event_type").alias("event_type"),
            )
            counts_df = hourly_groups.agg(count("*").alias("event_count")).withColumn(
                "month_key", month_key("hour_start")
            )
            table.fold(
                counts_df,
                lambda df: _sum_counts(df, ["month_key", "hour_start", "event_type"]),
                progress,
            )

    return start_foreach_batch(
        valid_rows(raw_events_df, WEB_EVENTS), path, "month_key", process_batch, every
    )


def start_category_activity(
    raw_events_df: DataFrame,
    products_df: DataFrame,
    path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily counts of events, views, cart additions and purchases per category in the Silver ``products_df``.

    Each micro-batch is aggregated by product before the category join, so popular products do not cause skew.
    """
    categories_df = product_attributes(products_df).select("product_id", "category")
    count_exprs: Mapping[str, Column] = {
        "event_count": count("*"),
        **{
            name: count_if(has_event_type(event_type))
            for name, event_type in _COUNTED_TYPES.items()
        },
    }

    def process_batch(
        table: VersionedTable, batch_df: DataFrame, progress: Progress
    ) -> None:
        counts_df = (
            batch_df.groupBy("month_key", "date_key", "product_id")
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
            .join(categories_df, "product_id", "left")
            .drop("product_id")
        )
        group_keys = ["month_key", "date_key", "category"]
        table.fold(
            _sum_counts(counts_df, group_keys),
            lambda df: _sum_counts(df, group_keys),
            progress,
        )

    events_df = valid_rows(raw_events_df, WEB_EVENTS).select(
        month_key("event_ts").alias("month_key"),
        date_key("event_ts").alias("date_key"),
        "product_id",
        "event_type",
    )
    return start_foreach_batch(events_df, path, "month_key", process_batch, every)


def _sum_counts(counts_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return counts_df.groupBy(*group_keys).agg(
        *(
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in group_keys
        )
    )
