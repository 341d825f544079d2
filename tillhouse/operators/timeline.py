"""Skew-resistant time series operators: lag and lead, as-of joins and sessionization.

A window partitioned by the key alone would sort all rows of a hot key, such as the guest account,
in one task. These operators also partition by short time buckets. Rows are processed within their
bucket, and only one or two rows per bucket are used to link a key's buckets, so that step is
bounded by the time range rather than the data volume. Timestamps must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    first,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.times import MINUTE, elapsed_micros, time_bucket

TIME_BUCKET_SIZE = 15 * MINUTE


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    name: str,
    bursts: bool = False,
) -> DataFrame:
    """Add ``value`` from the key's previous row as ``name``, like ``lag``.

    ``order`` must start with a timestamp column and be unique within a key. Set ``bursts`` if a key
    can have arbitrarily many rows with the same timestamp: at the cost of an extra shuffle, buckets
    then have similar row counts instead of equal durations, and ``order`` may start with any
    non-null column.
    """
    return _add_adjacent_value(
        _add_time_bucket(rows, keys, order, bursts),
        keys,
        order,
        value,
        name,
        steps_back=1,
    )


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    name: str,
    bursts: bool = False,
) -> DataFrame:
    """Add ``value`` from the key's next row as ``name``, like ``lead``. See :func:`with_previous`."""
    return _add_adjacent_value(
        _add_time_bucket(rows, keys, order, bursts),
        keys,
        order,
        value,
        name,
        steps_back=-1,
    )


def _add_time_bucket(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], bursts: bool
) -> DataFrame:
    if bursts:
        return rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    return rows.withColumn("_slice", time_bucket(order[0], TIME_BUCKET_SIZE))


def _add_adjacent_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | str,
    name: str,
    steps_back: int,
) -> DataFrame:
    time_col = order[0]
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    needs_adjacent_bucket = lag(time_col, steps_back).over(bucket_window).isNull()
    needed_by_adjacent_bucket = lag(time_col, -steps_back).over(bucket_window).isNull()
    flagged = rows.withColumns(
        {
            "_inner_neighbour": lag(value, steps_back).over(bucket_window),
            "_looks_outside": needs_adjacent_bucket,
            "_inner_slice": when(
                ~(needs_adjacent_bucket | needed_by_adjacent_bucket), col("_slice")
            ),
        }
    )
    # The first and last rows of every bucket have a null `_inner_slice`, so they share one window per key.
    boundary_window = Window.partitionBy(*keys, "_inner_slice").orderBy(*order)
    cross_bucket_value = lag(value, steps_back).over(boundary_window)
    adjacent_value = when(col("_looks_outside"), cross_bucket_value).otherwise(
        col("_inner_neighbour")
    )
    return flagged.select(*rows.columns, adjacent_value.alias(name)).drop("_slice")


def asof_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to its key's latest ``history`` row at or before ``time_col``.

    Timestamp ties are broken by the largest values in the remaining history columns. ``forward``
    instead selects the earliest row at or after ``time_col``, and the smallest on a tie. Unmatched
    rows get nulls, and null keys never match. Only the join keys may have the same name on both sides.

    The two sides are unioned into one timeline, which avoids the fan-out of a range join.
    """
    nearest = F.min if forward else F.max
    direction = desc if forward else asc
    value_cols = [
        name for name in history.columns if name not in (*keys, history_time_col)
    ]
    deduped_history = (
        history.dropna(subset=[*keys, history_time_col])
        .groupBy(*keys, col(history_time_col).alias(time_col))
        .agg(nearest(struct(history_time_col, *value_cols)).alias("_match"))
    )
    timeline = rows.unionByName(deduped_history, allowMissingColumns=True).withColumns(
        {
            "_asks": col("_match").isNull(),
            "_slice": time_bucket(time_col, TIME_BUCKET_SIZE),
        }
    )

    bucket_window = Window.partitionBy(*keys, "_slice")
    ordered_window = bucket_window.orderBy(direction(time_col), "_asks")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bucket_matches = timeline.withColumns(
        {
            "_match": nearest("_match").over(running_window),
            "_slice_asks_first": first("_asks").over(running_window),
            "_ends_slice": lead("_asks").over(ordered_window).isNull(),
        }
    ).filter(col("_asks") | col("_ends_slice"))

    # Carry the nearest match from preceding buckets to each bucket's last row, then use it to fill unmatched rows.
    boundary_window = (
        Window.partitionBy(*keys, when(~col("_ends_slice"), col("_slice")))
        .orderBy(direction("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = when(
        col("_ends_slice") & col("_slice_asks_first"),
        nearest("_match").over(boundary_window),
    )
    propagated = bucket_matches.withColumn("_carried", carryover).filter(
        col("_asks") | col("_carried").isNotNull()
    )
    matched = propagated.withColumn(
        "_match", coalesce("_match", nearest("_carried").over(bucket_window))
    )
    return matched.filter("_asks").select(*rows.columns, "_match.*")


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    weight_col: str,
    gap: int,
) -> DataFrame:
    """Merge each key's time intervals that are at most ``gap`` apart, summing ``weight_col``.

    An event is a zero-length interval, so this can both build sessions from events and extend
    existing sessions with new events. ``gap`` is in microseconds and must be at least one second.
    """
    aggregates = (
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum(weight_col).alias(weight_col),
    )
    # Intervals that start in the same gap-sized bucket always merge, so pre-aggregate them.
    buckets = df.groupBy(*keys, time_bucket(start_col, gap).alias("_slot")).agg(
        *aggregates
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    max_prior_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = buckets.withColumn(
        "_after_break", elapsed_micros(max_prior_end, start_col) > gap
    ).withColumn("_session", count_if("_after_break").over(key_window))
    return sessionized.groupBy(*keys, "_session").agg(*aggregates).drop("_session")
