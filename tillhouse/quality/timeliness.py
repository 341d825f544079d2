"""Timeliness and completeness checks for source data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofweek,
    explode,
    greatest,
    last,
    lit,
    percentile,
    sequence,
    sqrt,
    when,
)

from tillhouse.datasets import Dataset
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.times import utc_date
from tillhouse.operators.frames import union_all
from tillhouse.runtime import checkpoint

# The baseline uses the latest non-empty days with the same weekday, regardless of age, if there are enough.
BASELINE_WEEKS = 4
MIN_BASELINE_WEEKS = 3

# Assumes Poisson noise: a count of n has a standard deviation of about sqrt(n).
Z_SCORE_THRESHOLD = 4


def event_lateness(landed_events: DataFrame) -> DataFrame:
    """Return the distribution of event arrival delays in days, for sizing lookback windows and watermarks."""
    days_late = datediff("landed_on", utc_date("event_ts")).alias("days_late")
    histogram = landed_events.groupBy(days_late).agg(F.count("*").alias("event_count"))
    # The unpartitioned window is safe because there is only one row per distinct delay in days.
    cumulative_window = Window.orderBy("days_late")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    event_sum = F.sum("event_count")
    return histogram.withColumn(
        "cumulative_share",
        event_sum.over(cumulative_window) / event_sum.over(total_window),
    )


def daily_volume_check(
    sources: Mapping[Dataset, DataFrame],
    tolerance: float = 0.5,
    as_of: date | None = None,
) -> DataFrame:
    """Compare each Silver source's daily row count with the median for the same weekday in earlier weeks.

    This detects missing or duplicated deliveries, which row-level validation cannot. The ``verdict``
    is ``missing`` for every day of a gap too long to be random. Otherwise it is ``usual`` if the count
    differs from the median by at most ``tolerance`` times the median or is within expected noise,
    ``low`` or ``high`` if it differs more, and ``no_history`` if there are too few earlier weeks.

    The check runs from each source's first day through ``as_of``, which defaults to the last day on
    which any source has rows. Pass it explicitly to detect an outage that affects all sources.
    """
    count = col("row_count")
    baseline = col("usual_rows")
    gap_window = Window.partitionBy("dataset", "last_delivery")
    expected_gap_rows = F.sum(when(count == 0, baseline)).over(gap_window)
    status = (
        when(baseline.isNull(), "no_history")
        .when((count == 0) & (expected_gap_rows > Z_SCORE_THRESHOLD**2), "missing")
        .when(
            F.abs(count - baseline)
            <= greatest(tolerance * baseline, Z_SCORE_THRESHOLD * sqrt(baseline)),
            "usual",
        )
        .when(count < baseline, "low")
        .otherwise("high")
    )
    daily_counts = union_all(
        df.groupBy(utc_date(dataset.happened_at).alias("day"))
        .count()
        .withColumn("dataset", lit(dataset.name))
        for dataset, df in sources.items()
    )
    with_baseline = _add_baseline_volume(
        _fill_missing_dates(checkpoint(daily_counts.dropna()), as_of)
    )
    return with_baseline.select(
        "dataset", "day", "row_count", "usual_rows", status.alias("verdict")
    )


def _fill_missing_dates(daily_counts: DataFrame, as_of: date | None) -> DataFrame:
    """Fill missing dates with zero counts. One row per dataset and day keeps downstream windows small."""
    last_day = lit(as_of) if as_of else daily_counts.agg(F.max("day")).scalar()
    date_ranges = (
        daily_counts.groupBy("dataset")
        .agg(F.min("day").alias("first_day"))
        .withColumn("last_day", last_day)
    )
    valid_ranges = date_ranges.filter(col("first_day") <= col("last_day"))
    date_spine = valid_ranges.select(
        "dataset", explode(sequence("first_day", "last_day")).alias("day")
    )
    return date_spine.join(daily_counts, ["dataset", "day"], "left").select(
        "dataset", "day", zero_if_null("count").alias("row_count")
    )


def _add_baseline_volume(daily_counts: DataFrame) -> DataFrame:
    """Add a per-weekday baseline: the rolling median of earlier non-empty days, forward-filled across any gap."""
    has_rows = col("row_count") > 0
    weekday_window = Window.partitionBy("dataset", dayofweek("day")).orderBy("day")
    history_window = Window.partitionBy("dataset", dayofweek("day"), has_rows).orderBy(
        "day"
    )
    rolling_window = history_window.rowsBetween(1 - BASELINE_WEEKS, Window.currentRow)
    has_history = has_rows & (F.count("*").over(rolling_window) >= MIN_BASELINE_WEEKS)
    medians = daily_counts.withColumn(
        "level", when(has_history, percentile("row_count", 0.5).over(rolling_window))
    )
    return medians.withColumns(
        {
            "usual_rows": last("level", ignorenulls=True).over(
                weekday_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "last_delivery": F.max(when(has_rows, col("day"))).over(
                Window.partitionBy("dataset").orderBy("day")
            ),
        }
    )
