"""Ranks, running totals and exact percentiles over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, spark_partition_id, struct, when

from tillhouse.functions.numbers import zero_if_null
from tillhouse.runtime import checkpoint


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark limits each task to ``n`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's cumulative sum as ``<name>`` and its group total as ``<name>_total``.

    ``order`` must be unique within a group; a constant measure of 1 then gives the rank. With no
    ``group_cols`` the whole table is one group, but is still processed in parallel: rows are range
    partitioned about evenly, and only each range's subtotal is carried over to later ranges.
    """
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", struct(spark_partition_id().alias("_number"), *group_cols)
        )
    )
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    group_window = Window.partitionBy(*(f"_range.{col}" for col in group_cols)).orderBy(
        "_range._number"
    )
    preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "_range",
        *(
            zero_if_null(F.sum(name).over(preceding_ranges)).alias(f"_before_{name}")
            for name in measures
        ),
        *(
            zero_if_null(F.sum(name).over(all_ranges)).alias(f"{name}_total")
            for name in measures
        ),
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = [
        (F.col(f"_before_{name}") + zero_if_null(F.sum(value).over(window))).alias(name)
        for name, value in measures.items()
    ]
    return partitioned.join(offsets, "_range").select(
        *df.columns, *running_sums, *(f"{name}_total" for name in measures)
    )


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute cumulative row counts for each distinct value in each group, ignoring nulls.

    ``below`` counts rows with a smaller value, ``through`` rows with a smaller or equal value, and
    ``size`` all rows in the group. Values are counted first, so even a heavily skewed value is one row.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    ranked = running_totals(
        histogram, group_cols, [F.col(value_col)], {"through": F.col("count")}
    )
    below = F.col("through") - F.col("count")
    return ranked.select(
        *group_cols,
        value_col,
        below.alias("below"),
        "through",
        F.col("through_total").alias("size"),
    )


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles for each group with non-null values, one column per quantile.

    Spark's built-in ``percentile`` gives the same result but holds all distinct values of a group in one task.
    """

    def value_at(position: Column) -> Column:
        return F.max(
            when(
                (F.col("below") <= position) & (position < F.col("through")),
                F.col(value_col),
            )
        )

    def percentile(quantile: float) -> Column:
        position = (F.col("size") - 1) * quantile
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * F.max(position - floor(position))

    counts = cumulative_value_counts(df, group_cols, value_col)
    return counts.groupBy(*group_cols).agg(
        *(percentile(quantile).alias(name) for name, quantile in quantiles.items())
    )
