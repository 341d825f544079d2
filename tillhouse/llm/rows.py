"""Helpers for selecting, sampling and ranking corpus rows using only native DataFrame operations."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    translate,
    xxhash64,
)

from tillhouse.operators.joins import skew_join
from tillhouse.runtime import materialize


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text_col, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a compact, non-null join key that distinguishes different texts with the same id."""
    return struct(
        col(id_col).cast("long").alias("doc_id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def max_row_per_group(df: DataFrame, group_key: Column, priority: Column) -> DataFrame:
    """Return the highest-priority ``row`` for each ``group``. A null priority ranks lowest.

    Partial aggregation means that each task shuffles at most one row per group. Ties are broken
    deterministically by a hash of the whole row.
    """
    sort_key = struct(
        priority.alias("merit"), xxhash64(col("row").cast("string")).alias("content")
    )
    return df.groupBy(group_key.alias("group")).agg(
        max_by("row", sort_key).alias("row")
    )


def bounded_sample(df: DataFrame, row_hash: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest unsigned 64-bit ``row_hash``, regardless of partitioning."""
    sort_key = shiftrightunsigned(row_hash, 1)
    # Prefilter so that a large job's tasks do not each send ``max_rows`` rows to the final task.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sort_key <= fraction * 2.0**63).orderBy(sort_key).limit(max_rows)


def add_group_rank(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group and the group's ``total`` row count.

    Each task numbers its own sorted range partition; the window runs only over per-partition row counts.
    """
    # Range boundaries are sampled, so materialize the numbered rows to keep both downstream branches consistent.
    numbered = materialize(
        df.repartitionByRange(*group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"range": spark_partition_id(), "number": monotonically_increasing_id()}
        )
    )
    partition_stats = numbered.groupBy(*group_cols, "range").agg(
        F.min("number").alias("first"), count("*").alias("rows")
    )
    window = Window.partitionBy(*group_cols)
    offset = F.sum("rows").over(window.orderBy("range")) - col("rows") - col("first")
    offsets = partition_stats.select(
        *group_cols,
        "range",
        offset.alias("shift"),
        F.sum("rows").over(window).alias("total"),
    )
    with_offsets = skew_join(numbered, offsets, [*group_cols, "range"])
    return with_offsets.select(
        *df.columns, (col("number") + col("shift")).alias("rank"), "total"
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, which unlike ``/`` is exact for any long."""
    return call_function("div", dividend, divisor)
