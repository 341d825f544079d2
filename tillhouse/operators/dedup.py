"""Deduplication to one complete row per key.

These functions use aggregations rather than windows: with map-side partial aggregation, even a key
with a billion duplicates shuffles only one row per task. Ties are broken by the remaining columns,
so the result is deterministic across runs and retries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the smallest ``by`` per key, optionally adding the key's row count. Nulls sort first."""
    return _deduplicate(F.min, df, keys, by, count_as)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the largest ``by`` per key, optionally adding the key's row count. Nulls sort first."""
    return _deduplicate(F.max, df, keys, by, count_as)


def _deduplicate(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *by)]
    deduped = df.groupBy(*keys).agg(
        agg_func(struct(*by, *other_cols)).alias("_kept"), count("*").alias("_rows")
    )
    columns = [name if name in keys else f"_kept.{name}" for name in df.columns]
    return (
        deduped.select(*columns, col("_rows").alias(count_as))
        if count_as
        else deduped.select(*columns)
    )
