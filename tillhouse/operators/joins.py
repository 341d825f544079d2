"""Join helpers for skew handling and key range pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split a hot key in ``left``.

    Spark does not split a skewed join if one side is already partitioned by the join key, as after
    an aggregation, or if the next operator relies on the join's partitioning. Adding the key's hash
    to the join keys prevents both without changing the result. There is no broadcast hint: Spark
    broadcasts ``right`` only if its size is under the session's threshold.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*coerce_join_keys(left, right, keys))
    joined = left.withColumn("_key_hash", key_hash).join(
        right.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def coerce_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to the common types of both sides, since equal values of different types hash differently."""
    left_keys = left.select(*keys)
    right_keys = right.select(*keys)
    coerced = (
        left_keys
        if left_keys.dtypes == right_keys.dtypes
        else left_keys.union(right_keys)
    )
    return [col(name).cast(data_type) for name, data_type in coerced.dtypes]


def filter_to_key_range(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Filter ``left`` to the min/max range of ``key`` in ``right``; rows outside it cannot match.

    The bounds are literals, so the predicate can be pushed down to a Parquet scan or a database. If ids
    increase over time, a join with recent rows skips most of a table's history instead of shuffling it.
    """
    min_key, max_key = right.agg(F.min(key), F.max(key)).first()
    return left.filter(col(key).between(lit(min_key), lit(max_key)))
