"""Helpers for building and combining DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, lit
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute ``agg_structs`` in a single pass and return one row per struct, even for empty input."""
    return df.agg(array(*agg_structs).alias("results")).select(inline("results"))


def literal_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame of names and counts as a literal in the query plan, avoiding Python workers."""
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in columns.items())
    records = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    return spark.range(0, 1, numPartitions=1).select(
        inline(from_json(lit(records), f"array<struct<{fields}>>"))
    )


def column_signatures(schema: StructType) -> set[str]:
    """Return ``name:type`` strings for comparing schemas regardless of column order and nullability."""
    return {field.simpleString() for field in schema}
