"""Referential integrity and key uniqueness checks for raw sources, since the lake enforces no constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tillhouse.datasets import CUSTOMERS, ORDERS, PRODUCTS, SUPPLIERS, Dataset
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.frames import literal_table, union_all
from tillhouse.operators.joins import skew_join
from tillhouse.runtime import materialize

# A column with the same name as one of these datasets' keys is treated as a foreign key to that dataset.
PARENT_DATASETS = (SUPPLIERS, CUSTOMERS, ORDERS, PRODUCTS)


def find_orphan_keys(sources: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count null rows, orphan rows and distinct orphan values for each foreign key.

    ``sources`` must include the parent datasets. Rows are aggregated by key value before the
    lookup, so the join is one-to-one regardless of how many rows share a value.
    """
    parent_keys = [parent.key for parent in PARENT_DATASETS]
    foreign_keys = {
        dataset: [
            name
            for name in dataset.columns
            if name in parent_keys and name != dataset.key
        ]
        for dataset in sources
    }
    child_values = union_all(
        sources[dataset]
        .unpivot([], names, "column_name", "value")
        .withColumn("table_name", lit(dataset.extract))
        for dataset, names in foreign_keys.items()
        if names
    )
    parent_values = union_all(
        sources[parent].unpivot([], [parent.key], "column_name", "value")
        for parent in PARENT_DATASETS
    )
    joined = (
        child_values.groupBy("table_name", "column_name", "value")
        .count()
        .join(
            parent_values.distinct().withColumn("known", lit(True)),
            ["column_name", "value"],
            "left",
        )
    )
    # Placeholder rows keep the foreign keys of empty tables in the report without affecting the counts.
    placeholders = literal_table(
        child_values.sparkSession,
        {"table_name": "string", "column_name": "string"},
        [
            (dataset.extract, name)
            for dataset, names in foreign_keys.items()
            for name in names
        ],
    )
    is_null = col("value").isNull()
    is_orphan = ~is_null & col("known").isNull()
    return (
        joined.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("table_name", "column_name")
        .agg(
            zero_if_null(F.sum("count")).alias("row_count"),
            zero_if_null(F.sum(when(is_null, col("count")))).alias("null_rows"),
            zero_if_null(F.sum(when(is_orphan, col("count")))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )


def find_duplicate_keys(sources: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Find duplicate keys in each source. One distinct row means exact duplicates; more indicate conflicts.

    Keys are counted first so that full rows are compared only for the few duplicated keys.
    """
    key_columns = ["table_name", "key_value"]
    keyed_dfs = [
        raw.select(
            lit(dataset.extract).alias("table_name"),
            col(dataset.key).cast("string").alias("key_value"),
            struct(*dataset.columns).alias("row"),
        )
        for dataset, raw in sources.items()
    ]
    keys = union_all(df.select(*key_columns) for df in keyed_dfs).dropna()
    duplicate_keys = materialize(
        keys.groupBy(*key_columns).count().filter(col("count") > 1).drop("count")
    )
    version_counts = union_all(
        skew_join(df, duplicate_keys, key_columns, "left_semi")
        .groupBy(*key_columns, "row")
        .count()
        .drop("row")
        for df in keyed_dfs
    )
    return version_counts.groupBy(*key_columns).agg(
        F.sum("count").alias("row_count"), count("*").alias("distinct_rows")
    )
