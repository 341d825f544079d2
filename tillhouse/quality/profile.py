"""Column profiling for raw sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    lit,
    min_by,
    struct,
    trim,
    upper,
    when,
)

from tillhouse.datasets import CUSTOMERS, PRODUCTS, WEB_EVENTS, Dataset
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.frames import aggregate_to_rows, union_all

# Columns that reports group by but that are not case-normalized during cleaning.
LABEL_COLUMNS = {
    CUSTOMERS: ("country", "city"),
    PRODUCTS: ("category",),
    WEB_EVENTS: ("event_type", "device"),
}

_PROFILE_SCHEMA = """struct<
    table_name: string, column_name: string, row_count: bigint, null_count: bigint, distinct_count: bigint,
    padded_count: bigint, blank_count: bigint, max_length: int
>"""


def profile_columns(sources: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Compute null and exact distinct counts per column, plus padding, blank and length metrics for strings."""
    return union_all(
        _profile_table(raw, dataset.extract) for dataset, raw in sources.items()
    )


def _profile_table(raw: DataFrame, table_name: str) -> DataFrame:
    """Profile a table in a single scan, deriving all metrics from a histogram of each column's values."""
    histogram = raw.groupingSets([[name] for name in raw.columns], *raw.columns).agg(
        count("*").alias("_rows")
    )
    row_count = zero_if_null(expr(f"sum(_rows) div {len(raw.columns)}"))

    def count_where(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("_rows"))))

    def build_metrics(name: str, data_type: str) -> Column:
        value = col(name)
        if data_type == "string":
            trimmed = trim(value)
            string_metrics = [
                count_where(value != trimmed),
                count_where(trimmed == ""),
                F.max(length(value)),
            ]
        else:
            string_metrics = [lit(None)] * 3
        null_count = row_count - count_where(value.isNotNull())
        return struct(
            lit(table_name),
            lit(name),
            row_count,
            null_count,
            count(value),
            *string_metrics,
        ).cast(_PROFILE_SCHEMA)

    return aggregate_to_rows(
        histogram, [build_metrics(name, data_type) for name, data_type in raw.dtypes]
    )


def find_case_variants(
    sources: Mapping[Dataset, DataFrame],
    columns: Mapping[Dataset, Sequence[str]] = LABEL_COLUMNS,
) -> DataFrame:
    """Find labels with inconsistent casing after trimming, which would split a report's groups."""
    unpivoted = union_all(
        sources[dataset].unpivot(
            [lit(dataset.extract).alias("table_name")],
            list(names),
            "column_name",
            "value",
        )
        for dataset, names in columns.items()
    )
    variant_counts = (
        unpivoted.dropna()
        .groupBy("table_name", "column_name", trim("value").alias("spelling"))
        .count()
    )
    label_stats = variant_counts.groupBy(
        "table_name", "column_name", upper("spelling").alias("label")
    ).agg(
        count("*").alias("spellings"),
        F.sum("count").alias("row_count"),
        min_by("spelling", struct(-col("count"), "spelling")).alias("usual_spelling"),
        (F.sum("count") - F.max("count")).alias("other_rows"),
    )
    return label_stats.filter(col("spellings") > 1)
