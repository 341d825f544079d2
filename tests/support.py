"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from tillhouse.datasets import Dataset
from tillhouse.definitions import with_silver_ctes, get_sql_definition

# Disable partition coalescing and auto-broadcast so small inputs use many tasks and shuffle joins, like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def get_sample_extracts_dir(scale_factor: str) -> str:
    """Return the directory of sample extracts for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string without an offset as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_raw_df(
    spark: SparkSession, dataset: Dataset, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the dataset's raw schema. Columns missing from a record are null."""
    return spark.createDataFrame(
        [tuple(map(record.get, dataset.columns)) for record in records], dataset.schema
    )


def create_silver_df(
    spark: SparkSession, dataset: Dataset, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the dataset's silver schema. Columns missing from a record are null."""
    return spark.createDataFrame(
        [tuple(map(record.get, dataset.columns)) for record in records],
        dataset.silver_schema,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    # Drop the time zone to avoid Arrow's slow per-value lookup. The resulting naive timestamps are in UTC.
    naive_columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return sort_rows(
        zip(*(column.to_pylist() for column in naive_columns), strict=True)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first and NaN last, normalizing timestamps to UTC."""

    def to_utc(value):
        if not isinstance(value, datetime):
            return value
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )

    def sort_key(value):
        if value is None:
            return 0, 0
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, value)
        return 1, value

    return sorted(
        (tuple(map(to_utc, row)) for row in rows),
        key=lambda row: tuple(map(sort_key, row)),
    )


def assert_same_rows(actual: Sequence[tuple], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, within a float tolerance. ``actual`` must be sorted."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def open_extracts(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each extract in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query_duckdb(folder: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the folder's extracts and their silver tables, and return the sorted rows."""
    with open_extracts(folder) as connection:
        return sort_rows(connection.sql(with_silver_ctes(statement)).fetchall())


def assert_matches_definition(spark: SparkSession, query: Callable, folder: str) -> int:
    """Assert that the query's schema and rows match its SQL definition, and return the row count."""
    result_df = query(spark, folder)
    with open_extracts(folder) as connection:
        expected = connection.sql(get_sql_definition(query))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        ), (result_df.dtypes, expected_types)
        rows = collect_sorted_rows(result_df)
        assert_same_rows(rows, expected.fetchall())
    return len(rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def counting_shuffled_rows() -> Iterator[list[int]]:
    """Yield a list that records the number of shuffled rows for each DataFrame written."""
    counts, original_write = [], DataFrame.write.fget

    def count_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    def instrumented_write(df):
        df.collect()
        counts.append(count_shuffle_records(df._jdf.queryExecution().executedPlan()))
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(instrumented_write))
        yield counts


@contextmanager
def refusing_unscalable_plans() -> Iterator[None]:
    """Fail if a final or intermediate result uses a Cartesian product, nested loop join or row-at-a-time Python UDF."""

    def with_plan_check(action):
        def wrapper(df, *args, **kwargs):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not re.search(
                "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
            ), plan
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("toArrow", "collect", "checkpoint"):
            patch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield
