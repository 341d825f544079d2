"""Bronze layer: land raw records unchanged as CSV and Avro files, and profile the landed data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, coalesce, count, length, lit, struct, when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.datasets import FILE_DATASETS, Dataset
from tillhouse.functions.numbers import is_float_text, is_integer_text, zero_if_null
from tillhouse.functions.times import parse_instant
from tillhouse.operators.frames import aggregate_to_rows, literal_table, union_all
from tillhouse.runtime import run_concurrently
from tillhouse.sources.csv_files import MALFORMED_LINE, read_csv_text
from tillhouse.sources.files import ROWS_PER_FILE, read_avro
from tillhouse.sources.lake import Lake
from tillhouse.sources.landed import read_landing_files, overwrite_landing_files

PREVIEW_ROWS = 5

_SCHEMA_COLUMNS = {
    "dataset": "string",
    "column_name": "string",
    "column_position": "int",
    "value_kind": "string",
}

# Bit flags for the types that can be inferred from a string, narrowest first.
_TYPE_BITS = {"integer": 1, "float": 2, "timestamp": 4}


def land_sources(
    spark: SparkSession,
    sources: Mapping[Dataset, DataFrame],
    lake: Lake,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Overwrite each dataset's landed files with its raw rows, without cleaning, filtering or shuffling."""

    def land_dataset(dataset: Dataset) -> None:
        raw_df = sources[dataset].select(*dataset.columns)
        overwrite_landing_files(
            raw_df, lake.landing(dataset), dataset.file_format, rows_per_file
        )

    run_concurrently(spark, land_dataset, sources)


def audit_landing(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return row, null and character counts per column of the landed files, for reconciliation with the source."""

    def audit_dataset(dataset: Dataset) -> DataFrame:
        column_stats = [
            struct(
                lit(dataset.name).alias("dataset"),
                lit(name).alias("column_name"),
                lit(dataset.file_format).alias("file_format"),
                count("*").alias("row_count"),
                (count("*") - count(name)).alias("null_count"),
                (
                    zero_if_null(F.sum(length(name)))
                    if data_type == "string"
                    else lit(None)
                )
                .cast("long")
                .alias("text_chars"),
            )
            for name, data_type in dataset.columns.items()
        ]
        return aggregate_to_rows(
            read_landing_files(spark, lake.landing(dataset), dataset), column_stats
        )

    return union_all(run_concurrently(spark, audit_dataset, FILE_DATASETS))


def describe_landing(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the name, position and type of every column, based only on the landed files.

    Use this to detect drift between the delivered data and the declared schema.
    """

    def describe_dataset(dataset: Dataset) -> DataFrame:
        path = lake.landing(dataset)
        if dataset.file_format == "csv":
            raw_df = read_csv_text(spark, path, dataset.key).drop(MALFORMED_LINE)
            return infer_column_types(raw_df).select(
                lit(dataset.name).alias("dataset"), "*"
            )
        fields = enumerate(read_avro(spark, path).schema, start=1)
        rows = [
            (
                dataset.name,
                field.name,
                position,
                _classify_declared_type(field.dataType),
            )
            for position, field in fields
        ]
        return literal_table(spark, _SCHEMA_COLUMNS, rows)

    return union_all(describe_dataset(dataset) for dataset in FILE_DATASETS)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer each string column's type as the first of integer, float, timestamp and text that matches all its values."""
    type_bits_df = df.select(
        *(
            _infer_type_bits(df[index]).alias(f"kind_{index}")
            for index in range(len(df.columns))
        )
    )
    fields = [
        struct(
            lit(name).alias("column_name"),
            lit(index + 1).alias("column_position"),
            _resolve_common_type(f"kind_{index}").alias("value_kind"),
        )
        for index, name in enumerate(df.columns)
    ]
    return aggregate_to_rows(type_bits_df, fields)


def _infer_type_bits(value: Column) -> Column:
    """Return a bitmask of the types the value parses as, or null for an empty value, which is compatible with any type."""
    return when(
        value != "",
        when(is_integer_text(value), _TYPE_BITS["integer"] | _TYPE_BITS["float"])
        .when(is_float_text(value), _TYPE_BITS["float"])
        .when(parse_instant(value).isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0),
    )


def _resolve_common_type(bitmask_column: str) -> Column:
    """Return an aggregate expression for the name of the first type whose bit is set for all values."""
    candidate_types = (
        when(bit_and(bitmask_column).bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    return coalesce(*candidate_types, lit("text"))


def _classify_declared_type(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    if isinstance(data_type, FractionalType):
        return "float"
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return "timestamp"
    return "text"
