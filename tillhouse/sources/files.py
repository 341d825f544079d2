"""Parquet and Avro readers and writers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.datasets import Dataset
from tillhouse.sources.catalog import sql_name

ROWS_PER_FILE = 500_000

# Much of the lake consists of hex-encoded IDs, which compress poorly with Spark's default codec, Snappy.
LAKE_CODEC = "zstd"

# Use the full class name: the class ships with Spark, but the short name "avro" requires the spark-avro package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def read_extract(spark: SparkSession, extract_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's raw rows from ``<extract_dir>/<extract>.parquet``."""
    return spark.read.schema(dataset.schema).parquet(
        f"{extract_dir}/{dataset.extract}.parquet"
    )


def read_extracts(
    spark: SparkSession, extract_dir: str, datasets: Iterable[Dataset]
) -> dict[Dataset, DataFrame]:
    """Read multiple datasets with :func:`read_extract`."""
    return {dataset: read_extract(spark, extract_dir, dataset) for dataset in datasets}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset with all columns, including partition columns, in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*map(sql_name, schema.names))


def parquet_codec(spark: SparkSession, default: str = LAKE_CODEC) -> str:
    """Return the session's Parquet compression codec, or ``default`` if none is configured."""
    return spark.conf.get("spark.sql.parquet.compression.codec", default)


def overwrite_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), codec: str = LAKE_CODEC
) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` and return a DataFrame that reads it back.

    Partitions are rebalanced so that a small partition produces one file and a large one is split across tasks.
    A codec configured on the session takes precedence over ``codec``.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = (
        output_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
    writer.parquet(path, compression=parquet_codec(df.sparkSession, codec))
    return read_parquet(df.sparkSession, path, df.schema)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of Avro files using their embedded schema."""
    return spark.read.format(AVRO).load(path)
