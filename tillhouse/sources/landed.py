"""Read and write raw landing zone files in each dataset's source format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tillhouse.datasets import Dataset
from tillhouse.functions.times import utc_date
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.files import AVRO, ROWS_PER_FILE, read_avro


def overwrite_landing_files(
    df: DataFrame, path: str, file_format: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Overwrite the CSV or Avro files at ``path``, writing all values unchanged."""
    if file_format == "csv":
        write_csv(df, path, "overwrite", rows_per_file)
    elif file_format == "avro":
        codec = df.sparkSession.conf.get(
            "spark.sql.avro.compression.codec", "zstandard"
        )
        df.write.mode("overwrite").options(
            maxRecordsPerFile=rows_per_file, compression=codec
        ).format(AVRO).save(path)
    else:
        raise ValueError(f"Datasets land as csv or avro, not as {file_format}")


def read_landing_files(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's raw landing records, including undeclared columns and, for CSV, ``malformed_line``."""
    if dataset.file_format == "avro":
        return with_landing_date(read_avro(spark, path), dataset)
    return read_csv(spark, path, dataset)


def with_landing_date(df: DataFrame, dataset: Dataset) -> DataFrame:
    """If the dataset declares ``landed_on``, fill missing values with the source file's UTC modification date."""
    if "landed_on" not in dataset.columns:
        return df
    existing_cols = ["landed_on"] if "landed_on" in df.columns else []
    return df.withColumn(
        "landed_on",
        coalesce(*existing_cols, utc_date("_metadata.file_modification_time")),
    )
