"""Load a shop's datasets for downstream jobs, reports and models.

A ``source`` is either a lake root or a directory of raw Parquet extracts. Both yield the same
rows. Datasets that are not stored in the lake, such as change logs, are always read from
extracts in the source directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import DATABASE_DATASETS, SILVER_DATASETS, Dataset
from tillhouse.plans.silver import valid_rows
from tillhouse.plans.star import GoldTable
from tillhouse.sources.files import read_extract
from tillhouse.sources.folder import Folder
from tillhouse.sources.lake import LANDING_FOLDER, SILVER_FOLDER, Lake
from tillhouse.sources.landed import read_landing_files
from tillhouse.sources.table import VersionedTable


def read_silver(spark: SparkSession, lake: Lake, dataset: Dataset) -> DataFrame:
    """Read the current version of a Silver dataset, including changes merged since its last full load.

    Raises if the full load is in progress, was interrupted or failed, so it is not mistaken for an empty table.
    """
    return (
        VersionedTable(spark, lake.silver(dataset))
        .finished()
        .read(dataset.silver_schema)
    )


def read_gold(spark: SparkSession, lake: Lake, table: GoldTable) -> DataFrame:
    """Read the current version of a fully written Gold table with its declared schema."""
    return VersionedTable(spark, lake.gold(table.name)).finished().read(table.schema)


def has_gold_tables(spark: SparkSession, source: str, *tables: GoldTable) -> bool:
    """Return whether ``source`` is a lake that contains all the given Gold tables."""
    gold_zone = Folder(spark, Lake.at(source).gold_zone)
    return all(gold_zone.holds(table.name) for table in tables)


def load(spark: SparkSession, source: str, dataset: Dataset) -> DataFrame:
    """Load a dataset's cleaned, valid rows from a lake's Silver zone, or else clean the raw rows on read."""
    if dataset in SILVER_DATASETS and _is_lake(spark, source):
        return read_silver(spark, Lake.at(source), dataset)
    return valid_rows(load_raw(spark, source, dataset), dataset)


def load_all(spark: SparkSession, source: str, *datasets: Dataset) -> list[DataFrame]:
    """Call :func:`load` for each dataset and return the results in the order given."""
    return [load(spark, source, dataset) for dataset in datasets]


def load_raw(spark: SparkSession, source: str, dataset: Dataset) -> DataFrame:
    """Load a dataset's raw rows from a lake's landing zone, or from its extract.

    Database tables bypass the landing zone. In a lake they are read from Silver, which has all rows with text cleaned.
    """
    if dataset.file_format and _is_lake(spark, source):
        return read_landing_files(
            spark, Lake.at(source).landing(dataset), dataset
        ).select(*dataset.columns)
    if dataset in DATABASE_DATASETS and _is_lake(spark, source):
        return read_silver(spark, Lake.at(source), dataset)
    return read_extract(spark, source, dataset)


def load_all_raw(
    spark: SparkSession, source: str, *datasets: Dataset
) -> dict[Dataset, DataFrame]:
    """Call :func:`load_raw` for each dataset and return the results keyed by dataset."""
    return {dataset: load_raw(spark, source, dataset) for dataset in datasets}


def _is_lake(spark: SparkSession, source: str) -> bool:
    folder = Folder(spark, source)
    return folder.holds(SILVER_FOLDER) or folder.holds(LANDING_FOLDER)
