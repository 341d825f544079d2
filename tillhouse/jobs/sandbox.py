"""Temporary lakes for running a job on a folder of raw extracts without affecting the production lake.

They are created in the session's shared scratch directory and last until the application ends.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from tillhouse.datasets import FILE_DATASETS, Dataset
from tillhouse.jobs.gold import build_gold
from tillhouse.jobs.landing import land_sources
from tillhouse.jobs.warehouse import register_warehouse
from tillhouse.plans.star import GOLD_TABLES, GoldTable
from tillhouse.runtime import run_concurrently, create_scratch_dir
from tillhouse.shop import load
from tillhouse.sources.files import read_extracts, overwrite_parquet
from tillhouse.sources.lake import Lake


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch directory."""
    return Lake.at(create_scratch_dir(spark))


def create_landed_lake(
    spark: SparkSession, extracts: str, datasets: Sequence[Dataset] = FILE_DATASETS
) -> Lake:
    """Create a lake with the given datasets in its landing zone."""
    lake = create_empty_lake(spark)
    land_sources(spark, read_extracts(spark, extracts, datasets), lake)
    return lake


def create_silver_lake(
    spark: SparkSession, extracts: str, datasets: Iterable[Dataset]
) -> Lake:
    """Create a lake with the given datasets in its Silver zone."""
    lake = create_empty_lake(spark)
    run_concurrently(
        spark,
        lambda dataset: overwrite_parquet(
            load(spark, extracts, dataset), lake.silver(dataset)
        ),
        datasets,
    )
    return lake


def create_gold_lake(
    spark: SparkSession, extracts: str, tables: Sequence[GoldTable] = GOLD_TABLES
) -> Lake:
    """Create a lake with the given Gold tables and their upstream Silver datasets."""
    lake = create_silver_lake(
        spark, extracts, {dataset for table in tables for dataset in table.inputs}
    )
    build_gold(spark, lake, tables)
    return lake


def generate_database_name() -> str:
    """Generate a unique database name to avoid collisions with tables from earlier runs."""
    return f"sandbox_{uuid.uuid4().hex}"


def create_registered_database(
    spark: SparkSession, extracts: str, tables: Sequence[GoldTable] = GOLD_TABLES
) -> str:
    """Build the given Gold tables, register them in a new database, and return its name."""
    database = generate_database_name()
    register_warehouse(
        spark, create_gold_lake(spark, extracts, tables), database, tables
    )
    return database
