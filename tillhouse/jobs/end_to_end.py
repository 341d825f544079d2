"""End-to-end warehouse pipeline in which each stage reads the output of the previous stage."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import FILE_DATASETS, SILVER_DATASETS, Dataset
from tillhouse.jobs.database_ingest import write_silver
from tillhouse.jobs.file_ingest import ingest_landed
from tillhouse.jobs.gold import build_gold
from tillhouse.jobs.landing import land_sources
from tillhouse.jobs.warehouse import (
    DEFAULT_DATABASE,
    register_warehouse,
    report_monthly_sales,
)
from tillhouse.runtime import run_concurrently
from tillhouse.sources.lake import Lake

log = logging.getLogger(__name__)


def run_warehouse(
    spark: SparkSession,
    sources: Mapping[Dataset, DataFrame],
    lake: Lake,
    database: str = DEFAULT_DATABASE,
    by_date: bool = False,
) -> DataFrame:
    """Land, ingest, model and register the eight raw sources, and return the monthly sales report.

    The database tables in ``sources`` may come from JDBC or from extracts. They are read concurrently
    with file ingestion, since database reads alone underutilize the cluster. Row counts are logged.
    """

    def ingest_dataset(dataset: Dataset) -> None:
        if dataset in FILE_DATASETS:
            land_sources(spark, {dataset: sources[dataset]}, lake)
            log.info(
                "%s: %d raw, %d valid, %d rejected",
                *ingest_landed(spark, lake, dataset),
            )
        else:
            log.info(
                "%s: %d read, %d written",
                *write_silver(sources[dataset], dataset, lake),
            )

    run_concurrently(spark, ingest_dataset, SILVER_DATASETS)
    build_gold(spark, lake, by_date=by_date)
    register_warehouse(spark, lake, database)
    return report_monthly_sales(spark, database)
