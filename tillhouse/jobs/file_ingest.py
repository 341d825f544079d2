"""Ingest landed files into Silver, cleaning every record and quarantining invalid ones instead of dropping them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.datasets import FILE_DATASETS, Dataset
from tillhouse.errors import RowCountMismatch
from tillhouse.operators.frames import literal_table
from tillhouse.plans.silver import broken_rules, clean, is_valid
from tillhouse.runtime import cached, run_concurrently
from tillhouse.sources.csv_files import MALFORMED_LINE
from tillhouse.sources.files import overwrite_parquet
from tillhouse.sources.lake import Lake
from tillhouse.sources.landed import read_landing_files

AUDIT_COLUMNS = {
    "dataset": "string",
    "raw_rows": "bigint",
    "valid_rows": "bigint",
    "rejected_rows": "bigint",
}


class IngestCounts(NamedTuple):
    """Raw, valid and rejected row counts for an ingested dataset."""

    dataset: str
    raw_rows: int
    valid_rows: int
    rejected_rows: int


def ingest_files(
    spark: SparkSession,
    lake: Lake,
    datasets: Sequence[Dataset] = FILE_DATASETS,
    with_reasons: bool = False,
) -> DataFrame:
    """Run :func:`ingest_landed` on the datasets concurrently and return one row of counts per dataset."""
    counts = run_concurrently(
        spark,
        lambda dataset: ingest_landed(spark, lake, dataset, with_reasons),
        datasets,
    )
    return literal_table(spark, AUDIT_COLUMNS, counts)


def ingest_landed(
    spark: SparkSession,
    lake: Lake,
    dataset: Dataset,
    with_reasons: bool = False,
    folder: str | None = None,
) -> IngestCounts:
    """Overwrite a dataset's Silver and rejected outputs from its landed files, or from the files in ``folder``.

    The files are parsed once, before any write, so an unreadable file leaves both outputs unchanged.
    Undeclared columns are passed through. A CSV line that does not match its header is rejected,
    with the raw text in ``malformed_line``. The job fails if the valid and rejected row counts
    do not add up to the input count. ``with_reasons`` adds a ``broken_rules`` column to rejected rows.
    """
    with cached(
        clean(
            read_landing_files(spark, folder or lake.landing(dataset), dataset), dataset
        )
    ) as cleaned_df:
        raw_count = cleaned_df.count()
        valid_condition = is_valid(dataset)
        if MALFORMED_LINE in cleaned_df.columns:
            valid_condition &= col(MALFORMED_LINE).isNull()
        rejected_df = cleaned_df.filter(~valid_condition)
        if with_reasons:
            rejected_df = rejected_df.withColumn("broken_rules", broken_rules(dataset))
        valid_df = cleaned_df.filter(valid_condition).drop(MALFORMED_LINE)
        outputs = {lake.silver(dataset): valid_df, lake.rejected(dataset): rejected_df}
        valid_count, rejected_count = run_concurrently(
            spark, lambda path: overwrite_parquet(outputs[path], path).count(), outputs
        )
    if valid_count + rejected_count != raw_count:
        raise RowCountMismatch(
            dataset.name, expected=raw_count, found=valid_count + rejected_count
        )
    return IngestCounts(dataset.name, raw_count, valid_count, rejected_count)
