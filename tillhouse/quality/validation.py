"""Validation metrics for raw data and recovery of rejected rows. All functions are read-only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct

from tillhouse.datasets import Dataset
from tillhouse.operators.frames import aggregate_to_rows, union_all
from tillhouse.operators.joins import skew_join
from tillhouse.plans.silver import clean, is_valid, validation_rules


def count_validation_results(sources: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count each source's raw, valid and rejected rows in a single scan, as a dry run of ingestion."""

    def count_results(dataset: Dataset, raw: DataFrame) -> DataFrame:
        return clean(raw, dataset).agg(
            lit(dataset.name).alias("dataset"),
            count("*").alias("raw_rows"),
            count_if(is_valid(dataset)).alias("valid_rows"),
            count_if(~is_valid(dataset)).alias("rejected_rows"),
        )

    return union_all(count_results(dataset, raw) for dataset, raw in sources.items())


def rule_failures(sources: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule and would otherwise be valid."""

    def count_failures(dataset: Dataset, raw: DataFrame) -> DataFrame:
        failure_conditions = {
            name: ~rule for name, rule in validation_rules(dataset).items()
        }
        has_single_failure = (
            sum(failed.cast("int") for failed in failure_conditions.values()) == 1
        )
        rule_metrics = [
            struct(
                lit(dataset.name).alias("dataset"),
                lit(name).alias("column_name"),
                count("*").alias("checked_rows"),
                count_if(failed).alias("failed_rows"),
                count_if(failed & has_single_failure).alias("sole_failures"),
            )
            for name, failed in failure_conditions.items()
        ]
        return aggregate_to_rows(clean(raw, dataset), rule_metrics)

    return union_all(count_failures(dataset, raw) for dataset, raw in sources.items())


def repair_rejected_rows(
    raw: DataFrame, dataset: Dataset, orders: DataFrame
) -> DataFrame:
    """Repair rows rejected only for a null customer ID by backfilling it from the matching Silver order.

    The result has the Silver columns, so it can be reviewed and then re-ingested.
    """
    missing_customer = (
        clean(raw, dataset).filter(col("customer_id").isNull()).drop("customer_id")
    )
    repaired = skew_join(
        missing_customer, orders.select("order_id", "customer_id"), "order_id"
    )
    return repaired.filter(is_valid(dataset)).select(*dataset.columns)
