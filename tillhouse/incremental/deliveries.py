"""Exactly-once ingestion of web event deliveries, with quarantine for those that fail data quality checks.

A delivery is the batch of all raw events with the same ``landed_on`` date.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    datediff,
    lit,
    size,
    when,
)

from tillhouse.datasets import PRODUCTS, WEB_EVENTS
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.times import to_date_key, to_month_key, month_key, utc_date
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sieve import bloom_semi_join
from tillhouse.plans.silver import clean, is_valid, valid_rows
from tillhouse.runtime import materialize, run_concurrently
from tillhouse.shop import read_silver
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import VersionedTable

MAX_DAYS_LATE = 3


@dataclass(frozen=True)
class DeliveryThresholds:
    """The maximum allowed value of each quality metric, as a fraction of a delivery's raw rows."""

    invalid_rows: Fraction = Fraction(5, 100)
    repeated_rows: Fraction = Fraction(2, 100)
    late_rows: Fraction = Fraction(2, 100)
    orphan_rows: Fraction = Fraction(2, 100)


def publish_deliveries(cleaned: DataFrame, lake: Lake) -> None:
    """Append valid rows to Silver and invalid rows to the rejected zone, skipping deliveries a zone already has."""
    zone_filters = {
        lake.silver(WEB_EVENTS): is_valid(WEB_EVENTS),
        lake.rejected(WEB_EVENTS): ~is_valid(WEB_EVENTS),
    }

    def publish(path: str) -> None:
        _append_new_deliveries(
            cleaned.filter(zone_filters[path]), path, month_key("event_ts")
        )

    run_concurrently(cleaned.sparkSession, publish, zone_filters)


def validate_and_publish_deliveries(
    raw: DataFrame,
    lake: Lake,
    thresholds: DeliveryThresholds | None = None,
    max_days_late: int = MAX_DAYS_LATE,
) -> DataFrame:
    """Validate each new delivery, publish those that pass, and quarantine the rest unchanged.

    A delivery fails if too many rows are invalid, duplicate an event id, arrive late or reference a
    product missing from Silver. Its metrics and decision are first written to an append-only audit table,
    so rerunning completes an interrupted run. Returns the audit records of all deliveries so far.
    """
    audit_table = VersionedTable(
        raw.sparkSession, lake.delivery_checks(WEB_EVENTS), "month_key"
    )
    cleaned = materialize(clean(raw, WEB_EVENTS))
    results = materialize(
        _apply_thresholds(
            _compute_delivery_metrics(cleaned, lake, max_days_late),
            thresholds or DeliveryThresholds(),
        )
    )
    if audit_table.exists:
        recorded_counts = audit_table.read().select(
            "landed_on", col("raw_rows").alias("recorded_rows")
        )
        if (
            mismatch := results.join(recorded_counts, "landed_on")
            .filter("raw_rows <> recorded_rows")
            .first()
        ):
            raise ValueError(
                f"The delivery of {mismatch.landed_on} has other rows than when it was checked"
            )
    _append_new_deliveries(results, audit_table.path, to_month_key("landed_on"))

    audit_table = VersionedTable(audit_table.spark, audit_table.path)
    decisions = audit_table.read().drop("month_key") if audit_table.exists else results
    # Safe to collect: at most one row per day.
    is_quarantined = col("landed_on").isin(
        [row.landed_on for row in decisions.filter("NOT published").collect()]
    )
    publish_deliveries(cleaned.filter(~is_quarantined), lake)
    _append_new_deliveries(
        raw.filter(is_quarantined),
        lake.quarantine(WEB_EVENTS),
        to_month_key("landed_on"),
    )
    return decisions


def with_silver_row_counts(decisions: DataFrame, lake: Lake) -> DataFrame:
    """Add each delivery's Silver row count as ``silver_rows``."""
    silver = VersionedTable(decisions.sparkSession, lake.silver(WEB_EVENTS))
    existing = silver.read("landed_on date") if silver.exists else decisions.limit(0)
    joined = decisions.join(existing.groupBy("landed_on").count(), "landed_on", "left")
    return joined.select(*decisions.columns, zero_if_null("count").alias("silver_rows"))


def _compute_delivery_metrics(
    cleaned: DataFrame, lake: Lake, max_days_late: int
) -> DataFrame:
    """Count the raw, invalid, duplicate, late and orphan rows in each delivery."""
    valid = is_valid(WEB_EVENTS)
    is_late = datediff("landed_on", utc_date("event_ts")) > max_days_late
    by_product = cleaned.groupBy("landed_on", "product_id").agg(
        count("*").alias("raw"),
        count_if(valid).alias("valid"),
        count_if(valid & is_late).alias("late"),
    )
    products = read_silver(cleaned.sparkSession, lake, PRODUCTS).select(
        "product_id", lit(True).alias("is_listed")
    )
    totals = (
        skew_join(by_product, products.distinct(), "product_id", "left")
        .withColumn("orphan", when(col("is_listed"), 0).otherwise(col("valid")))
        .groupBy("landed_on")
        .agg(
            *(
                F.sum(name).alias(f"{name}_rows")
                for name in ("raw", "valid", "late", "orphan")
            )
        )
    )
    return totals.join(
        _count_new_event_ids(cleaned.filter(valid), lake), "landed_on", "left"
    ).select(
        "landed_on",
        "raw_rows",
        (col("raw_rows") - col("valid_rows")).alias("invalid_rows"),
        (col("valid_rows") - zero_if_null("count")).alias("repeated_rows"),
        "late_rows",
        "orphan_rows",
    )


def _count_new_event_ids(events: DataFrame, lake: Lake) -> DataFrame:
    """Count event ids by the delivery of their first valid occurrence. Full-load events precede all deliveries."""
    silver, quarantine = (
        VersionedTable(events.sparkSession, zone(WEB_EVENTS))
        for zone in (lake.silver, lake.quarantine)
    )
    existing = [silver.read("event_id string, landed_on date")] if silver.exists else []
    existing += [valid_rows(quarantine.read(), WEB_EVENTS)] if quarantine.exists else []
    candidates = (bloom_semi_join(df, events, "event_id") for df in existing)
    occurrences = union_all(
        df.select("event_id", "landed_on") for df in (events, *candidates)
    )
    return (
        keep_first(occurrences, ["event_id"], by=["landed_on"])
        .groupBy("landed_on")
        .count()
    )


def _apply_thresholds(metrics: DataFrame, thresholds: DeliveryThresholds) -> DataFrame:
    failures = (
        when(
            col(name) * threshold.denominator > col("raw_rows") * threshold.numerator,
            name,
        )
        for name, threshold in asdict(thresholds).items()
    )
    results = metrics.withColumn("failed_checks", array_compact(array(*failures)))
    return results.withColumn("published", size("failed_checks") == 0)


def _append_new_deliveries(df: DataFrame, path: str, partition_expr: Column) -> None:
    """Append deliveries not yet in the table, recording their dates in the same commit as their rows."""
    table = VersionedTable(df.sparkSession, path, "month_key")
    delivery_key = to_date_key("landed_on")
    loaded_keys = table.progress.get("deliveries", [])
    new_rows = df.filter(~delivery_key.isin(loaded_keys))
    if new_keys := [
        key for (key,) in new_rows.select(delivery_key).distinct().collect()
    ]:
        table.add(
            new_rows, partition_expr, {"deliveries": sorted(loaded_keys + new_keys)}
        )
