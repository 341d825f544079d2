"""The sales fact table, partitioned by month so that reports and updates touch only the relevant partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, timestamp_micros

from tillhouse.datasets import ORDERS
from tillhouse.functions.numbers import money_sum
from tillhouse.functions.times import month_key
from tillhouse.incremental.change_logs import get_latest_changes, get_change_state_table
from tillhouse.incremental.marks import HighWaterMark
from tillhouse.operators.joins import filter_to_key_range
from tillhouse.plans.codes import is_delete
from tillhouse.plans.star import DIM_DATE, FACT_SALES, build_calendar, fact_sales
from tillhouse.runtime import checkpoint, materialize
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import StagedWrite, VersionedTable


class MonthlySalesFact:
    """The ``fact_sales`` table partitioned by ``month_key``, with a separate partition for undated orders.

    ``load_run`` identifies the load that added a row, and is null for rows written by a refresh. Once a
    refresh has processed a change to an order, the change log is its source of truth and loads skip it.

    New dates are committed to the date dimension at ``dim_date_path`` before the fact table, so that
    reports joining the two never drop the latest sales.
    """

    def __init__(
        self, spark: SparkSession, path: str, dim_date_path: str | None = None
    ) -> None:
        self.table = VersionedTable(spark, path, partition_by="month_key")
        self._dim_date_path = dim_date_path

    @classmethod
    def in_gold(cls, spark: SparkSession, lake: Lake) -> MonthlySalesFact:
        """Return the sales fact table in the lake's Gold zone, linked to the Gold date dimension."""
        return cls(spark, lake.gold(FACT_SALES.name), lake.gold(DIM_DATE.name))

    def read(self) -> DataFrame:
        """Read the fact table. Filtering on ``month_key`` enables partition pruning."""
        return self.table.read()

    def load(
        self, order_items: DataFrame, orders: DataFrame, products: DataFrame
    ) -> None:
        """Append sales for all orders not yet loaded, including late-arriving and undated orders.

        Existing files are not rewritten. Rows and the high-water mark are committed atomically,
        so rerunning an interrupted load adds each row exactly once. The unversioned output
        of a full build is first partitioned by month, and counts as the first load.
        """
        if self.table.is_plain:
            existing = (
                self.table.finished().read().withColumns(_build_load_columns(run=1))
            )
            self.table.overwrite(
                existing, HighWaterMark().after(existing, "order_ts").progress
            )
        staged = self.write_new(order_items, orders, products)
        self._cover_dates(staged.rows)
        self.table.append(
            staged, HighWaterMark.of(self.table).after(staged.rows, "order_ts").progress
        )

    def write_new(
        self, order_items: DataFrame, orders: DataFrame, products: DataFrame
    ) -> StagedWrite:
        """Stage the new sales without committing them. This is the first phase of :meth:`load`."""
        watermark = HighWaterMark.of(self.table)
        if self.table.exists:
            orders = materialize(self._not_loaded(orders, watermark))
            order_items = filter_to_key_range(order_items, orders, "order_id")
        sales = fact_sales(order_items, orders, products)
        return self.table.draft(
            sales.withColumns(_build_load_columns(watermark.runs + 1))
        )

    def _not_loaded(self, orders: DataFrame, watermark: HighWaterMark) -> DataFrame:
        """Return orders to load. Those above the high-water mark are new; the rest are checked against loaded ids."""
        is_newer = (
            col("order_ts") > timestamp_micros(lit(watermark.newest).cast("long"))
        ).eqNullSafe(True)
        loaded = self.read().select("order_id").distinct()
        pending = orders.filter(is_newer).unionByName(
            orders.filter(~is_newer).join(loaded, "order_id", "left_anti")
        )
        state_table = get_change_state_table(self.table)
        return (
            pending.join(state_table.read(), "order_id", "left_anti")
            if state_table.exists
            else pending
        )

    def refresh(
        self, order_changes: DataFrame, order_items: DataFrame, products: DataFrame
    ) -> None:
        """Merge a cleaned change log into the fact table, deleting, upserting or moving items with their order.

        Only the old and new month partitions of changed orders are rewritten.
        """
        changes = get_latest_changes(order_changes, self.table, "order_id")
        orders = changes.filter(~is_delete()).select(*ORDERS.columns)
        sales = fact_sales(
            filter_to_key_range(order_items, orders, "order_id"), orders, products
        )
        self._cover_dates(orders)
        self.table.merge(changes.select("order_id"), sales, month_key("order_ts"))

    def _cover_dates(self, orders: DataFrame) -> None:
        if self._dim_date_path is None:
            return
        dim_date = VersionedTable(
            self.table.spark, self._dim_date_path, partition_by="year"
        )
        dates = build_calendar(orders.select("order_ts"))
        missing_dates = (
            checkpoint(dates.join(dim_date.read(), "date_key", "left_anti"))
            if dim_date.exists
            else dates
        )
        if not (dim_date.exists and missing_dates.isEmpty()):
            dim_date.add(missing_dates, col("year"))

    def describe_months(self) -> DataFrame:
        """Return the row count, date range and revenue of each partition."""
        return (
            self.read()
            .groupBy("month_key")
            .agg(
                count("*").alias("row_count"),
                F.min("date_key").alias("first_date_key"),
                F.max("date_key").alias("last_date_key"),
                money_sum("line_total").alias("revenue"),
            )
        )

    def totals_by(self, *columns: str) -> DataFrame:
        """Return the row count, distinct order count and revenue per group, to reconcile with a full rebuild."""
        return (
            self.read()
            .groupBy(*columns)
            .agg(
                count("*").alias("row_count"),
                count_distinct("order_id").alias("orders_count"),
                money_sum("line_total").alias("revenue"),
            )
        )


def _build_load_columns(run: int) -> dict[str, Column]:
    return {"load_run": lit(run), "month_key": month_key("order_ts")}
