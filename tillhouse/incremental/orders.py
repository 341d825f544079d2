"""CDC merge of the database change log into Silver orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.datasets import ORDERS
from tillhouse.functions.times import month_key
from tillhouse.incremental.change_logs import get_latest_changes
from tillhouse.plans.codes import is_delete
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import VersionedTable


def apply_order_changes(order_changes: DataFrame, lake: Lake) -> DataFrame:
    """Merge a cleaned change log into Silver orders, and return them with their ``last_change_id``.

    Accepts the full log, or batches in any order. Only month partitions containing a changed order are
    rewritten, and readers see the previous table version until the merge commits.
    """
    table = VersionedTable(
        order_changes.sparkSession, lake.silver(ORDERS), partition_by="month_key"
    ).finished()
    changes = get_latest_changes(order_changes, table, "order_id")
    upserts = changes.filter(~is_delete()).select(
        *ORDERS.columns, col("change_id").alias("last_change_id")
    )
    table.merge(changes.select("order_id"), upserts, month_key("order_ts"))
    return table.read().drop("month_key")
