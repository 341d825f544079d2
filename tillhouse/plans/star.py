"""The Gold star schema: four dimensions and four facts, each built from Silver datasets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    when,
    year,
)

from tillhouse.datasets import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPMENTS,
    SUPPLIERS,
    TIMED_DATASETS,
    WEB_EVENTS,
    Dataset,
)
from tillhouse.functions.times import date_key, is_weekend, to_date_key, utc_date
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import skew_join
from tillhouse.plans.orders import line_total


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return the most recently updated record for each customer."""
    return keep_last(customers, ["customer_id"], by=["updated_at"])


def dim_customer_complete(customers: DataFrame, *activity: DataFrame) -> DataFrame:
    """Build the customer dimension, adding inferred members for customers found only in activity data.

    ``activity`` is the orders, payments, shipments and web events. An inner join to this dimension
    preserves every fact row with a non-null customer ID. An inferred member is flagged ``is_inferred``
    and has only its ID and ``created_at``, set to its earliest activity. The real record replaces
    it once it arrives.
    """
    all_activity = union_all(
        df.select("customer_id", col(dataset.happened_at).alias("seen_at"))
        for dataset, df in zip(TIMED_DATASETS, activity, strict=True)
    )
    customer_dim = dim_customer(customers)
    first_seen = (
        all_activity.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(F.min("seen_at").alias("seen_at"))
    )
    joined = customer_dim.withColumn("is_known", lit(True)).join(
        first_seen, "customer_id", "full"
    )
    is_inferred = col("is_known").isNull()
    created_at = when(is_inferred, col("seen_at")).otherwise(col("created_at"))
    return joined.withColumn("created_at", created_at).select(
        *customer_dim.columns, is_inferred.alias("is_inferred")
    )


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    """Deduplicate suppliers deterministically, keeping one record per supplier."""
    return keep_last(suppliers, ["supplier_id"])


def dim_product(products: DataFrame) -> DataFrame:
    """Deduplicate products deterministically, keeping one record per product, including inactive ones."""
    return keep_last(products, ["product_id"])


def build_calendar(*timestamp_dfs: DataFrame) -> DataFrame:
    """Build calendar attributes for each distinct UTC date in the given single-column timestamp DataFrames."""
    all_dates = union_all(
        df.select(utc_date(df.columns[0]).alias("date")) for df in timestamp_dfs
    )
    dates = all_dates.distinct().dropna()
    return dates.select(
        "date",
        to_date_key("date").alias("date_key"),
        year("date").alias("year"),
        quarter("date").alias("quarter"),
        month("date").alias("month"),
        dayofmonth("date").alias("day"),
        dayofweek("date").alias("day_of_week"),
        is_weekend("date").alias("is_weekend"),
    )


def dim_date(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the date dimension from every date a fact can reference. Dates with no activity are omitted."""
    return build_calendar(
        orders.select("order_ts"),
        payments.select("payment_ts"),
        shipments.select("shipped_ts"),
        events.select("event_ts"),
    )


def fact_sales(
    order_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the sales fact from items with a matching order, including the price paid and the supplier.

    Silver products are joined without deduplication: an item with no matching product gets a null
    supplier, and duplicate product rows produce duplicate fact rows.
    """
    # Join products first so that the wide order rows are shuffled only once if both joins shuffle.
    enriched_items = skew_join(
        order_items, products.select("product_id", "supplier_id"), "product_id", "left"
    )
    return skew_join(
        enriched_items, orders.withColumn("date_key", date_key("order_ts")), "order_id"
    ).select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "supplier_id",
        "date_key",
        "order_ts",
        "quantity",
        "unit_price",
        line_total().alias("line_total"),
        col("status").alias("order_status"),
        "currency",
    )


def fact_payments(payments: DataFrame) -> DataFrame:
    """Add a date key to valid payments, based on the payment date."""
    return payments.withColumn("date_key", date_key("payment_ts"))


def fact_shipments(shipments: DataFrame) -> DataFrame:
    """Add a date key to valid shipments, based on the ship date."""
    return shipments.withColumn("date_key", date_key("shipped_ts"))


def fact_events(events: DataFrame) -> DataFrame:
    """Add a date key to valid web events, based on event time even for late-arriving events."""
    return events.withColumn("date_key", date_key("event_ts"))


@dataclass(frozen=True)
class GoldTable:
    """A star schema table definition: its plan function, Silver inputs and declared schema."""

    name: str
    plan: Callable[..., DataFrame]
    inputs: tuple[Dataset, ...]
    schema: str

    @property
    def is_dimension(self) -> bool:
        """Whether this is a dimension table."""
        return self.name.startswith("dim_")


DIM_CUSTOMER = GoldTable(
    "dim_customer", dim_customer, (CUSTOMERS,), CUSTOMERS.silver_schema
)
DIM_SUPPLIER = GoldTable(
    "dim_supplier", dim_supplier, (SUPPLIERS,), SUPPLIERS.silver_schema
)
DIM_PRODUCT = GoldTable("dim_product", dim_product, (PRODUCTS,), PRODUCTS.silver_schema)
DIM_DATE = GoldTable(
    "dim_date",
    dim_date,
    TIMED_DATASETS,
    "date date, date_key int, year int, quarter int, month int, day int, day_of_week int, is_weekend boolean",
)
FACT_SALES = GoldTable(
    "fact_sales",
    fact_sales,
    (ORDER_ITEMS, ORDERS, PRODUCTS),
    "order_item_id bigint, order_id bigint, customer_id bigint, product_id bigint, supplier_id bigint, "
    "date_key int, order_ts timestamp, quantity int, unit_price decimal(12,2), line_total decimal(23,2), "
    "order_status string, currency string",
)
FACT_PAYMENTS = GoldTable(
    "fact_payments",
    fact_payments,
    (PAYMENTS,),
    f"{PAYMENTS.silver_schema}, date_key int",
)
FACT_SHIPMENTS = GoldTable(
    "fact_shipments",
    fact_shipments,
    (SHIPMENTS,),
    f"{SHIPMENTS.silver_schema}, date_key int",
)
FACT_EVENTS = GoldTable(
    "fact_events",
    fact_events,
    (WEB_EVENTS,),
    f"{WEB_EVENTS.silver_schema}, date_key int",
)

DIMENSIONS = (DIM_CUSTOMER, DIM_SUPPLIER, DIM_PRODUCT, DIM_DATE)
FACTS = (FACT_SALES, FACT_PAYMENTS, FACT_SHIPMENTS, FACT_EVENTS)
GOLD_TABLES = DIMENSIONS + FACTS

# Built only on request, since it needs an extra scan of every fact source.
DIM_CUSTOMER_COMPLETE = GoldTable(
    "dim_customer_complete",
    dim_customer_complete,
    (CUSTOMERS, *TIMED_DATASETS),
    f"{CUSTOMERS.silver_schema}, is_inferred boolean",
)
