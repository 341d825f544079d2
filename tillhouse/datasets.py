"""Source dataset definitions: the schema, cleaning steps and validation rules of each dataset."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True, eq=False)
class Dataset:
    """Source metadata used by the readers, the cleaning step and the data quality checks.

    Attributes:
        name: Directory name in each lake zone, and table name in the operational database.
        extract: Name of the dataset in a directory of raw Parquet extracts.
        columns: Raw column names mapped to Spark SQL types. The first column is the id.
        file_format: ``csv`` or ``avro`` for file sources, ``None`` for database sources.
        trimmed: String columns to trim, preserving case.
        codes: String columns to trim and upper-case.
        times: ISO 8601 string columns to parse as timestamps.
        required: Columns that must not be null after cleaning.
        positive: Columns that must be greater than zero.
        happened_at: The event-time column, if the dataset has one.
    """

    name: str
    extract: str
    columns: Mapping[str, str]
    file_format: str | None = None
    trimmed: tuple[str, ...] = ()
    codes: tuple[str, ...] = ()
    times: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()
    happened_at: str | None = None

    @property
    def key(self) -> str:
        """The id column. It is guaranteed to be unique only for orders and order items."""
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        """The raw schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def silver_schema(self) -> str:
        """The Silver schema as a DDL string."""
        columns = {**self.columns, **dict.fromkeys(self.times, "timestamp")}
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


CUSTOMER_DETAILS = ("full_name", "email", "country", "city")

CUSTOMERS = Dataset(
    name="customers",
    extract="shop_customers",
    columns={
        "customer_id": "bigint",
        "full_name": "string",
        "email": "string",
        "country": "string",
        "city": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    trimmed=CUSTOMER_DETAILS,
)

SUPPLIERS = Dataset(
    name="suppliers",
    extract="shop_suppliers",
    columns={
        "supplier_id": "bigint",
        "supplier_name": "string",
        "country": "string",
        "created_at": "timestamp",
    },
    trimmed=("supplier_name", "country"),
)

PRODUCTS = Dataset(
    name="products",
    extract="shop_products",
    columns={
        "product_id": "bigint",
        "supplier_id": "bigint",
        "sku": "string",
        "product_name": "string",
        "category": "string",
        "unit_price": "decimal(12,2)",
        "unit_cost": "decimal(12,2)",
        "active": "boolean",
    },
    trimmed=("sku", "product_name", "category"),
)

ORDERS = Dataset(
    name="orders",
    extract="shop_orders",
    columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_ts": "timestamp",
        "status": "string",
        "currency": "string",
    },
    codes=("status", "currency"),
    happened_at="order_ts",
)

ORDER_ITEMS = Dataset(
    name="order_items",
    extract="order_items",
    columns={
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(12,2)",
    },
)

PAYMENTS = Dataset(
    name="payments",
    extract="payments",
    file_format="csv",
    columns={
        "payment_id": "string",
        "order_id": "bigint",
        "customer_id": "bigint",
        "payment_ts": "string",
        "amount": "double",
        "currency": "string",
        "payment_method": "string",
        "payment_status": "string",
        "transaction_ref": "string",
    },
    codes=("currency", "payment_method", "payment_status"),
    times=("payment_ts",),
    required=("payment_id", "order_id", "customer_id", "payment_ts"),
    positive=("amount",),
    happened_at="payment_ts",
)

SHIPMENTS = Dataset(
    name="shipments",
    extract="shipments",
    file_format="csv",
    columns={
        "shipment_id": "string",
        "order_id": "bigint",
        "customer_id": "bigint",
        "carrier": "string",
        "tracking_number": "string",
        "shipped_ts": "string",
        "delivered_ts": "string",
        "shipment_status": "string",
    },
    codes=("carrier", "shipment_status"),
    times=("shipped_ts", "delivered_ts"),
    required=("shipment_id", "order_id", "customer_id", "shipped_ts"),
    happened_at="shipped_ts",
)

WEB_EVENTS = Dataset(
    name="web_events",
    extract="web_events",
    file_format="avro",
    columns={
        "event_id": "string",
        "event_ts": "string",
        "event_type": "string",
        "customer_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "device": "string",
        "session_id": "string",
    },
    trimmed=("event_type", "device"),
    times=("event_ts",),
    required=("event_id", "customer_id", "product_id", "event_ts"),
    happened_at="event_ts",
)

# Web events plus the arrival date of their file, which is not stored in the files themselves.
LANDED_EVENTS = replace(WEB_EVENTS, columns={**WEB_EVENTS.columns, "landed_on": "date"})

# CDC metadata columns that start every change log record; the key and the full new row follow.
_CHANGE_COLUMNS = {"change_id": "bigint", "op": "string", "changed_at": "timestamp"}

CUSTOMER_CHANGES = Dataset(
    name="customer_changes",
    extract="customer_changes",
    columns={
        **_CHANGE_COLUMNS,
        "customer_id": "bigint",
        **dict.fromkeys(CUSTOMER_DETAILS, "string"),
        "created_at": "timestamp",
    },
    trimmed=CUSTOMER_DETAILS,
)

ORDER_CHANGES = Dataset(
    name="order_changes",
    extract="order_changes",
    columns={**_CHANGE_COLUMNS, **ORDERS.columns},
    codes=ORDERS.codes,
)

PAYMENT_FILE_LINES = Dataset(
    name="payment_file_lines",
    extract="payment_file_lines",
    columns={"file_id": "bigint", "line_no": "int", "line_text": "string"},
)

EXCHANGE_RATES = Dataset(
    name="exchange_rates",
    extract="exchange_rates",
    columns={
        "rate_id": "bigint",
        "rate_date": "date",
        "currency": "string",
        "usd_per_unit": "decimal(12,6)",
    },
    codes=("currency",),
    required=("rate_date", "currency"),
    positive=("usd_per_unit",),
)

DATABASE_DATASETS = (CUSTOMERS, SUPPLIERS, PRODUCTS, ORDERS, ORDER_ITEMS)
FILE_DATASETS = (PAYMENTS, SHIPMENTS, WEB_EVENTS)
SILVER_DATASETS = DATABASE_DATASETS + FILE_DATASETS
TIMED_DATASETS = (ORDERS, PAYMENTS, SHIPMENTS, WEB_EVENTS)
