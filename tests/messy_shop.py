"""Generate a small retail dataset full of dirty data and edge cases.

All names, addresses and corrupted values are synthetic. Values are drawn from small pools to produce duplicate
keys and tied or boundary timestamps. Keys are skewed: one hot key per entity accounts for a third of the rows.
"""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import parse_utc
from tillhouse import datasets as d

EXTRACTS = (
    *d.DATABASE_DATASETS,
    d.PAYMENTS,
    d.SHIPMENTS,
    d.LANDED_EVENTS,
    d.PAYMENT_FILE_LINES,
    d.CUSTOMER_CHANGES,
    d.ORDER_CHANGES,
    d.EXCHANGE_RATES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(12,6)": pa.decimal128(12, 6),
}

# Daylight saving time transitions, a year boundary, and the cutoff dates used by loads and models.
_ANCHOR_TIMESTAMPS = (
    "2025-11-02 04:00",
    "2026-01-01",
    "2026-03-08 02:30",
    "2026-07-01",
    "2026-08-01",
    "2026-10-01",
    "2026-10-16",
)
_BOUNDARY_OFFSETS_SECONDS = (0, 0, 1, 600, 900, 1800, 3600, 86_400, 7 * 86_400)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "  ",
    "n/a",
    "now",
    "10:15:00",
    "2026",
    "31/01/2026 10:15",
    "2026-02-30",
    "2026-01-01 24:00:00",
)
_EDGE_CASE_TEXTS = (
    None,
    None,
    "",
    "   ",
    'a, "b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "straße 😀",
    "#",
    "null",
)
_AMOUNTS = (10.0,) * 8 + (
    20.0,
    19.99,
    0.01,
    1e7,
    0.0,
    -0.0,
    -5.0,
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
)
_PRICES = (
    *map(
        Decimal, ("10.00", "10.00", "10.00", "19.99", "0.00", "-3.50", "9999999999.99")
    ),
    None,
)
_EVENT_TYPES = ("product_view",) * 3 + (
    "add_to_cart",
    "add_to_cart",
    "checkout",
    "purchase",
    "wishlist_add",
)


class _ValueGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value):
        return None if self.chance(0.05) else value

    def key(self, cardinality: int) -> int:
        return widen_id(
            1 if self.chance(1 / 3) else self.random.randint(1, cardinality)
        )

    def name(self, prefix: str, cardinality: int) -> str | None:
        name = f"{prefix}-{self.key(cardinality)}"
        return (
            self.pick((None, "", " ", f" {name}", name.lower()))
            if self.chance(0.1)
            else name
        )

    def text(self, *choices: str) -> str | None:
        if self.chance(0.1):
            return self.pick(_EDGE_CASE_TEXTS)
        value = self.pick(choices)
        return (
            self.pick((f" {value}  ", value.swapcase(), f"{value}\t", f"{value}\xa0"))
            if self.chance(0.2)
            else value
        )

    def instant(self) -> datetime:
        offset = timedelta(
            seconds=self.pick(_BOUNDARY_OFFSETS_SECONDS),
            microseconds=self.pick((0, 0, 0, 1)),
        )
        return parse_utc(self.pick(_ANCHOR_TIMESTAMPS)) + self.pick((1, -1)) * offset

    def time_text(self, timestamp: datetime) -> str | None:
        if self.chance(0.08):
            return self.pick(_INVALID_TIMESTAMPS)
        naive = timestamp.replace(tzinfo=None)
        localized = timestamp.astimezone(
            timezone(timedelta(hours=self.pick((-5, 5.5))))
        )
        return self.pick(
            (
                str(naive),
                f"{naive.isoformat()}Z",
                f"  {naive} ",
                localized.isoformat(),
                str(naive.date()),
            )
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows


def widen_id(base_id: int) -> int:
    """Make some IDs too large to represent exactly as a double, and others negative."""
    return {3: base_id + 2**60, 5: -base_id}.get(base_id % 7, base_id)


def generate_messy_tables(seed: int) -> dict[d.Dataset, list[tuple]]:
    """Generate raw rows for every extract."""
    gen = _ValueGenerator(seed)
    n_customers = 40
    n_suppliers = 6
    n_products = 30
    n_orders = 150

    def make_customer_fields() -> tuple:
        email = gen.text(f"user{gen.random.randint(1, 80)}@example.test")
        return (
            gen.text("Ann Example"),
            email,
            gen.text("Norland", "Südland"),
            gen.text("Ash", "Birch"),
            gen.maybe(gen.instant()),
        )

    def make_order_fields() -> tuple:
        return (
            gen.maybe(gen.key(n_customers + 3)),
            gen.maybe(gen.instant()),
            gen.text("PAID", "RETURNED"),
            gen.text("USD", "EUR"),
        )

    def make_foreign_keys() -> tuple:
        return gen.maybe(gen.key(n_orders + 10)), gen.maybe(gen.key(n_customers + 3))

    def make_supplier() -> tuple:
        return (
            gen.key(n_suppliers),
            gen.text("Acme"),
            gen.text("Norland"),
            gen.instant(),
        )

    def make_product() -> tuple:
        text_fields = gen.text("SKU"), gen.text("Lamp"), gen.text("Home", "Toys")
        prices = gen.pick(_PRICES), gen.pick(_PRICES)
        return (
            gen.key(n_products),
            gen.maybe(gen.key(n_suppliers + 1)),
            *text_fields,
            *prices,
            gen.maybe(gen.chance(0.8)),
        )

    def make_order_item(item_id: int) -> tuple:
        quantity = gen.pick((1, 1, 1, 2, 0, -1, 2**31 - 1, None))
        return (
            widen_id(item_id),
            gen.maybe(gen.key(n_orders + 10)),
            gen.maybe(gen.key(n_products + 3)),
            quantity,
            gen.pick(_PRICES),
        )

    def make_payment() -> tuple:
        codes = (
            gen.text("USD", "EUR"),
            gen.text("CARD", "CASH"),
            gen.text(*["SUCCESS"] * 4, "FAILED", "REFUNDED"),
        )
        return (
            gen.name("PAY", 400),
            *make_foreign_keys(),
            gen.time_text(gen.instant()),
            gen.pick(_AMOUNTS),
            *codes,
            gen.text("TX"),
        )

    def make_shipment() -> tuple:
        shipped_at = gen.instant()
        timestamps = gen.time_text(shipped_at), gen.time_text(
            shipped_at + timedelta(hours=gen.pick((-30, 0, 5, 50, 77.25, 200)))
        )
        return (
            gen.name("SHP", 300),
            *make_foreign_keys(),
            gen.text("Air", "Road"),
            gen.text("TRK"),
            *timestamps,
            gen.text("DELIVERED"),
        )

    def make_event() -> tuple:
        event_time = gen.instant()
        customer_id = gen.key(n_customers + 8)
        session_id = gen.name(
            f"S{gen.key(n_customers) if gen.chance(0.01) else customer_id}", 4
        )
        landed_on = event_time.date() + timedelta(
            days=gen.pick((0, 0, 0, -1, 3, 4, 400))
        )
        foreign_keys = (
            gen.maybe(customer_id),
            gen.pick((None, gen.key(n_orders + 10))),
            gen.maybe(gen.key(n_products // 3)),
        )
        event_type = gen.text(*_EVENT_TYPES)
        device = gen.text("mobile", "desktop")
        return (
            gen.name("EVT", 3000),
            gen.time_text(event_time),
            event_type,
            *foreign_keys,
            device,
            session_id,
            landed_on,
        )

    def make_payment_line() -> str:
        fields = [
            "" if value is None else " ".join(str(value).splitlines())
            for value in make_payment()
        ]
        if gen.chance(0.2):
            fields[gen.pick((1, 2, 4))] = gen.pick(
                ("abc", "12,50", " 7 ", "+7", "1.5", "12d", "9" * 20, " ")
            )
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator="",
            quoting=gen.pick((csv.QUOTE_MINIMAL, csv.QUOTE_ALL)),
        )
        writer.writerow(
            gen.pick((fields[:-1], [*fields, ""], fields[:1]))
            if gen.chance(0.1)
            else fields
        )
        return (
            gen.pick(("", "  ", "\t", ",,,,,,,,"))
            if gen.chance(0.05)
            else buffer.getvalue()
        )

    def make_cdc_record(change_id: int, key: int, fields: tuple) -> tuple:
        op = gen.pick(("I", "U", "U", "U", "D", "d"))
        return (
            widen_id(change_id),
            op,
            gen.instant(),
            key,
            *([None] * len(fields) if op == "D" else fields),
        )

    def make_exchange_rate(rate_id: int) -> tuple:
        rate = gen.pick(
            (
                *map(
                    Decimal,
                    ("1.000500", "0.999999", "1.234567", "999999.999999", "0", "-1"),
                ),
                None,
            )
        )
        return (
            widen_id(rate_id),
            gen.maybe(gen.instant().date()),
            gen.text("EUR", "EUR", "USD", "SEK"),
            rate,
        )

    customer_versions = [make_customer_fields() for _ in range(3)] + [(None,) * 5]
    header = ",".join(d.PAYMENTS.columns)
    return {
        d.CUSTOMERS: gen.with_copies(
            [
                (
                    gen.key(n_customers),
                    *make_customer_fields(),
                    gen.maybe(gen.instant()),
                )
                for _ in range(70)
            ]
        ),
        d.SUPPLIERS: gen.with_copies([make_supplier() for _ in range(9)]),
        d.PRODUCTS: gen.with_copies([make_product() for _ in range(45)]),
        d.ORDERS: [
            (widen_id(order_id), *make_order_fields())
            for order_id in range(1, n_orders + 1)
        ],
        d.ORDER_ITEMS: [make_order_item(item_id) for item_id in range(1, 1200)],
        d.PAYMENTS: gen.with_copies([make_payment() for _ in range(700)]),
        d.SHIPMENTS: gen.with_copies([make_shipment() for _ in range(300)]),
        d.LANDED_EVENTS: gen.with_copies([make_event() for _ in range(2500)]),
        d.PAYMENT_FILE_LINES: [
            (
                widen_id(file_id),
                line_no,
                header if line_no == 1 else make_payment_line(),
            )
            for file_id in (1, 2, 3)
            for line_no in range(1, 80)
        ],
        d.CUSTOMER_CHANGES: gen.with_copies(
            [
                make_cdc_record(n, gen.key(n_customers), gen.pick(customer_versions))
                for n in range(1, 400)
            ]
        ),
        d.ORDER_CHANGES: gen.with_copies(
            [
                make_cdc_record(n, gen.key(n_orders + 10), make_order_fields())
                for n in range(1, 90)
            ]
        ),
        d.EXCHANGE_RATES: gen.with_copies(
            [make_exchange_rate(rate_id) for rate_id in range(60)]
        ),
    }


def write_extracts(folder: Path, tables: Mapping[d.Dataset, Sequence[tuple]]) -> str:
    """Write every extract to ``folder`` as Parquet. Extracts missing from ``tables`` are written as empty tables."""
    for dataset in EXTRACTS:
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in dataset.columns.items()}
        )
        records = [
            dict(zip(dataset.columns, row, strict=True))
            for row in tables.get(dataset, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{dataset.extract}.parquet"
        )
    return str(folder)
