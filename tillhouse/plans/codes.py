"""Constants and predicates for the event, status and change log codes in the shop's data."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillhouse.functions.text import as_code

# Normalized event types. Silver keeps the site's raw values, which vary in case.
VIEW = "PRODUCT_VIEW"
ADD_TO_CART = "ADD_TO_CART"
CHECKOUT = "CHECKOUT"
PURCHASE = "PURCHASE"

# Payment statuses.
SUCCESS = "SUCCESS"
FAILED = "FAILED"
REFUNDED = "REFUNDED"

# Order status for returned goods.
RETURNED = "RETURNED"


def has_event_type(*event_types: str) -> Column:
    """Check whether a web event's normalized type is one of ``event_types``."""
    return as_code("event_type").isin(*event_types)


def has_payment_status(status: str) -> Column:
    """Check whether a Silver payment has the given status."""
    return col("payment_status") == status


def is_delete() -> Column:
    """Check whether a change log entry is a delete. All other entries contain the full new row."""
    return col("op").eqNullSafe("D")
