"""Numeric parsing and exact aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    lit,
    pmod,
    shiftright,
    try_divide,
    when,
)

MONEY = "decimal(38,2)"

_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_FLOAT_PATTERN = (
    r"(?i)^ *(?:[+-]?(?:(?:\d+(?:\.\d*)?|\.\d+)(?:e[+-]?\d+)?|inf(?:inity)?)|nan) *\z"
)


def is_integer_text(text: Column) -> Column:
    """Check whether a string is an integer of any length, ignoring leading and trailing spaces."""
    return text.rlike(_INTEGER_PATTERN)


def is_float_text(text: Column) -> Column:
    """Check whether a string is a float. Stricter than Spark's cast, which also accepts ``12d`` or ``0x1p3``."""
    return text.rlike(_FLOAT_PATTERN)


def try_parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as ``data_type``, returning null instead of raising on invalid input."""
    if data_type == "string":
        return text
    if data_type == "double":
        return when(is_float_text(text), text.try_cast(data_type))
    return text.try_cast(data_type)


def zero_if_null(number: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(number, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY)


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows that satisfy the condition."""
    return try_divide(count_if(condition), count("*"))


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite. NaN fails too, because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def finite_sum(amount: Column) -> Column:
    """Return the sum of a group's finite amounts as a double, or null if there are none.

    Whole cents are summed as exact decimals, so their total does not depend on how rows are split across files.
    """
    rounded = zero_if_null(amount.try_cast("decimal(28,2)"))
    return F.sum(rounded).cast("double") + F.sum(
        when(is_finite(amount), amount - rounded)
    ).cast("double")


def id_block(key: Column | str) -> Column:
    """Map an id to one of 256 partitions in ranges of about a million, so new ids touch few partitions."""
    return pmod(shiftright(key, 20), 256).cast("int")
