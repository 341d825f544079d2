"""String normalization. Trimming removes only U+0020 spaces; tabs and non-breaking spaces are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import trim, upper, when


def as_code(text: Column | str) -> Column:
    """Trim and upper-case a string, so that ``' paid '`` and ``'PAID'`` compare equal."""
    return upper(trim(text))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)
