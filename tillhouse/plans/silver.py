"""Cleaning and validation driven by dataset definitions. Supports batch and streaming DataFrames."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, lit, trim, when

from tillhouse.datasets import Dataset
from tillhouse.functions.text import as_code, null_if_empty
from tillhouse.functions.times import parse_instant


def clean(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Trim names, normalize codes and parse timestamps. No rows are dropped, and other columns pass through.

    CSV cannot distinguish empty strings from nulls, so datasets declared as CSV always have
    empty strings converted to null, regardless of where the rows were read from.
    """
    dtypes = dict(raw.dtypes)
    cleaned = {
        name: col(name)
        for name, data_type in dataset.columns.items()
        if data_type == "string"
    }
    if dataset.file_format == "csv":
        cleaned = {name: null_if_empty(column) for name, column in cleaned.items()}
    cleaned.update({name: trim(cleaned[name]) for name in dataset.trimmed})
    cleaned.update({name: as_code(cleaned[name]) for name in dataset.codes})
    cleaned.update(
        {
            name: _parse_timestamp(name, dtypes[name], name in dataset.required)
            for name in dataset.times
        }
    )
    return raw.withColumns(cleaned)


def _parse_timestamp(name: str, data_type: str, is_validated: bool) -> Column:
    if data_type == "timestamp":
        return col(name)
    if data_type not in ("string", "timestamp_ntz", "date"):
        raise TypeError(
            f"{name} is a {data_type}, whose unit of time is unknown; convert it to a timestamp first"
        )
    parsed = parse_instant(col(name).cast("string"))
    # The optimizer would inline this expression into the validation filter, parsing each row twice.
    # Wrapping it in a generator prevents that and still allows predicate pushdown for the other rules.
    return explode(array(parsed)) if is_validated else parsed


def validation_rules(dataset: Dataset) -> dict[str, Column]:
    """Map each validated column to the predicate that cleaned rows must satisfy. Predicates are never null."""
    not_null_rules = {name: col(name).isNotNull() for name in dataset.required}
    positive_rules = {
        name: col(name).isNotNull() & (col(name) > 0) for name in dataset.positive
    }
    return not_null_rules | positive_rules


def is_valid(dataset: Dataset) -> Column:
    """Return whether a cleaned row passes all rules. Never null, so every row is either valid or rejected."""
    return reduce(and_, validation_rules(dataset).values(), lit(True))


def broken_rules(dataset: Dataset) -> Column:
    """Return an array of the column names that fail validation for a cleaned row."""
    return array_compact(
        array(
            *(
                when(~rule, lit(name))
                for name, rule in validation_rules(dataset).items()
            )
        )
    )


def valid_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the cleaned rows that pass Silver validation, without deduplicating."""
    return clean(raw, dataset).filter(is_valid(dataset))


def rejected_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the cleaned rows that fail validation."""
    return clean(raw, dataset).filter(~is_valid(dataset))
