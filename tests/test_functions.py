"""Tests for column expressions. The invalid input values are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import assert_same_rows, collect_sorted_rows, parse_utc
from tillhouse.functions import times
from tillhouse.functions.numbers import id_block, is_finite, try_parse_as
from tillhouse.functions.text import as_code


def assert_column_mapping(spark, data_type, column_fn, expected):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {data_type}"
    )
    assert_same_rows(
        collect_sorted_rows(input_df.withColumn("result", column_fn(col("value")))),
        expected.items(),
    )


def test_iso_timestamps_default_to_utc_without_offset(spark):
    expected = {
        "2026-09-20 23:30:00": parse_utc("2026-09-20 23:30"),
        "  2026-09-20T23:30:00.25Z ": parse_utc("2026-09-20 23:30:00.250"),
        "2026-09-20T23:30:00-02:00": parse_utc("2026-09-21 01:30"),
        "2026-09-20 23:30:00.123456789+05:30": parse_utc("2026-09-20 18:00:00.123456"),
        "2026-03-08 02:30:00": parse_utc("2026-03-08 02:30"),
        "2026-01-01 10:15:30+00": parse_utc("2026-01-01 10:15:30"),
        "2026-01-01T12:15:30.5+0200": parse_utc("2026-01-01 10:15:30.500"),
        "2026-01-01 10:15": parse_utc("2026-01-01 10:15"),
        "2026-01-01T12:15+02": parse_utc("2026-01-01 10:15"),
        "2026-01-01T10:15Z": parse_utc("2026-01-01 10:15"),
        "2026-01-01T05:15-05:00": parse_utc("2026-01-01 10:15"),
        "2024-02-29": parse_utc("2024-02-29"),
    }
    assert_column_mapping(spark, "string", times.parse_instant, expected)


def test_invalid_timestamps_parse_to_null(spark):
    malformed = (
        None,
        "",
        " ",
        "now",
        "2026",
        "10:15:00",
        "31/01/2026 10:15",
        "2026-01-01\n",
        "\t2026-01-01",
        "0000-01-01",
    )
    out_of_range = (
        "2026-02-30 00:00:00",
        "2026-01-01 24:00:00",
        "2026-13-01",
        "2026-01-01T00:00:00+25:00",
    )
    incomplete = (
        "2026-01-01 10",
        "2026-01-01 10:15:",
        "2026-01-01 10:15.5",
        "2026-01-01 10:15:00+020",
        "2026-01-01Z",
    )
    assert_column_mapping(
        spark,
        "string",
        times.parse_instant,
        dict.fromkeys(malformed + out_of_range + incomplete),
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    instants=st.lists(
        st.datetimes(datetime(1900, 1, 2), datetime(2200, 1, 1)),
        min_size=20,
        max_size=50,
    ),
    minutes=st.integers(-14 * 60, 14 * 60),
)
def test_timestamps_round_trip_with_any_utc_offset(spark, instants, minutes):
    tz = timezone(timedelta(minutes=minutes))
    instants = [instant.replace(tzinfo=timezone.utc) for instant in instants]
    assert_column_mapping(
        spark,
        "string",
        times.parse_instant,
        {ts.astimezone(tz).isoformat(): ts for ts in instants},
    )


def test_calendar_keys_use_utc(spark):
    year_end = parse_utc("2025-12-31 23:59:59.999999")
    year_start = parse_utc("2026-01-01")
    pre_epoch = parse_utc("1969-12-31 23:59:59.500")
    assert_column_mapping(
        spark,
        "timestamp",
        times.date_key,
        {year_end: 20251231, year_start: 20260101, pre_epoch: 19691231, None: None},
    )
    assert_column_mapping(
        spark, "timestamp", times.month_key, {year_end: 202512, year_start: 202601}
    )
    assert_column_mapping(
        spark,
        "timestamp",
        times.hour_start,
        {
            year_end: parse_utc("2025-12-31 23:00"),
            pre_epoch: parse_utc("1969-12-31 23:00"),
        },
    )
    assert_column_mapping(
        spark,
        "timestamp",
        lambda ts: ts < times.utc_midnight(date(2026, 1, 1)),
        {year_end: True, year_start: False},
    )


def test_as_code_uppercases_and_trims_only_outer_spaces(spark):
    codes = {
        " paid ": "PAID",
        "straße": "STRASSE",
        "  ": "",
        "\tcard\xa0": "\tCARD\xa0",
        "a  b": "A  B",
        None: None,
    }
    assert_column_mapping(spark, "string", as_code, codes)


def test_invalid_or_overflowing_numbers_parse_to_null(spark):
    integers = {
        " 7 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.5": None,
        "abc": None,
    }
    assert_column_mapping(
        spark, "string", lambda text: try_parse_as(text, "bigint"), integers
    )
    floats = {
        " 12.50 ": 12.5,
        "1.0E7": 1e7,
        ".5": 0.5,
        "NaN": float("nan"),
        "-Infinity": float("-inf"),
    }
    invalid_floats = dict.fromkeys(("12,50", "12d", "0x1p3"))
    assert_column_mapping(
        spark,
        "string",
        lambda text: try_parse_as(text, "double"),
        floats | invalid_floats,
    )


def test_is_finite_rejects_nan_and_infinity(spark):
    assert_column_mapping(
        spark,
        "double",
        is_finite,
        {1.5: True, float("inf"): False, float("-inf"): False, float("nan"): False},
    )


def test_id_blocks_are_bounded_and_group_consecutive_ids(spark):
    assert_column_mapping(
        spark,
        "bigint",
        id_block,
        {1: 0, 2**20 - 1: 0, 2**20: 1, -1: 255, 2**63 - 1: 255},
    )
