"""Tests for the landing and file ingestion jobs. The malformed CSV data is synthetic."""

from __future__ import annotations

from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.support import assert_same_rows, collect_sorted_rows, parse_utc
from tillhouse.datasets import (
    FILE_DATASETS,
    PAYMENT_FILE_LINES,
    PAYMENTS,
    SHIPMENTS,
    WEB_EVENTS,
)
from tillhouse.jobs import queries
from tillhouse.jobs.file_ingest import ingest_files
from tillhouse.jobs.landing import infer_column_types, land_sources
from tillhouse.plans.silver import rejected_rows, valid_rows
from tillhouse.runtime import overridden
from tillhouse.sources.csv_files import (
    MALFORMED_LINE,
    MULTI_LINE_MARKER,
    parse_csv_lines,
)
from tillhouse.sources.files import read_extract, read_extracts
from tillhouse.sources.landed import read_landing_files

HEADER = ",".join(PAYMENTS.columns)


def land_text(lake, text, filename="payments.csv"):
    landing_dir = Path(lake.landing(PAYMENTS))
    landing_dir.mkdir(parents=True, exist_ok=True)
    (landing_dir / filename).write_bytes(text.encode())


def good_line(number):
    return f"p{number},1,2,2026-01-01 10:00:00,12.50,USD,CARD,SUCCESS,ref"


def test_landing_limits_rows_per_file_and_round_trips_values(spark, messy, lake):
    sources = read_extracts(spark, messy, FILE_DATASETS)
    land_sources(spark, sources, lake)
    land_sources(spark, sources, lake, rows_per_file=250)
    for dataset, raw_df in sources.items():
        landed_df = read_landing_files(spark, lake.landing(dataset), dataset).drop(
            MALFORMED_LINE
        )
        assert_same_rows(
            collect_sorted_rows(landed_df),
            collect_sorted_rows(
                raw_df.replace("", None) if dataset.file_format == "csv" else raw_df
            ),
        )
        assert (
            landed_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
            == 250
        )


def test_ingestion_is_idempotent_for_valid_and_rejected_rows(spark, messy, lake):
    sources = read_extracts(spark, messy, FILE_DATASETS)
    land_sources(spark, sources, lake)
    assert collect_sorted_rows(ingest_files(spark, lake)) == collect_sorted_rows(
        ingest_files(spark, lake)
    )
    for dataset, raw_df in sources.items():
        assert_same_rows(
            collect_sorted_rows(spark.read.parquet(lake.silver(dataset))),
            collect_sorted_rows(valid_rows(raw_df, dataset)),
        )
        rejected_df = spark.read.parquet(lake.rejected(dataset)).drop(MALFORMED_LINE)
        assert_same_rows(
            collect_sorted_rows(rejected_df),
            collect_sorted_rows(rejected_rows(raw_df, dataset)),
        )


def test_external_csv_ingestion_records_rejection_reasons(spark, lake):
    lines = [
        f"﻿{HEADER}",
        'good,5000000000,2,2026-01-01 10:00:00,12.50, usd ,card,success,"a, ""b"""',
        'junk,abc,2,2026-01-01 10:00:00,"12,50",USD,CARD,SUCCESS,x',
        "short,1",
    ]
    land_text(lake, "\r\n".join(lines))
    assert collect_sorted_rows(
        ingest_files(spark, lake, [PAYMENTS], with_reasons=True)
    ) == [("payments", 3, 1, 2)]
    silver_df = spark.read.parquet(lake.silver(PAYMENTS))
    assert collect_sorted_rows(
        silver_df, "order_id", "amount", "currency", "transaction_ref"
    ) == [(5 * 10**9, 12.5, "USD", 'a, "b"')]
    assert collect_sorted_rows(
        spark.read.parquet(lake.rejected(PAYMENTS)),
        "payment_id",
        MALFORMED_LINE,
        "broken_rules",
    ) == [
        (None, "short,1", [*PAYMENTS.required, "amount"]),
        ("junk", None, ["order_id", "amount"]),
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_rejects_malformed_lines_and_keeps_adjacent_rows(spark, lake, multi_line):
    malformed_lines = {
        10: good_line(10).replace("USD", '"USD'),
        20: good_line(20).replace("12.50", "12,50"),
        30: "p30,1,2,2026-01-01 10:00:00,1",
        40: good_line(40).replace("ref", '"cut, ""off'),
    }
    land_text(
        lake,
        "\n".join(
            [
                "\ufeff" + HEADER,
                *(
                    malformed_lines.get(number, good_line(number))
                    for number in range(1000)
                ),
            ]
        ),
    )
    if multi_line:
        land_text(lake, "", MULTI_LINE_MARKER)
    assert collect_sorted_rows(ingest_files(spark, lake, [PAYMENTS])) == [
        ("payments", 1000, 996, 4)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(lake.rejected(PAYMENTS)), MALFORMED_LINE
    ) == [(line,) for line in malformed_lines.values()]


def test_large_file_is_split_across_partitions(spark, lake):
    land_text(lake, "\n".join([HEADER, *map(good_line, range(2000))]))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        landed_df = read_landing_files(spark, lake.landing(PAYMENTS), PAYMENTS)
        rows = collect_sorted_rows(landed_df.select("payment_id", spark_partition_id()))
    assert [payment_id for payment_id, _ in rows] == sorted(
        f"p{number}" for number in range(2000)
    )
    assert len({partition_id for _, partition_id in rows}) > 4


def test_file_ingestion_matches_parsing_lines_from_table(spark, messy, lake):
    lines = read_extract(spark, messy, PAYMENT_FILE_LINES)
    for file_id, file_lines in groupby(
        collect_sorted_rows(lines), key=lambda line: line[0]
    ):
        land_text(
            lake, "\n".join(text for *_, text in file_lines), f"file{file_id}.csv"
        )
    parsed_df = parse_csv_lines(lines, PAYMENTS)
    assert collect_sorted_rows(ingest_files(spark, lake, [PAYMENTS]), "raw_rows") == [
        (parsed_df.count(),)
    ]
    expected = collect_sorted_rows(valid_rows(parsed_df, PAYMENTS), *PAYMENTS.columns)
    assert_same_rows(
        collect_sorted_rows(spark.read.parquet(lake.silver(PAYMENTS))), expected
    )


def test_each_file_is_parsed_with_its_own_header(spark, lake):
    swapped_header = HEADER.replace("order_id,customer_id", "customer_id,order_id")
    land_text(
        lake,
        f"{swapped_header}\nswapped,2,1,2026-01-01,5,,,,payment_id\n{swapped_header}\n",
        "swapped.csv",
    )
    extra_column_header = (
        '"Invoice No.",Payment_ID,order_id,customer_id,payment_ts,amount'
    )
    land_text(
        lake,
        f"{extra_column_header}\nI-1,added,1,2,2026-01-01 02:00+02,5\nI-2,unpaid,1,2,2026-01-01,0\n",
        "added.csv",
    )
    land_text(lake, good_line(1), "headless.csv")
    assert collect_sorted_rows(ingest_files(spark, lake, [PAYMENTS])) == [
        ("payments", 4, 2, 2)
    ]
    silver_df = spark.read.parquet(lake.silver(PAYMENTS))
    assert collect_sorted_rows(
        silver_df,
        "payment_id",
        "order_id",
        "payment_ts",
        "transaction_ref",
        "invoice_no",
    ) == [
        ("added", 1, parse_utc("2026-01-01"), None, "I-1"),
        ("swapped", 1, parse_utc("2026-01-01"), "payment_id", None),
    ]
    rejected_df = spark.read.parquet(lake.rejected(PAYMENTS))
    assert collect_sorted_rows(rejected_df, "invoice_no", MALFORMED_LINE) == [
        (None, good_line(1)),
        ("I-2", None),
    ]


def test_corrupt_file_leaves_silver_unchanged(spark, messy, lake):
    land_sources(spark, read_extracts(spark, messy, [WEB_EVENTS]), lake)
    ((valid_count,),) = collect_sorted_rows(
        ingest_files(spark, lake, [WEB_EVENTS]), "valid_rows"
    )
    Path(lake.landing(WEB_EVENTS), "part-zzz.avro").write_bytes(b"not Avro at all")
    with pytest.raises(Exception, match="(?i)avro"):
        ingest_files(spark, lake, [WEB_EVENTS])
    assert spark.read.parquet(lake.silver(WEB_EVENTS)).count() == valid_count


def test_only_field_count_mismatch_marks_line_malformed(spark):
    raw_lines = [
        HEADER,
        "  ",
        ' p ,"7", x ,"",1e2,,,,"a,""b"""',
        "p,1,2",
        "p,1,2,,,,,,,",
    ]
    lines = spark.createDataFrame(
        [(1, n, text) for n, text in enumerate(raw_lines, start=1)],
        PAYMENT_FILE_LINES.schema,
    )
    assert collect_sorted_rows(
        parse_csv_lines(lines, PAYMENTS).drop("file_id", "line_text")
    ) == [
        (3, " p ", 7, None, None, 100.0, None, None, None, 'a,"b"', False),
        (4, *[None] * 9, True),
        (5, *[None] * 9, True),
    ]


def test_inferred_type_fits_all_column_values(spark):
    columns = {
        "whole": ("1", " -2 ", "9" * 30),
        "mixed": ("1", "2.5", None),
        "times": ("2026-01-01", "2026-01-01T10:00:00Z", ""),
        "spoiled": ("2026-01-01", "2026-01-02", "2026-02-30"),
        "blank": (None, "", None),
    }
    string_df = spark.createDataFrame(
        zip(*columns.values(), strict=True),
        ", ".join(f"{name} string" for name in columns),
    )
    inferred_types = collect_sorted_rows(
        infer_column_types(string_df), "column_position", "value_kind"
    )
    assert inferred_types == [
        (1, "integer"),
        (2, "float"),
        (3, "timestamp"),
        (4, "text"),
        (5, "text"),
    ]


@pytest.mark.parametrize("source", ["sample", "empty"])
def test_describe_schema_infers_types_from_landed_files(spark, request, source):
    def get_expected_type(dataset, data_type):
        has_no_values = source == "empty" and dataset in (PAYMENTS, SHIPMENTS)
        return (
            "text"
            if has_no_values
            else {"bigint": "integer", "double": "float", "string": "text"}[data_type]
        )

    expected = [
        (dataset.name, name, position, get_expected_type(dataset, data_type))
        for dataset in FILE_DATASETS
        for position, (name, data_type) in enumerate(dataset.columns.items(), start=1)
    ]
    assert_same_rows(
        collect_sorted_rows(
            queries.describe_schema(spark, request.getfixturevalue(source))
        ),
        expected,
    )


def test_preview_returns_complete_raw_rows(spark, extracts):
    raw_rows = collect_sorted_rows(read_extract(spark, extracts, WEB_EVENTS))
    preview = collect_sorted_rows(queries.preview_rows(spark, extracts))
    assert len(preview) == min(5, len(raw_rows)) and set(preview) <= set(raw_rows)
