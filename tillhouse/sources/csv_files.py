"""CSV readers that keep malformed lines from affecting other records, and a writer that preserves every value.

Files are read as text lines, which Spark can split across tasks, and each line is parsed independently
against its file's header. A line that fails to parse is preserved in ``malformed_line``.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    from_csv,
    inline,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    transform,
    trim,
    when,
)

from tillhouse.datasets import Dataset
from tillhouse.functions.numbers import try_parse_as
from tillhouse.functions.text import null_if_empty
from tillhouse.runtime import materialize
from tillhouse.sources.files import ROWS_PER_FILE
from tillhouse.sources.folder import Folder

MALFORMED_LINE = "malformed_line"

# Marker file for a directory with multiline records. Each file in it is read in full by a single task.
MULTI_LINE_MARKER = "_MULTI_LINE"

# Each distinct header adds a branch to the query plan. Exceeding this limit means the files have no real headers.
MAX_HEADER_LAYOUTS = 200

# RFC 4180 quoting. Preserve leading and trailing whitespace, which Spark's writer strips by default.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTE}"(?=[,\r\n]|\z)|[^,\r\n]*+)'
_RECORD = rf"(?![\r\n]|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_INSIDE_QUOTES = rf'^(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'


def write_csv(
    df: DataFrame, path: str, mode: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write CSV files with headers, adding the multiline marker if any value contains a line break."""
    observation = Observation()
    concatenated = concat_ws(
        "", *(name for name, data_type in df.dtypes if data_type == "string")
    )
    observed_df = df.observe(
        observation,
        count_if(concatenated.contains("\n") | concatenated.contains("\r")).alias(
            "broken"
        ),
    )
    observed_df.write.mode(mode).options(
        header="true", maxRecordsPerFile=rows_per_file, **_DIALECT
    ).csv(path)
    folder = Folder(df.sparkSession, path)
    if observation.get["broken"] and not folder.holds(MULTI_LINE_MARKER):
        folder.publish_text(MULTI_LINE_MARKER, "")


def read_csv_text(spark: SparkSession, path: str, key_column: str) -> DataFrame:
    """Read a directory of CSV files as string columns, named from each file's header.

    A file's header is its first line with a field named ``key_column``. Files may reorder, add or omit
    columns; missing columns are null. Blank lines and repeated headers are skipped.
    Lines with the wrong field count or an unclosed quote, and all lines of a file without
    a header, have null data columns and their raw text in ``malformed_line``.
    """
    lines_df = _read_lines(spark, path)
    headers_df = _find_headers(lines_df, key_column)
    distinct_headers = [
        header
        for (header,) in headers_df.select("header")
        .distinct()
        .orderBy("header")
        .take(MAX_HEADER_LAYOUTS + 1)
    ]
    if len(distinct_headers) > MAX_HEADER_LAYOUTS:
        raise ValueError(
            f"The files in {path} have more than {MAX_HEADER_LAYOUTS} different headers"
        )
    if len(distinct_headers) > 1:
        with_header_df = lines_df.join(materialize(headers_df), "file")
    else:
        with_header_df = lines_df.withColumn(
            "header", lit(next(iter(distinct_headers), None)).cast("string")
        )

    columns_by_header = {
        header: _normalize_column_names(header)
        for header in distinct_headers
        if header is not None
    }
    output_columns = list(
        dict.fromkeys(name for names in columns_by_header.values() for name in names)
    )
    line, header = col("line"), col("header")
    parse_exprs = (
        when(header == text, _parse_line(line, names, output_columns))
        for text, names in columns_by_header.items()
    )
    return with_header_df.filter(~line.eqNullSafe(header)).select(
        inline(coalesce(*parse_exprs, _wrap_malformed_line(line, output_columns)))
    )


def read_csv(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Like :func:`read_csv_text`, but cast the dataset's columns and put them first. Failed casts become null."""
    raw_df = read_csv_text(spark, path, dataset.key)
    return raw_df.select(
        *_cast_columns(raw_df, dataset),
        *(name for name in raw_df.columns if name not in dataset.columns),
    )


def parse_csv_lines(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse raw CSV lines by position, adding the dataset's typed columns and a ``malformed`` flag.

    ``lines_df`` must have ``line_no`` and ``line_text``. Headers and blank lines are skipped. All parsed
    columns of a malformed line are null, since its fields may be misaligned. A failed cast
    sets only that value to null.
    """
    columns = list(dataset.columns)
    records_df = lines_df.filter((col("line_no") != 1) & (trim("line_text") != ""))
    parsed_df = records_df.select(
        "*", inline(_parse_line(col("line_text"), columns, columns))
    )
    return parsed_df.select(
        *lines_df.columns,
        *_cast_columns(parsed_df, dataset),
        col(MALFORMED_LINE).isNotNull().alias("malformed"),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank record as ``line``, with its source ``file`` and the ``offset`` of its input split."""
    is_multiline = Folder(spark, path).holds(MULTI_LINE_MARKER)
    text = col("value")
    line = (
        explode(regexp_extract_all(ltrim(text, lit("\ufeff")), lit(_RECORD), 0))
        if is_multiline
        else text
    )
    metadata_cols = col("_metadata.file_path").alias("file"), col(
        "_metadata.file_block_start"
    ).alias("offset")
    lines_df = spark.read.text(path, wholetext=is_multiline).select(
        *metadata_cols, line.alias("line")
    )
    return lines_df.filter(trim("line") != "")


def _find_headers(lines_df: DataFrame, key_column: str) -> DataFrame:
    """Return each ``file`` with its ``header`` (null if missing). Scans every line without parsing it."""
    line = lower("line")
    has_key_column = line.contains(key_column) & line.rlike(
        rf'(?:^|,)[ "]*{re.escape(key_column)}[ "]*(?:,|$)'
    )
    line_with_position = struct(
        "offset", monotonically_increasing_id().alias("number"), "line"
    )
    candidates_df = lines_df.select(
        "file", when(has_key_column, line_with_position).alias("place")
    ).distinct()
    return candidates_df.groupBy("file").agg(F.min("place")["line"].alias("header"))


def _normalize_column_names(header: str) -> list[str]:
    """Convert a header to lowercase names with underscores. Empty, reserved or duplicate names get a position suffix."""
    names: list[str] = []
    for position, field in enumerate(next(csv.reader([header])), start=1):
        name = re.sub(r"\W+", "_", field.lower()).strip("_")
        while name in ("", MALFORMED_LINE, *names):
            name = f"{name or 'column'}_{position}"
        names.append(name)
    return names


def _parse_line(
    line: Column, input_columns: Sequence[str], output_columns: Sequence[str]
) -> Column:
    """Parse a line of ``input_columns`` into a single-element array containing a struct of ``output_columns``.

    Expanding the array with a generator parses the line once; filter pushdown would duplicate a plain expression.
    """
    schema = ", ".join(f"`{name}` string" for name in (*input_columns, MALFORMED_LINE))
    record = from_csv(
        line, schema, {**_DIALECT, "columnNameOfCorruptRecord": MALFORMED_LINE}
    )

    def align_fields(fields: Column) -> Column:
        is_well_formed = fields[MALFORMED_LINE].isNull()
        values = {
            name: when(is_well_formed, null_if_empty(fields[name]))
            for name in input_columns
        }
        return _build_record_struct(values, output_columns, fields[MALFORMED_LINE])

    has_unclosed_quote = line.contains('"') & line.rlike(_ENDS_INSIDE_QUOTES)
    return when(
        has_unclosed_quote, _wrap_malformed_line(line, output_columns)
    ).otherwise(transform(array(record), align_fields))


def _wrap_malformed_line(line: Column, columns: Sequence[str]) -> Column:
    return array(_build_record_struct({}, columns, line))


def _build_record_struct(
    values: dict[str, Column], columns: Sequence[str], malformed_line: Column
) -> Column:
    null_string = lit(None).cast("string")
    return struct(
        *(values.get(name, null_string).alias(name) for name in columns),
        malformed_line.alias(MALFORMED_LINE),
    )


def _cast_columns(raw_df: DataFrame, dataset: Dataset) -> list[Column]:
    return [
        (
            try_parse_as(col(name), data_type)
            if name in raw_df.columns
            else lit(None).cast(data_type)
        ).alias(name)
        for name, data_type in dataset.columns.items()
    ]
