"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally, which could collide with input columns.
INTERNAL_COLUMN_NAMES = (
    "row key slot bits caught group digest carried length prefix document fingerprint root shingle position"
    " n_words window items spans score lot rank total range number first shift stratum mentions gaps pattern"
    " findings ids encoded quality lines part turns count"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n\x0b\x0c",
    "a",
    "One Two",
    "  leading and   trailing  ",
    "ÉCOLE école İstanbul ǅ straße STRASSE é J̌",
    "日本語のテキスト 한국어 Ελληνικά Привет",
    "emoji 👩‍👩‍👧 \U0001f9ff and nul \x00 \x7f",
    "no-break space, ▁mark▁   \u0085 �",
    "<s> </s> <unk> <0x41> <|endoftext|> a.<|startoftext|>!",
    "it's 3.14, isn't it?! (x)... a.b,c;d:e",
    "x" * 5000,
    " " * 300,
]


def prose(seed: int, words: int) -> str:
    """Generate deterministic text from random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = (
        "an be cor di el fa gu hin jo ka lem mo nur op pre qui ra sto tu ver".split()
    )
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


VERY_LONG_TEXT = prose(0, 200_000)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each internal column name, plus one with a dot in its name."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*INTERNAL_COLUMN_NAMES, "with.dot"])
    )


def read_table_rows(sf_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of row tuples."""
    table = pq.read_table(f"{sf_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))
