"""Exact deduplication by progressive refinement, using only DataFrame operations.

Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. A text
with a unique length has no duplicate, nor does one with a unique (length, prefix hash) pair. Only
the remaining candidates are lowercased and hashed in full, then grouped by that SHA-256 digest.
Hashing is done map-side, so finding duplicates shuffles no text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.rows import max_row_per_group, lower_ascii, text_or_empty
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sieve import BLOOM_SLOTS, sift
from tillhouse.runtime import materialize

PREFIX_CHARS = 128


def content_hash(text_col: str = "text") -> Column:
    """Return the SHA-256 of the full normalized text as lowercase hex."""
    return sha2(lower_ascii(text_or_empty(text_col)), 256)


def find_exact_duplicates(
    docs: DataFrame,
    also: Mapping[str, Column] | None = None,
    prefix_chars: int = PREFIX_CHARS,
    sieve_slots: int = BLOOM_SLOTS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the extra columns in ``also`` for each row.

    ``keep_id`` is the largest id in the duplicate group; it is null only if all the group's ids are.
    Repeated rows each count toward ``group_size``, and ``kept`` is true for every row whose id equals
    ``keep_id``. ``prefix_chars`` and ``sieve_slots`` (the Bloom filter size) only affect performance.
    """
    also = also or {}
    passthrough = struct(
        "doc_id", *(column.alias(name) for name, column in also.items())
    ).alias("carried")
    digest = when(col("caught"), unhex(content_hash("row.text"))).alias("digest")
    flagged = _flag_duplicate_candidates(
        docs.select(passthrough, "text"), prefix_chars, sieve_slots
    )
    hashed = materialize(flagged.select("row.carried", digest))

    doc_id = col("carried.doc_id")
    unique = hashed.filter(col("digest").isNull()).withColumns(
        {"keep_id": doc_id, "group_size": lit(1)}
    )
    candidates = hashed.filter(col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.max(doc_id).alias("keep_id"), count("*").alias("group_size")
    )
    result = skew_join(candidates, groups, "digest").unionByName(unique)
    kept = doc_id.eqNullSafe(col("keep_id")).alias("kept")
    return result.select(
        doc_id,
        "keep_id",
        "group_size",
        kept,
        *(col("carried")[name].alias(name) for name in also),
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, sieve_slots: int = BLOOM_SLOTS
) -> DataFrame:
    """Keep the full row with the largest id for each distinct text, returning exactly one row even on ties."""
    flagged = _flag_duplicate_candidates(docs, prefix_chars, sieve_slots)
    deduplicated = max_row_per_group(
        flagged.filter("caught"), content_hash("row.text"), col("row.doc_id")
    )
    return (
        flagged.filter(~col("caught"))
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _flag_duplicate_candidates(
    docs: DataFrame, prefix_chars: int, sieve_slots: int
) -> DataFrame:
    """Flag each ``row`` as ``caught`` if another text shares its length and prefix. False positives are possible."""
    length = octet_length(text_or_empty())
    prefix_hash = xxhash64(lower_ascii(substring(text_or_empty(), 1, prefix_chars)))
    fingerprints = materialize(
        docs.select(length.alias("length"), prefix_hash.alias("prefix"))
    )
    same_length = skew_join(
        fingerprints,
        _find_duplicate_keys(fingerprints, "length"),
        "length",
        "left_semi",
    )
    same_prefix = _find_duplicate_keys(same_length, "length", "prefix").select(
        xxhash64("length", "prefix").alias("key")
    )
    return sift(docs, xxhash64(length, prefix_hash), same_prefix, sieve_slots)


def _find_duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).count().filter(col("count") > 1).select(*key_cols)
