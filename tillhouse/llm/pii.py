"""PII pseudonymization using only native DataFrame operations.

Detects email, IP and street addresses, phone, card, IBAN and social security numbers, secrets, and
person names in Latin, Cyrillic and Greek script. Each entity maps to one keyed surrogate of the same
type, which keeps the text readable and preserves coreference. Surrogates are consistent across the
corpus for identifiers and within a document for names. Only texts with a match are materialized or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm import pii_detection as detection
from tillhouse.llm.surrogates import (
    ENTITY_KEY_COLUMNS,
    assign_surrogates,
    format_surrogate,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sieve import sift
from tillhouse.runtime import materialize

_GLOBAL_SCOPE = -1
_ENTITIES_SCHEMA = "array<struct<start: long, end: long, kind: string>>"


def pseudonymize_pii(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the replaced character spans as ``entities``.

    Spans are zero-based offsets into the new text. Other columns are preserved, but an existing
    ``entities`` column is overwritten. Null texts stay null, and duplicate rows get identical output.
    Anyone with ``key`` can verify guesses of the original values. The key appears in query plans,
    so treat the event logs as secret too.
    """
    if not key:
        raise ValueError("Surrogates need a secret key")
    docs = docs.drop("entities")
    has_match = detection.may_contain_pii(col("row.text"))
    split_docs = materialize(
        _split_at_mentions(docs.select(struct("*").alias("row")).filter(has_match))
    )
    mentions = materialize(_explode_mentions(split_docs))
    surrogates = assign_surrogates(mentions.filter(col("kind").isNotNull()), key)

    segments = zip_with(
        "gaps", "replacements", lambda gap, replacement: concat_ws("", gap, replacement)
    )
    rewritten = split_docs.join(
        _collect_replacements(mentions, surrogates), "number", "left"
    ).select(
        col("row")
        .withField("text", array_join(coalesce(segments, "gaps"), ""))
        .alias("row"),
        "entities",
    )
    # Prefilter by text hash so that most texts skip a second regex scan.
    unchanged = sift(docs, xxhash64("text"), split_docs.select("text_hash")).filter(
        ~(col("caught") & has_match)
    )
    all_rows = rewritten.unionByName(unchanged.select("row"), allowMissingColumns=True)
    return all_rows.select(
        "row.*", coalesce("entities", array().cast(_ENTITIES_SCHEMA)).alias("entities")
    )


def derive_corpus_key(docs: DataFrame) -> str:
    """Derive a key from the hashes of all original texts, independent of row order."""
    hash_sums = (
        F.sum(xxhash64(lit(salt), "text").cast("decimal(38, 0)")) for salt in range(2)
    )
    return ":".join(map(str, docs.agg(*hash_sums).first()))


def _split_at_mentions(packed_docs: DataFrame) -> DataFrame:
    """Assign each row a unique ``number`` and split its text into ``mentions`` and the ``gaps`` around them."""
    text = col("row.text")
    with_pattern = packed_docs.withColumn(
        "pattern", detection.build_mention_pattern(text)
    )
    return with_pattern.select(
        monotonically_increasing_id().alias("number"),
        xxhash64(text).alias("text_hash"),
        col("row").withField("text", lit("")).alias("row"),
        regexp_extract_all(text, col("pattern"), 0).alias("mentions"),
        split(text, col("pattern")).alias("gaps"),
    )


def _explode_mentions(split_docs: DataFrame) -> DataFrame:
    """Return one row per mention, with its entity key and the length of the preceding gap."""

    def build_mention_struct(mention: Column, index: Column) -> Column:
        gap_length = length(get("gaps", index))
        return struct(
            index.alias("index"),
            mention.alias("mention"),
            gap_length.alias("gap_length"),
        )

    # Compute gap lengths before exploding to avoid copying the gaps array into every row.
    exploded = split_docs.select(
        "number", inline(transform("mentions", build_mention_struct))
    )
    mention, kind = col("mention"), col("kind")
    is_name = kind.isin(detection.GIVEN_NAME, detection.SURNAME)
    return exploded.withColumn("kind", detection.classify_mention(mention)).select(
        "number",
        "index",
        "mention",
        "gap_length",
        when(is_name, col("number")).otherwise(_GLOBAL_SCOPE).alias("scope"),
        "kind",
        detection.canonicalize_mention(mention, kind).alias("identity"),
    )


def _collect_replacements(mentions: DataFrame, surrogates: DataFrame) -> DataFrame:
    """Collect each document's ordered ``replacements`` and their spans in the new text as ``entities``."""
    formatted = format_surrogate(
        *map(col, ("mention", "kind", "identity", "surrogate"))
    )
    replaced = skew_join(mentions, surrogates, ENTITY_KEY_COLUMNS, "left").withColumn(
        "new", coalesce(formatted, "mention")
    )
    end = F.sum(col("gap_length") + length("new")).over(
        Window.partitionBy("number").orderBy("index")
    )
    entity = struct((col("end") - length("new")).alias("start"), "end", "kind")
    return (
        replaced.withColumn("end", end)
        .groupBy("number")
        .agg(
            _collect_sorted(struct("index", "new"))["new"].alias("replacements"),
            _collect_sorted(when(col("kind").isNotNull(), entity)).alias("entities"),
        )
    )


def _collect_sorted(value: Column) -> Column:
    return sort_array(collect_list(value))
