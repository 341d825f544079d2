"""Queries that run each operator on a folder of Parquet tables and reduce the output to digests for comparison.

The folder contains ``documents``, plus ``labels`` and ``benchmark`` for the two queries that need them.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.exact_dedup import content_hash, find_exact_duplicates
from tillhouse.llm.licenses import scan_licenses, train_license_model
from tillhouse.llm.pii import derive_corpus_key, pseudonymize_pii
from tillhouse.llm.quality import QUALITY_THRESHOLD, quality_score, train_quality_model
from tillhouse.llm.rows import text_or_empty
from tillhouse.llm.sentence_pieces import PieceModel, encode_pieces
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.token_files import (
    read_token_files,
    read_token_index,
    write_token_files,
)
from tillhouse.runtime import create_scratch_dir

SURROGATE_KEY_CONF = "spark.tillhouse.surrogates.secret"
WORD_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
EOS_ID = 1
NUM_SHARDS = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, folder, "labels").filter(~held_out())


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical copy, number of copies and content hash."""
    return find_exact_duplicates(
        read_table(spark, folder, "documents"), also={"text_sha256": content_hash()}
    )


def token_files(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back to report offsets, token counts and checksums."""
    output_dir = f"{create_scratch_dir(spark)}/tokens"
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        tokenizer_file,
        EOS_ID,
        by_word=True,
    )
    stored = read_token_files(
        read_token_index(spark, output_dir), output_dir, as_bytes=True
    )
    n_tokens = (octet_length("ids") / 4).cast("long")
    return stored.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, read_training_labels(spark, folder))
    scored = docs.select(
        "doc_id", held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its connected component of near-duplicates."""
    components = find_near_duplicates(read_table(spark, folder, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses, their most restrictive terms, and the paragraphs that declare them."""
    docs = read_table(spark, folder, "documents")
    return scan_licenses(docs, train_license_model(docs))


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates.

    The key is read from the session's ``spark.tillhouse.surrogates.secret``. If unset, it defaults to a
    hash of all original texts: runs are then reproducible, but anyone with the corpus can derive the key.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pseudonymized = pseudonymize_pii(
        docs, spark.conf.get(SURROGATE_KEY_CONF, None) or derive_corpus_key(docs)
    )
    return pseudonymized.withColumn("n_entities", size("entities").cast("long"))


def stratified_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of 16 shards, balanced by row count and stratified by source."""
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(metadata, NUM_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    items_csv = array_join(array_sort(col("items").cast("array<string>")), ",")
    digests = size("items").cast("long").alias("n_items"), sha2(items_csv, 256).alias(
        "items_sha256"
    )
    return contamination.select("doc_id", "n_words", "n_hit", *digests, "contaminated")


def sentence_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece and report hashes of the token ids and decoded text."""
    return pieces_with_digests(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("ids")


def pieces_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's SentencePiece ``ids``, their count and hash, and the hash of the decoded text."""
    encoded = encode_pieces(
        docs,
        PieceModel(tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)),
        decode_again=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
