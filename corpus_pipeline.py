"""From raw documents to training tokens: filter by quality, remove copies and benchmark leaks, and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory,
which also contains ``labels`` and ``benchmark``. Every stage except the last preserves the
``documents`` schema. Null text is treated as empty, and exact deduplication removes repeated rows.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.quality import drop_low_quality, train_quality_model
from tillhouse.llm.queries import pieces_with_digests, read_table, read_training_labels
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.runtime import materialize, start_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-quality documents."""
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return drop_low_quality(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash and keep the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, with digests of the ids and the decoded text."""
    return pieces_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the encoded documents")
    args = parser.parse_args()
    run(start_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
