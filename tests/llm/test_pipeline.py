"""Tests for the corpus pipeline. The injected documents are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import col, regexp_replace
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.runtime import materialize


def write_tables(spark, folder, docs, labels, benchmark_items) -> str:
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_full_output_of_previous_stage(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    whitespace_variant_cols = {
        "doc_id": col("doc_id") + 10**6,
        "text": regexp_replace("text", " ", "  "),
    }
    docs = docs.union(docs.filter("doc_id < 20").withColumns(whitespace_variant_cols))
    input_rows = set(collect_sorted_rows(docs))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample))
        assert set(collect_sorted_rows(docs)) <= input_rows
        stage_outputs.append(collect_sorted_rows(docs, "doc_id", "text"))
    high_quality, exact_deduped, near_deduped, decontaminated = stage_outputs

    predicted = collect_sorted_rows(
        queries.quality_scores(spark, sample).filter("predicted = 1"), "doc_id"
    )
    assert [(doc_id,) for doc_id, _ in high_quality if doc_id < 10**6] == predicted
    assert exact_deduped == sorted(
        {
            plain.lower_ascii(text): (doc_id, text) for doc_id, text in high_quality
        }.values()
    )
    component_ids = plain.cluster_fingerprints(
        {doc_id: plain.simhash(text) for doc_id, text in exact_deduped}
    )
    assert near_deduped == [
        (doc_id, text)
        for doc_id, text in exact_deduped
        if component_ids[doc_id] == doc_id
    ]
    contamination = plain.compute_contamination(
        near_deduped, read_table_rows(sample, "benchmark", "item_id", "text")
    )
    assert decontaminated == [
        row
        for row, result in zip(near_deduped, contamination, strict=True)
        if not result[-1]
    ]
    assert (
        len(input_rows)
        > len(high_quality)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
        > 0
    )

    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )
    encoded = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs, sample), "doc_id", "ids"
    )
    assert encoded == [
        (doc_id, reference_tokenizer.encode(text)) for doc_id, text in decontaminated
    ]


def test_drops_injected_documents_and_keeps_clean_ones_with_edge_case_input(
    spark, tmp_path
):
    clean = {doc_id: prose(doc_id, 60) for doc_id in range(1, 40)} | {
        40: VERY_LONG_TEXT
    }
    junk = {doc_id: prose(doc_id, 60).replace(" ", " ### ") for doc_id in range(50, 70)}
    benchmark_text = prose(99, 20)
    injected = [
        (0, clean[1].lower()),
        (2, clean[2]),
        (None, clean[3]),
        (80, f"{VERY_LONG_TEXT} End."),
        (81, benchmark_text),
    ]
    rows = [*clean.items(), *junk.items(), *injected, *enumerate(EDGE_CASE_TEXTS, 100)]
    labels = [
        *((doc_id, 1) for doc_id in clean),
        *((doc_id, 0) for doc_id in junk),
        (100, None),
        (None, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    folder = write_tables(
        spark, tmp_path, docs, labels, [(1, benchmark_text), (2, None)]
    )
    retained_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, folder), "doc_id"
        )
    ]
    assert [
        doc_id for doc_id in retained_ids if doc_id is None or doc_id < 100
    ] == list(clean)


def test_empty_tables_produce_empty_result(spark, tmp_path):
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, create_documents_df(spark, []), [], [])
    )
    assert (
        encoded_df.columns
        == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and encoded_df.isEmpty()
    )
