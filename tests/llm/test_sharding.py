from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, source string, text string"
SOURCES = ["hot"] * 601 + ["warm"] * 250 + [None] * 100 + ["rare"] * 7 + ["single"]


def assert_balanced_and_contiguous(assignments, num_shards: int) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert (
        max(sizes[shard] for shard in range(num_shards))
        - min(sizes[shard] for shard in range(num_shards))
        <= 1
    )


@pytest.fixture
def mixture(spark):
    return spark.createDataFrame(
        [(doc_id, source, None) for doc_id, source in enumerate(SOURCES)], SCHEMA
    )


def test_each_shard_and_its_first_half_preserve_source_proportions(
    mixture, as_on_a_cluster
):
    assignments = collect_sorted_rows(
        assign_shards(mixture, 7), "shard", "slot", "source"
    )
    assert_balanced_and_contiguous([row[:2] for row in assignments], 7)
    for shard in range(7):
        sources = [
            source
            for assigned_shard, _, source in assignments
            if assigned_shard == shard
        ]
        for prefix in (sources, sources[: len(sources) // 2]):
            for source, total in Counter(SOURCES).items():
                assert (
                    abs(prefix.count(source) - total * len(prefix) / len(SOURCES)) < 2
                )


def test_order_depends_on_seed_but_not_partitioning(mixture):
    def get_ordered_ids(docs, seed):
        return [
            doc_id
            for _, _, doc_id in collect_sorted_rows(
                assign_shards(docs, 4, seed=seed), "shard", "slot", "doc_id"
            )
        ]

    baseline = get_ordered_ids(mixture, 1)
    assert (
        baseline
        == get_ordered_ids(mixture.repartition(5), 1)
        != get_ordered_ids(mixture, 2)
    )
    assert [doc_id for doc_id in baseline if doc_id < 601] != list(range(601))


def test_edge_case_and_duplicate_rows_get_unique_slots_and_are_written_intact(
    spark, tmp_path
):
    rows = [
        (i % 5 or None, "s" if i % 2 else None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, VERY_LONG_TEXT])
    ] * 2
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "source", "text") == sort_rows(
        rows
    )
    assert sorted(written_df.columns) == sorted([*docs.columns, "shard"])
    assert_balanced_and_contiguous(collect_sorted_rows(written_df, "shard", "slot"), 3)
    for shard_dir in Path(tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == sorted(slots)
    assert_balanced_and_contiguous(
        collect_sorted_rows(assign_shards(docs, 100), "shard", "slot"), 100
    )


def test_accepts_empty_corpus_and_rejects_zero_shards(spark):
    assert (
        collect_sorted_rows(assign_shards(spark.createDataFrame([], SCHEMA), 16)) == []
    )
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(spark.createDataFrame([], SCHEMA), 0)


def test_query_returns_shard_assignment_and_metadata_for_every_document(spark, sample):
    assignments = collect_sorted_rows(queries.stratified_shards(spark, sample))
    texts = sorted(read_table_rows(sample, "documents", "doc_id", "text"))
    assert [row[:4] for row in assignments] == [
        (i, len(t.encode()) + 1, zlib.crc32(t.encode()), "rows") for i, t in texts
    ]
    assert_balanced_and_contiguous(
        [row[4:6] for row in assignments], queries.NUM_SHARDS
    )
