from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.golay import GolayDecoder, syndrome
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_similar_pairs,
    find_near_duplicates,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def test_nearby_returns_all_codewords_within_four_bits_nearest_first():
    messages = np.arange(4096) << 11
    codewords = (messages | syndrome(messages)).tolist()
    assert min(word.bit_count() for word in codewords[1:]) == 7
    words = np.random.default_rng(0).integers(1 << 23, size=200)
    indices, offsets = GolayDecoder().nearby(words)
    for word, neighbors in zip(
        words.tolist(), np.split(indices, offsets[1:-1]), strict=True
    ):
        distances = [(word ^ codeword).bit_count() for codeword in codewords]
        assert sorted(neighbors) == [
            index for index, distance in enumerate(distances) if distance <= 4
        ]
        assert distances[neighbors[0]] <= 3


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_simhash(spark, size):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a b c d",
                "a b a b a b",
                VERY_LONG_TEXT if size == 3 else prose(2, 50),
            ]
        )
    )
    fingerprints_df = create_documents_df(spark, rows).select(
        "doc_id", fingerprint("text", size)
    )
    assert collect_sorted_rows(fingerprints_df) == [
        (doc_id, signed(plain.simhash(text, size))) for doc_id, text in rows
    ]


def test_finds_all_neighbors_within_hamming_distance_two(spark):
    base = 0x9F3B_0C51_77E2_A4D8
    neighbors = {
        base ^ sum(1 << bit for bit in bits)
        for count in (1, 2)
        for bits in combinations(range(64), count)
    }
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in {base, *neighbors}], "fingerprint long"
    )
    pairs_df = find_similar_pairs(fingerprints_df, 2).filter(
        f"{signed(base)} IN (a, b)"
    )
    assert {a ^ b ^ signed(base) for a, b in collect_sorted_rows(pairs_df)} == set(
        map(signed, neighbors)
    )


@pytest.mark.parametrize("crowded_key", [64, 1])
@pytest.mark.parametrize("max_distance", range(4))
def test_similar_pairs_match_brute_force(
    spark, as_on_a_cluster, max_distance, crowded_key
):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(values) < 900:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    expected = {
        tuple(sorted(map(signed, pair)))
        for pair in combinations(set(values), 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    }
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in set(values)], "fingerprint long"
    )
    assert (
        set(
            collect_sorted_rows(
                find_similar_pairs(fingerprints_df, max_distance, crowded_key)
            )
        )
        == expected
    )


def test_handles_hot_key_without_all_pairs_comparison(spark, as_on_a_cluster):
    # These fingerprints differ only in their first segment, so they all share a join key (20 billion candidate pairs).
    is_present = np.random.default_rng(0).random(1 << 22) < 0.05
    values = np.flatnonzero(is_present)
    flip_masks = (
        sum(1 << bit for bit in bits)
        for count in (1, 2)
        for bits in combinations(range(22), count)
    )
    expected = sum(is_present[values ^ mask].sum() for mask in flip_masks) // 2
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    assert find_similar_pairs(fingerprints_df, 2).distinct().count() == expected


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="0 to 3"):
        find_similar_pairs(spark.range(1).toDF("fingerprint"), 4)


def test_clusters_near_duplicates_and_keeps_one_row_per_component(
    spark, as_on_a_cluster
):
    words = prose(3, 1500).split()
    edited_texts = [
        " ".join([*words[:pos], "changed", *words[pos + 3 :]])
        for pos in range(0, 1500, 25)
    ]
    rows = list(
        enumerate(
            [
                *edited_texts,
                *(prose(seed, 80) for seed in range(4, 30)),
                *["one common page"] * 40,
            ]
        )
    )
    component_ids = plain.cluster_fingerprints(
        {doc_id: plain.simhash(text) for doc_id, text in rows}
    )
    assert len(set(component_ids.values())) < len(
        {plain.simhash(text) for _, text in rows}
    )
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assert collect_sorted_rows(
        find_near_duplicates(docs), "doc_id", "component_id"
    ) == sorted(component_ids.items())
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter(docs.doc_id.isin(*component_ids.values()))
    )


def test_handles_blank_texts_null_ids_and_duplicate_rows(spark):
    rows = [
        (5, None),
        (4, " "),
        (None, ""),
        (7, "twice"),
        (7, "twice"),
        (7, "other"),
        (None, "no id"),
        (None, "NO ID"),
    ]
    docs = create_documents_df(spark, rows)
    expected = [
        (5, 4, 3),
        (4, 4, 3),
        (None, 4, 3),
        (7, 7, 2),
        (7, 7, 2),
        (7, 7, 1),
        (None, None, 2),
        (None, None, 2),
    ]
    assert collect_sorted_rows(
        find_near_duplicates(docs), "doc_id", "component_id", "group_size"
    ) == sort_rows(expected)
    deduplicated = [
        (doc_id, text.lower())
        for doc_id, text in collect_sorted_rows(drop_near_duplicates(docs))
    ]
    assert deduplicated == [(None, "no id"), (4, " "), (7, "other"), (7, "twice")]


def test_empty_corpus_has_no_components(spark):
    assert (
        collect_sorted_rows(find_near_duplicates(create_documents_df(spark, [])))
        == collect_sorted_rows(drop_near_duplicates(create_documents_df(spark, [])))
        == []
    )


def test_query_matches_brute_force(spark, sample):
    fingerprints = {
        doc_id: plain.simhash(text)
        for doc_id, text in read_table_rows(sample, "documents", "doc_id", "text")
    }
    component_ids = plain.cluster_fingerprints(fingerprints)
    actual = collect_sorted_rows(
        queries.simhash_components(spark, sample),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
