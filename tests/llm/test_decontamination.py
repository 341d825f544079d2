from __future__ import annotations

import random
from fractions import Fraction

import pytest

from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_definition, sort_rows, collect_sorted_rows
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)

COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")
BENCHMARK_WORDS = [f"w{i}" for i in range(20)]


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def join_words(*parts) -> str:
    return " ".join(word for part in parts for word in part)


def test_query_matches_definition(spark, sample):
    assert assert_matches_definition(spark, queries.benchmark_contamination, sample) > 0


def test_edge_case_documents_and_items_match_reference(spark, as_on_a_cluster):
    items = [
        *[(1, join_words(BENCHMARK_WORDS))] * 2,
        (2, join_words(BENCHMARK_WORDS[3:16]).upper()),
        (3, "Seven little words make up this item"),
        (4, "école"),
        (None, "an item without any id"),
        *((5, None), (6, ""), (7, "?!")),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        join_words(BENCHMARK_WORDS[:12]),
        join_words(BENCHMARK_WORDS[12:]),
        ",\n".join(BENCHMARK_WORDS[2:17]).upper(),
        join_words(BENCHMARK_WORDS[:13], ["x"] * 247),
        join_words(BENCHMARK_WORDS[:13], ["x"] * 248),
        join_words(BENCHMARK_WORDS[:10], ["x"], BENCHMARK_WORDS[11:]),
        join_words(BENCHMARK_WORDS[::-1]),
        "little words make up this item",
        "SEVEN little-words make_up this item; an item without any id",
        f"{VERY_LONG_TEXT} {join_words(BENCHMARK_WORDS)}",
    ]
    rows = [
        *enumerate(texts),
        (18, texts[18]),
        (18, "clean under the same id"),
        (None, join_words(BENCHMARK_WORDS)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark = with_conflicting_columns(create_benchmark_df(spark, items))
    expected = plain.compute_contamination(rows, items)
    assert collect_sorted_rows(
        find_contamination(docs, benchmark), *COLUMNS
    ) == sort_rows(expected)
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        row for row, result in zip(rows, expected) if not result[-1]
    )


def test_small_vocabulary_texts_match_reference(spark):
    rng = random.Random(1)
    items = [
        (item_id, join_words(rng.choices("ab", k=length)))
        for item_id, length in enumerate([*range(3, 20), 40, 60])
    ]
    rows = [
        (doc_id, join_words(rng.choices("abc", [9, 9, 1], k=rng.randrange(200))))
        for doc_id in range(60)
    ]
    result_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == plain.compute_contamination(
        rows, items
    )


def test_prefix_filter_selects_only_rarest_shingle_per_window(spark):
    rule = ContaminationRule()
    docs = create_documents_df(
        spark,
        enumerate(
            [join_words(BENCHMARK_WORDS[:12])] * 30 + [join_words(BENCHMARK_WORDS[:13])]
        ),
    )
    windows = decontamination._build_windows(
        create_benchmark_df(spark, [(1, join_words(BENCHMARK_WORDS[:13]))]), rule
    )
    prefixes = decontamination._select_prefix_shingles(
        docs, decontamination._build_shingles(windows, rule), rule
    )
    assert collect_sorted_rows(prefixes, "offset", "frequency") == [(8, 1)]


def test_overlapping_spans_merge_and_lower_containment_allows_substitution(spark):
    benchmark = create_benchmark_df(spark, [(1, join_words(BENCHMARK_WORDS[:14]))])
    exact_match = join_words(
        ["x"], BENCHMARK_WORDS[:14], ["x", "x"], BENCHMARK_WORDS[:13]
    )
    edited_near_start = join_words(["w0", "x"], BENCHMARK_WORDS[2:13])
    edited_in_middle = join_words(BENCHMARK_WORDS[:6], ["x"], BENCHMARK_WORDS[7:13])
    docs = create_documents_df(
        spark, [(1, exact_match), (2, edited_near_start), (3, edited_in_middle)]
    )
    spans = [{"start": 1, "end": 15}, {"start": 17, "end": 30}]
    assert collect_sorted_rows(
        find_contamination(docs, benchmark), "doc_id", "spans"
    ) == [(1, spans), (2, []), (3, [])]
    relaxed_df = find_contamination(
        docs, benchmark, ContaminationRule(containment=Fraction(7, 9))
    )
    assert collect_sorted_rows(relaxed_df, "doc_id", "n_hit") == [
        (1, 27),
        (2, 13),
        (3, 0),
    ]


def test_empty_tables_have_no_contamination(spark):
    docs = create_documents_df(spark, [(1, prose(1, 30))])
    benchmark = create_benchmark_df(spark, [(1, join_words(BENCHMARK_WORDS))])
    assert collect_sorted_rows(
        find_contamination(docs, create_benchmark_df(spark, [])), *COLUMNS
    ) == [(1, 30, 0, [], False)]
    assert (
        collect_sorted_rows(
            find_contamination(create_documents_df(spark, []), benchmark)
        )
        == []
    )


def test_rule_rejects_window_smaller_than_shingle():
    with pytest.raises(ValueError, match="fit into a window"):
        ContaminationRule(window_words=3)
