from __future__ import annotations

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
from tillhouse.llm import queries
from tillhouse.llm.exact_dedup import (
    _flag_duplicate_candidates,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tillhouse.operators.sieve import BLOOM_SLOTS

pytestmark = pytest.mark.usefixtures("without_python")

SHARED_PREFIX = prose(1, 100)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("one two", "ONE TWO", "École", "école"),
    *(
        SHARED_PREFIX + " ends so",
        SHARED_PREFIX + " ENDS SO",
        SHARED_PREFIX + " ends no",
    ),
    *(VERY_LONG_TEXT + "a", VERY_LONG_TEXT + "A", VERY_LONG_TEXT + "b"),
    *["a very common page"] * 40,
]


def compute_expected_groups(rows) -> list[tuple]:
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(plain.lower_ascii(text), []).append(doc_id)
    max_ids = {
        text: max((i for i in ids if i is not None), default=None)
        for text, ids in groups.items()
    }
    return sort_rows(
        (i, max_ids[text], len(ids), i == max_ids[text])
        for text, ids in groups.items()
        for i in ids
    )


def test_query_matches_definition(spark, sample):
    assert assert_matches_definition(spark, queries.exact_dedup, sample) > 0


@pytest.mark.parametrize("sieve_slots", [BLOOM_SLOTS, 1])
def test_groups_by_full_text_regardless_of_bloom_filter_saturation(
    spark, as_on_a_cluster, sieve_slots
):
    rows = [
        *enumerate(TEXTS),
        (3, TEXTS[3]),
        (5, "another text under a used id"),
        (None, "one two"),
        (None, "no id"),
    ]
    result_df = find_exact_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows)),
        sieve_slots=sieve_slots,
    )
    assert collect_sorted_rows(result_df) == compute_expected_groups(rows)


def test_only_texts_with_same_length_and_prefix_are_duplicate_candidates(spark):
    docs = create_documents_df(
        spark,
        enumerate(
            ["alone in its length", "abcd", "wxyz", "same start 1", "Same Start 2"]
        ),
    )
    assert collect_sorted_rows(
        _flag_duplicate_candidates(docs, 8, BLOOM_SLOTS).filter("caught"), "row.doc_id"
    ) == [(3,), (4,)]


def test_deduplication_keeps_one_complete_row_per_text(spark):
    rows = [
        (1, "A"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (3, None),
        (4, ""),
        (None, "b"),
        (None, "B"),
        (5, "c"),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    lowercased_rows = [
        (doc_id, text.lower())
        for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ]
    assert lowercased_rows == [(None, "b"), (2, "a"), (4, ""), (5, "c")]
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        drop_exact_duplicates(docs.repartition(3))
    )


def test_empty_corpus_has_no_duplicate_groups(spark):
    assert (
        collect_sorted_rows(find_exact_duplicates(create_documents_df(spark, [])))
        == collect_sorted_rows(drop_exact_duplicates(create_documents_df(spark, [])))
        == []
    )
