"""Tests for the task-local array helpers, the optimizer, and distributed sampling and ranking."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, least, lit, xxhash64

from tests.llm import plain
from tests.support import collect_sorted_rows
from tillhouse.llm import columnar
from tillhouse.llm.optimize import minimize
from tillhouse.llm.rows import bounded_sample, add_group_rank

TEXTS = st.lists(
    st.none() | st.text("aAbé日 \n.,\x00", max_size=30), min_size=1, max_size=8
)


@given(TEXTS)
def test_words_match_reference_and_hash_consistently(texts):
    words = columnar.Words(
        pa.array(["cut off", *texts], pa.string())[1:], columnar.NOT_ALPHANUMERIC
    )
    positions = np.arange(words.first[-1])
    tokens = words.phrases(positions, positions + 1).to_pylist()
    assert [tuple(tokens[a:b]) for a, b in pairwise(words.first)] == [
        plain.split_words(text) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_shingle_hash_is_independent_of_position():
    words = columnar.Words(
        pa.array(["a b c", "x " * 5000 + "A  b,c", "b a c"]), columnar.NOT_ALPHANUMERIC
    )
    ngram_hashes = columnar.hash_ngrams(words.hashes(), 3)
    assert ngram_hashes[0] == ngram_hashes[5003] != ngram_hashes[5006]


@given(TEXTS)
def test_lines_match_newline_split(texts):
    lines = columnar.Lines(pa.array(texts, pa.string()))
    decoded = [
        line.decode()[:-1]
        for line in columnar.to_binary_array(lines.data, lines.offsets).to_pylist()
    ]
    assert [decoded[a:b] for a, b in pairwise(lines.first)] == [
        (text or "").split("\n") for text in texts
    ]


@given(st.lists(st.integers(0, 30), max_size=20))
def test_bounded_slices_cover_input_and_only_singletons_exceed_limit(lengths):
    slices = list(
        columnar.iter_bounded_slices(columnar.lengths_to_offsets(lengths), 20)
    )
    assert [length for batch in slices for length in lengths[batch]] == lengths
    assert all(
        sum(lengths[batch]) <= 20 or len(lengths[batch]) == 1 for batch in slices
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 10_000.0])
    target = np.array([3.0, -2.0, 0.5])
    solution = minimize(
        lambda x: (scales @ (x - target) ** 2, 2 * scales * (x - target)),
        np.zeros(3),
        tolerance=1e-12,
    )
    assert np.allclose(solution, target, atol=1e-4)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(
            bounded_sample(spark.range(0, 9000, 1, num_partitions), xxhash64("id"), 50)
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert bounded_sample(spark.range(9), xxhash64("id"), 50).count() == 9


def test_group_ranks_are_contiguous_across_partitions(spark, as_on_a_cluster):
    df = spark.range(3000).withColumn("group", least(col("id") % 10, lit(2)))
    actual = collect_sorted_rows(
        add_group_rank(df, ["group"], ["id"]), "group", "id", "rank", "total"
    )
    ids_by_group = {
        group: [id for id in range(3000) if min(id % 10, 2) == group]
        for group in range(3)
    }
    assert actual == [
        (group, id, rank, len(ids))
        for group, ids in ids_by_group.items()
        for rank, id in enumerate(ids)
    ]
