"""Tests for the conditional random field (CRF) and quality scoring. The junk text is synthetic."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string, greatest, lit, when

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    get_executed_plan,
    sort_rows,
    collect_sorted_rows,
    get_sample_extracts_dir,
)
from tillhouse.llm import queries
from tillhouse.llm.crf import ChainCrf
from tillhouse.llm.quality import (
    _sample_training_documents,
    drop_low_quality,
    line_scores,
    quality_score,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, words: int) -> str:
    return prose(seed, words).upper().replace(" ", "!!! $$$ ")


def compute_path_probabilities(
    crf: ChainCrf, features: np.ndarray
) -> dict[tuple, float]:
    """Compute the probability of every label sequence for one chain by brute-force enumeration."""
    current_scores, scores_for_next, scores_for_previous = (features @ crf.weights).T
    emissions = (
        current_scores
        + np.append(0, scores_for_next[:-1])
        + np.append(scores_for_previous[1:], 0)
    )
    weights = {
        path: np.exp(
            emissions @ path + sum(crf.transitions[pair] for pair in pairwise(path))
        )
        for path in product((0, 1), repeat=len(features))
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=(4, 3)), rng.normal(size=(2, 2)))
    offsets = np.array([0, 1, 3, 10, 19, 20])
    features = rng.normal(size=(20, 4))
    chains = (
        compute_path_probabilities(crf, features[a:b]) for a, b in pairwise(offsets)
    )
    expected = np.concatenate(
        [sum(np.array(path) * p for path, p in chain.items()) for chain in chains]
    )
    assert np.allclose(crf.marginals(np.split(features, [5, 6]), offsets), expected)


def test_fit_converges_to_local_optimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(60, 2))
    offsets = np.arange(0, 61, 4)
    labels = (
        features[:, 0] + np.roll(features[:, 1], 1) + rng.normal(size=60) > 0
    ).astype(int)

    def compute_loss(crf: ChainCrf) -> float:
        likelihoods = [
            compute_path_probabilities(crf, features[a:b])[tuple(labels[a:b])]
            for a, b in pairwise(offsets)
        ]
        return (
            -np.log(likelihoods).sum()
            + ((crf.weights**2).sum() + (crf.transitions**2).sum()) / 2
        )

    fitted = ChainCrf.fit(features, offsets, labels, penalty=1.0)
    for delta in [*np.eye(10) / 20, *-np.eye(10) / 20]:
        perturbed = ChainCrf(
            fitted.weights + delta[4:].reshape(2, 3),
            fitted.transitions + delta[:4].reshape(2, 2),
        )
        assert compute_loss(fitted) < compute_loss(perturbed)


@pytest.fixture(scope="module")
def model(spark) -> ChainCrf:
    rows = [
        (seed, (junk if seed % 3 == 0 else prose)(seed, 10 + seed))
        for seed in range(150)
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(150)] + [
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
        (4, 1),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*rows, rows[5], (None, "no id"), (7, None), (8, "\n" * 200_000)]
        )
    )
    return train_quality_model(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA).withColumn("text", lit("extra")),
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    good, bad = prose(500, 300), junk(501, 60)
    scored_df = create_documents_df(spark, [(1, f"{good}\n{bad}")]).select(
        quality_score(model), line_scores(model)
    )
    ((score, line_probs),) = collect_sorted_rows(scored_df)
    expected = [True] * len(good.splitlines()) + [False] * len(bad.splitlines())
    assert (
        sum(
            (prob > 0.5) != is_good
            for prob, is_good in zip(line_probs, expected, strict=True)
        )
        <= 1
    )
    assert score == pytest.approx(
        np.average(
            line_probs, weights=[len(line) + 1 for line in f"{good}\n{bad}".split("\n")]
        )
    )


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    texts = [*EDGE_CASE_TEXTS, "Short.\n" * 100_000]
    scores = [
        score
        for _, score in collect_sorted_rows(
            create_documents_df(spark, enumerate(texts)).select(
                "doc_id", quality_score(model)
            )
        )
    ]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1])


def test_filter_preserves_clean_rows_and_schema_without_shuffle(spark, model):
    clean = [
        (1, prose(600, 40)),
        (1, prose(600, 40)),
        (None, prose(601, 12)),
        (2, VERY_LONG_TEXT),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*clean, (3, junk(602, 40)), (4, prose(603, 50) + junk(604, 9000))]
        )
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes and collect_sorted_rows(
        filtered_df, "doc_id", "text"
    ) == sort_rows(clean)
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_score_is_one_half_without_training_data(spark):
    docs = create_documents_df(spark, [(1, "Some words.\nMore words.")])
    untrained = train_quality_model(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(docs.select(quality_score(untrained))) == [(0.5,)]
    assert (
        collect_sorted_rows(drop_low_quality(create_documents_df(spark, []), untrained))
        == []
    )
    assert not train_quality_model(
        docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA), max_lines=1
    ).weights.any()


def test_training_sample_respects_limits_and_has_unique_ids_under_key_skew(
    spark, as_on_a_cluster
):
    skewed_df = spark.range(3000).select(
        greatest(col("id") - 2900, lit(0)).alias("doc_id"), "id"
    )
    docs = skewed_df.withColumn(
        "text", format_string("Row %d.\nIts second line.", "id")
    )
    labels = skewed_df.withColumn("quality", lit(1))
    for max_documents, max_lines, expected in (
        (500, 10_000, 100),
        (40, 10_000, 40),
        (500, 61, 30),
    ):
        ids = collect_sorted_rows(
            _sample_training_documents(docs, labels, max_documents, max_lines), "doc_id"
        )
        assert len(ids) == len(set(ids)) == expected


def test_held_out_labels_are_predicted(spark):
    folder = get_sample_extracts_dir("sf0.1")
    scored_df = queries.quality_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    pairs = collect_sorted_rows(scored_df.filter("held_out"), "quality", "predicted")
    for label in (0, 1):
        assert (
            pairs.count((label, label))
            >= 0.98 * sum(quality == label for quality, _ in pairs)
            > 50
        )


def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, sample, tmp_path
):
    docs, labels = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    docs.withColumns({"lang": lit("xx"), "source": lit("xx")}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped = when(queries.held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    original, altered = (
        collect_sorted_rows(queries.quality_scores(spark, f), "doc_id", "score")
        for f in (sample, str(tmp_path))
    )
    assert np.allclose(original, altered)
