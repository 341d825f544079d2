"""Document quality scoring with a line-level conditional random field (CRF).

Each line is labelled good or bad based on its own features and the features and labels of its two neighbours.
A document's score is the expected fraction of its bytes in good lines. The features capture only
surface properties, such as symbols, capitalization and repetition, so they generalize across languages.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, replace, xxhash64

from tillhouse.llm import columnar
from tillhouse.llm.columnar import (
    Lines,
    Words,
    map_texts,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
)
from tillhouse.llm.crf import ChainCrf
from tillhouse.llm.rows import bounded_sample, text_or_empty
from tillhouse.runtime import materialize

QUALITY_THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 5_000
MAX_TRAINING_LINES = 100_000

# Line features include the fraction of bytes in each class, plus a catch-all class (lowercase and non-ASCII).
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    columnar.WHITE_SPACE,
    b".,",
    b"!?",
    b"\"'()-:;",
    b"#$%&*+/<=>@[\\]^_`{}~",
    b"|",
)
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_SHORT_WORD, _LONG_WORD = 3, 24
_REGULARIZATION = 0.1

# A line's features use about as much memory as processing this many bytes of text.
_BYTES_PER_LINE = 32


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> ChainCrf:
    """Train the CRF on documents whose ``quality`` is 0 or 1 in ``labels``; other labels are ignored.

    Samples at most ``max_documents`` whole documents and ``max_lines`` lines in total, skipping
    documents longer than a tenth of ``max_lines``. Lines inherit their document's label. Documents
    are concatenated in pairs so that the model sees transitions between good and bad lines. Duplicate
    ids are resolved by keeping the lexicographically greatest text. Without training data, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        features = extract_line_features(lines.data, lines.offsets).astype(np.float32)
        vectors = columnar.to_list_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )
        return columnar.to_list_array(vectors, lines.first)

    sample = _sample_training_documents(docs, labels, max_documents, max_lines)
    features = map_texts(extract_features, "text", "array<array<float>>")
    return _fit(
        sample.select("lot", "quality", features.alias("lines"))
        .toArrow()
        .sort_by("lot")
    )


def _sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> DataFrame:
    """Sample labelled documents within both limits, each with its ``quality`` and a hash sort key ``lot``."""
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(
        matched_labels, xxhash64("doc_id", "quality"), max_documents
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "quality").agg(
        F.max("text").alias("text")
    )

    n_lines = (
        octet_length(text_or_empty())
        - octet_length(replace(text_or_empty(), lit("\n")))
        + 1
    )
    with_counts = deduplicated.withColumns(
        {"lot": xxhash64("text", "doc_id", "quality"), "n_lines": n_lines}
    )
    candidates = materialize(with_counts.filter(col("n_lines") <= max_lines // 10))
    line_counts = candidates.select("lot", "n_lines").toArrow().sort_by("lot")
    over_limit_keys = line_counts["lot"].to_numpy()[
        np.cumsum(line_counts["n_lines"].to_numpy()) > max_lines
    ]
    return (
        candidates.filter(col("lot") < int(over_limit_keys[0]))
        if len(over_limit_keys)
        else candidates
    )


def _fit(examples: pa.Table) -> ChainCrf:
    n_features = extract_line_features(
        *columnar.to_byte_buffers(pa.array(["\n"]))
    ).shape[1]
    if not len(examples):
        return ChainCrf(np.zeros((n_features, 3)), np.zeros((2, 2)))
    lines = examples["lines"].combine_chunks()
    line_counts = lines.value_lengths().to_numpy()
    features = (
        lines.flatten().flatten().to_numpy().reshape(-1, n_features).astype(np.float64)
    )
    chain_offsets = np.append(lengths_to_offsets(line_counts)[:-1:2], len(features))
    return ChainCrf.fit(
        features,
        chain_offsets,
        np.repeat(examples["quality"].to_numpy(), line_counts),
        _REGULARIZATION,
    )


def extract_line_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row per line, with each feature both raw and scaled by log length, as long lines carry more signal."""
    lengths = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bin_ids = np.repeat(
        np.arange(len(lengths)) * n_classes, lengths
    ) + columnar.translate_bytes(data, _BYTE_TO_CLASS)
    byte_ratios = (
        np.bincount(bin_ids, minlength=len(lengths) * n_classes).reshape(-1, n_classes)
        / lengths[:, None]
    )

    words = Words(columnar.to_binary_array(data, offsets), columnar.WHITE_SPACE)
    hashes = words.hashes()
    word_lengths = np.diff(words.offsets) - 1
    word_flags = (
        word_lengths <= _SHORT_WORD,
        word_lengths >= _LONG_WORD,
        (hashes == np.roll(hashes, -1)) & (words.remaining() > 1),
        _flag_duplicates(hashes, words.first),
    )
    word_counts = np.column_stack([run_sums(flag, words.first) for flag in word_flags])
    word_ratios = word_counts / np.maximum(words.counts, 1)[:, None]

    last_byte = np.append(words.data, 0)[
        np.maximum(words.offsets[words.first[1:]] - 2, 0)
    ]
    ends_sentence = np.isin(last_byte, list(b'.!?"')) & (words.counts > 0)
    features = np.column_stack(
        [
            np.sqrt(byte_ratios),
            np.sqrt(word_ratios),
            ends_sentence,
            np.ones(len(lengths)),
        ]
    )
    return np.hstack([features, features * (np.log(lengths)[:, None] / 4)])


def _flag_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return flags whose sum over each run is its duplicate count. Flags within a run are not in input order."""
    keys = np.sort(
        offsets_to_run_ids(offsets).astype(np.uint64) << np.uint64(32)
        | hashes >> np.uint64(32)
    )
    return np.append(False, keys[1:] == keys[:-1])[: len(keys)]


def _predict_line_probabilities(model: ChainCrf, lines: Lines) -> np.ndarray:
    """Predict the probability that each line is good, computing features in batches bounded by bytes and lines."""
    slices = columnar.iter_bounded_slices(
        lines.offsets + _BYTES_PER_LINE * np.arange(len(lines.offsets))
    )
    batches = (
        extract_line_features(*columnar.slice_runs(lines.data, lines.offsets, chunk))
        for chunk in slices
    )
    return model.marginals(batches, lines.first)


def quality_score(model: ChainCrf, text: Column | str = "text") -> Column:
    """Return the length-weighted mean probability that a line is good. Null or empty text counts as one empty line."""

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        lengths = np.diff(lines.offsets)
        good_bytes = run_sums(
            _predict_line_probabilities(model, lines) * lengths, lines.first, np.float64
        )
        return pa.array((good_bytes / run_sums(lengths, lines.first)).clip(0, 1))

    return map_texts(score_batch, text, "double")


def line_scores(model: ChainCrf, text: Column | str = "text") -> Column:
    """Return the probability that each line is good, for explaining a score or filtering out bad lines."""

    def score_batch(texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        return columnar.to_list_array(
            _predict_line_probabilities(model, lines), lines.first
        )

    return map_texts(score_batch, text, "array<double>")


def drop_low_quality(
    docs: DataFrame, model: ChainCrf, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, including duplicates. Requires no shuffle."""
    return docs.filter(quality_score(model) >= threshold)
