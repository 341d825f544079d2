from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.columnar import lengths_to_offsets
from tillhouse.llm.prefix_table import PrefixTableEncoder
from tillhouse.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces

MODEL_FILE = queries.tokenizer_path(queries.SENTENCEPIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(MODEL_FILE)


@pytest.fixture(scope="module")
def encode(model):
    return model.encoder()


def apply_bpe_merges(word: str, scores: dict[str, int]) -> list[str]:
    parts = list(word)
    while pairs := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in scores
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


MERGE_SCORES = st.dictionaries(
    st.text("ab", min_size=2, max_size=5), st.integers(0, 5), max_size=25
)


@settings(max_examples=1000)
@given(MERGE_SCORES, st.text("ab", max_size=30))
def test_prefix_table_matches_bpe_with_tied_scores_and_unreachable_tokens(scores, word):
    pieces = {
        text: (token, score)
        for token, (text, score) in enumerate({"a": 0, "b": 0, **scores}.items())
    }
    assert PrefixTableEncoder(pieces, []).encode(word) == [
        pieces[part][0] for part in apply_bpe_merges(word, scores)
    ]


PIECES = st.integers(259, REFERENCE_TOKENIZER.get_piece_size() - 1).map(
    REFERENCE_TOKENIZER.id_to_piece
)
FILLERS = st.sampled_from([" ", "   ", "\n", "=", "-"])
TEXTS = st.text(max_size=30) | st.lists(PIECES | FILLERS, max_size=25).map("".join)


@settings(max_examples=1000)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_reference_tokenizer(encode, texts):
    ids, offsets = encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


def test_encoding_repeated_characters_matches_reference_tokenizer(encode):
    texts = [
        character * length + suffix
        for character in " =a"
        for length in range(70)
        for suffix in ("", "b")
    ]
    assert encode(pa.array(texts))[0].tolist() == [
        token for text in texts for token in REFERENCE_TOKENIZER.encode(text)
    ]


# Control IDs, spaces, and the bytes of "é" and "€", to cover both valid and invalid UTF-8 sequences.
EDGE_CASE_IDS = [
    0,
    1,
    2,
    *map(
        REFERENCE_TOKENIZER.piece_to_id,
        ["▁", "▁▁", "▁a", *(f"<0x{byte:02X}>" for byte in "é€ ".encode())],
    ),
]
IDS = (
    st.sampled_from(EDGE_CASE_IDS)
    | st.integers(0, 300)
    | st.integers(0, REFERENCE_TOKENIZER.get_piece_size() - 1)
)


@settings(max_examples=1000)
@given(st.lists(st.lists(IDS, max_size=8), min_size=1, max_size=3))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(model, sequences):
    ids = np.array([token for sequence in sequences for token in sequence], np.int32)
    decoded = model.decode(
        ids, lengths_to_offsets([len(sequence) for sequence in sequences])
    )
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(sequence) for sequence in sequences
    ]


def test_decode_rejects_out_of_vocabulary_id(model):
    with pytest.raises(ValueError, match="vocabulary"):
        model.decode(np.array([32_000], np.int32), np.array([0, 1]))


def test_edge_case_documents_round_trip_without_shuffle(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, VERY_LONG_TEXT, "語" * 50_000]),
        (1, ""),
        (None, "no id"),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or "")) for doc_id, text in rows
    ]
    assert collect_sorted_rows(encoded_df) == sort_rows(expected)
    assert collect_sorted_rows(decode_pieces(encoded_df, model)) == sort_rows(
        (i, REFERENCE_TOKENIZER.decode(ids)) for i, ids in expected
    )
    assert "Exchange" not in get_executed_plan(
        encode_pieces(create_documents_df(spark, rows[:3]), model)
    )


def test_null_ids_and_empty_tables_decode_to_empty_output(spark, model):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None]), (3, [])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(decode_pieces(encoded_df, model)) == [
        (1, ""),
        (2, ""),
        (3, ""),
    ]
    assert (
        collect_sorted_rows(
            decode_pieces(encode_pieces(create_documents_df(spark, []), model), model)
        )
        == []
    )


def test_query_matches_reference_tokenizer(spark, sample):
    def build_expected_row(doc_id, text):
        ids = REFERENCE_TOKENIZER.encode(text)
        hashes = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        )
        return doc_id, len(ids), *hashes

    expected = [
        build_expected_row(*row)
        for row in read_table_rows(sample, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(queries.sentence_pieces(spark, sample)) == sorted(
        expected
    )
