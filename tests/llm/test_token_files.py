from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.bit_packing import min_bit_width, byte_range, pack, unpack
from tillhouse.llm.text_encoder import TextEncoder
from tillhouse.llm.token_files import (
    read_token_files,
    read_token_index,
    write_token_files,
)

WORD_TOKENIZER_PATH = queries.tokenizer_path(queries.WORD_TOKENIZER)
BYTE_TOKENIZER_PATH = queries.tokenizer_path("byte_bpe_50k.json")


def encode_with_reference(
    tokenizer_file: str, texts, eos_id: int = 1
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


@given(st.integers(1, 32), st.data())
def test_any_slice_of_packed_values_can_be_unpacked_independently(bits, data):
    values = data.draw(st.lists(st.integers(0, 2**bits - 1), min_size=1, max_size=40))
    start = data.draw(st.integers(0, len(values) - 1))
    count = data.draw(st.integers(0, len(values) - start))
    block = pack(np.array(values, np.uint32), bits)
    assert int.from_bytes(block, "little") == sum(
        value << bits * index for index, value in enumerate(values)
    )
    offset, size = byte_range(start, count, bits)
    assert (
        unpack(block[offset : offset + size], start, count, bits).tolist()
        == values[start : start + count]
    )


def test_bit_width_is_minimal_and_pack_rejects_overflow():
    assert [
        min_bit_width(size) for size in (1, 2, 3, 32_000, 32_768, 32_769, 49_408)
    ] == [1, 1, 2, 15, 15, 16, 16]
    with pytest.raises(ValueError, match="do not fit"):
        pack(np.array([8]), 3)


@pytest.fixture(scope="module")
def by_word() -> TextEncoder:
    return TextEncoder(
        Path(WORD_TOKENIZER_PATH).read_text(encoding="utf-8"), by_word=True
    )


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(WORD_TOKENIZER_PATH)


FRAGMENTS = st.sampled_from(
    [*"aAJsté.,!?;:'1 \t\n\x0b\x1ć̌ Σİ<|>", "'s", "'LL", "the", "<|endoftext|>"]
)


@settings(max_examples=500)
@given(
    st.lists(
        st.text(max_size=20) | st.lists(FRAGMENTS, max_size=15).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_by_word_matches_full_text_encoding(by_word, library, texts):
    ids, offsets = by_word.encode(pa.array(texts))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encoding_by_word_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="by_word=False"):
        TextEncoder(Path(BYTE_TOKENIZER_PATH).read_text(encoding="utf-8"), by_word=True)


@pytest.mark.parametrize(
    ("tokenizer", "end_id", "bits"),
    [(WORD_TOKENIZER_PATH, 1, 16), (BYTE_TOKENIZER_PATH, 70_000, 17)],
    ids=["words", "bytes"],
)
def test_token_files_round_trip_all_documents_in_order(
    spark, tmp_path, as_on_a_cluster, tokenizer, end_id, bits
):
    numbered_rows = [
        (10 * index - 50, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, VERY_LONG_TEXT, "last"])
    ]
    rows = [
        (None, "no id"),
        *numbered_rows,
        (2**40, "tie a"),
        (2**40, "tie b"),
        (2**40, "tie b"),
    ]
    folder = str(tmp_path / "token ids")
    docs = with_conflicting_columns(create_documents_df(spark, rows[::-1]))
    write_token_files(
        docs, folder, tokenizer, end_id, by_word=tokenizer == WORD_TOKENIZER_PATH
    )

    ids = encode_with_reference(tokenizer, [text for _, text in rows], end_id)
    expected = list(
        zip(
            accumulate(map(len, ids), initial=0),
            (doc_id for doc_id, _ in rows),
            ids,
            strict=False,
        )
    )
    index_df = read_token_index(spark, folder)
    assert (
        collect_sorted_rows(
            read_token_files(index_df, folder), "start", "doc_id", "ids"
        )
        == expected
    )
    subset_df = read_token_files(index_df.filter("doc_id IN (10, 30, 120)"), folder)
    assert collect_sorted_rows(subset_df, "start", "doc_id", "ids") == [
        row for row in expected if row[1] in (10, 30, 120)
    ]

    files = list(Path(folder, "data").iterdir())
    padding = sum(file.stat().st_size for file in files) - sum(map(len, ids)) * bits / 8
    assert len(files) > 1 and 0 <= padding < bits * len(rows)


def test_ignores_orphan_file_and_detects_truncated_file(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(
        create_documents_df(spark, [(1, "some words to store")]),
        folder,
        WORD_TOKENIZER_PATH,
        1,
    )
    (data_file,) = Path(folder, "data").iterdir()
    data_file.with_name("000000-lost.bin").write_bytes(b"half a block")
    assert read_token_files(read_token_index(spark, folder), folder).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), folder, WORD_TOKENIZER_PATH, 1
        )
    data_file.write_bytes(data_file.read_bytes()[:3])
    with pytest.raises(Exception, match="shorter than its index"):
        read_token_files(read_token_index(spark, folder), folder).collect()


def test_empty_corpus_round_trips_to_empty_result(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(create_documents_df(spark, []), folder, WORD_TOKENIZER_PATH, 1)
    assert (
        collect_sorted_rows(read_token_files(read_token_index(spark, folder), folder))
        == []
    )


def test_query_matches_reference_tokenizer(spark, sample):
    rows = sorted(read_table_rows(sample, "documents", "doc_id", "text"))
    ids = encode_with_reference(WORD_TOKENIZER_PATH, [text for _, text in rows])
    starts = accumulate(map(len, ids), initial=0)
    assert collect_sorted_rows(queries.token_files(spark, sample)) == [
        (
            doc_id,
            start,
            len(doc_tokens),
            zlib.crc32(np.array(doc_tokens, "<u4").tobytes()),
        )
        for (doc_id, _), start, doc_tokens in zip(rows, starts, ids, strict=False)
    ]
