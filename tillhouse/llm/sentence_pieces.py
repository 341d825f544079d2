"""SentencePiece encoding and decoding, with the same results as the ``sentencepiece`` library.

The library is used only to load and validate the model. Tasks split texts at boundaries that no piece can
span and encode each distinct segment once with a :class:`PrefixTableEncoder`. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, col
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.columnar import (
    SPACE,
    to_binary_array,
    iter_bounded_slices,
    to_byte_buffers,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)
from tillhouse.llm.prefix_table import PrefixTableEncoder
from tillhouse.llm.word_cache import WordCache, create_worker_cache

_WORD_CACHE_SIZE = 250_000
_SPACE_MARKER = "\u2581"
_PROBE_TEXT = "  The ﬁrst Ｗord,\tthen   thereabouts:\n naïve e\u0301 ½ \U0001f9ff\x01 "


class PieceModel:
    """A SentencePiece BPE model with byte fallback that normalizes only spaces. Other models raise ``ValueError``."""

    def __init__(self, model_file: str) -> None:
        processor = SentencePieceProcessor(model_file=model_file)
        tokens = range(processor.get_piece_size())
        self._is_byte = np.array([processor.is_byte(token) for token in tokens])
        self._is_control = np.array([processor.is_control(token) for token in tokens])
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._pieces = {
            processor.id_to_piece(token).replace(_SPACE_MARKER, " "): (
                token,
                processor.get_score(token),
            )
            for token in tokens
            if not (
                self._is_byte[token]
                or self._is_control[token]
                or processor.is_unknown(token)
            )
        }
        self._joinable = self._joinable_bytes()
        self._surfaces = self._surface_table(processor)
        ids, offsets = self.encoder()(pa.array([_PROBE_TEXT]))
        if (
            not self._is_byte[self._byte_ids].all()
            or not set("".join(self._pieces)) <= self._pieces.keys()
            or ids.tolist() != processor.encode(_PROBE_TEXT)
            or self.decode(ids, offsets)[0].as_py() != processor.decode(ids.tolist())
        ):
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback and identity normalization"
            )

    def _joinable_bytes(self) -> np.ndarray:
        """Build a lookup table of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for first, second in {
            pair for text in self._pieces for pair in pairwise(text.encode())
        }:
            joinable[first, second] = True
        return joinable.ravel()

    def _surface_table(self, processor: SentencePieceProcessor) -> pa.Array:
        """Build a lookup table of each id's decoded bytes, followed by each id's start-of-text variant."""
        surfaces = [b""] * len(self._is_byte)
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, token in enumerate(self._byte_ids):
            surfaces[token] = bytes([byte])
        start_surfaces = surfaces.copy()
        for text, (token, _) in self._pieces.items():
            surfaces[token], start_surfaces[token] = (
                text.encode(),
                text.removeprefix(" ").encode(),
            )
        return pa.array(surfaces + start_surfaces, pa.large_binary())

    def encoder(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Return a function that encodes texts as token ids and offsets, caching words across calls."""
        prefix_encoder = PrefixTableEncoder(self._pieces, self._byte_ids)
        cache = WordCache(
            lambda words: map(prefix_encoder.encode, words), _WORD_CACHE_SIZE
        )
        return lambda texts: cache.encode(*self._stretches(texts))

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize texts and return their independently encodable segments and each text's first segment index."""
        data, offsets = to_byte_buffers(pc.replace_substring(texts, _SPACE_MARKER, " "))
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], SPACE)
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids delimited by ``offsets`` into a string."""
        vocab_size = len(self._is_byte)
        if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
            raise ValueError(
                f"Ids from {ids.min()} to {ids.max()} are not all in a vocabulary of {vocab_size}"
            )
        non_control_indices = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        start_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        surface_indices = ids.copy()
        surface_indices[start_indices[start_indices < offsets[1:]]] += vocab_size
        surfaces = self._surfaces.take(surface_indices)
        data, byte_offsets = to_byte_buffers(surfaces)
        if len(non_control_indices) > len(ids):
            try:
                return to_binary_array(data, byte_offsets[offsets]).cast(pa.string())
            except pa.ArrowInvalid:
                pass
        return pa.array(
            [
                self._mended(ids[start:end], surfaces[start:end])
                for start, end in pairwise(offsets)
            ],
            pa.string(),
        )

    def _mended(self, ids: np.ndarray, surfaces: pa.Array) -> str:
        """Decode ids whose byte tokens may not form valid UTF-8, replacing each invalid byte with U+FFFD."""
        runs = groupby(
            zip(self._is_byte[ids], surfaces.to_pylist(), strict=True),
            key=lambda token: token[0],
        )
        text = "".join(
            b"".join(surface for _, surface in run).decode(errors="surrogateescape")
            for _, run in runs
        )
        return re.sub("[\udc80-\udcff]", "\ufffd", text)


def encode_pieces(
    docs: DataFrame, model: PieceModel, decode_again: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, without BOS or EOS. Null or empty text yields no ids.

    If ``decode_again`` is set, also decode the ids into a ``decoded`` column in the same pass.
    """
    worker_cache = create_worker_cache(docs.sparkSession)

    def encode(texts: pa.Array) -> pa.Array:
        if not worker_cache.value:
            worker_cache.value["encoder"] = model.encoder()
        ids, offsets = worker_cache.value["encoder"](texts)
        columns = {"ids": to_list_array(ids, offsets)} | (
            {"decoded": model.decode(ids, offsets)} if decode_again else {}
        )
        return pa.record_batch(columns).to_struct_array()

    fields = "ids: array<int>, decoded: string" if decode_again else "ids: array<int>"
    encoded = docs.select(
        "doc_id", map_texts(encode, "text", f"struct<{fields}>").alias("encoded")
    )
    return encoded.select("doc_id", "encoded.*")


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its ``ids``.

    Null arrays are treated as empty and null elements are skipped. An out-of-vocabulary id raises an error.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for chunk in iter_bounded_slices(lengths_to_offsets(lengths)):
                yield model.decode(
                    batch[chunk].flatten().to_numpy(),
                    lengths_to_offsets(lengths[chunk]),
                )

    ids = array_compact(col("ids").cast("array<int>"))
    return encoded.select("doc_id", arrow_udf(decode, "string")(ids).alias("text"))
