"""Token id caching, so each distinct word is encoded once per worker instead of once per occurrence."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillhouse.llm.columnar import to_byte_buffers

_MAX_WORD_LENGTH = 32


def create_worker_cache(spark: SparkSession) -> Broadcast:
    """Broadcast an empty dictionary. Each Python worker keeps its own copy across the tasks of a job."""
    return spark.sparkContext.broadcast({})


class WordCache:
    """Caches token ids for the first words seen, without eviction, since frequent words appear early.

    Each entry takes about 150 bytes. Long words, and any beyond ``max_words``, are re-encoded in every batch.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[Sequence[int]]], max_words: int
    ) -> None:
        self._encode = encode
        self._most_words = max_words
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, words: pa.Array, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``words`` and their offsets per text; ``text_offsets`` groups words into texts."""
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, unique_words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        new_ids = self._encode(
            [unique_words[index].decode(errors="replace") for index in cache_misses]
        )
        for index, ids in zip(cache_misses, new_ids, strict=True):
            encoded[index] = array("i", ids).tobytes()
            if (
                len(self._known) < self._most_words
                and len(unique_words[index]) <= _MAX_WORD_LENGTH
            ):
                self._known[unique_words[index]] = encoded[index]
        data, offsets = to_byte_buffers(
            pa.array(encoded, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view(np.int32), offsets[text_offsets] // 4
