"""Sparse word n-gram features for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tillhouse.llm.columnar import (
    NOT_ALPHANUMERIC,
    Words,
    hash_ngrams,
    offsets_to_run_ids,
)

# Unigrams carry too little signal: most words in a licence notice are common in ordinary text.
_NGRAM_SIZES = (2, 3)

# A prefilter indexed by this many hash bits rejects nearly all unknown n-grams before the binary search.
_FILTER_BITS = 20


class Vocabulary:
    """Maps the word n-grams of the given texts to integer ids."""

    def __init__(self, texts: Sequence[str]) -> None:
        self._hashes = np.unique(
            np.concatenate(
                [hashes[valid] for _, hashes, valid in _hash_ngrams(pa.array(texts))]
            )
        )
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[_top_bits(self._hashes)] = True

    def __len__(self) -> int:
        return len(self._hashes)

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ids of each text's known n-grams and the per-text offsets (CSR layout)."""
        matches = []
        for text_indices, hashes, valid in _hash_ngrams(texts):
            candidates = np.flatnonzero(self._filter.take(_top_bits(hashes)) & valid)
            ids = np.searchsorted(self._hashes, hashes[candidates]) % len(self)
            matches.append(
                (text_indices[candidates] * len(self) + ids)[
                    self._hashes[ids] == hashes[candidates]
                ]
            )
        flat_indices = np.sort(np.concatenate(matches))
        text_indices, ids = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(self)
        )
        return ids, np.searchsorted(text_indices, np.arange(len(texts) + 1))


def _hash_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each size, yield the text index, hash and validity of the n-gram starting at each word.

    An n-gram is valid if it does not run past the end of its text.
    """
    words = Words(texts, NOT_ALPHANUMERIC)
    hashes = words.hashes()
    remaining = words.remaining()
    text_indices = offsets_to_run_ids(words.first)
    return (
        (text_indices, hash_ngrams(hashes, size), remaining >= size)
        for size in _NGRAM_SIZES
    )


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
