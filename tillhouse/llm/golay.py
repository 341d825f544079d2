"""Binary Golay decoding, used as a locality-sensitive hash that tolerates a single-bit error.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. A word that differs by one bit therefore decodes to a codeword within distance 4 of the
original word, and at most six codewords are that close. So a word's *nearest* codeword is always
among the few *nearby* codewords of each of its one-bit neighbours.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from tillhouse.llm.columnar import lengths_to_offsets, run_indices

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


class GolayDecoder:
    """Syndrome lookup table of all error patterns of up to four bits, lowest Hamming weight first."""

    def __init__(self) -> None:
        error_positions = (
            bits
            for weight in range(5)
            for bits in combinations(range(WORD_BITS), weight)
        )
        errors = np.array(
            [sum(1 << bit for bit in bits) for bits in error_positions], np.int32
        )
        syndromes = syndrome(errors)
        self._errors = errors[np.argsort(syndromes, kind="stable")]
        self._offsets = lengths_to_offsets(np.bincount(syndromes))

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the codewords within distance 4 of each word, nearest first, and per-word offsets."""
        syndromes = syndrome(words)
        counts = np.diff(self._offsets)[syndromes]
        codewords = (
            np.repeat(words, counts)
            ^ self._errors[run_indices(self._offsets[syndromes], counts)]
        )
        return codewords >> _CHECK_BITS, lengths_to_offsets(counts)


def syndrome(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words
