"""Tokenization of Arrow text batches with the ``tokenizers`` library."""

from __future__ import annotations

import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.columnar import (
    to_binary_array,
    to_byte_buffers,
    is_one_of,
    lengths_to_offsets,
)
from tillhouse.llm.word_cache import WordCache

_WORD_CACHE_SIZE = 690_000
_PROBE_TEXT = (
    " Two  words,\tand\r\nmore: it's 3.5 (or so)...  Naïve!? camelCase ΟΔΟΣ Улица \n"
)

# The Latin, Greek and Cyrillic letters, none of which combines with an adjacent character.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


class TextEncoder:
    """Encodes text without special tokens, truncation or padding.

    ``by_word`` is several times faster and gives the same ids, provided the tokenizer drops whitespace
    and never merges a letter with the punctuation after it. Other tokenizers raise ``ValueError``.
    """

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache = (
            WordCache(lambda words: map(self._encode_word, words), _WORD_CACHE_SIZE)
            if by_word
            else None
        )
        self._model = self.tokenizer.model
        self._spellings = self._letter_spellings() if by_word else {}
        self._plain_word = re.compile(
            f"[{''.join(map(chr, self._spellings))}]+" if self._spellings else "(?!)"
        )
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != self._encode_text(
            _PROBE_TEXT
        ):
            raise ValueError(
                "This tokenizer's ids depend on more than single words; encode with by_word=False"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text."""
        if self._cache:
            return self._cache.encode(*_split_into_words(texts))
        encoded = [self._encode_text(text or "") for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(encoded), np.int32), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Plain-letter words bypass the normalizer and pre-tokenizer, which dominate the run time."""
        if self._plain_word.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self._encode_text(word)

    def _letter_spellings(self) -> dict[int, str]:
        """Map each letter that does not split a word to its form after normalization and pre-tokenization."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.content.isalpha() for token in added_tokens
        ):
            return {}
        translation_table = {}
        for letter in _PLAIN_LETTERS:
            word = (
                f"a{letter}a"
                if normalizer is None
                else normalizer.normalize_str(f"a{letter}a")
            )
            parts = [part for part, _ in pre_tokenizer.pre_tokenize_str(word)]
            if len(parts) == 1 and parts[0][0] == parts[0][-1] == "a":
                translation_table[ord(letter)] = parts[0][1:-1]
        return translation_table


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and between a letter and ``.,;:!?``; return the words and each text's first word index."""
    data, offsets = to_byte_buffers(texts)
    in_word = ~is_one_of(data, b" \t\r\n")
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = ~in_word[:-1] | is_one_of(
        data[:-1], string.ascii_letters.encode()
    ) & is_one_of(data[1:], b".,;:!?")
    is_start[offsets] = True
    is_start = is_start[:-1] & in_word
    words = to_binary_array(
        data[in_word], np.flatnonzero(np.append(is_start[in_word], True))
    )
    return words, np.searchsorted(np.flatnonzero(is_start), offsets)
