"""Byte-pair encoding (BPE) by dynamic programming over the last token of every prefix.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*,
meaning that their concatenated text encodes to the same two tokens. The encoding of a prefix is
therefore that of a shorter prefix plus one token, and exactly one of the tokens ending at a position
is compatible with its preceding token. A single Aho-Corasick pass fills the table, and backtracking
through it recovers the ids. Running time is linear in the word length.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import ahocorasick

_NO_MERGE = -math.inf
_MAX_PAIRS = 340_000


class PrefixTableEncoder:
    """BPE encoder equivalent to repeatedly merging the highest-scoring pair, leftmost first on ties.

    ``pieces`` maps each token's text to its id and score, and must include every character used in a token.
    Out-of-vocabulary characters fall back to the ``byte_ids`` of their UTF-8 bytes.
    """

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], byte_ids: Sequence[int]
    ) -> None:
        self._scores = {text: score for text, (_, score) in pieces.items()}
        self._byte_ids = byte_ids
        self._size = max(token for token, _ in pieces.values()) + 1
        self._texts = [""] * self._size
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, (token, _) in pieces.items():
            self._texts[token] = text
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()
        self._lengths = [len(text) for text in self._texts]
        self._histories: dict[int, list[tuple[str, str, float]]] = {}
        self._pairs: dict[int, bool] = {}

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids."""
        lengths = self._lengths
        pair_cache = self._pairs
        vocab_size = self._size
        # last_token[n] is the last token of word[:n], or -1 at the start and after an unknown character.
        last_token = [-1] * (len(word) + 1)
        for end, token in self._automaton.iter(word):
            if last_token[end + 1] < 0:
                prev_token = last_token[end + 1 - lengths[token]]
                is_compatible = pair_cache.get(prev_token * vocab_size + token)
                if is_compatible is None:
                    is_compatible = self._compatible(prev_token, token)
                    if len(pair_cache) < _MAX_PAIRS:
                        pair_cache[prev_token * vocab_size + token] = is_compatible
                if is_compatible:
                    last_token[end + 1] = token
        ids, end = [], len(word)
        while end:
            token = last_token[end]
            if token < 0:
                end -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            else:
                end -= lengths[token]
                ids.append(token)
        return ids[::-1]

    def _compatible(self, prev_token: int, token: int) -> bool:
        """Replay both tokens' merges in order and check that no merge across their boundary takes priority."""
        right_history = self._history(token)
        if not right_history or prev_token < 0:
            return bool(right_history)
        left_history = self._history(prev_token)
        left_step = right_step = 0
        while True:
            _, left_edge, left_score = left_history[left_step]
            right_edge, _, right_score = right_history[right_step]
            boundary_score = self._scores.get(left_edge + right_edge, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_step += 1
            elif left_score > _NO_MERGE:
                left_step += 1
            else:
                return True

    def _history(self, token: int) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) for each step of merging characters into the token.

        The list is empty if the token is unreachable by BPE merges.
        """
        if token not in self._histories:
            parts, steps = list(self._texts[token]), []
            while True:
                scores = [
                    self._scores.get(parts[i] + parts[i + 1], _NO_MERGE)
                    for i in range(len(parts) - 1)
                ]
                best_score = max(scores, default=_NO_MERGE)
                steps.append((parts[0], parts[-1], best_score))
                if best_score == _NO_MERGE:
                    break
                i = scores.index(best_score)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._histories[token] = steps if len(parts) == 1 else []
        return self._histories[token]
