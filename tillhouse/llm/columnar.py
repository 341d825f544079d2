"""Vectorized text processing on flat NumPy arrays inside Spark tasks.

A ragged array of variable-length runs, such as the bytes or words of each text, is stored as one flat
array plus ``offsets``: run ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Maximum bytes of text processed at a time, regardless of Spark's batch size. A longer text is processed on its own.
BATCH_BYTES = 1 << 20

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated element indices of the runs defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each run along the first axis. An empty run sums to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_runs = np.flatnonzero(np.diff(offsets))
    if len(nonempty_runs):
        sums[nonempty_runs] = np.add.reduceat(
            values, offsets[nonempty_runs], dtype=dtype
        )
    return sums


def slice_runs(
    values: np.ndarray, offsets: np.ndarray, run_slice: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values of the selected runs and their offsets, rebased to zero."""
    sliced_offsets = offsets[run_slice.start : run_slice.stop + 1]
    return (
        values[sliced_offsets[0] : sliced_offsets[-1]],
        sliced_offsets - sliced_offsets[0],
    )


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty runs."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Wrap runs of bytes in a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to character offsets."""
    return byte_offsets - np.searchsorted(np.flatnonzero(data >> 6 == 2), byte_offsets)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def is_one_of(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``members``."""
    return translate_bytes(data, bytes(byte in members for byte in range(256))).view(
        bool
    )


def iter_bounded_slices(
    offsets: np.ndarray, max_elements: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices covering all runs, each with at most ``max_elements`` elements or a single run."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of complete texts, each with at most ``BATCH_BYTES`` bytes or a single text."""
    return iter_bounded_slices(to_byte_buffers(texts)[1])


def map_texts(
    func: Callable[[pa.Array], pa.Array], text_col: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to small batches of complete texts, producing one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_slices(texts):
                yield func(texts[chunk])
            # Arrow's allocator would otherwise retain the largest batch's memory for the worker's lifetime.
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)(text_col)


def to_terminated_buffers(
    texts: pa.Array, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`to_byte_buffers`, but append the ``terminator`` byte to every text."""
    data, offsets = to_byte_buffers(texts)
    return np.insert(data, offsets[1:], terminator), offsets + np.arange(len(offsets))


class Lines:
    """A batch of texts split into newline-terminated lines. An empty text has one empty line.

    ``offsets`` holds the line boundaries as byte offsets in ``data``, and ``first`` the text boundaries as line indices.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, text_offsets = to_terminated_buffers(texts, ord("\n"))
        self.offsets = np.append(0, np.flatnonzero(self.data == ord("\n")) + 1)
        self.first = np.searchsorted(self.offsets, text_offsets)


class Words:
    """A batch of texts split into words, each ASCII-lowercased and followed by a single space.

    ``offsets`` holds the word boundaries as byte offsets in ``data``, and ``first`` the text boundaries as word
    indices. Consecutive words therefore form a contiguous byte range. ``separators`` must include the space.
    """

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        upper = string.ascii_uppercase.encode()
        lower = string.ascii_lowercase.encode()
        data, text_offsets = to_terminated_buffers(texts, SPACE)
        data = translate_bytes(
            data, bytes.maketrans(upper + separators, lower + b" " * len(separators))
        )
        in_word = data != SPACE
        is_word_end = np.append(False, in_word[:-1]) & ~in_word
        self.data = data[in_word | is_word_end]
        self.offsets = np.append(0, np.flatnonzero(self.data == SPACE) + 1)
        self.first = np.searchsorted(np.flatnonzero(is_word_end), text_offsets)
        self.counts = np.diff(self.first)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.first[1:], self.counts) - np.arange(self.first[-1])

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the words in each ``[start, stop)`` range, joined by spaces."""
        lengths = self.offsets[stops] - self.offsets[starts] - 1
        phrase_bytes = self.data[run_indices(self.offsets[starts], lengths)]
        return to_binary_array(phrase_bytes, lengths_to_offsets(lengths)).cast(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit polynomial hash of each word. Suitable for filters and features, but may collide."""
        chunk_hashes = (
            _hash_runs(*slice_runs(self.data, self.offsets, chunk))
            for chunk in iter_bounded_slices(self.offsets)
        )
        return np.concatenate([np.zeros(0, np.uint64), *chunk_hashes])


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word. Callers must skip n-grams that extend past the end of a text."""
    ngram_hashes = word_hashes.copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= np.uint64(_BASE)
        ngram_hashes[:-shift] += word_hashes[shift:]
    return _mix_hashes(ngram_hashes)


def _hash_runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each run by summing ``data[i] * _BASE**i`` and multiplying by the modular inverse of ``_BASE**start``."""
    weighted = _powers(_BASE, len(data))
    weighted *= data
    high, low = np.divmod(offsets[:-1], 1024)
    inverse = (
        _powers(pow(_INVERSE_BASE, 1024, 1 << 64), high[-1] + 1)[high]
        * _powers(_INVERSE_BASE, 1024)[low]
    )
    return _mix_hashes(run_sums(weighted, offsets, np.uint64) * inverse)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(_BASE)
    return hashes ^ hashes >> np.uint64(29)
