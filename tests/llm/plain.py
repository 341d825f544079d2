"""Naive reference implementations used to verify the operators' results."""

from __future__ import annotations

import re
from collections.abc import Sequence

from xxhash import xxh64_intdigest

Rows = Sequence[tuple[int | None, str | None]]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def simhash(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    shingles = [
        " ".join(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    ]
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles),
        strict=True,
    )
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def cluster_fingerprints(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    """Cluster fingerprints transitively by Hamming distance and map each id to its cluster's smallest id."""
    roots: dict[int, int] = {}
    for start in sorted(fingerprints):
        frontier = [] if start in roots else [start]
        roots.setdefault(start, start)
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbours = [
                i
                for i in fingerprints.keys() - roots.keys()
                if (current ^ fingerprints[i]).bit_count() <= max_distance
            ]
            roots.update(dict.fromkeys(neighbours, start))
            frontier += neighbours
    return roots


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def compute_contamination(
    docs: Rows, items: Rows, window_size: int = 13
) -> list[tuple]:
    """Return each document's id, word count, matched word count, matched item ids and contamination flag."""
    windows: dict[tuple[str, ...], set] = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window_size + 1, min(len(words), 1))):
            windows.setdefault(words[start : start + window_size], set()).add(item_id)
    results = []
    for doc_id, text in docs:
        words = split_words(text)
        hits = set()
        matched_ids = set()
        for length in set(map(len, windows)):
            for start in range(len(words) - length + 1):
                if item_ids := windows.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids.update(item_ids - {None})
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(matched_ids),
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return results
