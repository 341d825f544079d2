"""Detect benchmark contamination in a corpus with a prefix-filtered set containment join.

A *window* is a fixed number of consecutive words from a benchmark item, or the whole item if it is
shorter. It is represented as a set of (shingle, offset) pairs. A document span matches a window if
it contains enough of them, by default all. With a window's ``n`` shingles sorted by corpus
frequency, a span that contains ``needed`` of them must contain one of the rarest ``n - needed + 1``,
so only that prefix is joined with the corpus. Length and position filters prune the candidates, and
the rest are verified word by word, so hash collisions cannot affect the result.

The corpus is scanned twice, to count shingles and to find candidates, and is never shuffled. Tasks
hold only a fixed-size Bloom filter, so the benchmark can also be arbitrarily large.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.columnar import (
    NOT_ALPHANUMERIC,
    Words,
    hash_ngrams,
    map_texts,
    iter_text_slices,
)
from tillhouse.llm.rows import document_key, lower_ascii
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sieve import (
    BLOOM_BIT_SHIFTS,
    BLOOM_SLOT_SHIFT,
    BLOOM_SLOTS,
    build_bloom_filter,
    sift,
)
from tillhouse.runtime import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CANDIDATES_PER_BATCH = 20_000
_SCAN_SCHEMA = (
    "document struct<doc_id: long, text_hash: long>, n_words long,"
    " shingle long, position long, context_start long, context string"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a window and for flagging a document as contaminated.

    ``containment`` is the fraction of a window's shingles that must match; values below 1 allow
    substituted words. A document is contaminated if matches cover at least ``hit_share`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 5
    containment: Fraction = Fraction(1)
    hit_share: Fraction = Fraction(1, 20)

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "Shingles must fit into a window, and containment must be above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``items`` and ``contaminated`` for each row.

    ``spans`` are the zero-based word ranges covered by matches, and ``n_hit`` is their total length.
    ``items`` are the sorted distinct ids of the matched items. A null text has no words. An item
    without words matches nothing, and one with a null ``item_id`` counts toward ``n_hit`` but is not
    listed. Duplicate items count once, and duplicate documents each get an output row.
    """
    rule = rule or ContaminationRule()
    windows = _build_windows(benchmark, rule)
    scanned, occurrences = _find_occurrences(docs, windows, rule)
    matched_windows = skew_join(
        occurrences.select("document", "window").distinct(), windows, "window"
    )
    items = matched_windows.groupBy("document").agg(
        array_sort(collect_set("item_id")).alias("items")
    )
    findings = _compute_coverage(occurrences).drop("n_words").join(items, "document")
    all_docs = scanned.filter(col("shingle").isNull()).select("document", "n_words")
    doc_stats = skew_join(all_docs, findings, "document", "left").select(
        "document.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("items", array()).alias("items"),
    )
    return doc_stats.withColumn("contaminated", _is_contaminated(rule))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule | None = None
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving duplicates among the rest."""
    rule = rule or ContaminationRule()
    _, occurrences = _find_occurrences(docs, _build_windows(benchmark, rule), rule)
    flagged = materialize(
        _compute_coverage(occurrences).filter(_is_contaminated(rule)).select("document")
    )
    probed = sift(
        docs,
        xxhash64(document_key()),
        flagged.select(xxhash64("document").alias("key")),
    )
    candidates = probed.filter("caught").withColumn(
        "document", document_key("row.doc_id", "row.text")
    )
    false_positives = skew_join(candidates, flagged, "document", "left_anti")
    return (
        probed.filter(~col("caught"))
        .select("row.*")
        .union(false_positives.select("row.*"))
    )


def _is_contaminated(rule: ContaminationRule) -> Column:
    meets_threshold = (
        col("n_hit") * rule.hit_share.denominator
        >= col("n_words") * rule.hit_share.numerator
    )
    return (col("n_hit") > 0) & meets_threshold


def _build_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return each item's distinct sliding windows as space-separated words."""
    words = regexp_extract_all(lower_ascii(col("text")), lit(_WORD_PATTERN), 0)
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    starts = sequence(lit(1), greatest(F.size("words") - rule.window_words + 1, lit(1)))
    window = array_join(F.slice("words", col("start"), rule.window_words), " ").alias(
        "window"
    )
    return materialize(
        items.withColumn("start", explode(starts)).select("item_id", window).distinct()
    )


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    """Return the output of the candidate scan and the verified window occurrences."""
    prefixes = _select_prefix_shingles(docs, _build_shingles(windows, rule), rule)
    scanner = _build_scanner(prefixes, rule)
    scanned = materialize(
        docs.select(document_key().alias("document"), "text").mapInArrow(
            scanner.find, _SCAN_SCHEMA
        )
    )

    start = col("position") - col("offset")
    end = start + col("length")
    is_long_enough = col("length") <= col("n_words")
    is_in_bounds = (start >= 0) & (end <= col("n_words"))
    span_words = F.slice(
        split("context", " "),
        greatest(start - col("context_start"), lit(0)) + 1,
        "length",
    )
    word_matches = zip_with(span_words, split("window", " "), Column.eqNullSafe)
    is_contained = _count_matching_shingles(word_matches, col("size")) >= col("needed")
    verified = skew_join(scanned, prefixes, "shingle").filter(
        is_long_enough & is_in_bounds & is_contained
    )
    occurrences = verified.select(
        "document", "n_words", "window", start.alias("start"), end.alias("end")
    )
    return scanned, materialize(occurrences.distinct())


def _build_shingles(windows: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Explode windows into ``size``-word shingles, with ``offset``, window ``length`` and matches ``needed``."""
    words = split("window", " ")
    with_length = (
        windows.select("window").distinct().withColumn("length", F.size(words))
    )
    size = least("length", lit(rule.shingle_words))
    count = col("length") - size + 1
    min_matches = ceil(
        count * rule.containment.numerator / rule.containment.denominator
    )
    shingles = with_length.withColumns(
        {"size": size, "needed": min_matches, "prefix_length": count - min_matches + 1}
    )
    shingles = shingles.withColumn("offset", explode(sequence(lit(0), count - 1)))
    phrase = array_join(F.slice(words, col("offset") + 1, "size"), " ")
    return materialize(
        shingles.withColumn("shingle", map_texts(_hash_phrases, phrase, "long"))
    )


def _hash_phrases(phrases: pa.Array) -> pa.Array:
    words = Words(phrases, NOT_ALPHANUMERIC)
    word_hashes = words.hashes()
    hashes = np.zeros(len(phrases), np.uint64)
    for size in np.unique(words.counts):
        size_mask = words.counts == size
        hashes[size_mask] = hash_ngrams(word_hashes, size)[words.first[:-1][size_mask]]
    return pa.array(hashes.view(np.int64))


def _select_prefix_shingles(
    docs: DataFrame, shingles: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select each window's ``prefix_length`` shingles with the lowest corpus frequency."""
    counts = docs.select("text").mapInArrow(
        _build_scanner(shingles, rule).count, "shingle long, count long"
    )
    frequencies = counts.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    ranked = skew_join(shingles, frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(rarest_first)
    )
    # Drop shingles that are absent from the corpus, since they cannot match in the join.
    return materialize(
        ranked.filter(
            (col("rank") <= col("prefix_length")) & col("frequency").isNotNull()
        )
    )


def _count_matching_shingles(word_matches: Column, size: Column) -> Column:
    """Count the (possibly overlapping) runs of ``size`` consecutive matching words."""

    def accumulate(acc: Column, is_match: Column) -> Column:
        run_length = when(is_match, acc["run"] + 1).otherwise(0)
        return struct(
            run_length.alias("run"),
            (acc["whole"] + (run_length >= size).cast("int")).alias("whole"),
        )

    return aggregate(
        word_matches, struct(lit(0).alias("run"), lit(0).alias("whole")), accumulate
    )["whole"]


def _compute_coverage(occurrences: DataFrame) -> DataFrame:
    """Merge each document's occurrences into ``spans`` and count the covered words as ``n_hit``."""
    doc_window = Window.partitionBy("document").orderBy("start", "end")
    prev_end = F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
    marked = occurrences.withColumn(
        "opens", when(prev_end.isNull() | (col("start") > prev_end), col("start"))
    )
    labelled = marked.withColumn("span", F.max("opens").over(doc_window))
    spans = labelled.groupBy("document", "n_words", col("span").alias("start")).agg(
        F.max("end").alias("end")
    )
    return spans.groupBy("document", "n_words").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )


def _build_scanner(shingles: DataFrame, rule: ContaminationRule) -> _ShingleScanner:
    bloom = build_bloom_filter(shingles.select("shingle")).toArrow()
    sizes = [size for (size,) in shingles.select("size").distinct().collect()]
    # Only full-size shingles can be shorter than their window, so only they need surrounding context.
    context_widths = {
        size: rule.window_words - size if size == rule.shingle_words else 0
        for size in sizes
    }
    return _ShingleScanner(
        bloom["slot"].to_numpy(),
        bloom["bits"].to_numpy().view(np.uint64),
        context_widths,
    )


class _ShingleScanner:
    """Finds document shingles that pass a Bloom filter.

    ``context_widths`` maps each shingle size to the number of context words to include on each side.
    """

    def __init__(
        self, slots: np.ndarray, bits: np.ndarray, context_widths: dict[int, int]
    ) -> None:
        self._slots = slots
        self._bits = bits
        self._reaches = context_widths

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial counts of the candidate shingles for each slice of texts."""
        for _, _, candidates in self._scan(batches):
            for _, _, hashes in candidates:
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["shingle", "count"]
                )

    def find(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row with a null shingle per document, plus one row per candidate shingle with its context."""
        names = [
            "document",
            "n_words",
            "shingle",
            "position",
            "context_start",
            "context",
        ]
        for batch, words, candidates in self._scan(batches):
            null_columns = [
                pa.nulls(len(batch), dtype)
                for dtype in (pa.int64(), pa.int64(), pa.int64(), pa.string())
            ]
            yield pa.record_batch(
                [batch["document"], words.counts, *null_columns], names
            )
            for size, all_positions, hashes in candidates:
                for chunk_start in range(0, len(hashes), _CANDIDATES_PER_BATCH):
                    chunk = slice(chunk_start, chunk_start + _CANDIDATES_PER_BATCH)
                    positions = all_positions[chunk]
                    context_width = self._reaches[size]
                    doc_indices = np.searchsorted(words.first, positions, "right") - 1
                    doc_start = words.first[doc_indices]
                    doc_end = words.first[doc_indices + 1]
                    context_start = np.maximum(positions - context_width, doc_start)
                    context = words.phrases(
                        context_start,
                        np.minimum(positions + size + context_width, doc_end),
                    )
                    columns = [
                        hashes[chunk],
                        positions - doc_start,
                        context_start - doc_start,
                        context,
                    ]
                    yield pa.record_batch(
                        [
                            batch["document"].take(doc_indices),
                            doc_end - doc_start,
                            *columns,
                        ],
                        names,
                    )

    def _scan(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Words, Iterator[tuple]]]:
        bloom = np.zeros(BLOOM_SLOTS, np.uint64)
        bloom[self._slots] = self._bits
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                words = Words(batch["text"][text_slice], NOT_ALPHANUMERIC)
                yield batch[text_slice], words, self._passing(words, bloom)

    def _passing(
        self, words: Words, bloom: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each size with the start positions and hashes of the shingles that pass the Bloom filter."""
        word_hashes = words.hashes()
        remaining = words.remaining()
        for size in self._reaches:
            hashes = hash_ngrams(word_hashes, size)
            slots = bloom.take(
                (hashes >> np.uint64(BLOOM_SLOT_SHIFT)).view(np.int64) & BLOOM_SLOTS - 1
            )
            positions = np.flatnonzero((slots != 0) & (remaining >= size))
            for shift in BLOOM_BIT_SHIFTS:
                bit = hashes[positions] >> np.uint64(shift) & np.uint64(63)
                positions = positions[slots[positions] >> bit & np.uint64(1) == 1]
            yield size, positions, hashes[positions].view(np.int64)
