"""Near-duplicate detection with 64-bit SimHash fingerprints and Golay-code blocking keys.

A fingerprint has three segments, and each is decoded to its nearby Golay codewords. If two
fingerprints differ in at most two bits, then by the pigeonhole principle some segment is equal
and the next one (wrapping around) differs in at most one bit. With three bits, two adjacent
segments each differ in at most one. Such a pair of segments forms a blocking key: every fingerprint
is indexed by the three keys of its own codewords and probes those of its nearby codewords. The join
thus finds every similar pair, and candidates are verified by exact Hamming distance. Identical
fingerprints are deduplicated before the join.

A large cluster of near duplicates can put any number of fingerprints under one key. These hot keys
use a meet-in-the-middle search instead: each side flips up to half the allowed bits, and two
fingerprints match if they produce the same value. This bounds the work per fingerprint regardless
of skew.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    lit,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.columnar import (
    WHITE_SPACE,
    Words,
    to_list_array,
    map_texts,
    run_indices,
)
from tillhouse.llm.golay import INDEX_BITS, WORD_BITS, GolayDecoder
from tillhouse.llm.rows import max_row_per_group, document_key
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sieve import sift
from tillhouse.runtime import materialize

SHINGLE_SIZE = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42

# Keys with more fingerprints than this use meet-in-the-middle search. Affects performance only, not results.
HOT_KEY_THRESHOLD = 64

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_SIZE
) -> Column:
    """Compute a text's SimHash as a long: the bits that are set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each
    time. A text with too few words forms a single shingle, and one with no words has fingerprint zero.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = Words(texts, WHITE_SPACE)
        sizes = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
        first_words = run_indices(words.first[:-1], shingle_counts)
        starts = words.offsets[first_words]
        stops = words.offsets[first_words + np.repeat(sizes, shingle_counts)] - 1
        data = words.data.tobytes()
        hashes = (
            xxh64_intdigest(data[a:b], HASH_SEED)
            for a, b in zip(starts.data, stops.data, strict=True)
        )
        return pa.array(
            _majority_bits(np.fromiter(hashes, "<u8", len(starts)), shingle_counts)
        )

    return map_texts(compute_simhash, text, "long")


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each run of hashes, using byte histograms to avoid unpacking every hash."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and the component's ``group_size`` for every row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, which may be 0 to 3.
    ``component_id`` is the minimum id in the row's connected component, including its own; it is
    null only if all those ids are null. Null, empty and blank texts all have fingerprint zero.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return skew_join(
        fingerprints,
        _cluster_fingerprints(fingerprints, max_distance),
        "fingerprint",
        "left",
    ).select(
        "document.doc_id",
        "fingerprint",
        coalesce("component_id", "document.doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per component, the one with the lowest id, even if that row is duplicated."""
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = materialize(
        skew_join(
            fingerprints,
            _cluster_fingerprints(fingerprints, max_distance),
            "fingerprint",
        ).select("document", "root")
    )
    sort_key = struct(col("document.doc_id").isNull(), "document")
    canonical_docs = members.groupBy("root").agg(
        min_by("document", sort_key).alias("document")
    )
    duplicate_docs = members.select("document").join(
        canonical_docs, "document", "left_anti"
    )

    flagged = sift(
        docs,
        xxhash64(document_key()),
        members.select(xxhash64("document").alias("key")),
    )
    candidates = flagged.filter("caught").withColumn(
        "document", document_key("row.doc_id", "row.text")
    )
    deduplicated = max_row_per_group(candidates, col("document"), col("row.doc_id"))
    retained = deduplicated.join(
        duplicate_docs.withColumnRenamed("document", "group"), "group", "left_anti"
    )
    return (
        flagged.filter(~col("caught")).select("row.*").union(retained.select("row.*"))
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        docs.select(
            document_key().alias("document"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``root``, ``component_id`` and ``group_size`` for each fingerprint whose component has multiple rows."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document.doc_id").alias("least_id"), F.count("*").alias("rows")
        )
    )
    roots = connected_components(
        find_similar_pairs(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id"), F.sum("rows").alias("group_size")
    )
    return skew_join(
        with_roots.select("fingerprint", "root"),
        groups.filter(col("group_size") > 1),
        "root",
    )


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Find all pairs ``a < b`` within ``max_distance``, given distinct ``fingerprint`` values. Pairs may repeat."""
    if not 0 <= max_distance <= 3:
        raise ValueError("Three Golay segments find links of 0 to 3 bits")
    decoded = materialize(
        fingerprints.select(
            "fingerprint", _nearby_codewords("fingerprint").alias("nearby")
        )
    )
    keys = [
        _blocking_keys(index, exact_first=max_distance < 3)
        for index in range(len(_SEGMENTS))
    ]
    indexed = decoded.select(
        "fingerprint",
        explode(array(*(segment_keys[0] for segment_keys in keys))).alias("key"),
    )
    probes = decoded.select("fingerprint", explode(concat(*keys)).alias("key"))

    hot_keys = materialize(
        indexed.groupBy("key")
        .count()
        .filter(col("count") > hot_key_threshold)
        .select("key")
    )
    pairs = _verify_candidate_pairs(
        probes, skew_join(indexed, hot_keys, "key", "left_anti"), max_distance
    )
    if hot_keys.isEmpty():
        return pairs
    hot_fingerprints = materialize(
        skew_join(probes, hot_keys, "key", "left_semi").select("fingerprint").distinct()
    )
    half_distance = max_distance // 2
    return pairs.union(
        _verify_candidate_pairs(
            _expand_bit_flips(hot_fingerprints, max_distance - half_distance),
            _expand_bit_flips(hot_fingerprints, half_distance),
            max_distance,
        )
    )


def _verify_candidate_pairs(
    probes: DataFrame, indexed: DataFrame, max_distance: int
) -> DataFrame:
    """Return the fingerprint pairs ``a < b`` that share a ``key`` and differ in at most ``max_distance`` bits."""
    candidates = skew_join(
        probes.withColumnRenamed("fingerprint", "a"),
        indexed.withColumnRenamed("fingerprint", "b"),
        "key",
    )
    a, b = col("a"), col("b")
    return candidates.filter(
        (a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance)
    ).select(a, b)


def _nearby_codewords(fingerprint_col: str) -> Column:
    """Return the indices of each segment's nearby codewords, with its own codeword first."""
    decoder = GolayDecoder()

    def decode(segments: pa.Array) -> pa.Array:
        indices, offsets = decoder.nearby(segments.to_numpy())
        return to_list_array(indices.astype(np.int16), offsets)

    decode_udf = arrow_udf(decode, "array<smallint>")
    return array(
        *(
            decode_udf(_extract_segment(col(fingerprint_col), index))
            for index in range(len(_SEGMENTS))
        )
    )


def _extract_segment(value: Column, index: int) -> Column:
    """Extract a segment and zero-pad it to the width of a Golay word."""
    bit_offset, width = _SEGMENTS[index]
    return shiftleft(
        shiftrightunsigned(value, bit_offset).bitwiseAND((1 << width) - 1),
        WORD_BITS - width,
    )


def _blocking_keys(segment_index: int, exact_first: bool) -> Column:
    """Build blocking keys from one segment and the codewords near the next, with the index key first."""
    prefixes = (
        array(_extract_segment(col("fingerprint"), segment_index))
        if exact_first
        else col("nearby")[segment_index]
    )
    suffixes = col("nearby")[(segment_index + 1) % len(_SEGMENTS)]

    def keys_with_prefix(prefix: Column) -> Column:
        high_bits = shiftleft(
            prefix.cast("long") + (segment_index << WORD_BITS), INDEX_BITS
        )
        return transform(suffixes, lambda suffix: high_bits + suffix)

    return flatten(transform(prefixes, keys_with_prefix))


def _expand_bit_flips(fingerprints: DataFrame, max_flips: int) -> DataFrame:
    """Pair each ``fingerprint`` with every ``key`` that differs from it in at most ``max_flips`` bits."""
    flips = (
        bits
        for count in range(max_flips + 1)
        for bits in combinations(range(64), count)
    )
    masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
        np.int64
    )
    with_masks = fingerprints.select("fingerprint", explode(lit(masks)).alias("mask"))
    return with_masks.select(
        "fingerprint", col("fingerprint").bitwiseXOR(col("mask")).alias("key")
    )
