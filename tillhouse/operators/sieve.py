"""Bloom filters for prefiltering a large table against a set of keys before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Blocked Bloom filter: the high bits of a 64-bit key select a slot, and the low bits select three
# of that slot's 64 bits. The slot count is fixed regardless of the number of keys.
BLOOM_SLOTS = 1 << 20
BLOOM_BIT_SHIFTS = (0, 6, 12)
BLOOM_SLOT_SHIFT = 18


def build_bloom_filter(key_hashes: DataFrame, slots: int = BLOOM_SLOTS) -> DataFrame:
    """Build a Bloom filter from a single column of 64-bit hashes and return its non-empty slots (``slot``, ``bits``)."""
    key = col("key")
    return (
        key_hashes.toDF("key")
        .groupBy(_slot(key, slots).alias("slot"))
        .agg(bit_or(_bits(key)).alias("bits"))
    )


def sift(
    rows: DataFrame, key: Column, wanted: DataFrame, slots: int = BLOOM_SLOTS
) -> DataFrame:
    """Return each row as a ``row`` struct, flagged ``caught`` if its ``key`` may be among the ``wanted`` hashes.

    There are no false negatives, so only flagged rows need expensive exact processing; the rest need
    no shuffle. The broadcast has at most ``slots`` rows. With up to five keys per slot, the false
    positive rate is about 1%; more keys raise that rate but do not affect correctness.
    """
    keyed = rows.select(struct("*").alias("row"), key.alias("key"))
    joined = keyed.join(
        broadcast(build_bloom_filter(wanted, slots)),
        _slot(col("key"), slots) == col("slot"),
        "left",
    )
    mask = _bits(col("key"))
    return joined.select(
        "row", col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("caught")
    )


def bloom_semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is in ``other``, plus any false positives. The key types must match."""
    return (
        sift(rows, xxhash64(key), other.select(xxhash64(key)))
        .filter("caught")
        .select("row.*")
    )


def _slot(key: Column, slots: int) -> Column:
    return shiftrightunsigned(key, BLOOM_SLOT_SHIFT) % slots


def _bits(key: Column) -> Column:
    one = lit(1).cast("long")
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", one, shiftright(key, shift).bitwiseAND(63).cast("int")
        )
        for shift in BLOOM_BIT_SHIFTS
    )
    return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
