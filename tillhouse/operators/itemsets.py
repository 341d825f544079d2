"""Exact frequent itemset mining that scales to very large baskets and very popular items.

Baskets are kept as ``(basket, item)`` rows throughout and are never collected into arrays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.runtime import materialize

# A basket with more frequent items than this is wide. This affects only the query plan, not the result.
WIDE_BASKET_THRESHOLD = 128

# Maximum baskets skipped per item, since each costs one lookup per candidate pair of that item.
_MAX_SKIPPED_BASKETS = 16

_PAIR_COLUMNS = ("a", "b", "a_baskets", "b_baskets")


@dataclass(frozen=True)
class Baskets:
    """Baskets filtered to the items that meet the minimum support.

    Attributes:
        members: ``basket``, ``item``, ``item_baskets`` (number of baskets containing the item) and
            ``width`` (number of frequent items in the basket).
        count: Total number of baskets, including those without a frequent item.
        min_baskets: Minimum support count for a frequent itemset.
    """

    members: DataFrame
    count: int
    min_baskets: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        min_baskets: int,
        min_share: Fraction | int = 0,
    ) -> Baskets:
        """Build baskets with a minimum support of ``min_baskets`` or ``min_share`` of all baskets, whichever is larger."""
        members = materialize(
            df.select(col(basket_col).alias("basket"), col(item_col).alias("item"))
            .dropna()
            .distinct()
        )
        num_baskets = members.select("basket").distinct().count()
        min_baskets = max(min_baskets, math.ceil(num_baskets * min_share))
        item_counts = members.groupBy("item").agg(F.count("*").alias("item_baskets"))
        frequent = skew_join(
            members, item_counts.filter(col("item_baskets") >= min_baskets), "item"
        )
        widths = (
            frequent.groupBy("basket")
            .agg(F.count("*").alias("width"))
            .filter(col("width") > 1)
        )
        return cls(
            materialize(skew_join(frequent, widths, "basket")), num_baskets, min_baskets
        )


def find_frequent_pairs(
    baskets: Baskets, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return frequent pairs ``a < b`` with pair support (``baskets``) and item support (``a_baskets``, ``b_baskets``).

    Two optimizations avoid the quadratic self-join of wide baskets. *Sparse* items (flagged ``loose``)
    occur in few wide baskets and are not paired with each other there; see :func:`_count_sparse_pairs`.
    All other pairs use prefix filtering; see :func:`_add_skipped_baskets`.
    """
    members = baskets.members
    is_frequent = col("baskets") >= baskets.min_baskets
    wide_members = members.filter(col("width") > wide)
    wide_count = wide_members.select("basket").distinct().count()
    max_skips = min(baskets.min_baskets - 1, _MAX_SKIPPED_BASKETS, wide_count)
    if max_skips < 1:
        return (
            _count_cooccurrences(members.withColumn("loose", lit(False)), wide)
            .drop("loose")
            .filter(is_frequent)
        )

    sparse_items = materialize(_find_sparse_items(wide_members, wide))
    widest = top_n_per_group(
        wide_members, ["item"], [desc("width"), desc("basket")], max_skips, "place"
    )
    skipped = materialize(widest.select("basket", "item"))
    sparse_flags = sparse_items.select("item", lit(True).alias("loose"))
    prefix_members = skew_join(
        members.join(skipped, ["basket", "item"], "left_anti"),
        sparse_flags,
        "item",
        "left",
    )
    is_candidate = col("loose") | (
        col("baskets") + min(2 * max_skips, wide_count) >= baskets.min_baskets
    )
    candidates = materialize(
        _count_cooccurrences(prefix_members.fillna(False, ["loose"]), wide).filter(
            is_candidate
        )
    )
    sparse_pairs = _count_sparse_pairs(
        candidates.filter("loose").drop("loose"), sparse_items, baskets.min_baskets
    )
    other_pairs = _add_skipped_baskets(
        candidates.filter("NOT loose").drop("loose"), skipped, wide_members
    )
    return sparse_pairs.unionByName(other_pairs).filter(is_frequent)


def _find_sparse_items(wide_members: DataFrame, wide: int) -> DataFrame:
    """Find items with far fewer wide-basket pairs than co-occurring items, and list those baskets narrowest first."""
    counts = wide_members.groupBy("item").agg(
        F.count("*").alias("count"), avg("width").alias("partners")
    )
    sparse_items = counts.filter(
        (col("count") <= wide) & (col("count") ** 2 <= col("partners"))
    ).select("item")
    sorted_baskets = sort_array(collect_list(struct("width", "basket")))[
        "basket"
    ].alias("wide_baskets")
    return (
        skew_join(wide_members, sparse_items, "item", "left_semi")
        .groupBy("item", "item_baskets")
        .agg(sorted_baskets)
    )


def _count_cooccurrences(members: DataFrame, wide: int) -> DataFrame:
    """Count pair co-occurrences. Wide baskets are joined in blocks and exclude pairs of two sparse items."""
    num_blocks = ceil(col("width") / wide)
    is_left_only = col("loose") & (col("width") > wide)
    member = struct("item", "item_baskets", "loose")
    item_block = pmod(xxhash64("item"), num_blocks)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    left = members.select(
        "basket",
        item_block.alias("block"),
        member.alias("x"),
        is_left_only.alias("passive"),
    )
    right = members.filter(~is_left_only).select(
        "basket", all_blocks.alias("block"), member.alias("y")
    )
    cooccurrences = left.join(right, ["basket", "block"])
    is_ordered = col("x.item") < col("y.item")
    a, b = (
        when(is_ordered, col(side)).otherwise(col(other_side))
        for side, other_side in ("xy", "yx")
    )
    pairs = cooccurrences.filter(is_ordered | col("passive")).select(
        a["item"],
        b["item"],
        a["item_baskets"],
        b["item_baskets"],
        col("x.loose") & col("y.loose"),
    )
    return (
        pairs.toDF(*_PAIR_COLUMNS, "loose")
        .groupBy(*_PAIR_COLUMNS, "loose")
        .agg(F.count("*").alias("baskets"))
    )


def _count_sparse_pairs(
    narrow_counts: DataFrame, sparse_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Compute exact counts for pairs of sparse items, given their co-occurrence counts in narrow baskets.

    A frequent pair that shares no narrow basket must share at least ``min_baskets`` wide ones. It is
    found by joining on the two narrowest, which cannot be among either item's ``min_baskets - 2`` widest.
    """
    wide_baskets = col("wide_baskets")
    prefix = F.slice(wide_baskets, 1, F.size(wide_baskets) - (min_baskets - 2))
    basket_pairs = (
        sparse_items.filter(F.size(wide_baskets) >= min_baskets)
        .withColumn("one", explode(prefix))
        .withColumn("another", explode(prefix))
        .filter(col("one") < col("another"))
        .select("one", "another", "item", "item_baskets")
    )
    a, b = (
        basket_pairs.toDF("one", "another", side, f"{side}_baskets") for side in "ab"
    )
    wide_pairs = (
        a.join(b, ["one", "another"])
        .filter(col("a") < col("b"))
        .select(*_PAIR_COLUMNS, lit(0).alias("baskets"))
    )
    pairs = _sum_pair_counts(narrow_counts.unionByName(wide_pairs))
    for side in "ab":
        pairs = skew_join(
            pairs,
            sparse_items.select("item", wide_baskets).toDF(side, f"{side}_wide"),
            side,
        )
    return pairs.select(
        *_PAIR_COLUMNS,
        (col("baskets") + F.size(array_intersect("a_wide", "b_wide"))).alias("baskets"),
    )


def _add_skipped_baskets(
    partial_counts: DataFrame, skipped: DataFrame, wide_members: DataFrame
) -> DataFrame:
    """Add skipped baskets to the counts of pairs found by prefix filtering (Chaudhuri et al., 2006).

    With a minimum support of n, each item can skip its n - 1 widest baskets: the narrowest
    basket that a frequent pair shares is skipped by neither item, so the pair is still found.
    """

    def find_skipped_matches(item_col: str, other_col: str) -> DataFrame:
        lookups = skew_join(
            partial_counts.drop("baskets"),
            skipped.withColumnRenamed("item", item_col),
            item_col,
        )
        other_members = wide_members.select("basket", col("item").alias(other_col))
        return skew_join(lookups, other_members, ["basket", other_col], "left_semi")

    uncounted = (
        find_skipped_matches("a", "b")
        .unionByName(find_skipped_matches("b", "a"))
        .distinct()
    )
    return _sum_pair_counts(
        partial_counts.unionByName(
            uncounted.drop("basket").withColumn("baskets", lit(1))
        )
    )


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))


def frequent_sets(
    baskets: Baskets, max_size: int, wide: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return frequent itemsets of size 2 to ``max_size`` with their sorted ``items`` and support (``baskets``).

    Itemsets are extended level by level as in Apriori (Agrawal and Srikant, 1994), and only by items
    that form a frequent pair with every member. Items are added in ascending order of support, so a
    popular item's baskets are looked up but never fanned out over its many pairs. Candidates come
    from the basket's other items in narrow baskets, and from the itemset's extensions in wide ones.
    """
    members = baskets.members.select(
        "basket", "item", (col("width") > wide).alias("is_wide")
    )
    a_is_rarer = col("a_baskets") <= col("b_baskets")
    rarest_first = when(a_is_rarer, array("a", "b")).otherwise(array("b", "a"))
    levels = [
        materialize(
            find_frequent_pairs(baskets, wide).select(
                rarest_first.alias("items"), "baskets"
            )
        )
    ]
    frequent_pairs = levels[0].select(
        col("items")[0].alias("member"), col("items")[1].alias("item")
    )

    def extend_itemsets(occurrences: DataFrame, extensions: DataFrame) -> DataFrame:
        narrow_candidates = skew_join(
            occurrences.filter("NOT is_wide"), members, ["basket", "is_wide"]
        )
        wide_candidates = skew_join(occurrences.filter("is_wide"), extensions, "items")
        matches = skew_join(
            narrow_candidates, extensions, ["items", "item"], "left_semi"
        ).unionByName(
            skew_join(
                wide_candidates, members, ["basket", "item", "is_wide"], "left_semi"
            )
        )
        return matches.select(
            "basket", "is_wide", concat("items", array("item")).alias("items")
        )

    singletons = members.select("basket", "is_wide", array("item").alias("items"))
    occurrences = extend_itemsets(
        singletons, frequent_pairs.select(array("member").alias("items"), "item")
    )
    for size in range(3, max_size + 1):
        occurrences = extend_itemsets(
            occurrences, _generate_candidates(levels[-1], size - 1, frequent_pairs)
        )
        if size < max_size:
            occurrences = materialize(occurrences)
        counts = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
        levels.append(materialize(counts.filter(col("baskets") >= baskets.min_baskets)))
    return union_all(levels).select(sort_array("items").alias("items"), "baskets")


def _generate_candidates(
    itemsets: DataFrame, size: int, frequent_pairs: DataFrame
) -> DataFrame:
    """Pair each itemset (``items``) with every more common ``item`` that forms a frequent pair with all its members."""
    candidates = skew_join(
        itemsets.select("items", col("items")[size - 1].alias("member")),
        frequent_pairs,
        "member",
    )
    for position in range(size - 1):
        candidates = candidates.withColumn("member", col("items")[position])
        candidates = skew_join(
            candidates, frequent_pairs, ["member", "item"], "left_semi"
        )
    return candidates.select("items", "item")
