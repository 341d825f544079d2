"""Test the skew-safe operators against built-in or brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    floor,
    lag,
    lead,
    lit,
    percentile,
    spark_partition_id,
    when,
    xxhash64,
)

from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    parse_utc,
)
from tillhouse.functions.times import MINUTE
from tillhouse.operators.dedup import keep_first, keep_last
from tillhouse.operators.graphs import connected_components, page_rank
from tillhouse.operators.itemsets import Baskets, find_frequent_pairs, frequent_sets
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import exact_percentiles, running_totals
from tillhouse.operators.sieve import sift
from tillhouse.operators.timeline import (
    asof_join,
    merge_intervals,
    with_next,
    with_previous,
)
from tillhouse.runtime import overridden

pytestmark = pytest.mark.usefixtures("as_on_a_cluster", "only_scalable_plans")


def generate_skewed_timeline(seed: int, num_rows: int) -> list[tuple]:
    """Generate (key, timestamp, id) rows with timestamp ties. Key 1 is hot; others leave many time buckets empty."""
    rng = random.Random(seed)
    keys = [1] * 12 + [2, 2, 3, None]
    start = parse_utc("1969-12-31 20:00")
    return [
        (rng.choice(keys), start + timedelta(minutes=5 * rng.randrange(100)), n)
        for n in range(num_rows)
    ]


@pytest.mark.parametrize(
    ("operator", "plain"), [(with_previous, lag), (with_next, lead)]
)
@pytest.mark.parametrize("bursts", [False, True])
def test_previous_and_next_match_builtin_lag_and_lead(spark, operator, plain, bursts):
    df = spark.createDataFrame(
        generate_skewed_timeline(1, 300), "key int, at timestamp, id int"
    )
    value = when(col("id") % 4 > 0, col("id"))
    expected_df = df.withColumn(
        "near", plain(value).over(Window.partitionBy("key").orderBy("at", "id"))
    )
    assert collect_sorted_rows(
        operator(df, ["key"], ["at", "id"], value, "near", bursts)
    ) == collect_sorted_rows(expected_df)


def test_rows_with_same_key_and_timestamp_are_split_across_tasks(spark):
    df = spark.range(8000).withColumns(
        {"key": lit(1), "at": lit(parse_utc("2026-01-01"))}
    )
    lagged_df = with_previous(df, ["key"], ["at", "id"], "id", "before", bursts=True)
    actual = collect_sorted_rows(lagged_df.select("id", "before", spark_partition_id()))
    assert [previous_id for _, previous_id, _ in actual] == [None, *range(7999)]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 4000


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("history_size", [0, 12, 300])
def test_asof_join_finds_nearest_history_row(spark, forward, history_size):
    rows = generate_skewed_timeline(2, 200) * 2
    history = generate_skewed_timeline(3, history_size) * 2

    def find_asof_match(key, ts):
        candidates = [
            (history_ts, entry)
            for history_key, history_ts, entry in history
            if key is not None and history_key == key
        ]
        if forward:
            return min(
                (candidate for candidate in candidates if candidate[0] >= ts),
                default=(None, None),
            )
        return max(
            (candidate for candidate in candidates if candidate[0] <= ts),
            default=(None, None),
        )

    joined_df = asof_join(
        spark.createDataFrame(rows, "key int, at timestamp, id int"),
        spark.createDataFrame(history, "key int, since timestamp, entry int"),
        ["key"],
        "at",
        "since",
        forward,
    )
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(*row, *find_asof_match(*row[:2])) for row in rows],
    )


def test_batch_and_incremental_interval_merges_match(spark):
    events = [(key or 0, ts) for key, ts, _ in generate_skewed_timeline(4, 60)]
    expected = []
    for key, ts in sorted(events):
        if (
            expected
            and expected[-1][0] == key
            and ts - expected[-1][2] <= timedelta(minutes=20)
        ):
            expected[-1][2:] = ts, expected[-1][3] + 1
        else:
            expected.append([key, ts, ts, 1])

    def create_intervals_df(batch):
        intervals = [(key, ts, ts, 1) for key, ts in batch]
        return spark.createDataFrame(
            intervals, "key int, a timestamp, z timestamp, n long"
        )

    def merge(df):
        return merge_intervals(df, ["key"], "a", "z", "n", 20 * MINUTE)

    assert_same_rows(collect_sorted_rows(merge(create_intervals_df(events))), expected)
    assert_same_rows(
        collect_sorted_rows(
            merge(
                merge(create_intervals_df(events[:45])).union(
                    create_intervals_df(events[45:])
                )
            )
        ),
        expected,
    )


def test_deduplication_keeps_whole_rows_and_counts_duplicates(spark):
    versions = [("b", 1, 2), ("z", 1, None), ("a", 1, 2), (None, 2, 5)]
    df = spark.createDataFrame(versions, "text string, key int, at int")
    assert collect_sorted_rows(
        keep_first(df, ["key"], by=["at"], count_as="copies")
    ) == [(None, 2, 5, 1), ("z", 1, None, 3)]
    assert collect_sorted_rows(keep_last(df, ["key"], by=["at"])) == [
        (None, 2, 5),
        ("b", 1, 2),
    ]


def test_hash_prefilter_has_no_false_negatives_and_few_false_positives_until_saturated(
    spark,
):
    df = spark.range(20_000)
    key_hashes_df = df.filter("id < 1000").select(xxhash64("id"))
    for slots, max_matches in ((1024, 1100), (1, 20_000)):
        matched_ids = {
            row_id
            for (row_id,) in collect_sorted_rows(
                sift(df, xxhash64("id"), key_hashes_df, slots).filter("caught"),
                "row.id",
            )
        }
        assert matched_ids >= set(range(1000)) and len(matched_ids) <= max_matches


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "decimal(20,0)"])
def test_skew_join_matches_builtin_join_with_mixed_key_types(spark, how, key_type):
    left_df = spark.createDataFrame(
        [(1, "a"), (-2, "b"), (3, "c"), (None, "d")], "key int, text string"
    )
    right_df = spark.createDataFrame([(1,), (-2,), (2**32 + 3,)], "key long").select(
        col("key").cast(key_type)
    )
    assert (
        collect_sorted_rows(skew_join(left_df, right_df, "key", how))
        == collect_sorted_rows(left_df.join(right_df, "key", how))
        != []
    )


@pytest.fixture
def measurements(spark):
    rng = random.Random(5)
    values = [None, 7, 7, 7, *range(-5, 12)]
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), n, rng.choice(values))
        for n in range(400)
    ]
    return spark.createDataFrame(
        [*rows, ("single", 400, 3)], "team string, id int, value int"
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_running_totals_match_builtin_window(measurements, groups):
    order_by = [desc("value"), asc("id")]
    group_window = Window.partitionBy(*groups)
    measures = {"rank": lit(1), "sum": col("value")}
    expected_df = measurements.select(
        "*",
        *(
            F.sum(value).over(window)
            for window in (group_window.orderBy(*order_by), group_window)
            for value in measures.values()
        ),
    )
    assert collect_sorted_rows(
        running_totals(measurements, groups, order_by, measures)
    ) == collect_sorted_rows(expected_df)


def test_exact_percentiles_match_builtin_percentile(measurements):
    quantiles = {
        "least": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "p97": 0.97,
        "greatest": 1.0,
    }
    expected_df = measurements.groupBy("team").agg(
        *(percentile("value", quantile) for quantile in quantiles.values())
    )
    assert_same_rows(
        collect_sorted_rows(
            exact_percentiles(measurements, ["team"], "value", quantiles)
        ),
        collect_sorted_rows(expected_df),
    )


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    df = spark.range(0, 200_000, numPartitions=8).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    min_ids_df = df.groupBy("key").agg(F.min("id").alias("least"))
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    def uses_skew_join(joined_df):
        spans_df = joined_df.groupBy("key").agg(
            F.max(col("id") - col("least")).alias("span")
        )
        return "skew=true" in get_executed_plan(spans_df.agg(F.max("span")))

    with overridden(spark, skew_conf):
        assert uses_skew_join(skew_join(df, min_ids_df, "key"))
        assert not uses_skew_join(df.join(min_ids_df, "key"))


def test_connected_components_handle_long_chains_hubs_and_self_loops(spark):
    rng = random.Random(6)
    edges = [
        *pairwise(range(100)),
        *pairwise(rng.sample(range(1000, 1200), 200)),
        *((2**60, spoke) for spoke in range(-50, -1)),
        *((rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(110)),
        (5000, 5000),
        (1, 0),
    ]
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame([*edges, (7, None)], "a long, b long")
    )
    assert_same_rows(
        collect_sorted_rows(components_df),
        [(node, root) for node, root in roots.items() if node != root],
    )


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_handles_dangling_and_isolated_nodes(spark, iterations):
    rng = random.Random(7)
    weights = Counter((rng.randrange(8), rng.randrange(2, 12)) for _ in range(40))
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    scores_df = page_rank(
        spark.range(15).toDF("node"), edges_df, iterations, damping=0.85
    )
    assert_same_rows(
        collect_sorted_rows(scores_df),
        brute_force.page_rank(range(15), weights, iterations).items(),
    )


def test_page_rank_reuses_edge_shuffle_across_iterations(spark):
    edges_df = spark.range(50).selectExpr(
        "id AS source", "id * 7 % 50 AS target", "1 AS weight"
    )
    scores_df = page_rank(
        spark.range(50).toDF("node"), edges_df, iterations=4, damping=0.85
    )
    assert get_executed_plan(scores_df).count("ReusedExchange") >= 3


@pytest.mark.parametrize("wide", [3, 9, 21, 100])
def test_frequent_itemsets_are_independent_of_large_basket_threshold(spark, wide):
    rng = random.Random(8)
    sizes = [24, 22, 20, 18, 15, 12] + [rng.randint(1, 6) for _ in range(60)]
    basket_items = [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in rng.sample(range(26), size)
    ]
    df = spark.createDataFrame(
        [*basket_items, *basket_items[:9], (None, 1), (1, None)],
        "basket long, item long",
    )
    itemsets_df = frequent_sets(
        Baskets.of(df, "basket", "item", min_baskets=4), max_size=4, wide=wide
    )
    expected = brute_force.find_frequent_itemsets(basket_items, (2, 3, 4), least=4)
    assert_same_rows(
        collect_sorted_rows(itemsets_df),
        [(list(items), count) for items, count in expected.items()],
    )


def test_frequent_pairs_avoid_pair_explosion_for_huge_baskets(spark):
    """Every item is frequent, so enumerating all item pairs in the two huge baskets would yield billions of rows."""
    num_items = 60_000
    items_df = spark.range(num_items).toDF("item")
    basket_items_df = items_df.select(
        explode(array(lit(-1), lit(-2), floor(col("item") / 2))).alias("basket"), "item"
    )
    pairs_df = find_frequent_pairs(
        Baskets.of(basket_items_df, "basket", "item", min_baskets=3)
    )
    assert collect_sorted_rows(pairs_df, "a", "b", "baskets") == [
        (item, item + 1, 3) for item in range(0, num_items, 2)
    ]


def test_frequent_pairs_avoid_pair_explosion_for_large_baskets_with_low_overlap(spark):
    """Baskets are the rows, columns and diagonals of an item grid. Enumerating pairs would yield 96 million rows."""
    grid_size, item = 401, col("item")
    row = floor(item / grid_size)
    column = item % grid_size
    basket_ids = array(
        row, grid_size + column, 2 * grid_size + (row + column) % grid_size
    )
    grid_df = (
        spark.range(grid_size**2)
        .toDF("item")
        .select(explode(basket_ids).alias("basket"), "item")
    )
    cooccurring_item_df = grid_df.filter("item = 5").withColumn("item", lit(-1))
    pairs_df = find_frequent_pairs(
        Baskets.of(grid_df.union(cooccurring_item_df), "basket", "item", min_baskets=3)
    )
    assert collect_sorted_rows(pairs_df, "a", "b", "baskets") == [(-1, 5, 3)]


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_pair_counts_are_exact_for_rare_and_popular_items(spark, min_baskets):
    rng = random.Random(min_baskets)
    sizes = [rng.randint(20, 40) for _ in range(14)] + [
        rng.randint(2, 5) for _ in range(150)
    ]
    item_pool = [*range(110), *list(range(6)) * 10]
    basket_items = sorted(
        {
            (basket, item)
            for basket, size in enumerate(sizes)
            for item in rng.sample(item_pool, size)
        }
    )
    baskets = Baskets.of(
        spark.createDataFrame(basket_items, "basket long, item long"),
        "basket",
        "item",
        min_baskets,
    )
    expected = [
        (*pair, count)
        for pair, count in brute_force.find_frequent_itemsets(
            basket_items, (2,), least=min_baskets
        ).items()
    ]
    assert_same_rows(
        collect_sorted_rows(find_frequent_pairs(baskets, wide=8), "a", "b", "baskets"),
        expected,
    )


def test_min_share_raises_support_threshold_with_exact_rounding(spark):
    def get_min_support(num_baskets):
        df = spark.range(num_baskets).withColumn("item", lit(1))
        return Baskets.of(
            df, "id", "item", min_baskets=5, min_share=Fraction(1, 10)
        ).min_baskets

    assert [get_min_support(num_baskets) for num_baskets in (20, 70, 71)] == [5, 7, 8]
