"""Compare the generic operators with brute-force results on skewed data."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.operators.distribution import (
    exact_percentiles,
    compute_cumulative_distribution,
)
from pagetide.operators.graphs import connected_components
from pagetide.operators.intervals import merge_intervals
from pagetide.operators.itemsets import find_frequent_itemsets
from pagetide.operators.joins import LookupTable
from pagetide.operators.ranking import argmax_label
from pagetide.session import temporary_settings
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_df, hour

EDGE_SCHEMA = "node string, neighbour string"


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    if request.param == "shuffle":
        request.getfixturevalue("nothing_fits_a_broadcast")


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (
            rng.choice(["hot", "hot", "hot", "cold", None]),
            rng.choice([1, 1, None, rng.randrange(-300_000, 300_000), 2**40]),
        )
        for _ in range(2000)
    ]


def group_values_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_null_safe_and_handles_unmatched_hot_keys(
    spark, either_join, how
):
    mapping = {None: -1, "hot": -2} | {str(n): n for n in range(50)}
    keys = ["hot"] * 400 + ["absent"] * 400 + [None, "", *map(str, range(60))]
    lookup = LookupTable.of(
        make_df(spark, list(mapping.items()), "key string, value bigint"), ["key"]
    )
    joined_df = lookup.attach(
        make_df(spark, [(key,) for key in keys], "key string"), how
    )
    assert_same_rows(
        joined_df, [(k, mapping.get(k)) for k in keys if how == "left" or k in mapping]
    )


def test_large_lookup_join_keeps_hot_key_spread_across_tasks(
    spark, nothing_fits_a_broadcast
):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(30_000, numPartitions=8).select(skewed_key)
    lookup = LookupTable.of(spark.range(30_000).toDF("key"), ["key"])
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        task_counts = collect_rows(
            lookup.attach(facts_df).groupBy(F.spark_partition_id()).count()
        )
    assert sum(count for _, count in task_counts) == 30_000
    assert max(count for _, count in task_counts) < 4000


@pytest.mark.parametrize("descending", [False, True])
def test_cumulative_distribution_matches_brute_force_per_group(spark, descending):
    rows, expected = generate_skewed_rows(), []
    for key, values in group_values_by_key(rows).items():
        non_null = sorted((v for v in values if v is not None), reverse=descending)
        for value, count in Counter(values).items():
            preceding = non_null if value is None else non_null[: non_null.index(value)]
            expected.append(
                (
                    key,
                    value,
                    count,
                    len(preceding),
                    sum(preceding),
                    len(values),
                    sum(non_null),
                )
            )
    df = make_df(spark, rows, "key string, value bigint")
    assert_same_rows(
        compute_cumulative_distribution(df, ["key"], "value", descending), expected
    )


def test_exact_percentiles_use_nearest_rank_method(spark):
    rows = [*generate_skewed_rows(), ("single", 7)]
    percentiles = {f"p{p}": p for p in (1, 15, 50, 67, 100)}
    expected = []
    for key, values in group_values_by_key(rows).items():
        non_null = sorted(v for v in values if v is not None)
        quantiles = (
            non_null[math.ceil(p * len(non_null) / 100) - 1]
            for p in percentiles.values()
        )
        expected.append((key, len(non_null), *quantiles))
    df = make_df(spark, rows, "key string, value bigint")
    assert_same_rows(exact_percentiles(df, ["key"], "value", percentiles), expected)


def test_argmax_label_breaks_ties_and_ranks_nulls_last(spark):
    groups = {
        "a": [("b", 5), ("a", 5), (None, 5), ("A", 4)],
        "lowest": [("lowest", -(2**63)), ("a", None)],
        "x": [("y", None), ("x", None), (None, None)],
        None: [(None, 2), ("a", 1)],
    }
    rows = [
        (winner, *row) for winner, group_rows in groups.items() for row in group_rows
    ]
    df = make_df(spark, rows, "winner string, label string, amount bigint")
    actual_df = df.groupBy("winner").agg(argmax_label(F.col("label"), F.col("amount")))
    assert_same_rows(actual_df, [(winner, winner) for winner in groups])


def test_merges_adjacent_overlapping_and_nested_intervals(spark):
    intervals = [
        (0, 9),
        (2, 3),
        (5, 5),
        (5, 5),
        (10, 10),
        (12, 13),
        (12, 13),
        (13, 15),
        (17, 17),
    ]
    schema = "key string, first_hour timestamp, last_hour timestamp, hits bigint"
    df = make_df(
        spark, [("a", hour(start), hour(end), 1) for start, end in intervals], schema
    )
    assert_same_rows(
        merge_intervals(df, ["key"], "hits"),
        [
            ("a", hour(0), hour(10), 5),
            ("a", hour(12), hour(15), 3),
            ("a", hour(17), hour(17), 1),
        ],
    )


def test_frequent_itemsets_match_brute_force(spark, either_join):
    rng = random.Random(0)
    baskets = [rng.sample("abcdefghij", rng.randrange(7)) for _ in range(60)]
    baskets += [[f"long{n}" for n in range(14)]] * 4
    support = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = find_frequent_itemsets(
        make_df(spark, rows, "basket bigint, item string"), 4, 4
    )
    assert_same_rows(
        actual_df, [(" ".join(s), len(s), n) for s, n in support.items() if n >= 4]
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    nodes = [f"n{i}" for i in range(900)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:600]
    star = nodes[600:898]
    pair = nodes[898:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        tuple(pair),
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, EDGE_SCHEMA)),
        [
            (node, min(component), len(component))
            for component in (chain, star, pair)
            for node in component
        ],
    )
