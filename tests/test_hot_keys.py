"""Skew-aware operators that split hot keys return the same rows as their naive equivalents."""

from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import asc, desc, lag, last, spark_partition_id

from marketweave.operators import overlap
from marketweave.operators.joins import spread_join
from marketweave.operators.price_alerts import find_next_price_drops
from marketweave.operators.ranking import with_global_rank
from marketweave.operators.timeline import Timeline
from marketweave.session import settings
from tests.builders import Event, time_after_noon, create_events_df, create_df
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return skewed rows (1/3 on one hot key, 1/3 null) and a lookup table for half of the keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(6_000).selectExpr("id", key_expr)
    return skewed_df, spark.range(0, 6_000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed, as_if_large, how):
    skewed_df, lookup_df = skewed
    assert_rows(
        spread_join(skewed_df, lookup_df, ["key"], how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_hot_keys_across_partitions(spark, skewed, as_if_large):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids_df = spread_join(*skewed, ["key"], "left").select(
            spark_partition_id().alias("task")
        )
        assert max(collect_rows(partition_ids_df.groupBy("task").count(), "count")) < (
            1_000,
        )


def test_salted_join_handles_empty_input(skewed, as_if_large):
    skewed_df, lookup_df = skewed
    assert_rows(spread_join(skewed_df.filter("id < 0"), lookup_df, ["key"]), [])


def test_salted_join_rejects_join_types_that_duplicate_replicated_rows(skewed):
    with pytest.raises(ValueError):
        spread_join(*skewed, ["key"], "full")


@pytest.mark.parametrize("backwards", [False, True])
def test_timeline_matches_window_partitioned_by_key(spark, backwards):
    rng = Random(0)
    df = create_df(
        spark,
        [
            (
                rng.choice("aaab"),
                time_after_noon(rng.randrange(90) / 3),
                n,
                rng.choice([n, None, None]),
            )
            for n in range(200)
        ],
        "key string, time timestamp, tie bigint, value bigint",
    )
    timeline = Timeline(["key"], "time", ties=["tie"], backwards=backwards)
    key_window = Window.partitionBy("key").orderBy(
        *map(desc if backwards else asc, ["time", "tie"])
    )

    lagged_df = df.withColumn("before", lag("value").over(key_window))
    assert_rows(timeline.with_previous(df, "value", "before"), collect_rows(lagged_df))
    filled_df = df.withColumn("value", last("value", ignorenulls=True).over(key_window))
    assert_rows(timeline.filled(df, "value"), collect_rows(filled_df))


def test_global_rank_numbers_rows_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = with_global_rank(spark.range(500), [desc("id")])
    assert_rows(ranked_df, [(n, 500 - n) for n in range(500)])


def generate_skewed_sets() -> dict[str, set[str]]:
    """Generate sets, including exact duplicates, with a few members that occur in most of them."""
    rng = Random(1)
    members = [f"m{n}" for n in range(40)]
    weights = [1 / (n + 1) for n in range(40)]
    sets = {
        f"o{n}": set(rng.choices(members, weights, k=1 + n % 12)) for n in range(70)
    }
    return (
        sets
        | {f"twin{n}": {"m0", "m1", "m2"} for n in range(9)}
        | {"all": set(members)}
    )


SETS = generate_skewed_sets()


@pytest.fixture
def memberships(spark):
    rows = [(set_id, member) for set_id, members in SETS.items() for member in members]
    return create_df(
        spark,
        rows + rows[:20] + [(None, "m0"), ("o1", None)],
        "set string, item string",
    )


@pytest.mark.parametrize("quiet_limit", [0, 8])
def test_most_shared_is_exact_regardless_of_hot_key_threshold(memberships, quiet_limit):
    matches_by_set = defaultdict(list)
    for set_id, other_id in combinations(SETS, 2):
        if (intersection_size := len(SETS[set_id] & SETS[other_id])) >= 2:
            matches_by_set[set_id].append((-intersection_size, other_id))
            matches_by_set[other_id].append((-intersection_size, set_id))
    expected = [
        (set_id, rank, other_id, -negated_size)
        for set_id, matches in matches_by_set.items()
        for rank, (negated_size, other_id) in enumerate(sorted(matches)[:3], start=1)
    ]
    actual_df = overlap.most_shared(
        memberships, "set", "item", k=3, quiet_limit=quiet_limit
    )
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("quiet_limit", [0, 8])
def test_similar_sets_is_exact_regardless_of_hot_key_threshold(
    memberships, quiet_limit
):
    threshold, expected = Fraction(2, 5), []
    for set_id, other_id in combinations(sorted(SETS), 2):
        intersection_size = len(SETS[set_id] & SETS[other_id])
        union_size = len(SETS[set_id] | SETS[other_id])
        if (
            intersection_size >= 2
            and Fraction(intersection_size, union_size) >= threshold
        ):
            expected.append(
                (set_id, other_id, intersection_size, intersection_size / union_size)
            )
    actual_df = overlap.similar_sets(
        memberships, "set", "item", threshold, 2, quiet_limit
    )
    assert_rows(actual_df, expected)


@pytest.mark.parametrize(
    "search",
    [
        lambda df: overlap.most_shared(df, "set", "item", k=5),
        lambda df: overlap.similar_sets(df, "set", "item", Fraction(2, 5), 3),
    ],
    ids=["most_shared", "similar_sets"],
)
def test_join_output_scales_linearly_with_twenty_hot_keys(spark, monkeypatch, search):
    def count_joined_rows(num_sets: int) -> int:
        rng, rows, counts = Random(2), [], []
        for pair_id in range(num_sets // 2):
            items = [f"busy{n}" for n in rng.sample(range(20), 6)] + [
                f"{pair_id}{c}" for c in "abcd"
            ]
            rows += [(f"{pair_id}{side}", item) for side in "xy" for item in items]

        def spy_spread_join(*args, **kwargs):
            counts.append((joined_df := spread_join(*args, **kwargs)).count())
            return joined_df

        monkeypatch.setattr(overlap, "spread_join", spy_spread_join)
        assert (
            search(create_df(spark, rows, "set string, item string")).count()
            >= num_sets // 2
        )
        return sum(counts)

    assert count_joined_rows(4_000) < 2.4 * count_joined_rows(2_000)


def test_lsh_banding_matches_large_sets_of_hot_keys_with_few_candidates(
    spark, monkeypatch
):
    rng, rows, candidate_counts = Random(4), [], []
    for pair_id in range(300):
        items = [f"m{n}" for n in rng.sample(range(1_000), 50)]
        rows += [(f"{pair_id}x", item) for item in items[:35]]
        rows += [(f"{pair_id}y", item) for item in items[15:]]
    original_count_common = overlap._count_common

    def spy_count_common(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_count_common(candidates_df, *args)

    monkeypatch.setattr(overlap, "_count_common", spy_count_common)
    sets_df = create_df(spark, rows, "set string, item string")
    exact_pairs, lsh_pairs = (
        set(
            collect_rows(
                overlap.similar_sets(
                    sets_df, "set", "item", Fraction(2, 5), 3, 0, miss_rate
                )
            )
        )
        for miss_rate in (0.0, 0.01)
    )
    assert exact_pairs == {
        (f"{pair_id}x", f"{pair_id}y", 20, 0.4) for pair_id in range(300)
    }
    assert lsh_pairs <= exact_pairs and len(lsh_pairs) >= 0.97 * len(exact_pairs)
    assert candidate_counts[1] < candidate_counts[0] / 20


@pytest.mark.parametrize(
    "bucket", [timedelta(seconds=1), timedelta(minutes=7), timedelta(days=1)]
)
def test_finds_next_price_drop_across_buckets(spark, bucket):
    prices = [float(price) for price in Random(3).choices(range(1, 30), k=300)]
    events_df = create_events_df(
        spark,
        [Event(time_after_noon(n), price=price) for n, price in enumerate(prices)],
    )
    drop_indices = [
        [m for m in range(n, 300) if prices[m] < prices[n]] for n in range(300)
    ]
    expected = [
        (time_after_noon(n), prices[n], time_after_noon(m[0]), prices[m[0]])
        for n, m in enumerate(drop_indices)
        if m
    ]
    assert_rows(find_next_price_drops(events_df, bucket).drop("product_id"), expected)
