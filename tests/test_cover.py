import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import create_df
from tests.compare import collect_sorted_rows
from weftworks.operators.cover import find_min_covers
from weftworks.operators.cover_search import search_cover, find_min_cover


@settings(max_examples=600, deadline=None)
@given(
    weights=st.lists(st.integers(1, 12) | st.integers(1, 90), min_size=1, max_size=10),
    scale=st.sampled_from([1, 25]),
    target=st.integers(1, 200),
    max_items=st.integers(1, 6),
)
def test_search_matches_brute_force(weights, scale, target, max_items):
    weights = [weight * scale for weight in weights]
    expected = brute_force.cover(weights, target, max_items)
    assert find_min_cover(weights, target, max_items) == expected
    assert search_cover(weights, target, max_items) == expected


@pytest.mark.parametrize("spread", [3, 40_000, 3_000_000])
def test_search_matches_brute_force_with_many_fine_grained_weights(spread):
    rng = random.Random(spread)
    for _ in range(8):
        weights = [
            rng.choice([1, 5]) * 10**6 + rng.randrange(spread) for _ in range(17)
        ]
        target = rng.randrange(25_000_000)
        assert search_cover(weights, target, 6) == brute_force.cover(weights, target, 6)


@pytest.mark.parametrize("count, seconds", [(120, 1), (1000, 10)])
def test_search_meets_time_limit_when_no_exact_sum_exists(count, seconds):
    rng = random.Random(count)
    weights = [rng.choice([1, 5]) * 10**6 + rng.randrange(50_000) for _ in range(count)]
    start_time = time.process_time()
    selected_indices = find_min_cover(weights, 13_900_000, 6)
    assert time.process_time() - start_time < seconds
    sorted_indices = sorted(range(count), key=weights.__getitem__)
    large_weight_indices = [i for i in sorted_indices if weights[i] >= 5 * 10**6]
    assert list(selected_indices) == sorted(
        sorted_indices[:4] + large_weight_indices[:2]
    )


def test_search_scales_to_thousands_of_fine_grained_weights():
    rng = random.Random(1)
    weights = [rng.randint(250_000, 4_000_000) for _ in range(5000)]
    selected_indices = find_min_cover(weights, 19_900_000, 6)
    assert (sum(weights[i] for i in selected_indices), len(selected_indices)) == (
        19_900_000,
        5,
    )


def test_selects_minimum_weight_when_all_items_exceed_target(spark):
    rows = [("g", i, weight, [10]) for i, weight in enumerate([900, 700, 800, 700])]
    items_df = create_df(
        spark, "g string, id bigint, weight bigint, targets array<bigint>", rows
    )
    assert collect_sorted_rows(
        find_min_covers(items_df, ["g"], "id", "weight", "targets", 6), "id"
    ) == [(1,)]


def test_finds_optimal_covers_for_large_group(spark):
    items_df = spark.range(300_000).withColumns(
        {
            "g": F.lit("hot"),
            "weight": F.col("id") % 3 * 2 + 5,
            "targets": F.lit([8, 9, 70, 63]),
        }
    )
    covers_df = find_min_covers(
        items_df.withColumn("targets", F.sort_array("targets")),
        ["g"],
        "id",
        "weight",
        "targets",
        6,
        4,
    )
    weight_nine_rows = [(item_id, 3) for item_id in (5, 8, 11, 14, 17, 20)]
    assert set(collect_sorted_rows(covers_df, "id", "target_no")) == {
        (2, 1),
        *weight_nine_rows,
        (1, 4),
    }
