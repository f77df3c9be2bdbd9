"""Test the edit-distance join against a brute-force comparison, using synthetic misspellings."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import create_df
from tests.compare import assert_same_rows, fetch_sql_rows
from weftworks.operators.components import connected_components
from weftworks.operators.rare_grams import _extract_ngrams, _select_rarest_ngrams
from weftworks.operators.similarity import (
    Tolerance,
    generate_candidate_pairs,
    find_similar_pairs,
)
from weftworks.plans.audit.queries import approx_similar_name_pairs

PREFIX = "wool yarn, natural grey "


def generate_misspellings(originals, count, max_edits, letters="abж🧶"):
    rng, texts = random.Random(7), set(originals)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, max_edits)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *letters])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def run_near_pairs(spark, texts, tolerance, **options):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return find_similar_pairs(df, "text", tolerance, **options).select(
        "a.text", "b.text", "edits"
    )


@pytest.mark.parametrize(
    "limits", [{"edits": 2}, {"percent": 15}, {"edits": 1, "percent": 20}]
)
def test_every_similar_pair_is_found_once(spark, limits):
    originals = [
        "",
        "ab",
        "abжab",
        "abababab",
        "wool yarn, grey 🧶",
        "пряжа шерстяная серая " * 3,
    ]
    texts = generate_misspellings(originals, 160, max_edits=6)
    expected = brute_force.near_pairs(texts, **limits)
    assert_same_rows(run_near_pairs(spark, texts, Tolerance(**limits)), expected)


@pytest.mark.parametrize("limits", [{"edits": 2}, {"percent": 30}])
def test_finds_all_pairs_in_oversized_buckets(spark, limits):
    texts = [
        f"wool yarn {suffix}" for suffix in generate_misspellings(["abab"], 150, 4)
    ]
    texts += list("abcdefghijklmn")
    pairs_df = run_near_pairs(spark, texts, Tolerance(**limits), bucket_anchors=12)
    assert_same_rows(pairs_df, brute_force.near_pairs(texts, **limits))


def test_finds_pairs_with_edits_on_either_side_of_shared_ngram(spark):
    originals = [
        "wool yarn, natural grey qzjxkvbpfhcms",
        "qzjxkvbpfhcms пряжа шерстяная серая",
    ]
    texts = generate_misspellings(originals, 200, max_edits=5, letters="ж🧶")
    pairs_df = run_near_pairs(spark, texts, Tolerance(percent=15), bucket_anchors=0)
    assert_same_rows(pairs_df, brute_force.near_pairs(texts, percent=15))


def create_shared_prefix_df(spark, count):
    rng = random.Random(count)
    suffixes = (
        "".join(rng.choices(string.ascii_lowercase, k=13)) for _ in range(count)
    )
    return create_df(spark, "text string", [(PREFIX + suffix,) for suffix in suffixes])


def test_candidate_pairs_scale_linearly_for_names_with_long_shared_prefix(spark):
    def count_candidate_pairs(name_count):
        df = create_shared_prefix_df(spark, name_count)
        return generate_candidate_pairs(df, "text", Tolerance(edits=2)).count()

    assert count_candidate_pairs(2000) < 2.2 * count_candidate_pairs(1000) < 10_000


def test_rarest_ngrams_skip_shared_prefix_even_if_suffix_repeats_its_ngrams(spark):
    names_df = create_shared_prefix_df(spark, 500).selectExpr(
        "text", "text AS id", "length(text) AS length", "5 AS allowed", "0 AS side"
    )
    rarest_df = _select_rarest_ngrams(
        _extract_ngrams(names_df, "side", F.col("width")),
        _extract_ngrams(names_df, "side", F.lit(1)),
    )
    assert rarest_df.agg(F.count("*"), F.min("start")).first() == (6 * 500, len(PREFIX))


@pytest.mark.parametrize("bucket_anchors", [5, 1000])
def test_matches_only_rows_from_opposite_sides(spark, bucket_anchors):
    texts = generate_misspellings(["wool yarn"], 120, 3)
    side = {text: i % 3 == 0 for i, text in enumerate(texts)}
    df = create_df(spark, "text string, side boolean", side.items())
    pairs_df = find_similar_pairs(
        df, "text", Tolerance(2), across="side", bucket_anchors=bucket_anchors
    )
    expected = [
        pair
        for pair in brute_force.near_pairs(texts, 2)
        if side[pair[0]] != side[pair[1]]
    ]
    assert_same_rows(pairs_df.select("a.text", "b.text", "edits"), expected)


def test_long_strings_are_compared_without_truncation(spark):
    text = "x" * 5000
    within_limit = text[:-750] + "y" * 750
    over_limit = text[:-751] + "z" * 751
    pairs_df = run_near_pairs(
        spark, [text, within_limit, over_limit, "x"], Tolerance(percent=15)
    )
    assert_same_rows(pairs_df, [(text, within_limit, 750)])


def test_similar_name_pairs_match_brute_force(spark, awkward_dir):
    rows = fetch_sql_rows(awkward_dir, "spellings")
    names = [row["spelling"] for row in rows if row["column_name"] == "item_name"]
    expected = [
        (a, b, edits, 100 * (1 - edits / max(len(a), len(b))))
        for a, b, edits in brute_force.near_pairs(names, percent=15)
    ]
    assert_same_rows(approx_similar_name_pairs(spark, awkward_dir), expected)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 600)),
        *((701, 702), (702, 700), (700, 701), (701, 700), (800, 800)),
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 300) for node in [*range(301, 600), 999]),
        *((701, 700), (702, 700)),
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )
