import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import assert_same_rows, collect_sorted_rows
from weftworks.operators.keys import replace_older_groups, upsert
from weftworks.operators.quantiles import weighted_quantiles
from weftworks.operators.ranking import lag_within, rank_within
from weftworks.operators.statistics import correlation_matrix
from weftworks.operators.subtotals import aggregate_grouping_sets


def test_sliced_ranking_matches_single_window_ranking(spark):
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["hot"] * 8 + ["x", None]), rng.randint(0, 40))
        for i in range(900)
    ]
    df = create_df(spark, "id int, key string, score int", rows)
    sort_orders = {"tied": [F.desc("score")], "unique": [F.col("score"), F.desc("id")]}
    assert_same_rows(
        rank_within(df, ["key"], sort_orders, window_rows=50),
        rank_within(df, ["key"], sort_orders),
    )


@pytest.mark.parametrize("window_rows", [5, 500])
def test_lag_within_handles_any_group_size(spark, window_rows):
    groups = {"hot": range(0, 300, 3), None: [4, 7], "single": [1]}
    df = create_df(
        spark, "key string, n int", [(key, n) for key in groups for n in groups[key]]
    )
    expected = [
        (key, *pair)
        for key, values in groups.items()
        for pair in zip(values, [None, *values])
    ]
    assert_same_rows(lag_within(df, ["key"], "n", window_rows), expected)


def test_weighted_quantiles_are_exact_for_clustered_values_with_outliers(spark):
    rng = random.Random(2)
    cents = [10**14 + rng.randint(0, 5000) for _ in range(400)] + [
        -(10**17),
        -3,
        0,
        10**17,
    ]
    rows = [(Decimal(value) / 100, rng.randint(1, 4)) for value in cents]
    sorted_values = sorted(value for value, weight in rows for _ in range(weight))
    levels = [Fraction(0), Fraction(1, 3), Fraction(2, 3), Fraction(1)]

    df = create_df(spark, "value decimal(28,2), weight bigint", [*rows, (None, 9)])
    for level, quantile in zip(
        levels, weighted_quantiles(df, "value", "weight", levels)
    ):
        lower_idx, offset = divmod(level * (len(sorted_values) - 1), 1)
        assert quantile == (
            sorted_values[lower_idx],
            sorted_values[lower_idx + bool(offset)],
            offset,
        )
    assert weighted_quantiles(df.limit(0), "value", "weight", levels) is None


def test_correlation_matrix_uses_pairwise_complete_rows(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(300, 2)), columns=["a", "b"])
    pdf = pdf.assign(
        far=pdf.a + pdf.b + 1e6, flat=0.1, gappy=pdf.b.where(pdf.a > 0) ** 3
    )
    pdf["flat_where_gappy"] = pdf.a.clip(upper=0)
    not_null = pdf.notna().astype(int)
    counts = not_null.T @ not_null
    pearson = pdf.corr()

    result = correlation_matrix(
        spark.createDataFrame(pdf).repartition(5), list(pdf)
    ).collect()
    assert len(result) == 36
    for col_a, col_b, count, correlation in result:
        assert count == counts.at[col_a, col_b]
        expected = pearson.at[col_a, col_b]
        assert correlation == (None if pd.isna(expected) else pytest.approx(expected))


def test_grouping_sets_return_grand_total_for_empty_input(spark):
    empty_df = create_df(spark, "region string, id bigint", [("x", 1)]).limit(0)
    grouping_sets = {"region": ["region"], "total": []}
    totals_df = aggregate_grouping_sets(
        empty_df, "level", grouping_sets, {"rows": F.count("*")}, {"ids": "id"}
    )
    assert collect_sorted_rows(totals_df) == [("total", None, 0, 0)]


def test_upsert_matches_null_keys(spark):
    existing_df = create_df(
        spark, "key string, value int", [("a", 1), ("b", 1), (None, 1)]
    )
    incoming_df = create_df(
        spark, "key string, value int", [("b", 2), ("c", 2), (None, 2)]
    )
    assert collect_sorted_rows(upsert(existing_df, incoming_df, ["key"])) == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
        (None, 2),
    ]


def test_only_newer_version_replaces_group(spark):
    schema = "key string, version int, origin string"
    existing_df = create_df(spark, schema, [(key, 2, "stored") for key in "aabc"])
    incoming_df = create_df(
        spark, schema, [("a", 3, "new"), ("b", 2, "new"), ("c", 1, "new")]
    )
    merged_df = replace_older_groups(existing_df, incoming_df, ["key"], "version")
    assert collect_sorted_rows(merged_df) == [
        ("a", 3, "new"),
        ("b", 2, "stored"),
        ("c", 2, "stored"),
    ]
