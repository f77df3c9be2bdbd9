"""Tests for per-group forests: parity with a recursive reference tree and holdout accuracy."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from weftworks.operators.bootstrap import bootstrap_weights, generate_tree_keys
from weftworks.operators.forest import ForestConfig, forests_column, predict_by_group
from weftworks.operators.trees import (
    sum_bagged_predictions,
    bin_features,
    sum_tree_predictions,
)

FEATURES = ["a", "b", "c"]
TREE_KEYS = generate_tree_keys(42, 20)


def reference_tree_predictions(x, y, weights, query, depth, min_leaf):
    def squared_error(mask):
        return (
            weights[mask] * (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        ).sum()

    splits = []
    for feature in range(x.shape[1] if depth and np.ptp(y) else 0):
        values = np.unique(x[:, feature]).astype(float)
        for threshold in (values[:-1] + values[1:]) / 2:
            left = x[:, feature] <= threshold
            if min(weights[left].sum(), weights[~left].sum()) >= min_leaf:
                splits.append(
                    (squared_error(left) + squared_error(~left), feature, threshold)
                )
    if not splits:
        return {np.average(y, weights=weights).round(9)}

    # Ties between the best splits may be broken at random, so return every possible prediction.
    predictions = set()
    for _, feature, threshold in (
        split for split in splits if split[0] < min(splits)[0] + 1e-12
    ):
        in_branch = (x[:, feature] <= threshold) == (query[feature] <= threshold)
        predictions |= reference_tree_predictions(
            x[in_branch], y[in_branch], weights[in_branch], query, depth - 1, min_leaf
        )
    return predictions


@pytest.mark.parametrize("depth, min_leaf", [(99, 1), (2, 1), (99, 5)])
def test_tree_matches_recursive_reference(depth, min_leaf):
    rng = np.random.default_rng(depth + min_leaf)
    x, queries = (
        rng.integers(0, 8, (n_rows, 3)).astype(np.float32) for n_rows in (60, 25)
    )
    y = x[:, 0] * x[:, 1] + rng.normal(size=60)
    weights = rng.poisson(1, (1, 60))
    in_bag = weights[0] > 0

    predictions = sum_tree_predictions(
        bin_features(x), y, weights, queries, TREE_KEYS[:1], 3, depth, min_leaf
    )
    for query, prediction in zip(queries, predictions):
        valid_predictions = reference_tree_predictions(
            x[in_bag], y[in_bag], weights[0, in_bag], query, depth, min_leaf
        )
        assert prediction.round(9) in valid_predictions


def test_batch_predictions_match_single_row_predictions():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 4, (80, 6)).astype(np.float32)
    y = rng.integers(0, 3, 80) * 1.0
    tree_params = {"split_features": 2, "max_depth": 80, "min_leaf_rows": 1}
    single_row_predictions = [
        sum_bagged_predictions(x, y, row[None], TREE_KEYS, **tree_params)[0]
        for row in x
    ]
    assert sum_bagged_predictions(x, y, x, TREE_KEYS, **tree_params) == pytest.approx(
        single_row_predictions
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Build four groups: two with opposite slopes, one constant and one with no training rows."""
    rng, groups = np.random.default_rng(6), []
    for name, n_rows, slope in [
        ("up", 900, 4),
        ("down", 150, -4),
        ("flat", 700, 0),
        ("new", 5, 1),
    ]:
        group = pd.DataFrame(rng.uniform(-1, 1, (n_rows, 3)), columns=FEATURES)
        y_true = 0.1 + slope * (group.a + (group.b > 0))
        is_train = (group.index % 5 > 0) & (name != "new")
        groups.append(
            group.assign(name=name, truth=y_true, target=y_true.where(is_train))
        )
    pdf = pd.concat(groups, ignore_index=True).reset_index(names="id")
    return spark.createDataFrame(pa.table(pdf)).select(
        "*", ForestConfig(trees=12).column()
    )


def predict(df, **kwargs):
    return predict_by_group(df, ["name"], FEATURES, **kwargs)


@pytest.mark.parametrize(
    "limits", [{}, {"task_rows": 250}], ids=["in_tasks", "split_by_spark"]
)
def test_fits_separate_model_per_group(examples, limits):
    result_pdf = predict(examples, **limits).drop("forest").toPandas().set_index("name")
    assert result_pdf.groupby("name").size().to_dict() == {
        "up": 180,
        "down": 30,
        "flat": 140,
        "new": 5,
    }
    for group in (result_pdf.loc["up"], result_pdf.loc["down"]):
        mae = (group.prediction - group.truth).abs().mean()
        assert mae < 0.15 * (group.train_mean - group.truth).abs().mean()
    assert (result_pdf.loc["flat"].prediction == 0.1).all()
    assert result_pdf.loc["new"].prediction.isna().all()


def test_predictions_are_independent_of_row_order_and_task_slicing(examples):
    shuffled_df = examples.orderBy("c").repartition(3)
    expected = dict(collect_sorted_rows(predict(examples), "id", "prediction"))
    actual = dict(
        collect_sorted_rows(predict(shuffled_df, slice_rows=200), "id", "prediction")
    )
    assert len(expected) == 355
    assert actual == pytest.approx(expected, abs=2e-9)


def test_distributed_training_matches_single_task_training(spark):
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.normal(size=360), *rng.integers(-2, 3, (2, 360))])
    pdf = pd.DataFrame(x, columns=FEATURES).assign(time=np.arange(360) % 12)
    quantity = (3 * pdf.b + pdf.a * pdf.c + rng.normal(size=360)).round(1)
    targets = {"quantity": quantity, "sale": (quantity > 0) * 1.0}
    groups = [
        pdf.assign(name=name, target=y.where(y.index >= 110))
        for name, y in targets.items()
    ]
    examples_pdf = pd.concat(
        [*groups, *[group[-3:] for group in groups] * 10], ignore_index=True
    )
    examples_pdf.loc[examples_pdf.target.isna(), "time"] = np.resize(
        [0, 8, 12, 12, 12], 220
    )
    configs = [
        ForestConfig(6),
        ForestConfig(6, 1, split_features=1),
        ForestConfig(4, max_depth=2, min_leaf_rows=70),
    ]
    examples_df = spark.createDataFrame(pa.table(examples_pdf.reset_index(names="id")))
    examples_df = examples_df.select("*", forests_column(configs))

    single_task_rows = predict(examples_df, time=F.col("time")).collect()
    assert len({row.prediction for row in single_task_rows}) > 150
    assert_same_rows(
        predict(examples_df, time=F.col("time"), task_rows=50), single_task_rows
    )


def test_small_groups_avoid_python_udfs_and_match_numpy(spark, capsys):
    rng = np.random.default_rng(8)
    x = rng.choice([-2.5, -0.0, 0.0, 1.0, 7.0, np.inf], (400, 3)).astype(np.float32)
    y = rng.integers(-1, 4, 400) / 2
    x[200:], y[200:] = x[200], y[200]
    pdf = pd.DataFrame(x, columns=FEATURES).assign(
        target=y, time=rng.integers(0, 4, 400)
    )
    pdf["name"] = np.resize(["tiny", *["large", None] * 20], 400)
    pdf["target"] = pdf.target.where(pdf.index % 9 > 0)
    configs = [
        ForestConfig(8),
        ForestConfig(8, -3, split_features=1),
        ForestConfig(5, max_depth=2, min_leaf_rows=4),
    ]
    examples_df = spark.createDataFrame(pa.table(pdf.reset_index(names="id")))
    result_df = predict(
        examples_df.select("*", forests_column(configs)), time=F.col("time")
    )
    result_df.explain()
    assert not re.search("Python|InArrow|InPandas", capsys.readouterr().out)

    result_rows = result_df.collect()
    group_names = pdf.name.fillna("")
    assert len(result_rows) == pdf.target.isna().sum() * len(configs)
    for row in result_rows:
        is_train = (
            pdf.target.notna()
            & (group_names == group_names[row.id])
            & (pdf.time < row.time)
        )
        n_trees, seed, split_features, max_depth, min_leaf_rows = row.forest
        expected = None
        if is_train.any():
            tree_params = {
                "split_features": split_features or 3,
                "max_depth": max_depth or len(x),
            }
            model_inputs = (
                x[is_train],
                y[is_train],
                x[[row.id]],
                generate_tree_keys(seed, n_trees),
            )
            expected = (
                sum_bagged_predictions(
                    *model_inputs, min_leaf_rows=min_leaf_rows, **tree_params
                )[0]
                / n_trees
            )
        assert (row.train_rows, row.prediction) == pytest.approx(
            (is_train.sum(), expected)
        )


@pytest.mark.parametrize("split_features", [1, 2, 3])
def test_deep_trees_match_numpy_on_constant_discrete_and_continuous_features(
    spark, split_features
):
    rng = np.random.default_rng(9)
    columns = [np.ones(600), rng.integers(0, 3, 600), rng.normal(size=600)]
    x = np.column_stack(columns).astype(np.float32)
    y = rng.poisson(0.7, 600) * 1.0
    pdf = pd.DataFrame(x, columns=FEATURES).assign(name="one", target=y)
    pdf["target"] = pdf.target.where(pdf.index < 400)
    examples_df = spark.createDataFrame(pa.table(pdf.reset_index(names="id")))
    result_df = predict(
        examples_df.select(
            "*", ForestConfig(len(TREE_KEYS), 42, split_features).column()
        )
    )

    tree_params = {
        "split_features": split_features,
        "max_depth": 400,
        "min_leaf_rows": 1,
    }
    expected = sum_bagged_predictions(
        x[:400], y[:400], x[400:], TREE_KEYS, **tree_params
    ) / len(TREE_KEYS)
    assert [
        row.prediction for row in result_df.orderBy("id").collect()
    ] == pytest.approx(expected)


@pytest.mark.parametrize("width, min_leaf_rows", [(15, 1), (15, 3), (32, 1), (33, 1)])
def test_short_series_with_many_tied_splits_match_numpy(spark, width, min_leaf_rows):
    rng = np.random.default_rng(width)
    feature_cols = [f"f{i}" for i in range(width)]
    x = rng.integers(0, 5, (12, 40, width)).astype(np.float32)
    y = rng.poisson(1.5, (12, 40)) - 1.0
    x[::2, :, 0], x[::3, :, -1] = y[::2], -y[::3]
    pdf = pd.DataFrame(x.reshape(-1, width), columns=feature_cols).assign(
        target=y.ravel()
    )
    pdf["name"], pdf["target"] = pdf.index // 40, pdf.target.where(pdf.index % 40 < 30)
    examples_df = spark.createDataFrame(pa.table(pdf.reset_index(names="id")))
    config_col = ForestConfig(len(TREE_KEYS), min_leaf_rows=min_leaf_rows).column()
    result_df = predict_by_group(
        examples_df.select("*", config_col), ["name"], feature_cols
    ).orderBy("id")

    tree_params = {
        "split_features": width,
        "max_depth": 30,
        "min_leaf_rows": min_leaf_rows,
    }
    prediction_sums = [
        sum_bagged_predictions(xs[:30], ys[:30], xs[30:], TREE_KEYS, **tree_params)
        for xs, ys in zip(x, y)
    ]
    expected = np.concatenate(prediction_sums) / len(TREE_KEYS)
    assert [row.prediction for row in result_df.collect()] == pytest.approx(expected)


@pytest.mark.parametrize("copies", [1, 7, 1_000_000])
def test_bootstrap_weights_scale_with_duplicate_count(copies):
    weights = bootstrap_weights(
        TREE_KEYS, generate_tree_keys(1, 2000), np.full(2000, copies)
    )
    assert (weights.mean(), weights.var()) == pytest.approx((copies, copies), rel=0.03)


def test_forest_config_rejects_zero_trees():
    with pytest.raises(ValueError):
        ForestConfig(trees=0)
