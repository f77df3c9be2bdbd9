"""Single-task work units for large groups: a subset of a model's trees, or one node's subtree.

A *model* is one forest fitted on one training set, and a *query* is a row to predict. The target
``y`` is set for training rows and null for queries.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weftworks.operators.bootstrap import generate_tree_keys
from weftworks.operators.trees import (
    sum_bagged_predictions,
    bin_features,
    sum_tree_predictions,
)
from weftworks.runtime import get_task_count


def to_feature_matrix(table: pa.Table) -> np.ndarray:
    """Convert the array column ``x`` to a 2D feature matrix."""
    return table["x"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def grow_in_tasks(
    df: DataFrame,
    unit: Sequence[str],
    num_shards: Column,
    fit_predict: Callable[[pa.Table, np.ndarray, dict], np.ndarray],
) -> DataFrame:
    """Run ``fit_predict`` on each work unit and return its partial ``total`` for each query.

    Each unit's queries are hashed into ``num_shards`` shards, and its training rows are replicated
    to every shard.
    """

    def predict_shard(table: pa.Table) -> pa.Table:
        queries = table.filter(table["y"].is_null())
        training = table.filter(table["y"].is_valid())
        totals = np.empty(0)
        if len(queries):
            totals = fit_predict(
                training, to_feature_matrix(queries), queries.slice(0, 1).to_pylist()[0]
            )
        return pa.table({"query": queries["query"], "total": totals})

    query_shard = F.array(F.pmod(F.xxhash64("query"), num_shards))
    all_shards = F.sequence(F.lit(0), num_shards - 1)
    sharded_df = df.withColumn(
        "part", F.explode(F.when(F.isnull("y"), query_shard).otherwise(all_shards))
    )
    grouped = sharded_df.repartition(
        get_task_count(df.sparkSession), *unit, "part"
    ).groupBy(*unit, "part")
    return grouped.applyInArrow(predict_shard, "query bigint, total double")


def grow_slice(training: pa.Table, queries: np.ndarray, unit: dict) -> np.ndarray:
    """Fit every ``slices``-th tree of a model and sum the predictions for each query.

    Training rows are deduplicated, with their original counts in ``copies``.
    """
    x = to_feature_matrix(training)
    config = unit["forest"]
    tree_keys = generate_tree_keys(config["seed"], config["trees"])[
        unit["slice"] :: unit["slices"]
    ]
    y = training["y"].to_numpy()
    row_counts = training["copies"].to_numpy()
    return sum_bagged_predictions(
        x, y, queries, tree_keys, row_counts, **_get_tree_limits(config, x)
    )


def grow_node(training: pa.Table, queries: np.ndarray, unit: dict) -> np.ndarray:
    """Fit the subtree at the unit's ``node`` and ``depth``, and predict each query.

    Training rows are weighted by their bootstrap ``weight``.
    """
    x = to_feature_matrix(training)
    node_key = np.array([unit["node"]]).view(np.uint64)
    y = training["y"].to_numpy()
    weights = training["weight"].to_numpy()[None]
    limits = _get_tree_limits(unit["forest"], x, unit["depth"])
    return sum_tree_predictions(
        bin_features(x), y, weights, queries, node_key, **limits
    )


def _get_tree_limits(config: dict, x: np.ndarray, depth: int = 0) -> dict[str, int]:
    return {
        "split_features": config["split_features"] or x.shape[1],
        "max_depth": config["max_depth"] - depth if config["max_depth"] else len(x),
        "min_leaf_rows": config["min_leaf_rows"],
    }
