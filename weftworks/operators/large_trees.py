"""Distributed training for tree nodes whose training rows do not fit in a single task.

Rows are keyed by model and node, where the node key identifies the tree and the path to the node.
Bootstrap samples, feature sampling, split points and gains exactly match
:mod:`weftworks.operators.trees`, which handles a node as soon as it fits in a task. All large nodes
are split together, one level per pass, and branches that no query reaches are pruned.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftworks.operators.bootstrap import (
    bootstrap_weights,
    hash_rows,
    splitmix64,
    generate_tree_keys,
)
from weftworks.operators.forest_tasks import to_feature_matrix, grow_in_tasks, grow_node
from weftworks.operators.trees import TARGET_STEPS, choose_features
from weftworks.runtime import materialize, measured, get_task_count

_NODE_KEY = ["model", "node"]
_SLOT_KEY = [*_NODE_KEY, "feature"]
_SAMPLES_SCHEMA = (
    "model bigint, query bigint, x array<float>, y double, node bigint, weight bigint"
)
_SPLITS_SCHEMA = """
    model bigint, node bigint, feature bigint, below double, above double, children array<bigint>"""

# Cumulative sums use logarithmic ranges of feature values, 16 per power of two. For 32-bit floats,
# this gives fewer than 10,000 ranges, each with fewer than a million distinct values.
_RANGES_PER_DOUBLING = 16


def grow_large_models(df: DataFrame, max_task_rows: int) -> DataFrame:
    """Fit the trees and return partial sums of each ``query``'s ``total``, in multiple rows.

    ``df`` holds the models' queries and deduplicated training rows, with row counts in ``copies``.
    """
    configs_df = measured(df.select("model", "forest").distinct())
    repartitioned_df = df.repartition(
        get_task_count(df.sparkSession), "model", "query", "x", "y"
    )
    pending_df = repartitioned_df.mapInArrow(_draw_samples, _SAMPLES_SCHEMA)
    level_totals = []
    for depth in count():
        pending_df = materialize(pending_df)
        nodes_df = measured(_get_active_nodes(pending_df, configs_df, depth))
        is_small = F.col("may_split") & (F.col("samples") <= max_task_rows)
        num_shards = F.ceil(F.col("queries") / max_task_rows)
        small_nodes_df = nodes_df.where(is_small).select(
            *_NODE_KEY, "forest", "depth", "queries"
        )
        subtree_totals_df = grow_in_tasks(
            pending_df.join(small_nodes_df, _NODE_KEY), _NODE_KEY, num_shards, grow_node
        )

        large_nodes_df = nodes_df.where(F.col("may_split") & ~is_small)
        leaves_df = nodes_df.where(~is_small)
        if has_large_nodes := not large_nodes_df.isEmpty():
            splits_df = measured(_find_best_splits(pending_df, large_nodes_df))
            leaves_df = leaves_df.join(splits_df, _NODE_KEY, "left_anti")
        leaf_predictions_df = (
            pending_df.where(F.isnull("y"))
            .join(leaves_df, _NODE_KEY)
            .select("query", "mean")
        )
        level_totals.append(measured(subtree_totals_df.union(leaf_predictions_df)))
        if not has_large_nodes:
            return reduce(DataFrame.union, level_totals)
        pending_df = (
            pending_df.join(splits_df, _NODE_KEY)
            .withColumn("node", _child_node())
            .select(pending_df.columns)
        )


def _draw_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign all queries and a bootstrap sample of the training rows to each tree's root."""
    for batch in batches:
        model_ids = batch["model"].to_numpy()
        for model_id in np.unique(model_ids):
            table = pa.table(batch.filter(model_ids == model_id))
            config = table["forest"][0].as_py()
            is_query = table["y"].is_null().to_numpy()
            row_hashes = hash_rows(to_feature_matrix(table), table["y"].to_numpy())
            row_counts = table["copies"].fill_null(1).to_numpy()
            for root_key in generate_tree_keys(config["seed"], config["trees"])[
                :, None
            ]:
                (weights,) = bootstrap_weights(root_key, row_hashes, row_counts)
                samples = table.select(["model", "query", "x", "y"])
                samples = samples.append_column(
                    "node", [root_key.view(np.int64).repeat(len(table))]
                )
                samples = samples.append_column(
                    "weight", pa.array(weights, mask=is_query)
                )
                yield from samples.filter(is_query | (weights > 0)).to_batches()


def _get_active_nodes(
    pending_df: DataFrame, configs_df: DataFrame, depth: int
) -> DataFrame:
    """Return statistics for the nodes that contain at least one query."""
    min_y, max_y = F.min("y"), F.max("y")
    mean_y = F.when(min_y == max_y, min_y).otherwise(
        F.sum(F.col("y") * F.col("weight")) / F.sum("weight")
    )
    below_max_depth = F.coalesce(F.col("forest.max_depth") > depth, F.lit(True))
    return (
        pending_df.groupBy(_NODE_KEY)
        .agg(
            F.count("y").alias("samples"),
            F.count("query").alias("queries"),
            min_y.alias("low"),
            max_y.alias("high"),
            mean_y.alias("mean"),
        )
        .where(F.col("queries") > 0)
        .join(configs_df, "model")
        .withColumns(
            {"depth": F.lit(depth), "may_split": below_max_depth & F.expr("high > low")}
        )
    )


def _find_best_splits(pending_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Find the best split for each node.

    Returns the ``feature``, the values ``below`` and ``above`` the split, and the ``children`` keys.
    """
    left_weight, total_weight, left_sum, total_sum = (
        F.col(name).cast("double")
        for name in ("weight", "whole_weight", "steps", "whole_steps")
    )
    scaled_mean_diff = left_sum * total_weight - total_sum * left_weight
    right_weight = total_weight - left_weight
    gain = F.try_divide(
        scaled_mean_diff * scaled_mean_diff, left_weight * right_weight
    ).alias("gain")
    candidate_split = F.struct(
        gain, (-F.col("below")).alias("earliness"), "feature", "below", "above"
    )
    return (
        _compute_cumulative_sums(_build_histograms(pending_df, nodes_df))
        .join(
            nodes_df.select(
                *_NODE_KEY, "forest.min_leaf_rows", "forest.split_features"
            ),
            _NODE_KEY,
        )
        .where(F.least(left_weight, right_weight) >= F.col("min_leaf_rows"))
        .groupBy(*_SLOT_KEY, "features", "split_features")
        .agg(F.max(candidate_split).alias("best"))
        .groupBy(*_NODE_KEY, "features", "split_features")
        .agg(F.collect_list("best").alias("options"))
        .mapInArrow(_select_split_features, _SPLITS_SCHEMA)
    )


def _build_histograms(pending_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Sum ``weight`` and the weighted, quantized target (``steps``) per node, feature and value."""
    normalized_y = (F.col("y") - F.col("low")) / (F.col("high") - F.col("low"))
    weighted_steps = F.col("weight") * F.rint(normalized_y * TARGET_STEPS).cast(
        "bigint"
    )
    value = F.col("value").cast("double")
    biased_exponent = F.coalesce(F.log2(F.abs(value)) + 150, F.lit(0.0))
    return materialize(
        pending_df.where(F.isnotnull("y"))
        .join(nodes_df, _NODE_KEY)
        .withColumns({"steps": weighted_steps, "features": F.size("x")})
        .select(
            *_NODE_KEY,
            "features",
            "weight",
            "steps",
            F.posexplode("x").alias("feature", "value"),
        )
        .groupBy(*_SLOT_KEY, "features", "value")
        .agg(F.sum("weight").alias("weight"), F.sum("steps").alias("steps"))
        .withColumn(
            "range", F.signum(value) * F.rint(biased_exponent * _RANGES_PER_DOUBLING)
        )
    )


def _compute_cumulative_sums(histograms_df: DataFrame) -> DataFrame:
    """Add cumulative sums and the next feature value. Each window sorts only one range of values."""
    feature_window = Window.partitionBy(_SLOT_KEY)
    range_window = Window.partitionBy(*_SLOT_KEY, "range").orderBy("value")
    range_exprs = {"next_range": F.lead("least").over(feature_window.orderBy("range"))}
    cumulative_exprs = {}
    for name in ("weight", "steps"):
        range_exprs[f"{name}_before"] = F.sum(name).over(
            feature_window.orderBy("range")
        ) - F.col(name)
        range_exprs[f"whole_{name}"] = F.sum(name).over(feature_window)
        cumulative_exprs[name] = F.col(f"{name}_before") + F.sum(name).over(
            range_window
        )
    offsets_df = (
        histograms_df.groupBy(*_SLOT_KEY, "range")
        .agg(
            *(F.sum(name).alias(name) for name in cumulative_exprs),
            F.min("value").alias("least"),
        )
        .withColumns(range_exprs)
        .select(*_SLOT_KEY, "range", *range_exprs)
    )
    split_bounds = {
        "below": F.col("value").cast("double"),
        "above": F.coalesce(F.lead("value").over(range_window), "next_range").cast(
            "double"
        ),
    }
    return histograms_df.join(offsets_df, [*_SLOT_KEY, "range"]).withColumns(
        cumulative_exprs | split_bounds
    )


def _select_split_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits = []
        for node in batch.to_pylist():
            candidates = {
                candidate["feature"]: candidate for candidate in node["options"]
            }
            gains = np.full((1, node["features"]), -1.0)
            gains[0, list(candidates)] = [
                candidate["gain"] for candidate in candidates.values()
            ]
            node_key = np.array([node["node"]]).view(np.uint64)
            (feature,) = choose_features(
                gains, node_key, node["split_features"] or node["features"]
            )
            splits.append(
                {name: node[name] for name in _NODE_KEY}
                | {
                    name: candidates[feature][name]
                    for name in ("feature", "below", "above")
                }
                | {"children": splitmix64(node_key, np.arange(2)).view(np.int64)}
            )
        yield pa.RecordBatch.from_pylist(splits)


def _child_node() -> Column:
    midpoint = (F.col("below") + F.col("above")) / 2
    threshold = F.when(F.isnull("y"), midpoint).otherwise(F.col("below"))
    return F.get(
        "children", (F.get("x", F.col("feature").cast("int")) > threshold).cast("int")
    )
