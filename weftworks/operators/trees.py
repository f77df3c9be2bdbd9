"""Executor-side step of the grouped random forests: regression trees fitted to one group's rows.

The trees follow Breiman, "Random Forests" (2001). They are used once, so none is stored, and only
the branches reached by the query rows (the rows to predict) are grown. A node's random choices
depend only on its own key, so the predictions equal those of fully grown trees.

All trees are grown together, one level at a time. A *sample* is a (tree, row) pair, a *slot* is a
(node, feature) pair, and a *bin* is one distinct value in a slot.
"""

from typing import NamedTuple

import numpy as np

from weftworks.operators.bootstrap import bootstrap_weights, hash_rows, splitmix64

# Trees are batched into arrays of about this many elements, which fit in the CPU cache.
_ARRAY_CELLS = 300_000

# Splits are compared on targets quantized to integers from 0 to this value over each node's range.
# Their sums are exact, so any summation order, here or in Spark, selects the same split.
TARGET_STEPS = 2.0**24


class Bins(NamedTuple):
    """Each bin's ``slot`` and ``value``, ascending, and each sample's bin index per feature."""

    slot: np.ndarray
    value: np.ndarray
    of_sample: np.ndarray


class _Samples(NamedTuple):
    """The samples at one tree level.

    ``place`` is a sample's row index in the parent level's ``Bins.of_sample``. ``copy`` selects its
    copy of the parent bins: the tree index at the root, and the split side below it.
    """

    node: np.ndarray
    weight: np.ndarray
    target: np.ndarray
    place: np.ndarray
    copy: np.ndarray

    def where(self, mask: np.ndarray) -> "_Samples":
        indices = np.flatnonzero(mask)
        return _Samples(*(values[indices] for values in self))


def bin_features(x: np.ndarray) -> Bins:
    """Build the bins for a root node containing all rows."""
    order = np.argsort(x.T)
    sorted_values = np.sort(x.T)
    is_bin_start = np.ones(order.shape, bool)
    is_bin_start[:, 1:] = sorted_values[:, 1:] != sorted_values[:, :-1]
    row_bins = np.empty(x.shape, np.intp)
    np.put_along_axis(
        row_bins.T, order, is_bin_start.cumsum().reshape(order.shape) - 1, axis=1
    )
    return Bins(
        np.nonzero(is_bin_start)[0], sorted_values[is_bin_start].astype(float), row_bins
    )


def sum_bagged_predictions(
    x: np.ndarray,
    y: np.ndarray,
    queries: np.ndarray,
    tree_keys: np.ndarray,
    row_counts: np.ndarray | None = None,
    **tree_params: int,
) -> np.ndarray:
    """Sum the predictions of one tree per key, each grown on its own bootstrap sample.

    If a bootstrap sample is empty, as can happen in a tiny group, the tree uses every row once.
    """
    row_hashes, first_indices, inverse = np.unique(
        hash_rows(x, y), return_index=True, return_inverse=True
    )
    x = x[first_indices]
    y = y[first_indices]
    row_counts = np.bincount(inverse, row_counts).astype(np.int64)
    root_bins = bin_features(x)
    total = np.zeros(len(queries))
    batch_size = max(1, _ARRAY_CELLS // (x.size + len(queries)))
    for start in range(0, len(tree_keys), batch_size):
        keys = tree_keys[start : start + batch_size]
        weights = bootstrap_weights(keys, row_hashes, row_counts)
        weights[~weights.any(axis=1)] = row_counts
        total += sum_tree_predictions(
            root_bins, y, weights, queries, keys, **tree_params
        )
    return total


def sum_tree_predictions(
    root_bins: Bins,
    y: np.ndarray,
    weights: np.ndarray,
    queries: np.ndarray,
    keys: np.ndarray,
    split_features: int,
    max_depth: int,
    min_leaf_rows: int,
) -> np.ndarray:
    """Sum the predictions of trees grown with the sample weights ``weights[tree, row]``."""
    n_features = queries.shape[1]
    total = np.zeros(len(queries))
    query_node, query_idx = np.divmod(np.arange(len(keys) * len(queries)), len(queries))
    tree, row = np.nonzero(weights)
    samples = _Samples(
        tree, weights[tree, row].astype(float), y[row], place=row, copy=tree
    )
    # `children[copy, parent]` is a node index. There is one copy per tree, then one per split side.
    bins = root_bins
    children = np.arange(len(keys))[:, None]

    for depth in range(max_depth + 1):
        mean, quantized_targets = _means_and_steps(samples, len(keys))
        is_impure = (np.bincount(samples.node, quantized_targets) > 0)[samples.node]
        if depth == max_depth or not is_impure.any():
            return total + np.bincount(query_idx, mean[query_node], len(total))

        samples = samples.where(is_impure)
        bins = _inherit_bins(bins, samples, children)
        gain = _compute_split_gains(
            bins, samples, quantized_targets[is_impure], min_leaf_rows
        )
        feature, split_bin = _choose_splits(
            gain, bins.slot, keys, n_features, split_features
        )

        at_leaf = split_bin[query_node] < 0
        total += np.bincount(query_idx[at_leaf], mean[query_node[at_leaf]], len(total))
        query_node = query_node[~at_leaf]
        query_idx = query_idx[~at_leaf]
        if not len(query_idx):
            break

        threshold = (bins.value[split_bin] + bins.value[split_bin + 1]) / 2
        goes_right = queries[query_idx, feature[query_node]] > threshold[query_node]
        visited, query_node = np.unique(
            goes_right * len(keys) + query_node, return_inverse=True
        )
        children = np.full((2, len(keys)), -1)
        children.flat[visited] = np.arange(len(visited))
        keys = splitmix64(keys[visited % len(keys)], visited // len(keys))
        samples = _route_to_children(samples, bins, feature, split_bin, children)
    return total


def choose_features(
    best_gains: np.ndarray, keys: np.ndarray, split_features: int
) -> np.ndarray:
    """Choose each node's split feature from the best gain per feature (-1 means no valid split).

    Each node evaluates features in its own random order: the first ``split_features``, and then
    more until one has a valid split. Ties go to the feature evaluated first.
    """
    nodes = np.arange(len(keys))
    positions = np.arange(best_gains.shape[1])
    feature_order = np.argsort(splitmix64(keys[:, None], positions + 2))
    gains = best_gains[nodes[:, None], feature_order]
    gains[
        positions
        > np.maximum(split_features - 1, np.argmax(gains >= 0, axis=1))[:, None]
    ] = -1
    return feature_order[nodes, gains.argmax(axis=1)]


def _means_and_steps(samples: _Samples, n_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's mean target and each sample's weighted, quantized target."""
    node = samples.node
    weight = samples.weight
    target = samples.target
    low = np.full(n_nodes, np.inf)
    high = np.full(n_nodes, -np.inf)
    np.minimum.at(low, node, target)
    np.maximum.at(high, node, target)
    scaled = (target - low[node]) / np.where(high > low, high - low, 1)[node]
    mean = low + (high - low) * (
        np.bincount(node, weight * scaled) / np.bincount(node, weight)
    )
    return mean, weight * np.rint(scaled * TARGET_STEPS)


def _inherit_bins(parent_bins: Bins, samples: _Samples, children: np.ndarray) -> Bins:
    """Copy parent bins to the children, dropping empty ones. Preserves order to avoid a re-sort."""
    n_features = parent_bins.of_sample.shape[1]
    sample_bins = parent_bins.of_sample.take(samples.place, axis=0)
    sample_bins += (samples.copy * len(parent_bins.slot))[:, None]
    is_used = np.zeros(len(children) * len(parent_bins.slot), bool)
    is_used[sample_bins.ravel()] = True
    used_bins = np.flatnonzero(is_used)
    new_indices = np.empty(len(is_used), np.intp)
    new_indices[used_bins] = np.arange(len(used_bins))

    slots = (children[:, :, None] * n_features + np.arange(n_features)).reshape(
        len(children), -1
    )
    slot = slots.take(parent_bins.slot, axis=1)
    value = np.tile(parent_bins.value, len(children))
    return Bins(
        slot.take(used_bins), value.take(used_bins), new_indices.take(sample_bins)
    )


def _compute_split_gains(
    bins: Bins, samples: _Samples, quantized_targets: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Score the squared-error reduction from splitting after each bin; invalid splits get -1.

    On 0/1 targets this ranks splits the same way as Gini impurity, so it also suits classifiers.
    """
    n_features = bins.of_sample.shape[1]

    def sum_left_and_total(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals = np.bincount(samples.node, values).repeat(n_features)
        cumulative = np.bincount(
            bins.of_sample.ravel(), values.repeat(n_features)
        ).cumsum()
        return cumulative - (totals.cumsum() - totals)[bins.slot], totals[bins.slot]

    (n_left, n_total), (left_sum, total_sum) = sum_left_and_total(
        samples.weight
    ), sum_left_and_total(quantized_targets)
    n_right = n_total - n_left
    gain = (left_sum * n_total - total_sum * n_left) ** 2 / np.maximum(
        n_left * n_right, 1
    )
    return np.where(np.minimum(n_left, n_right) >= min_leaf_rows, gain, -1)


def _choose_splits(
    gain: np.ndarray,
    slot: np.ndarray,
    keys: np.ndarray,
    n_features: int,
    split_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and the last bin left of the split (-1 for a leaf)."""
    best_gains = np.full(len(keys) * n_features, -1.0)
    np.maximum.at(best_gains, slot, gain)
    feature = choose_features(best_gains.reshape(-1, n_features), keys, split_features)
    chosen_slots = np.arange(len(keys)) * n_features + feature

    best_bins = np.flatnonzero(gain == best_gains[slot])
    first_best_bin = best_bins.take(
        np.searchsorted(slot[best_bins], chosen_slots), mode="clip"
    )
    return feature, np.where(best_gains[chosen_slots] >= 0, first_best_bin, -1)


def _route_to_children(
    samples: _Samples,
    bins: Bins,
    feature: np.ndarray,
    split_bin: np.ndarray,
    children: np.ndarray,
) -> _Samples:
    """Route samples to their child nodes, dropping those in nodes that no query reaches."""
    node = samples.node
    sample_idx = np.arange(len(samples.node))
    side = (bins.of_sample[sample_idx, feature[node]] > split_bin[node]).astype(np.intp)
    routed = samples._replace(node=children[side, node], place=sample_idx, copy=side)
    return routed.where(routed.node >= 0)
