"""Deterministic bootstrap sampling that is independent of partitioning and batching.

Each row is sampled a Poisson-distributed number of times per tree (Oza and Russell, "Online Bagging
and Boosting", 2001), determined by a hash of the row's values and the tree's key. Duplicate rows
are aggregated first and sampled together.
"""

import math

import numpy as np


def splitmix64(keys: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Derive new pseudo-random 64-bit keys with the SplitMix64 generator."""
    keys = keys + (salt.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


def generate_tree_keys(seed: int, num_trees: int) -> np.ndarray:
    """Generate a pseudo-random key for the root of each tree in a forest."""
    return splitmix64(np.array([seed]).astype(np.uint64), np.arange(num_trees))


def hash_rows(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row's features and target."""
    bits = (np.column_stack([x, y]) + 0.0).view(np.uint64)
    return splitmix64(bits, np.arange(bits.shape[1])).sum(axis=1)


def bootstrap_weights(
    tree_keys: np.ndarray, row_hashes: np.ndarray, row_counts: np.ndarray
) -> np.ndarray:
    """Return how many times each tree samples each distinct row, given its occurrence count."""
    uniform_draws = (splitmix64(~tree_keys[:, None], row_hashes) >> 11) / 2.0**53
    weights = np.empty(uniform_draws.shape, np.int64)
    for mean in np.unique(row_counts).tolist():
        min_count, cdf = _poisson_distribution(mean)
        weights[:, row_counts == mean] = min_count + np.searchsorted(
            cdf, uniform_draws[:, row_counts == mean]
        )
    return weights


def _poisson_distribution(mean: int) -> tuple[int, np.ndarray]:
    """Return the minimum count possible at double precision and the Poisson CDF from that count."""
    half_width = 10 * math.isqrt(mean) + 10
    counts = np.arange(max(mean - half_width, 0), mean + half_width)
    log_weights = np.log(mean / np.maximum(counts, 1)).cumsum()
    cumulative = np.exp(log_weights - log_weights.max()).cumsum()
    return counts[0], cumulative / cumulative[-1]
