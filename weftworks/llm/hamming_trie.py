"""Hamming distance self-join of 64-bit fingerprints, using pairwise traversal of a binary trie.

The traversal descends two nodes at a time and tracks the Hamming distance between their prefixes.
A pair that exceeds the maximum distance, ``budget``, is pruned along with its subtrees. Nothing can
be pruned near the root, so those levels are skipped: by the pigeonhole principle, matching
fingerprints agree on at least one of ``budget + 1`` bit blocks, so the search runs once with each
block rotated to the top of the trie.

A node pair whose fingerprints fit in one task is searched locally. Spark splits larger pairs a few
bits at a time, with the same pruning rule, until they fit. No matches are lost.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weftworks.llm import arrays
from weftworks.runtime import measured

MAX_TASK_ROWS = 200_000

_BITS = 64
_BITS_PER_PASS = 4
_MAX_FRONTIER_PAIRS = 100_000
# Key of a node pair: the bit rotation, the XOR of the two prefixes and the smaller prefix.
_PAIR_KEY_COLUMNS = ["turn", "differing", "lesser"]


def find_hamming_edges(
    fingerprints: DataFrame, budget: int, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``budget`` bits.

    The ``fingerprint`` column must be distinct. Each task reduces its matches to one edge per
    fingerprint, so a large cluster of near-duplicates is never materialized pair by pair.
    """
    if not 0 <= budget < _BITS or max_task_rows < 2:
        raise ValueError(
            "The budget must be 0 to 63 bits, and a task must hold two rows."
        )
    depth = _BITS // (budget + 1)
    rotations = F.explode(F.lit([block * depth for block in range(budget + 1)])).alias(
        "turn"
    )
    rotated = F.expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    df = fingerprints.select(
        "fingerprint", rotations, F.lit(0).cast("bigint").alias("differing")
    )
    df = _assign_node_pairs(df.withColumn("path", rotated), depth)

    edge_dfs = []
    while not (oversized := _find_oversized_pairs(df, max_task_rows)).isEmpty():
        edge_dfs.append(
            _search_within_partitions(
                df.join(oversized, _PAIR_KEY_COLUMNS, "left_anti"), depth, budget
            )
        )
        df = df.join(oversized.where("has_partner"), _PAIR_KEY_COLUMNS, "left_semi")
        df, depth = _descend(df, depth, budget)
    edge_dfs.append(_search_within_partitions(df, depth, budget))
    return reduce(DataFrame.union, edge_dfs).distinct()


def _assign_node_pairs(df: DataFrame, depth: int) -> DataFrame:
    """Assign each row to a node pair at the given depth, and to one side of that pair."""
    prefix = F.col("path").bitwiseAND(F.lit(-1 << (_BITS - depth)))
    min_prefix = F.least(prefix, prefix.bitwiseXOR(F.col("differing")))
    return df.withColumns(
        {"lesser": min_prefix, "side": (prefix != min_prefix).cast("int")}
    )


def _find_oversized_pairs(df: DataFrame, max_task_rows: int) -> DataFrame:
    has_partner = (F.col("differing") == 0) | (F.min("side") < F.max("side"))
    pairs = df.groupBy(_PAIR_KEY_COLUMNS).agg(
        F.count("*").alias("size"), has_partner.alias("has_partner")
    )
    return measured(pairs.where(F.col("size") > max_task_rows))


def _descend(df: DataFrame, depth: int, budget: int) -> tuple[DataFrame, int]:
    """Explode each row into the child node pairs that stay within the maximum distance."""
    next_depth = min(depth + _BITS_PER_PASS, _BITS)
    flip_masks = F.lit(
        [bits << (_BITS - next_depth) for bits in range(1 << (next_depth - depth))]
    )
    children = (
        df.withColumn("flips", F.explode(flip_masks))
        .withColumn("differing", F.col("differing").bitwiseOR(F.col("flips")))
        .where(F.bit_count("differing") <= budget)
    )
    return measured(_assign_node_pairs(children.drop("flips"), next_depth)), next_depth


def _search_within_partitions(df: DataFrame, depth: int, budget: int) -> DataFrame:
    sorted_df = df.repartition(*_PAIR_KEY_COLUMNS).sortWithinPartitions(
        *_PAIR_KEY_COLUMNS, "side", "path"
    )
    return sorted_df.mapInArrow(partial(_links, depth, budget), "a bigint, b bigint")


def _links(
    depth: int, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in arrays.align_batches_to_groups(batches, _PAIR_KEY_COLUMNS):
        columns = {name: table[name].to_numpy() for name in table.column_names}
        start = arrays.find_run_starts(*(columns[key] for key in _PAIR_KEY_COLUMNS))
        stop = np.append(start[1:], len(table))
        split = stop - np.add.reduceat(columns["side"], start)
        distances = np.bitwise_count(columns["differing"][start].view(np.uint64))
        pairs = np.array(
            [start, split, np.where(distances == 0, start, split), stop, distances]
        )

        roots = np.arange(len(table))
        for a, b in _find_close_leaves(
            columns["path"].view(np.uint64), pairs, depth, budget
        ):
            _union_components(roots, a, b)
        non_roots = np.flatnonzero(roots != np.arange(len(table)))
        endpoints = (
            columns["fingerprint"][non_roots],
            columns["fingerprint"][roots[non_roots]],
        )
        yield pa.record_batch(
            {"a": np.maximum(*endpoints), "b": np.minimum(*endpoints)}
        )


def _find_close_leaves(
    paths: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs and yield the index pairs of leaves within the maximum distance.

    A node is a range of the sorted paths. Each column of ``pairs`` holds the start and stop of
    two nodes, and the Hamming distance between their prefixes.
    """
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        a, a_stop, b, b_stop, distances = pairs
        is_candidate = (distances <= budget) & (a < a_stop) & (b < b_stop) & (a <= b)
        is_leaf_pair = (a_stop - a == 1) & (b_stop - b == 1)
        a_leaves, b_leaves = (node[is_candidate & is_leaf_pair] for node in (a, b))
        is_match = np.bitwise_count(paths[a_leaves] ^ paths[b_leaves]) <= budget
        yield a_leaves[is_match], b_leaves[is_match]

        a, a_stop, b, b_stop, distances = pairs[:, is_candidate & ~is_leaf_pair]
        if not len(a):
            continue
        zero_counts = arrays.lengths_to_offsets((paths >> (_BITS - 1 - depth)) & 1 == 0)
        a_split = a + zero_counts[a_stop] - zero_counts[a]
        b_split = b + zero_counts[b_stop] - zero_counts[b]
        children = np.hstack(
            [
                (a, a_split, b, b_split, distances),
                (a_split, a_stop, b_split, b_stop, distances),
                (a, a_split, b_split, b_stop, distances + 1),
                (a_split, a_stop, b, b_split, distances + 1),
            ]
        )
        chunks = np.array_split(
            children, 1 + children.shape[1] // _MAX_FRONTIER_PAIRS, axis=1
        )
        stack.extend((depth + 1, chunk) for chunk in chunks)


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Update the union-find ``roots`` in place so that both endpoints of each edge share a root."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
