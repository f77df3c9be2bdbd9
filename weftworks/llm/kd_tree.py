"""A KD-tree for exact maximum inner product search over integer vectors."""

import heapq
from collections.abc import Iterator

import numpy as np

from weftworks.llm import arrays

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max


class KdTree:
    """A node with its vectors' minimum bounding box, split at the median of the widest dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf_rows: int):
        self.low = vectors.min(axis=0)
        self.high = vectors.max(axis=0)
        self.least_id = ids.min()
        self.vectors = vectors
        self.ids = ids
        self.children = []
        if len(ids) > leaf_rows:
            split_dim = (self.high - self.low).argmax()
            halves = np.array_split(np.lexsort((ids, vectors[:, split_dim])), 2)
            self.children = [
                KdTree(vectors[half], ids[half], leaf_rows) for half in halves
            ]
            self.vectors = self.ids = None

    def leaves(self) -> Iterator["KdTree"]:
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the inner product within the bounding box."""
        upper_bounds = (
            np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low
        )
        return upper_bounds.astype(np.int64)


class Search:
    """Branch-and-bound search that tracks the top ``k`` vectors for each query in a batch.

    All ``k`` slots are initialized to the query's threshold: a score and ID that a candidate must
    outrank.
    """

    def __init__(
        self, queries: np.ndarray, query_ids: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self._queries = queries
        self._query_ids = query_ids
        self.scores, self.ids = (
            np.repeat(threshold[:, None], k, axis=1) for threshold in thresholds
        )
        self.is_found = np.zeros(self.ids.shape, bool)
        self.products = 0

    def run(self, tree: KdTree) -> "Search":
        """Visit nodes best-first by upper bound, pruning queries whose top k cannot improve."""
        all_indices = np.arange(len(self._queries))
        heap = [(0, 0, tree, all_indices, tree.bounds(self._queries))]
        push_count = 0
        while heap:
            _, _, node, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[
                self._beats_kth(query_indices, bounds[:, None], node.least_id)[:, 0]
            ]
            if not len(query_indices):
                continue
            queries = self._queries[query_indices]
            for child in node.children:
                bounds = child.bounds(queries)
                push_count = push_count + 1
                heapq.heappush(
                    heap, (-int(bounds.max()), push_count, child, query_indices, bounds)
                )
            if not node.children:
                self._offer(
                    query_indices, (queries @ node.vectors.T).astype(np.int64), node.ids
                )
        return self

    def _beats_kth(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def _offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        self.products += scores.size
        is_not_self = ids != self._query_ids[query_indices, None]
        row, column = np.nonzero(
            self._beats_kth(query_indices, scores, ids) & is_not_self
        )
        updated = np.unique(query_indices[row])
        k = self.ids.shape[1]
        all_query_indices = np.append(np.repeat(updated, k), query_indices[row])
        all_scores = np.append(self.scores[updated], scores[row, column])
        all_ids = np.append(self.ids[updated], ids[column])
        is_found = np.append(self.is_found[updated], np.ones(len(row), bool))

        order = np.lexsort((all_ids, ~all_scores, all_query_indices))
        top_k = order[
            arrays.find_run_starts(all_query_indices[order])[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = all_scores[top_k], all_ids[top_k]
        self.is_found[updated] = is_found[top_k]
