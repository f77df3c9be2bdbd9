"""Exact top-k inner product search, with one KD-tree per vector shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, so duplicate
vectors do not cause skew. Each block first searches a single shard. Each query's k-th score from
that pass becomes its lower bound in all other shards, where it prunes bounding boxes from the
start and keeps lower-scoring hits out of the shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftworks.llm import arrays
from weftworks.llm.kd_tree import NO_ID, NO_SCORE, KdTree, Search
from weftworks.runtime import measured

_HIT_COLUMNS = ["query_id", "digest", "vec_id", "score"]
_QUERY_KEY_COLUMNS = ["query_id", "digest"]


@dataclass(frozen=True)
class SearchPlan:
    """Rows per shard, query block and KD-tree leaf. These settings do not affect results."""

    shard_rows: int = 32_768
    block_rows: int = 32_768
    leaf_rows: int = 256


def quantize(vector: Column, scale: int = 256) -> Column:
    """Apply ``floor(scale * x)`` to each component; return null if any is null or not finite."""
    components = vector.cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(components, lambda x: F.floor(scale * x)))


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, plan: SearchPlan = SearchPlan()
) -> DataFrame:
    """Return the top ``k`` hits per query: ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and a query
    never matches its own id. Rows containing nulls are dropped and the rest are deduplicated. If
    an id has several vectors, each is a separate candidate or query. Shorter vectors are
    zero-padded. The search fails if scores could overflow 64 bits.
    """
    vectors, num_shards = _assign_partitions(vectors, "shard", plan.shard_rows)
    queries, num_blocks = _assign_partitions(queries, "block", plan.block_rows)
    queries = queries.withColumnRenamed("vec_id", "query_id")
    replicated_vectors = vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    first_shard = F.col("block") % num_shards
    is_first_shard = F.col("shard") == first_shard

    default_bounds = {"floor_score": F.lit(NO_SCORE), "floor_id": F.lit(NO_ID)}
    unbounded_queries = queries.withColumns({"shard": first_shard, **default_bounds})
    initial_hits = measured(
        _rank_hits(
            _search_shards(
                replicated_vectors.where(is_first_shard), unbounded_queries, k, plan
            )
        )
    )
    lower_bounds = initial_hits.where(F.col("rank") == k).select(
        *_QUERY_KEY_COLUMNS,
        F.col("score").alias("floor_score"),
        F.col("vec_id").alias("floor_id"),
    )
    bounded_queries = (
        queries.join(lower_bounds, _QUERY_KEY_COLUMNS, "left")
        .withColumns(
            {
                name: F.coalesce(name, default)
                for name, default in default_bounds.items()
            }
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
    )
    remaining_hits = _search_shards(
        replicated_vectors.where(~is_first_shard),
        bounded_queries.where(~is_first_shard),
        k,
        plan,
    )
    top_hits = _rank_hits(
        initial_hits.select(_HIT_COLUMNS).union(remaining_hits)
    ).where(F.col("rank") <= k)
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _assign_partitions(
    df: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return distinct valid rows with a ``digest`` and partition id, plus the partition count."""
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_df = measured(
        typed_df.dropna().where(F.forall("vector", F.isnotnull)).distinct()
    )
    num_partitions = 1 + valid_df.count() // rows_per_partition
    digest = F.xxhash64("vec_id", "vector")
    return (
        valid_df.withColumns(
            {
                "digest": digest,
                partition_col: F.pmod(digest, num_partitions).cast("int"),
            }
        ),
        num_partitions,
    )


def _rank_hits(hits: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(_QUERY_KEY_COLUMNS).orderBy(
        F.desc("score"), "vec_id"
    )
    return hits.withColumn("rank", F.row_number().over(rank_window))


def _search_shards(
    vectors: DataFrame, queries: DataFrame, k: int, plan: SearchPlan
) -> DataFrame:
    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = (
            _search_block(shard, block, k, plan.leaf_rows)
            if len(shard) and len(block)
            else []
        )
        return pa.table(
            list(np.hstack([np.empty((4, 0), np.int64), *hits])), _HIT_COLUMNS
        )

    cogrouped = vectors.groupBy("shard", "block").cogroup(
        queries.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_group, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
    )


def _search_block(
    shard: pa.Table, block: pa.Table, k: int, leaf_rows: int
) -> list[np.ndarray]:
    vectors, queries = _to_matrices(shard["vector"], block["vector"])
    tree = KdTree(vectors, shard["vec_id"].to_numpy(), leaf_rows)
    query_keys = np.array([block[name].to_numpy() for name in _QUERY_KEY_COLUMNS])
    lower_bounds = np.array(
        [block[name].to_numpy() for name in ("floor_score", "floor_id")]
    )
    hits = []
    # Batch queries by leaf of their own KD-tree, since similar queries visit the same nodes.
    for leaf in KdTree(queries, np.arange(len(block)), leaf_rows).leaves():
        result = Search(
            leaf.vectors, query_keys[0, leaf.ids], lower_bounds[:, leaf.ids], k
        ).run(tree)
        hit_indices = np.nonzero(result.is_found)
        hit_query_keys = query_keys[:, leaf.ids[hit_indices[0]]]
        hits.append(
            np.vstack(
                [hit_query_keys, result.ids[hit_indices], result.scores[hit_indices]]
            )
        )
    return hits


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build zero-padded matrices of equal width: float64 if scores stay exact, otherwise int64."""
    list_arrays = [column.combine_chunks() for column in columns]
    width = max(arrays.list_lengths(vectors).max(initial=1) for vectors in list_arrays)
    matrices = [np.zeros((len(vectors), width), np.int64) for vectors in list_arrays]
    for matrix, vectors in zip(matrices, list_arrays):
        is_component = np.arange(width) < arrays.list_lengths(vectors)[:, None]
        matrix[is_component] = vectors.flatten().to_numpy()
    score_bound = np.dot(
        *(np.abs(matrix, dtype=float).max(axis=0) for matrix in matrices)
    )
    if score_bound >= 2.0**62:
        raise OverflowError("The vectors are too long for 64-bit scores.")
    return [
        matrix.astype(float) if score_bound < 2.0**52 else matrix for matrix in matrices
    ]
