import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from weftworks.llm import queries
from weftworks.llm.kd_tree import NO_ID, NO_SCORE, KdTree, Search
from weftworks.llm.top_k import SearchPlan, quantize, top_k

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(rows, query_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("plan", [SearchPlan(), SearchPlan(90, 25, leaf_rows=4)])
def test_tied_scores_and_duplicate_vectors_match_brute_force(spark, plan):
    vectors = np.random.default_rng(1).integers(-3, 4, (600, 4))
    vectors[::3] = [3, -3, 2, 0]
    rows = list(enumerate(vectors.tolist(), -100))
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    result_df = top_k(vectors_df, vectors_df.where("vec_id % 10 = 0"), 5, plan)
    assert_same_rows(result_df, brute_force(rows, rows[::10], 5))


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [2**30 + 1, -5]), (2, [2**30 - 1]), (3, []), (4, [-1, -1, 9])]
    rows = [*valid_rows, valid_rows[0], (5, None), (6, [1, None]), (None, [7, 7])]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert_same_rows(
        top_k(vectors_df, vectors_df, 5, SearchPlan(1, 2, 1)),
        brute_force(valid_rows, valid_rows, 5),
    )
    assert (
        top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()
        and top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [[0.5, -0.001, 0.999], [1.0, None], [float("nan")], [-float("inf")], None]
    embeddings_df = spark.createDataFrame(
        list(enumerate(rows)), "n int, embedding array<float>"
    )
    result_rows = collect_sorted_rows(
        embeddings_df.select("n", quantize(F.col("embedding")))
    )
    assert [vector for _, vector in result_rows] == [
        [128, -1, 255],
        None,
        None,
        None,
        None,
    ]


def test_bounding_boxes_prune_search_and_score_threshold_prunes_further():
    vectors = np.random.default_rng(2).integers(-1000, 1000, (20_000, 3))
    tree = KdTree(vectors, np.arange(len(vectors)), 16)
    query = np.array([[5, -2, 7]])
    baseline_search = Search(
        query, np.array([-1]), np.array([[NO_SCORE], [NO_ID]]), 50
    ).run(tree)
    assert (
        baseline_search.scores[0].tolist()
        == sorted(vectors @ query[0], reverse=True)[:50]
    )
    third_best = np.array([baseline_search.scores[:, 2], baseline_search.ids[:, 2]])
    threshold_search = Search(query, np.array([-1]), third_best, 50).run(tree)
    assert (
        threshold_search.ids[threshold_search.is_found].tolist()
        == baseline_search.ids[0, :2].tolist()
    )
    assert threshold_search.products < baseline_search.products < len(vectors) / 20


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, small_dir), small_dir, "nearest_vectors"
    )
