"""Tests for top-k inner product search against a brute-force reference in pure Python."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents
from tests.support import assert_rows_equal, collect_dicts
from tidegate.llm.ball_tree import LAST_ID, LOWEST_SCORE, BallTreeNode, TopKSearch
from tidegate.llm.search import quantize, top_inner_products

SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in dict(queries).items():
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), candidate_id)
            for candidate_id, vector in dict(candidates).items()
            if candidate_id != query_id
        ]
        yield from (
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        )


def generate_clustered_vectors(rng, count):
    centroids = rng.integers(-100, 100, (12, 6))
    return centroids[rng.integers(0, 12, count)] + rng.integers(-3, 4, (count, 6))


@pytest.mark.parametrize("values_per_task", [1 << 22, 900])
def test_top_k_matches_brute_force_with_ties_and_heavily_duplicated_vector(
    spark, values_per_task
):
    rng = np.random.default_rng(1)
    vectors = (
        generate_clustered_vectors(rng, 600).tolist()
        + [[90] * 6] * 300
        + [[0] * 6, [], [5, 5], [1 << 29] * 6]
    )
    rows = list(zip((rng.permutation(len(vectors)) - 400).tolist(), vectors))
    rows += rows[:2]
    queries = rows[::6] + rows[-6:]
    invalid_rows = [(None, [1] * 6), (2000, None), (2001, [1, None, 1, 1, 1, 1])]
    input_dfs = [
        documents(spark, valid_rows + invalid_rows, SCHEMA)
        for valid_rows in (queries, rows)
    ]
    assert_rows_equal(
        top_inner_products(*input_dfs, 5, values_per_task=values_per_task),
        brute_force_top_k(queries, rows, 5),
    )


def test_handles_fewer_than_k_candidates_empty_inputs_and_int64_overflow(spark):
    vectors_df = documents(spark, [(1, [1 << 62]), (2, [-4]), (3, [4])], SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id = 1"), vectors_df, 5, exclude_own_id=False
    )
    assert_rows_equal(
        result_df, [(1, 1, 1, LAST_ID), (1, 2, 3, LAST_ID), (1, 3, 2, -LAST_ID)]
    )
    assert (
        collect_dicts(top_inner_products(vectors_df, vectors_df.limit(0), 5))
        == collect_dicts(top_inner_products(vectors_df.limit(0), vectors_df, 5))
        == []
    )


def test_ball_tree_prunes_most_candidates_and_known_kth_score_prunes_more():
    vectors = generate_clustered_vectors(np.random.default_rng(2), 6000)
    ids = np.arange(6000)
    tree = BallTreeNode(ids, vectors, leaf_size=32)

    def run_search(kth_scores):
        search = TopKSearch(
            ids[:50],
            vectors[:50],
            np.full((50, 5), kth_scores),
            np.full((50, 5), LAST_ID),
        )
        search.run(tree)
        return search

    baseline = run_search(LOWEST_SCORE)
    warm_started = run_search(baseline.scores[:, -1:])
    assert (warm_started.ids == baseline.ids).all()
    assert warm_started.products_computed < baseline.products_computed < 0.3 * 50 * 6000


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(frame):
    vectors_df = frame(
        "vector ARRAY<FLOAT>",
        ([0.5, -0.001, 0.0],),
        ([math.nan, math.inf, -math.inf, None],),
        (None,),
    )
    assert_rows_equal(
        vectors_df.select(quantize(col("vector"), 256)),
        [([128, -1, 0],), ([None] * 4,), (None,)],
    )
