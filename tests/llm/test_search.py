"""Tests for exact top-k search, compared with a brute-force reference."""

import random

import pytest

from taplake.llm.search import quantize, top_inner_products
from tests.llm.support import table
from tests.support import assert_rows

SPARSE_VECTOR_SCHEMA = "vec_id bigint, vector map<bigint, bigint>"


def brute_force_top_k(queries, candidates, k, exclude_own_id=True):
    for query_id, query in queries:
        scores = [
            (
                max(
                    -(2**63),
                    min(
                        2**63 - 1,
                        sum(
                            weight * vector.get(term, 0)
                            for term, weight in query.items()
                        ),
                    ),
                ),
                key,
            )
            for key, vector in candidates
            if key != query_id or not exclude_own_id
        ]
        for rank, (score, key) in enumerate(
            sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k], 1
        ):
            yield query_id, rank, key, score


@pytest.mark.parametrize(
    ("unit", "postings"), [(1, 10**6), (1, 90), (2**20, 400), (2**31, 400)]
)
def test_scores_and_ties_are_exact_at_any_magnitude_and_tiling(spark, unit, postings):
    rng = random.Random(4)
    vectors = [
        (
            key,
            {
                term: unit * rng.randint(-3, 3)
                for term in [*rng.sample(range(300), rng.randrange(6)), -key % 2]
            },
        )
        for key in rng.sample(range(-500, 500), 400)
    ]
    input_dfs = table(spark, vectors[:60], SPARSE_VECTOR_SCHEMA), table(
        spark, vectors, SPARSE_VECTOR_SCHEMA
    )
    result_df = top_inner_products(
        *input_dfs, k=7, block_postings=postings, shard_postings=postings
    )
    assert_rows(result_df, brute_force_top_k(vectors[:60], vectors, 7))


def test_search_handles_edge_case_vectors(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, []),
        (3, [0.0, 1.0, 2.0]),
        (None, [1.0]),
        (4, None),
        (5, [None, 1.0]),
        (6, [nan]),
        (7, [-infinity]),
    ]
    vectors = quantize(table(spark, rows, "embeddings"))
    valid = [(1, {0: 32, 1: -1}), (2, {}), (3, {1: 64, 2: 128})]
    assert_rows(
        top_inner_products(vectors, vectors, exclude_own_id=False),
        brute_force_top_k(valid, valid, 20, False),
    )
    assert top_inner_products(vectors, vectors.filter("false")).isEmpty()
