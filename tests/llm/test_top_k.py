"""Test top-k search against a brute-force inner product search in plain Python."""

import math
import random

import pytest

from rxforge.llm.top_k import quantise, top_k
from rxforge.operators.frames import create_small_dataframe
from tests.llm.corpora import with_colliding_columns


def make_vectors_df(spark, rows):
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    return quantise(with_colliding_columns(embeddings_df))


def brute_force_top_k(rows, query_ids, k):
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id in query_ids:
        scores = [
            (-sum(x * y for x, y in zip(quantised[query_id], candidate)), vec_id)
            for vec_id, candidate in quantised.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    "values", [(0, 0, 0, 1, -1), (0.25, -0.75, 4096.5, 0.001953125)]
)
def test_matches_brute_force_across_blocks_and_shards_with_ties(spark, values):
    rng = random.Random(0)
    rows = [
        (vec_id, rng.choices(values, k=rng.randint(0, 6))) for vec_id in range(-20, 180)
    ]
    vectors_df = make_vectors_df(spark, rows)
    result_df = top_k(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 7, block_rows=6, shard_rows=40
    )
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(rows, range(-20, 180, 10), 7)
    )


def test_skips_invalid_vectors_and_deduplicates_rows(spark):
    invalid = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [-math.inf, 1.0]]
    rows = [
        (0, [1.0, -0.001]),
        *[(1, [1.0, 1.0])] * 2,
        (None, [9.0, 9.0]),
        *enumerate(invalid, 2),
    ]
    vectors_df = make_vectors_df(spark, rows)
    assert sorted(top_k(vectors_df, vectors_df).collect()) == [
        (0, 1, 1, 65280),
        (1, 1, 0, 65280),
    ]


def test_clamps_overflowing_scores_to_long_range(spark):
    vectors_df = make_vectors_df(
        spark, [(0, [1e10]), (1, [1e10]), (2, [-1e10]), (3, [1.0])]
    )
    results = (
        top_k(vectors_df.where("vec_id = 0"), vectors_df).orderBy("rank").collect()
    )
    assert [row.score for row in results] == [2**63 - 1, 256**2 * 10**10, -(2**63)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = make_vectors_df(spark, [(0, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert [
        top_k(*inputs).collect()
        for inputs in [
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        ]
    ] == [[]] * 3
