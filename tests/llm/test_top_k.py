"""Test top-k vector search against brute-force results."""

import math
import random

import pytest

from shelflift.llm.top_k import quantize, top_k
from shelflift.session import create_literal_df
from tests.support import column, collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def run_top_k(spark, rows, k, **options) -> list[tuple]:
    vectors_df = create_literal_df(spark, rows, VECTORS_SCHEMA)
    result_df = top_k(vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **options)
    return sorted(tuple(row.values()) for row in collect_rows(result_df))


def top_k_by_brute_force(rows, k) -> list[tuple]:
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if None not in (vec_id, vector, *(vector or ()))
    ]
    results = []
    for query_id, query in (row for row in valid_rows if row[0] % 5 == 0):
        candidates = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(results)


def test_matches_brute_force_with_multiple_blocks_ties_and_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.randint(-3, 3) for _ in range(4)]) for vec_id in range(-20, 100)
    ]
    rows += [(vec_id, [3, 3, 3, 3]) for vec_id in range(100, 160)] + rows[:6]
    rows += [
        (200, None),
        (205, [1, None]),
        (None, [9] * 4),
        (210, []),
        (215, [2]),
        (216, [1] * 9),
    ]
    options = {"bins": 6, "query_block": 16, "candidate_block": 40}
    assert run_top_k(spark, rows, 5, **options) == top_k_by_brute_force(rows, 5)


def test_scores_are_exact_beyond_double_precision_with_fewer_than_k_candidates(spark):
    rows = [(0, [2**29, 1]), (1, [2**29, 1]), (2, [2**29, 2]), (3, [-(2**29), 0])]
    assert run_top_k(spark, rows, 5, bins=2**20) == top_k_by_brute_force(rows, 5)


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        run_top_k(spark, [(0, [2**40]), (1, [2**40])], 1)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    rows = enumerate(
        [[-0.001, 0.999, 1.0], [math.nan, math.inf, -math.inf, None], None]
    )
    quantized_df = quantize(
        create_literal_df(spark, rows, "vec_id long, embedding array<float>")
    )
    assert column(quantized_df, "vec_id", "embedding") == {
        0: [-1, 255, 256],
        1: [None] * 4,
        2: None,
    }
