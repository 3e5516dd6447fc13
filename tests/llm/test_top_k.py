import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fitwright.llm.top_k import ColumnBlock, top_k_inner_products
from fitwright.llm.vectors import quantize_vector
from fitwright.sources.tables import small_table
from tests.helpers import rows


@pytest.mark.parametrize("kind", ["int", "double"])
def test_blocked_top_k_matches_brute_force_with_ties(spark, as_if_large, kind):
    matrix = np.random.default_rng(10).integers(-2, 3, (400, 19)) * (
        1 if kind == "int" else 0.25
    )
    matrix[::3], matrix[5] = matrix[0], 0
    vectors_df = small_table(
        spark, enumerate(matrix), f"vec_id bigint, embedding array<{kind}>"
    )
    scores, expected = matrix @ matrix.T, []
    for query_id in range(0, 400, 5):
        top_matches = sorted(
            (-scores[query_id, candidate_id], candidate_id)
            for candidate_id in range(400)
            if candidate_id != query_id
        )[:7]
        expected += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(top_matches, 1)
        ]
    assert (
        rows(top_k_inner_products(vectors_df.where("vec_id % 5 = 0"), vectors_df, k=7))
        == expected
    )


def test_score_bounds_prune_all_but_top_k():
    matrix = np.random.default_rng(11).standard_normal((5000, 64))
    candidate_indices = ColumnBlock(np.arange(5000), matrix).survivors(matrix[0], 10)
    assert candidate_indices.tolist() == sorted(np.argsort(-matrix @ matrix[0])[:10])


def test_handles_invalid_short_and_duplicate_vectors(spark):
    valid_records = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-0.0001, 1.0]),
        (1, [-0.0001, 1.0]),
        (2, [3.0]),
        (3, []),
    ]
    invalid_records = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [1.0, -math.inf]),
        (None, [9.0, 9.0]),
    ]
    raw_df = small_table(
        spark, valid_records + invalid_records, "vec_id bigint, embedding array<float>"
    )
    quantized_df = raw_df.select(
        "vec_id",
        quantize_vector(col("embedding"), 10).alias("embedding"),
        lit("x").alias("score"),
    )
    queries_df = quantized_df.where("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)")
    assert rows(top_k_inner_products(queries_df, quantized_df)) == [
        (0, 1, 2, 300),
        (0, 2, 1, 190),
        (0, 3, 3, 0),
    ]
    assert rows(
        top_k_inner_products(raw_df.where("vec_id = 0"), raw_df, 1, skip_own_id=False)
    ) == [(0, 1, 0, 5.0)]
    assert top_k_inner_products(queries_df.limit(0), quantized_df).collect() == []
    assert top_k_inner_products(queries_df, quantized_df.limit(0)).collect() == []


def test_scores_are_exact_beyond_double_precision_and_clamped_on_int64_overflow(spark):
    records = enumerate([[2**30, 1], [2**30, 1], [2**30, 2], [2**62, 0], [-(2**62), 0]])
    vectors_df = small_table(spark, records, "vec_id bigint, embedding array<bigint>")
    actual = rows(top_k_inner_products(vectors_df.where("vec_id = 0"), vectors_df, k=3))
    assert actual == [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**60 + 2), (0, 3, 1, 2**60 + 1)]
