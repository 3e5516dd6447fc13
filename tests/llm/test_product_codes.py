"""Test product quantization against a reference k-means that uses exact Python integers."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from fitwright.llm import product_codes
from fitwright.llm.product_codes import ProductQuantizer, compute_subvector_distances
from fitwright.sources.tables import small_table
from tests.helpers import rows
from tests.llm.plain import product_quantize

SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_INTS = st.integers(-300, 300)


@settings(deadline=None)
@given(
    arrays(np.int64, (9, 3), elements=SMALL_INTS),
    arrays(np.int64, (5, 3), elements=SMALL_INTS),
)
def test_lookup_table_distances_match_squared_euclidean_distances(subvectors, codebook):
    assert (
        compute_subvector_distances(subvectors, codebook).tolist()
        == ((subvectors[:, None] - codebook) ** 2).sum(axis=2).tolist()
    )


def test_codes_match_reference_k_means_with_ties_duplicates_and_empty_clusters(
    spark, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(product_codes, "TABLE_CELLS", 500)
    vectors = (np.random.default_rng(1).integers(-6, 6, (400, 8)) / 7).tolist()
    vectors = [vectors[0], *vectors, *[vectors[5]] * 200]
    vectors_df = small_table(spark, enumerate(vectors), SCHEMA).repartition(5)
    ProductQuantizer.fit(vectors_df, parts=4, entries=12, rounds=3, scale=4).save(
        spark, str(tmp_path / "model")
    )
    quantizer = ProductQuantizer.load(spark, str(tmp_path / "model"))

    codebooks, expected = product_quantize(
        vectors, parts=4, entries=12, rounds=3, scale=4
    )
    assert quantizer.codebooks.tolist() == codebooks
    actual = rows(quantizer.decode(quantizer.encode(vectors_df)))
    assert [row[2:4] for row in actual] == expected
    for _, vector, _, error, decoded in actual:
        assert (
            (np.floor(4 * np.array(vector)) - np.floor(4 * np.array(decoded))) ** 2
        ).sum() == error


def test_encodes_very_large_components_exactly(spark):
    vectors = [[0.5, 1.0], [1e30, -1e307], [0.25, 2.0], [3e30, -1e-30], [1e5, 3.0]]
    vectors_df = small_table(spark, enumerate(vectors), SCHEMA)
    quantizer = ProductQuantizer.fit(vectors_df, parts=2, entries=2)
    codebooks, expected = product_quantize(
        vectors, parts=2, entries=2, rounds=2, scale=256
    )
    assert quantizer.codebooks.tolist() == codebooks
    actual = [row[2:] for row in rows(quantizer.encode(vectors_df))]
    assert actual == [
        (code, error if error < 2**63 else None) for code, error in expected
    ]
    assert [error is None for _, error in actual] == [False, True, False, True, False]


def test_handles_invalid_short_and_duplicate_vectors_and_column_collisions(spark):
    valid_records = [(None, [1.0, 1.0, 1.0]), (1, [0.5]), (1, [0.5]), (2, [])]
    invalid_records = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan] * 9),
        (6, [0.0, -math.inf]),
    ]
    vectors_df = small_table(spark, valid_records + invalid_records, SCHEMA).selectExpr(
        "*", "'x' AS id", "'old' AS code"
    )
    quantizer = ProductQuantizer.fit(vectors_df, parts=2, scale=2)
    assert quantizer.codebooks.tolist() == [
        [[1, 0], [1, 0], [0, 0], [2, 2]],
        [[0, 0], [0, 0], [0, 0], [2, 0]],
    ]
    actual = rows(quantizer.decode(quantizer.encode(vectors_df)).drop("embedding"))
    assert [row[1:4] for row in actual[:4]] == [
        ("x", code, 0) for code in (b"\3\3", b"\0\0", b"\0\0", b"\2\0")
    ]
    assert [row[2:] for row in actual[4:]] == [(None, None, None)] * 4
    assert (
        quantizer.encode(small_table(spark, [(1, [1.0] * 5)], SCHEMA)).first().code
        is None
    )


def test_handles_empty_input_and_rejects_oversized_codebooks(spark):
    empty_df = small_table(spark, [], SCHEMA)
    quantizer = ProductQuantizer.fit(empty_df)
    assert (
        quantizer.digest() == hashlib.sha256().hexdigest()
        and quantizer.encode(empty_df).collect() == []
    )
    assert (
        quantizer.encode(small_table(spark, [(1, [1.0])], SCHEMA)).first().code is None
    )
    with pytest.raises(ValueError, match="256 entries"):
        ProductQuantizer.fit(empty_df, entries=257)
