import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm import near_duplicates, set_tiles
from fitwright.llm.minhash import (
    HASH_UNIVERSE_SIZE,
    LshBanding,
    draw_permutations,
    compute_shingle_sets,
    compute_signatures,
)
from fitwright.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from fitwright.sources.tables import small_table
from tests.helpers import rows
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    generate_words,
    words_of,
)

SETS = st.lists(st.sets(st.integers(-5, 5), min_size=1), max_size=5)


def brute_force_duplicates(texts, similarity):
    shingle_sets = []
    shingle_size = similarity.shingle_words
    for text in texts:
        words = words_of((text or "").encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    edges = (
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and len(a & b)
        >= Fraction(str(similarity.threshold)) * (len(a) + len(b) - len(a & b))
    )
    component_ids = components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_edge_case_corpus():
    """Generate a shuffled corpus of deduplication edge cases.

    Includes near-duplicates above and below the threshold, a chain of overlapping texts, texts that
    share a passage, and very long texts.
    """
    rng = random.Random(2)

    def replace_random_words(words, count):
        positions = set(rng.sample(range(len(words)), count))
        return [
            generate_words(rng, 1, 5)[0] if i in positions else word
            for i, word in enumerate(words)
        ]

    base, chain_words, passage, long_doc = (
        generate_words(rng, count) for count in (70, 250, 60, 30_000)
    )
    word_lists = [replace_random_words(base, rng.randrange(1, 4)) for _ in range(120)]
    word_lists += [chain_words[start : start + 100] for start in range(0, 150, 5)]
    word_lists += [
        passage + generate_words(rng, rng.randrange(2, 30)) for _ in range(60)
    ]
    word_lists += [
        long_doc,
        replace_random_words(long_doc, 100),
        long_doc[:20_000] + generate_words(rng, 10_000),
        *[generate_words(rng, 9)] * 80,
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS
        + ["ONE\ntwo ", "é é"]
    )
    return rng.sample(texts, len(texts))


def test_groups_match_brute_force(spark):
    texts = generate_edge_case_corpus()
    similarity = SimilaritySettings(3, 0.85)
    assert rows(
        near_duplicate_groups(documents(spark, texts), similarity)
    ) == brute_force_duplicates(texts, similarity)


def test_finds_all_duplicates_when_documents_share_one_lsh_bucket(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates,
        "draw_permutations",
        lambda seed: np.zeros((2, HASH_UNIVERSE_SIZE), np.uint32),
    )
    texts = generate_edge_case_corpus()
    similarity = SimilaritySettings(5, 0.8, miss_probability=0.9)
    assert rows(
        near_duplicate_groups(documents(spark, texts), similarity)
    ) == brute_force_duplicates(texts, similarity)


def generate_template_corpus(count):
    """Generate pages from a 20-slot template so that most pairs fall just below the similarity threshold."""
    rng = random.Random(7)
    template_words = generate_words(rng, 200)
    template = " ".join(
        word + "-{}" * (i % 10 == 5) for i, word in enumerate(template_words)
    )
    return [template.format(*rng.choices("abc", k=20)) for _ in range(count)]


def test_templated_pages_are_verified_in_tiles_instead_of_pairwise(spark, monkeypatch):
    monkeypatch.setattr(set_tiles, "TILE_SETS", 256)
    texts = generate_template_corpus(1200)
    similarity = SimilaritySettings(3, 0.85)
    pair_counts = []

    def count_and_verify(
        verifier, pairs, verify=near_duplicates._PairVerifier._similar
    ):
        pair_counts.append(pairs.count())
        return verify(verifier, pairs)

    monkeypatch.setattr(near_duplicates._PairVerifier, "_similar", count_and_verify)
    expected = brute_force_duplicates(texts, similarity)
    assert rows(near_duplicate_groups(documents(spark, texts), similarity)) == expected
    assert sum(not is_kept for *_, is_kept in expected) > 50 and sum(
        pair_counts
    ) < 50 * len(texts)


@settings(deadline=None)
@given(SETS, SETS)
def test_tile_counts_all_pairwise_intersections(left_sets, right_sets):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(set_tiles, "_COLUMNS_AT_ONCE", 3)
        counts = set_tiles._count_intersections(
            *(
                pa.array(map(list, sets), pa.list_(pa.int64()))
                for sets in (left_sets, right_sets)
            )
        )
    assert counts.tolist() == [
        [len(left & right) for right in right_sets] for left in left_sets
    ]


def test_similarity_threshold_is_inclusive(spark):
    first, second = (generate_words(random.Random(seed), 22) for seed in (3, 4))
    texts = [" ".join(words) for words in (first, first[:19], second, second[:18])]
    actual = rows(
        near_duplicate_groups(documents(spark, texts), SimilaritySettings(3, 0.85))
    )
    assert actual == [
        (0, 20, 0, True),
        (1, 17, 0, False),
        (2, 20, 2, True),
        (3, 16, 3, True),
    ]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    records = [
        (1, "a b", 7, "x"),
        (1, "a b", 7, "x"),
        (2, "A B", None, None),
        (None, "a b", 8, "y"),
        (3, None, 9, "z"),
    ]
    docs_df = small_table(
        spark, records, "doc_id bigint, text string, id int, kept string"
    )
    expected = [
        (None, 1, None, True),
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    assert rows(near_duplicate_groups(docs_df)) == expected
    assert rows(drop_near_duplicates(docs_df)) == [records[3], records[0], records[4]]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_signature_values_are_minima_under_circular_shifts_of_second_permutation():
    permutations = draw_permutations(5)
    boundary_shingle = np.flatnonzero(permutations[0] == HASH_UNIVERSE_SIZE - 1)
    shingles = np.append(
        np.random.default_rng(5).integers(0, HASH_UNIVERSE_SIZE, 3000), boundary_shingle
    )
    for shingle_set in (shingles, boundary_shingle):
        expected = [
            np.roll(permutations[1], -shift)[permutations[0][shingle_set]].min()
            for shift in range(12)
        ]
        assert (
            compute_signatures([shingle_set], permutations, 12)[0].tolist() == expected
        )


def test_signatures_estimate_jaccard_similarity():
    words = generate_words(random.Random(6), 1000)
    shingle_sets = compute_shingle_sets(
        pa.array([" ".join(words[:800]), " ".join(words[200:])]), 1
    )
    first, second = compute_signatures(shingle_sets, draw_permutations(6), 4000)
    assert (first == second).mean() == pytest.approx(0.6, abs=0.03)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85])
def test_banding_uses_fewest_bands_that_meet_miss_probability(threshold):
    bands = LshBanding.for_threshold(threshold, 5, 1e-6).bands
    assert (1 - threshold**5) ** bands <= 1e-6 < (1 - threshold**5) ** (bands - 1)
