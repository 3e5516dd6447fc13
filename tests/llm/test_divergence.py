"""Test source divergence against a dense-matrix reference implementation."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm import divergence, term_counts
from fitwright.llm.divergence import DivergenceSettings, source_divergence
from fitwright.llm.quadtree import LEAF_SIDE, Quadtree, compare_rows
from fitwright.sources.tables import small_table
from tests.helpers import physical_plan, rows

SCHEMA = "lang string, source string, text string"
HEIGHTS = st.integers(1, 20)


def cost(p, q):
    return (p - q) ** 2 // (p + q)


def reference_audit(records, config):
    def compute_distribution(texts, vocabulary):
        counts = Counter(
            term for terms in texts for term in terms if term in vocabulary
        )
        total = counts.total() + config.smoothing * len(vocabulary)
        return {
            term: 1 + 10**9 * (counts[term] + config.smoothing) // total
            for term in vocabulary
        }, counts

    def rank_scores(group_key, part, scores):
        ordered = sorted(scores.items(), key=lambda pair: (-pair[1], pair[0].encode()))
        return [(*group_key, part, *pair, rank) for rank, pair in enumerate(ordered, 1)]

    languages, result = {}, []
    for lang, source, text in records:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        languages.setdefault(lang or "", {}).setdefault(source or "", []).append(terms)
    for lang, sources in languages.items():
        texts = sum(sources.values(), [])
        doc_freq = Counter(term for terms in texts for term in set(terms))
        vocabulary = {
            term for term, count in doc_freq.items() if count >= config.min_documents
        }
        baseline, by_source = compute_distribution(texts, vocabulary)[0], {
            source: compute_distribution(docs, vocabulary)
            for source, docs in sources.items()
        }
        for source, (p, counts) in by_source.items():
            pairs = {
                other: sum(cost(p[t], q[t]) for t in vocabulary)
                for other, (q, _) in by_source.items()
                if other != source
            }
            terms = {
                term: cost(p[term], baseline[term])
                for term in counts
                if p[term] > baseline[term]
            }
            result += (
                rank_scores((lang, source), "pair", pairs)
                + rank_scores((lang, source), "term", terms)[: config.top_terms]
            )
    return sorted(result)


def build_quadtree(matrix, fill_values, size):
    return Quadtree.of(*matrix.nonzero(), matrix[matrix.nonzero()], fill_values, size)


@settings(deadline=None)
@given(
    HEIGHTS,
    HEIGHTS,
    st.integers(1, 90),
    st.sampled_from([0, 0.01, 0.2, 1]),
    st.integers(0, 99),
)
def test_compared_and_skipped_cell_costs_add_up_to_dense_sum(
    left_height, right_height, width, density, seed
):
    rng = np.random.default_rng(seed)
    trees = []
    dense = []
    for height in (left_height, right_height):
        matrix = rng.integers(1, 10**9, (height, width)) * (
            rng.random((height, width)) < density
        )
        fill_values = rng.integers(1, 1000, height)
        trees.append(
            build_quadtree(matrix, fill_values, max(left_height, right_height, width))
        )
        dense.append(np.where(matrix == 0, fill_values[:, None], matrix))
    sums, num_compared = compare_rows(*trees, cost)
    skipped_costs = (width - num_compared) * cost(
        trees[0].blanks[:, None], trees[1].blanks
    )
    assert (sums + skipped_costs).tolist() == cost(dense[0][:, None], dense[1]).sum(
        axis=2
    ).tolist()


def test_skips_quadrants_that_are_zero_in_both_trees():
    matrix = np.zeros((2 * LEAF_SIDE, 100_000), int)
    matrix[0, [0, 1, 70_000]] = 5
    tree = build_quadtree(matrix, np.ones(len(matrix), int), 100_000)
    _, num_compared = compare_rows(tree, tree, cost)
    assert num_compared[[0, 0, -1], [0, -1, -1]].tolist() == [
        2 * LEAF_SIDE,
        2 * LEAF_SIDE,
        0,
    ]


def test_matches_brute_force_across_multiple_source_and_term_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(divergence, "SOURCES_PER_BAND", 10)
    monkeypatch.setattr(divergence, "TERMS_PER_STRIPE", 40)
    monkeypatch.setattr(term_counts, "CELLS_AT_ONCE", 300)
    rng = random.Random(1)
    config = DivergenceSettings(min_documents=3, top_terms=4)
    words = ["".join(rng.choices("abCDéÉ漢", k=4)) for _ in range(400)]

    def generate_text():
        return "".join(
            words[int(400 * rng.random() ** 3)] + rng.choice(" 1_,\n")
            for _ in range(rng.randrange(30))
        )

    sources = ["hot"] * 200 + [f"s{rng.randrange(24)}" for _ in range(300)]
    records = [
        (rng.choice(["aa", "aa", "bb"]), source, generate_text()) for source in sources
    ]
    result_df = source_divergence(
        small_table(spark, records, SCHEMA).repartition(4), config
    )
    assert rows(result_df) == reference_audit(records, config)
    assert "WindowGroupLimit" in physical_plan(
        result_df
    ) and "Cartesian" not in physical_plan(result_df)


def test_handles_nulls_ties_duplicates_long_text_and_groups_without_terms(spark):
    records = [
        ("aa", "twin", "x y"),
        ("aa", "🏠", "x y"),
        ("aa", "￮", "y x"),
        ("aa", "long", "z " * 10**6 + "x"),
    ] * 2
    records += [
        ("aa", "silent", None),
        ("aa", None, "12"),
        ("aa", "", "z"),
        ("lone", "s", "x"),
    ]
    records += [(None, "a", "rare"), ("", "b", "")]
    docs = small_table(spark, records, SCHEMA).selectExpr(
        "*", "1 AS term", "'x' AS count", "2 AS rank"
    )
    actual = rows(source_divergence(docs, DivergenceSettings(min_documents=2)))
    assert actual == reference_audit(records, DivergenceSettings(min_documents=2))
    assert actual[:2] == [("", "a", "pair", "b", 0, 1), ("", "b", "pair", "a", 0, 1)]
    assert source_divergence(docs.limit(0)).collect() == []


def test_shares_are_exact_for_counts_above_ten_billion(spark):
    count, total = 3 * 10**14 + 1, 9 * 10**14 + 7
    counts_df = spark.sql(f"SELECT {count} AS count, {total} AS total, 1L AS n_terms")
    assert counts_df.selectExpr(DivergenceSettings().share("count", "total")).first()[
        0
    ] == 1 + 10**9 * (count + 2) // (total + 2)
