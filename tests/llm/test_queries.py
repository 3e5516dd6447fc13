"""End-to-end tests for the LLM queries on the test datasets."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fitwright.llm import queries
from fitwright.llm.cross_entropy import NgramSettings
from fitwright.sources.tables import load_table, small_table
from tests.helpers import assert_same_table, to_indexed_pandas, read_table
from tests.llm.plain import reference_losses, product_quantize, run_sql, words_of

QUERIES_WITH_SQL = [
    queries.near_duplicate_documents,
    queries.repeated_passage_removal,
    queries.highest_inner_products,
    queries.likeness_to_good_documents,
    queries.benchmark_contamination,
    queries.divergence_of_sources,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, any_data_dir, query):
    assert_same_table(
        query(spark, any_data_dir),
        run_sql(queries.get_sql_statement(query.__name__), any_data_dir),
    )


def test_language_identification_is_accurate_on_held_out_documents(spark, data_dir):
    actual = to_indexed_pandas(
        queries.document_languages(spark, data_dir), "doc_id"
    ).join(read_table(data_dir, "documents"))
    eval_set = actual[actual.held_out].dropna(subset=["text", "lang"])
    assert 0.15 < actual.held_out.mean() < 0.25 and actual.score.between(0, 1).all()
    assert (eval_set.lang_pred == eval_set.lang).mean() > 0.95


def test_held_out_labels_do_not_leak_into_predictions(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    docs = read_table(input_dir, "documents")
    docs.loc[
        [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in docs.index],
        ["lang", "source"],
    ] = "xx"
    docs.reset_index().to_parquet(tmp_path / "documents.parquet")
    relabelled, baseline = (
        to_indexed_pandas(queries.document_languages(spark, path), "doc_id")
        for path in (str(tmp_path), input_dir)
    )
    assert relabelled.equals(baseline) and baseline.held_out.equals(docs.lang == "xx")


def test_bigram_scores_match_reference_and_are_worse_for_low_quality_documents(
    spark, data_dir
):
    actual = to_indexed_pandas(
        queries.likeness_by_word_pairs(spark, data_dir), "doc_id"
    ).join(read_table(data_dir, "labels"))
    texts, is_good = read_table(data_dir, "documents").text.fillna(""), actual.eval(
        "quality == 1 and toxic == 0"
    )
    expected = reference_losses(
        texts.tolist(), is_good.tolist().__getitem__, NgramSettings()
    )
    np.testing.assert_allclose(
        actual.iloc[:, :4], np.array(expected, float)[:, 1:], rtol=1e-9, atol=1e-9
    )
    assert actual.index.equals(read_table(data_dir, "documents").index)
    low_quality_scores = actual.score[actual.quality == 0].dropna()
    unlabelled_scores = actual.score[actual.quality.isna()].dropna()
    assert (
        np.greater.outer(
            low_quality_scores.to_numpy(), unlabelled_scores.to_numpy()
        ).mean()
        > 0.7
    )


def test_source_mix_meets_targets(spark, data_dir):
    mix = to_indexed_pandas(queries.source_mix(spark, data_dir), "doc_id")
    assert mix["size"].tolist() == [
        len(words_of(text))
        for text in read_table(data_dir, "documents").text.fillna("")
    ]
    source_totals = mix.groupby("source", dropna=False).agg(
        {"target": "first", "taken": "sum"}
    )
    assert (
        source_totals.target.sum() == pytest.approx(1.5 * mix["size"].sum())
        and (mix.taken <= 2 * mix["size"]).all()
    )
    np.testing.assert_allclose(source_totals.taken, source_totals.target, rtol=0.03)


def test_source_mix_matches_reference_pareto_sampling(spark, any_data_dir):
    mix = to_indexed_pandas(queries.source_mix(spark, any_data_dir), "doc_id")
    hashed_df = load_table(spark, any_data_dir, "documents").selectExpr(
        "doc_id", "xxhash64(0, doc_id, text) AS hash"
    )
    mix["uniform"] = (
        (to_indexed_pandas(hashed_df, "doc_id").hash.to_numpy().view(np.uint64) >> 12)
        + 0.5
    ) / 2**52
    for _, group in mix.groupby("source", dropna=False):
        full_epochs, fraction = divmod(group.target.iloc[0] / group["size"].sum(), 1)
        non_empty = group[group["size"] > 0]
        sampled_ids = []
        carry = 0
        for _, stratum in non_empty.groupby(-np.floor(4 * np.log2(non_empty["size"]))):
            total_words = stratum["size"].sum()
            weighted_mean_size = np.average(stratum["size"], weights=stratum["size"])
            quota = int(
                np.clip(
                    np.floor(
                        (carry + fraction * total_words) / weighted_mean_size + 0.5
                    ),
                    0,
                    len(stratum),
                )
            )
            carry += fraction * total_words - (
                total_words if quota == len(stratum) else quota * weighted_mean_size
            )
            inclusion_prob = quota * stratum["size"] / total_words
            sampled_ids += [
                *(
                    stratum.uniform
                    / (1 - stratum.uniform)
                    / (inclusion_prob / (1 - inclusion_prob))
                )
                .nsmallest(quota)
                .index
            ]
        assert (
            group.copies.tolist()
            == (full_epochs + group.index.isin(sampled_ids)).tolist()
        )
    assert mix.copies.nunique() == 3


def test_token_counts_match_reference_before_and_after_edits(spark, any_data_dir):
    texts = read_table(any_data_dir, "documents").text.fillna("")
    edits = [
        (doc_id, *match.span(), "[n]")
        for doc_id, text in texts.items()
        for match in re.finditer("[0-9]+", text)
    ]
    edits_df = small_table(
        spark, edits, "doc_id bigint, start int, end int, replacement string"
    )
    actual = to_indexed_pandas(
        queries.token_counts_after_edits(spark, any_data_dir, edits_df), "doc_id"
    )
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    for counts, corpus in (actual.n_tokens, texts), (
        actual.n_tokens_edited,
        texts.str.replace("[0-9]+", "[n]", regex=True),
    ):
        assert counts.tolist() == list(
            map(len, reference.encode_batch(corpus.tolist(), add_special_tokens=False))
        )
    assert actual.n_edits.sum() == len(edits) > 0


def test_piece_ids_match_sentencepiece_and_round_trip(spark, data_dir):
    texts = read_table(data_dir, "documents").text.dropna()
    reference = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    actual = to_indexed_pandas(queries.piece_round_trip(spark, data_dir), "doc_id")
    assert actual.restored.all()
    assert [ids.tolist() for ids in actual.piece_ids[texts.index]] == reference.encode(
        texts.tolist(), num_threads=1
    )


def test_embedding_link_counts_match_brute_force_cosine_similarity(spark, data_dir):
    vectors = read_table(data_dir, "embeddings").embedding
    matrix = np.stack(vectors.dropna()).astype(float)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T > 0.95 * np.outer(norms, norms)) & ~np.eye(
        len(matrix), dtype=bool
    )
    actual = to_indexed_pandas(
        queries.near_duplicate_embeddings(spark, data_dir), "vec_id"
    )
    assert actual.index.equals(vectors.index)
    assert actual.n_links[vectors.notna()].tolist() == adjacency.sum(axis=1).tolist()


def test_compressed_embeddings_match_reference_k_means(spark, any_data_dir):
    expected = read_table(any_data_dir, "embeddings").dropna(subset="embedding")
    expected = expected[[np.isfinite(vector).all() for vector in expected.embedding]]
    codebooks, encoded = product_quantize(
        expected.embedding.tolist(), parts=16, entries=64, rounds=2, scale=256
    )
    expected = expected.assign(
        code=[code.hex() for code, _ in encoded], error=[error for _, error in encoded]
    )
    expected["label_error"] = expected.groupby("label", dropna=False).error.transform(
        "sum"
    )
    expected["codebooks_sha256"] = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    actual = to_indexed_pandas(
        queries.compressed_embeddings(spark, any_data_dir), "vec_id"
    )
    assert actual.equals(expected.drop(columns=["embedding", "label"]))
