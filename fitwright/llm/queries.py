"""Queries that run each operator on a full table with production settings. Most take only `(spark, data_dir)`.

Queries that can be expressed in plain SQL have an equivalent DuckDB statement in this package, in `<query name>.sql`.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, lower, sha2

from fitwright.llm.cross_entropy import NgramSettings, cross_entropy_difference
from fitwright.llm.decontamination import find_contamination
from fitwright.llm.divergence import DivergenceSettings, source_divergence
from fitwright.llm.embedding_duplicates import embedding_duplicate_groups
from fitwright.llm.environment import corpus_job
from fitwright.llm.fixity import MerkleTree
from fitwright.llm.language import LanguageModel
from fitwright.llm.mixing import assign_cyclic_weights, plan_mix
from fitwright.llm.near_duplicates import SimilaritySettings, near_duplicate_groups
from fitwright.llm.nn_descent import NNDescentSettings
from fitwright.llm.piece_model import PieceModel
from fitwright.llm.pieces import encode_and_verify
from fitwright.llm.product_codes import ProductQuantizer
from fitwright.llm.repeated_passages import remove_repeated_passages
from fitwright.llm.stored import LookupTable, materialize
from fitwright.llm.token_counts import ByteBpe, apply_edits, count_tokens
from fitwright.llm.top_k import top_k_inner_products
from fitwright.llm.vectors import quantize_vector
from fitwright.llm.warc import index_warc
from fitwright.llm.words import normalize_whitespace
from fitwright.sources.tables import load_table


@corpus_job
def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a similarity of at least 0.85."""
    return near_duplicate_groups(
        load_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=3, threshold=0.85),
    )


@corpus_job
def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in earlier documents; return word counts and a hash of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        load_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=50
    )
    digest = sha2(normalize_whitespace(col("kept_text")), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


@corpus_job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on the 80% that are not `held_out`."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = load_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    return (
        LanguageModel.fit(docs.where("NOT held_out"))
        .identify(docs.drop("lang"))
        .drop("text")
    )


@corpus_job
def likeness_by_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by bigram cross-entropy difference against good, non-toxic ones. Lower is more similar."""
    docs = _load_labelled_documents(spark, data_dir, "quality = 1 AND toxic = 0")
    return cross_entropy_difference(docs, in_target=col("good"))


@corpus_job
def likeness_to_good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's cross-entropy under case-sensitive, add-one unigram models of good and all documents."""
    unigram_settings = NgramSettings(
        order=1, min_count=1, fold_case=False, leave_out=False, marks=False
    )
    scores = cross_entropy_difference(
        _load_labelled_documents(spark, data_dir, "quality = 1"),
        col("good"),
        unigram_settings,
    )
    return scores.toDF("doc_id", "n_words", "good_entropy", "all_entropy", "difference")


@corpus_job
def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each id divisible by 100, quantising in steps of 1/1024."""
    vectors = load_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize_vector(col("embedding"), 1024)
    )
    return top_k_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


@corpus_job
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    docs = load_table(spark, data_dir, "documents")
    plan_df = plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


@corpus_job
def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether decoding them restores the original text."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_verify(docs, PieceModel.load(model_path)).drop("text")


@corpus_job
def token_counts_after_edits(
    spark: SparkSession,
    data_dir: str,
    edits: DataFrame,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each document's token count before and after `edits`, and the number of characters re-encoded."""
    tokenizer = ByteBpe(spark, tokenizer_path)
    counts_df = count_tokens(
        load_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer
    )
    return apply_edits(
        counts_df.withColumn("before", col("n_tokens")), edits, tokenizer
    ).selectExpr(
        "doc_id",
        "before AS n_tokens",
        "n_tokens AS n_tokens_edited",
        "n_edits",
        "reencoded_chars",
    )


@corpus_job
def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return embedding_duplicate_groups(
        load_table(spark, data_dir, "embeddings"), NNDescentSettings(threshold=0.95)
    )


@corpus_job
def replica_audit(spark: SparkSession, primary: str, replica: str) -> DataFrame:
    """Report the replica `status` of every record read from the primary WARC archive, plus replica-only records."""
    index = index_warc(spark, primary)
    diff_df = MerkleTree.of(index, primary).differences(MerkleTree.of(index, replica))
    records = index.join(diff_df, ["file", "ordinal", "offset", "length"], "full")
    return records.selectExpr(
        "page_id",
        "file",
        "ordinal",
        "offset",
        "length",
        "nvl(problem, 'intact') AS status",
    )


@corpus_job
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the ids of the matching items."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, load_table(spark, data_dir, "benchmark"), window_words=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


@corpus_job
def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantise valid embeddings (16 subvectors, 64 centroids each) and report per-row and per-label error."""
    embeddings = load_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    quantizer = ProductQuantizer.fit(
        embeddings, parts=16, entries=64, rounds=2, scale=256
    )
    encoded_df = materialize(
        quantizer.encode(embeddings).drop("embedding").where("code IS NOT NULL")
    )
    label_errors = encoded_df.groupBy("label").agg(
        expr("if(count(error) = count(*), try_sum(error), NULL) AS label_error")
    )
    digest = lit(quantizer.digest()).alias("codebooks_sha256")
    joined_df = LookupTable.of(label_errors).join(encoded_df, "label")
    return joined_df.select(
        "vec_id", lower(F.hex("code")).alias("code"), "error", "label_error", digest
    )


@corpus_job
def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's divergence from every other source in its language, and its 10 most distinctive terms."""
    return source_divergence(
        load_table(spark, data_dir, "documents"),
        DivergenceSettings(min_documents=10, top_terms=10),
    )


def _load_labelled_documents(
    spark: SparkSession, data_dir: str, condition: str
) -> DataFrame:
    """Load the documents with a `good` flag that is true where their labels match `condition`, and null otherwise."""
    matching_labels = load_table(spark, data_dir, "labels").where(condition)
    flag_lookup = LookupTable.of(
        matching_labels.select("doc_id", lit(True).alias("good")).distinct()
    )
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_lookup.join(docs, "doc_id", "left", hot_keys=False)


def get_sql_statement(name: str) -> str:
    """Return the DuckDB statement for the named query."""
    return (resources.files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
