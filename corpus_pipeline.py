"""Turn raw documents into a tokenised training mix in five stages, each reading the previous stage's full output.

Every stage takes `(spark, docs, sf_dir)`. All but the last preserve the input columns. Null and empty
texts are dropped in the first stage. Other nulls, duplicate rows and empty tables are handled as
documented by each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from fitwright.llm.environment import corpus_job
from fitwright.llm.language import LanguageModel
from fitwright.llm.mixing import assign_cyclic_weights, mix_sources
from fitwright.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from fitwright.llm.piece_model import PieceModel
from fitwright.llm.pieces import encode_and_verify
from fitwright.llm.repeated_passages import remove_repeated_passages
from fitwright.sources.outputs import JobOutput
from fitwright.sources.tables import load_table

MIN_LANGUAGE_SCORE = 0.65
NEAR_DUPLICATES = SimilaritySettings(shingle_words=5, threshold=0.8)
PASSAGE_WORDS = 50
SOURCE_WEIGHT_CYCLE = (5, 2, 1)


@corpus_job
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled rows and drop texts with no letters or no confident prediction.

    Unlabelled rows are classified like any other. If no row has a label, no language is known and all rows are dropped.
    """
    return LanguageModel.fit(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


@corpus_job
def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


@corpus_job
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left with no words.

    Rows with nothing removed are returned unchanged, including those with null or empty text.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("rest")
    )
    deduplicated_df = remove_repeated_passages(nested_df, PASSAGE_WORDS)
    overrides = {
        "text": col("kept_text"),
        "n_chars": expr("if(n_removed > 0, length(kept_text), rest.n_chars)"),
    }
    columns = (
        overrides.get(name, col("rest")[name]).alias(name) for name in docs.columns
    )
    return deduplicated_df.where("n_removed = 0 OR n_removed < n_words").select(
        *columns
    )


@corpus_job
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to 150% of the input word count, split across sources by weight, using at most two epochs.

    Null counts as a separate source, very long texts are never truncated, and repeated documents keep their id.
    """
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), volume=1.5, max_epochs=2
    )


@corpus_job
def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `piece_ids`, their count `n_pieces`, and the round-trip check `restored`.

    Duplicate rows are all encoded. A null text gets null ids and counts as restored.
    """
    return encode_and_verify(docs, PieceModel.load()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each result is written as Parquet under its stage name and read back."""
    # Fail fast if the tokenizer is missing: only the last stage needs it, so four stages would be wasted.
    PieceModel.load()
    docs = load_table(spark, sf_dir, "documents")
    with JobOutput(spark, "corpus_pipeline", output_dir) as output:
        for name, stage in STAGES:
            docs = output.write(name, stage(spark, docs, sf_dir))
    return docs
