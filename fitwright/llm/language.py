"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fitwright.functions.columns import as_column
from fitwright.llm.arrays import lengths_to_offsets
from fitwright.llm.batches import add_columns, map_batches
from fitwright.llm.stored import materialize
from fitwright.sources.parameters import load_parameters, save_parameters

UNDETERMINED_LANGUAGE = "und"
# Upper bound on languages * buckets, which limits all collected and broadcast data (128 MB as a matrix).
MAX_MODEL_CELLS = 2**25

_SPACE_CODE = 0x20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class _NormalizedLetters:
    """The lower-cased letters of a batch of texts, with each run of letters delimited by single spaces."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        padded = [
            f" {text.decode(errors='replace')} "
            for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        starts = lengths_to_offsets(list(map(len, padded)))[:-1]
        translation_table = np.zeros(code_points.max() + 1, np.uint32)
        translation_table[code_points] = _SPACE_CODE
        for letter in filter(str.isalpha, map(chr, np.flatnonzero(translation_table))):
            translation_table[ord(letter)] = ord(letter.lower()[0])
        codes = translation_table[code_points]
        keep_mask = codes != _SPACE_CODE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[starts] = True
        return cls(
            codes[keep_mask],
            lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64)),
        )

    def buckets(self, max_n: int, bits: int) -> Iterator[np.ndarray]:
        """For each n, yield the hash bucket of the n-gram at every position, or `2**bits` if it overruns its text.

        With `bounds` as row pointers, these are the column indices of a CSR count matrix.
        """
        hashes = np.zeros(len(self.codes), np.uint32)
        for shift in range(max_n):
            hashes = (
                hashes ^ (hashes >> np.uint32(15)) ^ np.roll(self.codes, -shift)
            ) * _HASH_MULTIPLIER
            buckets = (hashes >> np.uint32(32 - bits)).astype(np.intp)
            for offset_from_end in range(1, shift + 1):
                buckets[
                    np.maximum(self.bounds[1:] - offset_from_end, self.bounds[:-1])
                ] = (2**bits)
            yield buckets


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log prior per language and a log-likelihood per language and hash bucket."""

    languages: list[str]
    longest_gram: int
    bucket_bits: int
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        longest_gram: int = 3,
        bucket_bits: int = 17,
        smoothing: float = 0.1,
    ) -> Self:
        """Fit on the n-gram counts of all labelled rows that contain a letter. Duplicate rows are counted each time."""
        n_buckets = 2**bucket_bits

        def count_ngrams(labels: pa.Array, texts: pa.Array) -> tuple:
            label_arrays, cells, counts = [], [], []
            for label in labels.unique():
                label_texts = texts.filter(pc.equal(labels, label))
                ngram_buckets = _NormalizedLetters.of(label_texts).buckets(
                    longest_gram, bucket_bits
                )
                histogram = sum(
                    np.bincount(buckets, minlength=n_buckets + 1)
                    for buckets in ngram_buckets
                )
                # The extra cell after the last bucket stores the document count.
                histogram[n_buckets] = len(label_texts)
                cells.append(np.flatnonzero(histogram))
                counts.append(histogram[cells[-1]])
                label_arrays.append(pa.repeat(label, len(cells[-1])))
            return (
                pa.concat_arrays(label_arrays),
                np.concatenate(cells),
                np.concatenate(counts),
            )

        labelled_df = docs.select(
            as_column(label_column).cast("string"), as_column(text_column)
        ).toDF("label", "text")
        valid_df = labelled_df.where(
            col("label").isNotNull() & col("text").rlike(r"\p{L}")
        )
        partial_counts = map_batches(
            valid_df, count_ngrams, "label string, cell bigint, count bigint"
        )
        totals = materialize(
            partial_counts.groupBy("label", "cell").agg(F.sum("count").alias("count"))
        )
        max_languages = MAX_MODEL_CELLS // n_buckets
        languages = sorted(
            row.label
            for row in totals.where(col("cell") == n_buckets).take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(
                f"More than {max_languages} languages need fewer bucket_bits than {bucket_bits}."
            )

        labels, cells, counts = totals.toArrow().columns
        count_matrix = np.zeros((len(languages), n_buckets + 1))
        count_matrix[
            pc.index_in(labels, pa.array(languages, labels.type)).to_numpy(),
            cells.to_numpy(),
        ] = counts.to_numpy()
        smoothed_counts = count_matrix[:, :n_buckets] + smoothing
        doc_counts = count_matrix[:, n_buckets]
        log_likelihoods = np.log(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        )
        # Ignore n-grams unseen in every language; they would otherwise favour the one with the least training text.
        log_likelihoods[:, ~count_matrix[:, :n_buckets].any(axis=0)] = 0
        log_priors = np.log(doc_counts / doc_counts.sum())
        return cls(
            languages,
            longest_gram,
            bucket_bits,
            log_priors,
            log_likelihoods.astype(np.float32),
        )

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `lang_pred`, the most probable language of the whole text, and its posterior probability as `score`.

        Texts are never truncated, so confidence grows with length even for closely related languages. Ties
        are broken by language name. Texts that are null or have no letters get `und` with score 0, as do all
        texts if the model has no languages. Rows are scored independently, so duplicates, null ids and
        empty input need no special handling.
        """
        labels = np.array([*self.languages, UNDETERMINED_LANGUAGE], object)
        log_priors = self.log_priors
        max_n, bits = self.longest_gram, self.bucket_bits
        broadcast_likelihoods = docs.sparkSession.sparkContext.broadcast(
            np.pad(self.log_likelihoods, ((0, 0), (0, 1)))
        )

        def score_batch(texts: pa.Array) -> tuple:
            if not len(log_priors):
                return [UNDETERMINED_LANGUAGE] * len(texts), np.zeros(len(texts))
            letters = _NormalizedLetters.of(texts)
            log_joint = np.repeat(log_priors[:, None], len(texts), axis=1)
            for buckets in letters.buckets(max_n, bits):
                log_joint += [
                    np.add.reduceat(row.take(buckets), letters.bounds[:-1])
                    for row in broadcast_likelihoods.value
                ]
            odds = np.exp(log_joint - log_joint.max(axis=0))
            has_letter = np.diff(letters.bounds) > 1
            return labels[
                np.where(has_letter, log_joint.argmax(axis=0), -1)
            ], has_letter / odds.sum(axis=0)

        return add_columns(
            docs,
            [as_column(text_column)],
            score_batch,
            "lang_pred string, score double",
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows, with all columns, whose language is identified with a score of at least `min_score`."""
        # Alias the extra copy of the text to an output column so it is not sent back from the Python worker.
        packed_df = docs.select(
            struct("*").alias("row"), as_column(text_column).alias("score")
        )
        scored_df = self.identify(packed_df, "score")
        return scored_df.where(
            (col("lang_pred") != UNDETERMINED_LANGUAGE) & (col("score") >= min_score)
        ).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_parameters(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        fields = load_parameters(spark, path)
        log_likelihoods = np.array(fields["log_likelihoods"], np.float32).reshape(
            -1, 2 ** fields["bucket_bits"]
        )
        return cls(
            **fields
            | {
                "log_priors": np.array(fields["log_priors"]),
                "log_likelihoods": log_likelihoods,
            }
        )
