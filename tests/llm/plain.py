"""Synthetic text generators and naive reference implementations of several operators."""

import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fitwright.llm.cross_entropy import NgramSettings
from fitwright.sources.tables import small_table

# Includes texts with no words and texts with Unicode whitespace that is not a word delimiter.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "É é",
    "a b c\x1fd\x00",
    "漢字 🏠 é",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 10**9
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def documents(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its doc_id."""
    return small_table(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(num_partitions)


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    groups = {node: {node} for node in ids}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def reference_losses(
    texts: Sequence[str | None],
    is_target: Callable[[int], bool],
    settings: NgramSettings,
) -> list:
    """Return each text's index, token count, losses under both n-gram models, and their difference."""
    tokenized = [words_of((text or "").encode().lower().decode()) for text in texts]
    word_counts = Counter(word for words in tokenized for word in words)
    vocabulary = {
        word for word, count in word_counts.items() if count >= settings.min_count
    }

    def get_ngrams(words):
        tokens = (
            [" "] * (settings.order - 1)
            + [word if word in vocabulary else "" for word in words]
            + [" "]
        )
        return [
            tuple(tokens[i : i + settings.order])
            for i in range(len(words) + bool(words))
        ]

    def compute_losses(is_train):
        suffixes = [
            ngram[i:]
            for n, words in enumerate(tokenized)
            if is_train(n)
            for ngram in get_ngrams(words)
            for i in offsets
        ]
        counts = Counter(suffixes)
        context_counts = Counter(suffix[:-1] for suffix in suffixes)
        for held_out, words in (
            (is_train(n), words) for n, words in enumerate(tokenized)
        ):
            token_losses = []
            for ngram in get_ngrams(words):
                p = (counts[ngram[-1:]] - held_out + 1) / (
                    context_counts[()] - held_out + len(vocabulary) + 2
                )
                for suffix in (ngram[i:] for i in offsets[1:]):
                    p = (counts[suffix] - held_out + settings.prior * p) / (
                        context_counts[suffix[:-1]] - held_out + settings.prior
                    )
                token_losses.append(-math.log2(p))
            yield sum(token_losses) / len(token_losses) if token_losses else None

    offsets = range(settings.order - 1, -1, -1)
    doc_losses = enumerate(
        zip(tokenized, compute_losses(is_target), compute_losses(lambda n: True))
    )
    return [
        (n, len(get_ngrams(words)), target, general, target and target - general)
        for n, (words, target, general) in doc_losses
    ]


def product_quantize(
    vectors: Sequence[Sequence[float]],
    parts: int,
    entries: int,
    rounds: int,
    scale: int,
) -> tuple:
    """Return the product quantization codebooks, and each vector's code and squared error."""

    def find_nearest(
        subvector: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
            for index, centroid in enumerate(codebook)
        )

    scaled_vectors = [
        [math.floor(Fraction(float(x)) * scale) for x in vector] for vector in vectors
    ]
    sub_dim = len(vectors[0]) // parts
    codebooks = []
    assignments = []
    for subvectors in (
        [vector[part * sub_dim : (part + 1) * sub_dim] for vector in scaled_vectors]
        for part in range(parts)
    ):
        codebook = subvectors[:entries]
        for _ in range(rounds):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[find_nearest(subvector, codebook)[1]].append(subvector)
            codebook = [
                [sum(axis) // len(cluster) for axis in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, codebook)
            ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (bytes(index for _, index in matches), sum(error for error, _ in matches))
        for matches in zip(*assignments)
    ]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))
