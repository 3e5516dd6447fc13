"""Group near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard verification.

Buckets are never expanded into all of their pairs, and never truncated:

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Each member of an LSH bucket is verified against the bucket's pivot, its smallest id. This resolves
   a group of near duplicates with about one comparison per document.
3. If a bucket's other members still span several components, they are re-bucketed by their rarest
   shingles. This is the prefix filter of Xiao et al. (2008), which retains every similar pair and
   prunes documents that only share a passage. Members are again verified against pivots first.
4. The remainder, such as pages from one template, is verified on the materialized sets in `set_tiles`.

Pairs that are already connected are never compared, since they cannot change a component.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    sort_array,
    struct,
)

from fitwright.functions.columns import as_column
from fitwright.llm.arrays import to_list_array
from fitwright.llm.batches import map_batches
from fitwright.llm.components import connected_components, add_component_id
from fitwright.llm.minhash import LshBanding, draw_permutations, compute_shingle_sets
from fitwright.llm.set_tiles import find_spanning_links
from fitwright.llm.stored import LookupTable, materialize
from fitwright.operators.blocks import matrix_to_vectors


@dataclass(frozen=True)
class SimilaritySettings:
    """Jaccard similarity and LSH settings for near-duplicate detection.

    A pair exactly at the `threshold` is missed with `miss_probability`, and more similar pairs far
    less often. Increasing `band_rows` reduces false positive candidates at the cost of longer signatures.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1 <= min(self.shingle_words, self.band_rows)
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for comparisons without rounding error."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the smallest id in its group) and `kept` flag.

    Links are verified on the full sets of 64-bit shingle hashes, regardless of text length. A text that
    is null or has no words is never linked. Neither is a row with a null id, which is kept and has no
    component. Duplicate rows get the same result, and empty input returns no rows.
    """
    texts = docs.select(
        as_column(id_column).cast("bigint").alias("id"),
        as_column(text_column).alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, settings))
    exact_duplicates = LookupTable.of(
        sketches.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("original"), count("*").alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    with_original = exact_duplicates.join(sketches, "digest", "left").withColumn(
        "original", coalesce("original", "id")
    )
    members = with_original.where("digest IS NOT NULL AND id = original").select(
        "id", explode("bands").alias("bucket")
    )
    components = _find_bucket_components(members, texts, settings)
    return add_component_id(
        with_original.select("id", "size", "original"),
        components,
        "original",
        "component_id",
    ).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""
    groups = near_duplicate_groups(docs, settings, id_column, text_column).toDF(
        "id", "size", "component", "kept"
    )
    id_stats = (
        groups.where("id IS NOT NULL")
        .groupBy("id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("n"))
    )
    affected_ids = materialize(id_stats.where("NOT kept OR n > 1"))
    unaffected_docs = (
        LookupTable.of(affected_ids.select("id"))
        .named(id_column)
        .join(docs, id_column, "anti", hot_keys=False)
    )
    repeated_ids = LookupTable.of(affected_ids.where("kept").select("id")).named(
        id_column
    )
    return (
        unaffected_docs.union(
            repeated_ids.join(docs, id_column, "semi").dropDuplicates([id_column])
        )
        if repeated_ids
        else unaffected_docs
    )


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute the size, digest and band keys of each shingle set. Rows that cannot be linked get a null digest."""
    banding = LshBanding.for_threshold(
        settings.threshold, settings.band_rows, settings.miss_probability
    )
    permutations = texts.sparkSession.sparkContext.broadcast(
        draw_permutations(settings.seed)
    )

    def sketch_batch(ids: pa.Array, batch_texts: pa.Array) -> tuple:
        shingle_sets = compute_shingle_sets(batch_texts, settings.shingle_words)
        digests = [
            hashlib.sha256(shingles).digest()[:16] if has_id and len(shingles) else None
            for has_id, shingles in zip(ids.is_valid().to_pylist(), shingle_sets)
        ]
        return (
            ids,
            list(map(len, shingle_sets)),
            digests,
            matrix_to_vectors(banding.keys(shingle_sets, permutations.value)),
        )

    return map_batches(
        texts,
        sketch_batch,
        "id bigint, size bigint, digest binary, bands array<bigint>",
    )


def _find_bucket_components(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> LookupTable:
    """Return the connected components of all similar pairs that share a bucket."""
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    pivots = LookupTable.of(buckets.where("pivot < last").drop("last"))
    non_pivot_members = materialize(pivots.join(members, "bucket").where("id != pivot"))
    pivot_pairs = materialize(
        non_pivot_members.select("id", col("pivot").alias("other")).distinct()
    )
    candidate_ids = LookupTable.of(
        pivot_pairs.select(explode(array("id", "other")).alias("id")).distinct()
    )

    min_pivot_pairs = pivot_pairs.groupBy("id").agg(F.min("other").alias("other"))
    verifier = _PairVerifier(
        LookupTable.of(candidate_ids.join(texts, "id", "semi", hot_keys=False)),
        settings,
        min_pivot_pairs,
    )
    verifier.link(
        pivot_pairs.join(min_pivot_pairs.hint("merge"), ["id", "other"], "anti")
    )

    if unresolved_ids := LookupTable.of(
        verifier.in_divided_buckets(non_pivot_members).select("id").distinct()
    ):
        shingle_sets = _checkpoint_shingle_sets(
            unresolved_ids.join(verifier.texts.table, "id", "semi", hot_keys=False),
            settings,
        )
        prefix_members = _build_prefix_filter_buckets(shingle_sets, settings)
        prefix_pivots = prefix_members.groupBy("bucket").agg(
            expr("max_by(id, (reach - size, id)) AS other")
        )
        prefix_members = materialize(
            LookupTable.of(prefix_pivots).join(prefix_members, "bucket")
        )
        verifier.link(prefix_members.select("id", "other").distinct())
        if remaining := _find_unresolved_members(
            materialize(
                verifier.in_divided_buckets(prefix_members.where("id != other"))
            ),
            verifier.components,
        ):
            verifier.merge(
                find_spanning_links(remaining.table, shingle_sets, settings.ratio)
            )
    return verifier.components


class _PairVerifier:
    """Verifies candidate pairs by exact Jaccard similarity and tracks the connected components found so far."""

    def __init__(
        self, texts: LookupTable, settings: SimilaritySettings, initial_pairs: DataFrame
    ):
        self.texts = texts
        self.similarity = settings
        self.components = connected_components(
            materialize(self._similar(initial_pairs))
        )

    def link(self, pairs: DataFrame) -> None:
        """Verify (`id`, `other`) pairs and merge the components of those that meet the threshold."""
        labeled_pairs = add_component_id(
            add_component_id(pairs, self.components, "id", "here"),
            self.components,
            "other",
            "there",
        )
        if unconnected_pairs := LookupTable.of(
            labeled_pairs.where("here != there").select("id", "other")
        ):
            self.merge(self._similar(unconnected_pairs.table))

    def merge(self, links: DataFrame) -> None:
        """Merge the components of pairs that are known to be linked."""
        if new_links := LookupTable.of(links):
            self.components = connected_components(
                new_links.table.union(self.components.table)
            )

    def in_divided_buckets(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple components, with a `component` column added."""
        labeled_members = add_component_id(members, self.components, "id", "component")
        bucket_flags = labeled_members.groupBy("bucket").agg(
            expr("min(component) < max(component) AS divided")
        )
        return LookupTable.of(bucket_flags.where("divided").select("bucket")).join(
            labeled_members, "bucket", "semi"
        )

    def _similar(self, pairs: DataFrame) -> DataFrame:
        shingle_size, (numerator, denominator) = (
            self.similarity.shingle_words,
            self.similarity.ratio,
        )

        def verify_batch(
            ids: pa.Array, other_ids: pa.Array, texts: pa.Array, other_texts: pa.Array
        ) -> tuple:
            encoded_texts = pa.concat_arrays([texts, other_texts]).dictionary_encode()
            shingle_sets = compute_shingle_sets(encoded_texts.dictionary, shingle_size)
            is_similar = []
            for left, right in encoded_texts.indices.to_numpy().reshape(2, -1).T:
                overlap = len(
                    np.intersect1d(
                        shingle_sets[left], shingle_sets[right], assume_unique=True
                    )
                )
                is_similar.append(
                    denominator * overlap
                    >= numerator
                    * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
                )
            return ids.filter(is_similar), other_ids.filter(is_similar)

        text_pairs = self.texts.named("other", "other_text").join(
            self.texts.join(pairs, "id"), "other"
        )
        return map_batches(
            text_pairs.select("id", "other", "text", "other_text"),
            verify_batch,
            "id bigint, other bigint",
        )


def _checkpoint_shingle_sets(
    texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    def shingle_batch(ids: pa.Array, batch_texts: pa.Array) -> tuple:
        shingle_sets = compute_shingle_sets(batch_texts, settings.shingle_words)
        return ids, to_list_array(
            np.concatenate(shingle_sets), list(map(len, shingle_sets))
        )

    return materialize(
        map_batches(
            texts.distinct(), shingle_batch, "id bigint, shingles array<bigint>"
        )
    )


def _build_prefix_filter_buckets(
    shingle_sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Bucket sets by prefix shingle, so every similar pair appears in the bucket of its rarest shared shingle.

    A member's `reach` is the size of the largest set it could still be similar to, assuming they share no
    rarer shingle. Members that cannot match any other member of the bucket are pruned.
    """
    numerator, denominator = settings.ratio
    postings = shingle_sets.selectExpr(
        "id", "bigint(size(shingles)) AS size", "explode(shingles) AS bucket"
    )
    shared_shingles = LookupTable.of(
        postings.groupBy("bucket").count().where("count > 1")
    )
    # With shingles sorted by descending frequency, `place + 1` bounds the overlap if this is the rarest shared shingle.
    prefixes = materialize(
        shared_shingles.join(postings, "bucket")
        .groupBy("id", "size")
        .agg(
            sort_array(collect_list(struct("count", "bucket")), asc=False).alias(
                "shingles"
            )
        )
        .selectExpr("id", "size", "posexplode(shingles.bucket) AS (place, bucket)")
        .where(f"{denominator}L * (place + 1) >= {numerator} * size")
        .selectExpr(
            "bucket",
            "id",
            "size",
            f"{denominator + numerator}L * (place + 1) DIV {numerator} - size AS reach",
        )
    )
    size_bounds = LookupTable.of(
        prefixes.groupBy("bucket").agg(
            F.min("size").alias("smallest"), F.max("reach").alias("widest")
        )
    )
    return materialize(
        size_bounds.join(prefixes, "bucket")
        .where("smallest <= reach AND size <= widest")
        .select(prefixes.columns)
    )


def _find_unresolved_members(
    members: DataFrame, components: LookupTable
) -> LookupTable:
    """Flag with `asks` the members that still need comparing: those outside the component of their pivot, `other`."""
    labeled_members = add_component_id(members, components, "other", "pivots")
    return LookupTable.of(
        labeled_members.selectExpr(
            "bucket", "id", "size", "component", "component != pivots AS asks"
        )
    )
