"""Exact top-k search by branch and bound on column-oriented vectors (de Vries et al., "BOND", 2002).

Queries and candidates are hash-partitioned into blocks of bounded size, and every pair of blocks is one work
unit, so neither side is broadcast or collected. The top results of each unit are merged by a ranking window.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from fitwright.functions.columns import as_column
from fitwright.llm.arrays import find_run_offsets
from fitwright.llm.batches import map_groups
from fitwright.llm.stored import materialize
from fitwright.llm.vectors import is_finite, to_padded_matrix

VALUES_PER_BLOCK = 2**20
# Dimensions are scanned in this many slabs, and candidates are pruned after each slab.
NUM_SLABS = 8

# Widens the bounds by far more than double-precision rounding error, relative to the largest possible score.
_ROUNDING_TOLERANCE = 1e-9


class ColumnBlock:
    """Candidate vectors in columnar layout, with the norm of each one's remaining dimensions after every slab."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        self.slabs = np.array_split(
            np.ascontiguousarray(matrix.T, np.float64), NUM_SLABS
        )
        self.remaining = _compute_suffix_norms(self.slabs)
        self.longest = self.remaining[0].max()

    def survivors(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of the candidates that cannot be pruned from the top k, including ties.

        By Cauchy-Schwarz, the unscanned dimensions add at most the product of the two remaining norms.
        After each slab, the current top k are scored in full, which sets the pruning threshold for the rest.
        """
        query_slabs = np.array_split(query.astype(np.float64), NUM_SLABS)
        query_norms = _compute_suffix_norms(query_slabs)
        tolerance = _ROUNDING_TOLERANCE * query_norms[0] * self.longest
        active = np.arange(len(self.ids))
        partial_scores = np.zeros(len(self.ids))
        threshold = -np.inf
        for slabs_read, (slab, query_slab) in enumerate(
            zip(self.slabs, query_slabs), 1
        ):
            if len(active) <= k:
                break
            partial_scores += query_slab @ (
                slab if len(active) == len(self.ids) else slab.take(active, axis=1)
            )
            top_indices = active[np.argpartition(partial_scores, -k)[-k:]]
            threshold = max(
                threshold, (self.matrix[top_indices] @ query.astype(np.float64)).min()
            )
            unpruned = np.flatnonzero(
                partial_scores
                + query_norms[slabs_read] * self.remaining[slabs_read].take(active)
                >= threshold - tolerance
            )
            active = active[unpruned]
            partial_scores = partial_scores[unpruned]
        return active

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k candidates, breaking ties by the smaller id."""
        active = self.survivors(query, k)
        rows = self.matrix[active]
        if (
            rows.dtype.kind == "i"
            and np.linalg.norm(query.astype(np.float64)) * self.longest >= 2**62
        ):
            scores = np.clip(
                rows.astype(object) @ query.astype(object), 1 - 2**63, 2**63 - 1
            ).astype(np.int64)
        else:
            scores = (rows * query).sum(axis=1)
        top_indices = np.lexsort((self.ids[active], -scores))[:k]
        return self.ids[active[top_indices]], scores[top_indices]


def _compute_suffix_norms(slabs: list[np.ndarray]) -> np.ndarray:
    """Return an array whose entry `s` is the L2 norm over `slabs[s:]`, with a final entry of 0."""
    squared_norms = np.array(
        [(slab * slab).sum(axis=0) for slab in [*slabs, slabs[0][:0]]]
    )
    return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to k top candidates per query by inner product: `query_id`, 1-based `rank`, the id and `score`.

    If both sides hold integers, scores are exact integers, clamped only on 64-bit overflow. Otherwise they are
    doubles. Ties are broken by the smaller id. A row is excluded if its id or vector is null, or a component is
    null or not finite. Shorter vectors are zero-padded, and rows are deduplicated. An empty table on either
    side gives an empty result, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    inputs = queries, candidates
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "bigint" if is_integral else "double"
    columns = as_column(id_column).cast("bigint"), as_column(vector_column).cast(
        f"array<{element_type}>"
    )
    is_valid = col("id").isNotNull() & is_finite(col("vector"))
    valid_queries, valid_candidates = (
        materialize(df.select(*columns).toDF("id", "vector").where(is_valid))
        for df in inputs
    )
    counts, widths = zip(
        *(
            df.selectExpr("count(*)", "nvl(max(size(vector)), 0)").first()
            for df in (valid_queries, valid_candidates)
        )
    )
    width = max(*widths, 1)
    num_query_blocks, num_candidate_blocks = (
        max(math.ceil(count * width / VALUES_PER_BLOCK), 1) for count in counts
    )

    def assign_work_units(
        df: DataFrame, is_query: bool, num_replicas: int, unit_id: Column
    ) -> DataFrame:
        replicated = df.withColumn(
            "other", explode(sequence(lit(0), lit(num_replicas - 1).cast("bigint")))
        )
        return replicated.select(
            unit_id.alias("unit"), lit(is_query).alias("is_query"), "id", "vector"
        )

    units = assign_work_units(
        valid_queries,
        True,
        num_candidate_blocks,
        pmod(xxhash64("id"), num_query_blocks) * num_candidate_blocks + col("other"),
    ).union(
        assign_work_units(
            valid_candidates,
            False,
            num_query_blocks,
            col("other") * num_candidate_blocks
            + pmod(xxhash64("id"), num_candidate_blocks),
        )
    )
    num_partitions = min(
        4 * num_query_blocks * num_candidate_blocks,
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    schema = f"query_id bigint, ids array<bigint>, scores array<{element_type}>"
    unit_results = map_groups(
        units,
        partial(_search_work_units, width, k + skip_own_id),
        schema,
        num_partitions,
    )
    pairs = unit_results.selectExpr(
        "query_id", "inline(arrays_zip(ids, scores)) AS (id, score)"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = (pairs.where("id != query_id") if skip_own_id else pairs).withColumn(
        "rank", rank
    )
    return ranked.where(col("rank") <= k).select(
        "query_id", "rank", col("id").alias(id_column), "score"
    )


def _search_work_units(
    width: int,
    k: int,
    units: pa.Array,
    is_query: pa.Array,
    ids: pa.Array,
    vectors: pa.Array,
) -> list:
    matrix = to_padded_matrix(vectors, width)
    vector_ids = ids.to_numpy()
    query_mask = is_query.to_numpy(zero_copy_only=False)

    def deduplicate(rows: np.ndarray) -> np.ndarray:
        return rows[np.unique(vector_ids[rows], return_index=True)[1]]

    results = []
    for start, end in pairwise(find_run_offsets(units.to_numpy())):
        rows = np.arange(start, end)
        if len(candidate_rows := deduplicate(rows[~query_mask[rows]])):
            block = ColumnBlock(vector_ids[candidate_rows], matrix[candidate_rows])
            results += [
                (vector_ids[row], *block.search(matrix[row], k))
                for row in deduplicate(rows[query_mask[rows]])
            ]
    return list(zip(*results)) or [[], [], []]
