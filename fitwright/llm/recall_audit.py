"""Recall estimation for a cosine similarity graph from a fixed number of probes, even when true edges are rare.

Ground-truth edges come from a single brute-force comparison of the probes with all nodes. An already deduplicated
table has very few, so each probe also gets a decoy: a synthetic neighbour in a random direction, just above the
similarity threshold, which is the hardest case to find. Decoys are searched like any other node but are excluded
from the output.
"""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from fitwright.llm.batches import map_batches
from fitwright.llm.vectors import to_unit_matrix
from fitwright.sources.tables import small_table

_COSINE_BATCH_SIZE = 2**20
# Fraction of the gap from the threshold to 1 added to a decoy's similarity, so rounding cannot drop its edge.
_COSINE_MARGIN = 0.01


class RecallAudit:
    """Estimates recall on a materialised table of `id` and `vector`.

    Holds the sampled `probes`, their unit vectors (`units`), and their synthetic `decoys` with `decoy_ids`.
    """

    def __init__(
        self,
        nodes: DataFrame,
        width: int,
        threshold: float,
        sample_size: int,
        seed: int,
    ):
        sample = nodes.orderBy(xxhash64(lit(seed), "id")).limit(sample_size).toArrow()
        rng = np.random.default_rng(seed)
        self.probes = sample["id"].to_pylist()
        self.units = to_unit_matrix(sample["vector"].combine_chunks(), width)
        self.decoy_ids = _find_unused_ids(nodes, len(sample), rng)
        decoy_vectors = _rotate_to_cosine(
            self.units, threshold + _COSINE_MARGIN * (1 - threshold), rng
        ).astype(np.float32)
        self.decoys = small_table(
            nodes.sparkSession,
            zip(self.decoy_ids, decoy_vectors),
            "id bigint, vector array<float>",
        )
        self._true_links = self._count_links(nodes, threshold)

    def is_decoy(self, id_column: str) -> Column:
        """Return a predicate that is true for decoy ids."""
        return col(id_column).between(self.decoy_ids.start, self.decoy_ids.stop - 1)

    def planted_recall(self, neighbours_df: DataFrame) -> float:
        """Return the fraction of decoys in `neighbours_df` whose `neighbours` include their probe."""
        decoy_rows = (
            neighbours_df.where(self.is_decoy("id"))
            .select("id", "neighbours")
            .collect()
        )
        hits = sum(
            self.probes[self.decoy_ids.index(decoy_id)] in neighbours
            for decoy_id, neighbours in decoy_rows
        )
        return hits / len(decoy_rows) if decoy_rows else 1.0

    def true_recall(self, counts_df: DataFrame, dense_df: DataFrame) -> float:
        """Return the mean recall of probes that have true edges, given the `linked_nodes` count for each `node`.

        Probes listed in `dense_df` are averaged separately and the lower mean is returned, so that a dense cluster
        cannot mask missed pairs elsewhere.
        """
        probe_ids = list(self._true_links)
        found_counts = Counter(
            dict(
                counts_df.where(col("node").isin(probe_ids))
                .select("node", "linked_nodes")
                .collect()
            )
        )
        dense_ids = {
            row.id for row in dense_df.where(col("id").isin(probe_ids)).collect()
        }
        strata = filter(None, (dense_ids, set(probe_ids) - dense_ids))
        recalls = (
            sum(
                min(found_counts[probe] / self._true_links[probe], 1)
                for probe in stratum
            )
            / len(stratum)
            for stratum in strata
        )
        return min(recalls, default=1.0)

    def _count_links(self, nodes: DataFrame, threshold: float) -> dict[int, int]:
        probes_bc = nodes.sparkSession.sparkContext.broadcast(self.units)

        def count_matches(vectors: pa.Array) -> tuple:
            n_probes, width = probes_bc.value.shape
            chunks = np.array_split(
                to_unit_matrix(vectors, width),
                len(vectors) * n_probes // _COSINE_BATCH_SIZE + 1,
            )
            match_counts = sum(
                np.count_nonzero(chunk @ probes_bc.value.T >= threshold, axis=0)
                for chunk in chunks
            )
            return np.flatnonzero(match_counts), match_counts[match_counts > 0]

        totals = (
            map_batches(
                nodes.select("vector"), count_matches, "probe bigint, close bigint"
            )
            .groupBy("probe")
            .sum("close")
        )
        # Exclude each probe's match with itself.
        return {
            self.probes[probe_index]: n_matches - 1
            for probe_index, n_matches in totals.collect()
            if n_matches > 1
        }


def _find_unused_ids(nodes: DataFrame, count: int, rng: np.random.Generator) -> range:
    while True:
        start_id = int(rng.integers(2**62))
        if not nodes.where(col("id").between(start_id, start_id + count - 1)).count():
            return range(start_id, start_id + count)


def _rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction so that its cosine similarity to the original is `cosine`."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = noise - unit_vectors * (noise * unit_vectors).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-12)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
