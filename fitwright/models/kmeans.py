"""K-means clustering, selection of k, and quality metrics for arbitrary groupings.

All runs share each pass over the data, so trying seven values of k with many initialisations
takes no more passes than a single fit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, coalesce, count, grouping, lit, try_divide

from fitwright.functions.columns import double, quoted, sum_columns
from fitwright.functions.numbers import sample_variance
from fitwright.functions.vectors import argmin, squared_distance
from fitwright.models.seeding import (
    UNIFORM_RANDOM_SQL,
    SAMPLING_ROUNDS,
    squared_distances,
    select_initial_centres,
    sample_weighted_candidates,
)
from fitwright.operators.blocks import MatrixBlocks, add_each, cached_blocks
from fitwright.operators.frames import complete_numeric
from fitwright.operators.splits import SEED
from fitwright.sources.parameters import load_parameters, save_parameters
from fitwright.sources.scratch import checkpoint
from fitwright.sources.tables import small_table

K_RANGE = tuple(range(2, 9))
MAX_ITERATIONS = 20


@dataclass(frozen=True)
class Clustering:
    """Fitted cluster centres, with each cluster's size and within-cluster sum of squares."""

    columns: tuple[str, ...]
    centres: np.ndarray
    sizes: np.ndarray
    within_ss: np.ndarray

    @property
    def total_ss(self) -> float:
        """The sum of squared distances from all rows to the overall mean."""
        mean = self.sizes @ self.centres / max(1, self.sizes.sum())
        return float(
            self.within_ss.sum() + self.sizes @ ((self.centres - mean) ** 2).sum(axis=1)
        )

    @property
    def between_share(self) -> float | None:
        """The ratio of the between-cluster sum of squares to the total sum of squares."""
        return (
            float(1 - self.within_ss.sum() / self.total_ss) if self.total_ss else None
        )

    def assign(self, df: DataFrame, name: str = "cluster") -> DataFrame:
        """Add the 1-based index of each row's nearest centre. Ties resolve to the lowest index."""
        distances = array(
            *(squared_distance(self.columns, centre) for centre in self.centres)
        )
        return df.withColumn(name, argmin(distances) + 1)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `cluster` with `n`, its centre in the feature columns, and `within_ss`."""
        centres = np.where(np.isnan(self.centres), None, self.centres)
        clusters = enumerate(zip(self.sizes, centres, self.within_ss), 1)
        feature_schema = "".join(f"{quoted(name)} double, " for name in self.columns)
        return small_table(
            spark,
            [
                (cluster_id, int(n), *centre, within_ss)
                for cluster_id, (n, centre, within_ss) in clusters
            ],
            f"cluster int, n bigint, {feature_schema}within_ss double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the clustering to a new directory."""
        save_parameters(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a clustering written by `save`."""
        params = load_parameters(spark, path)
        return cls(
            tuple(params.pop("columns")),
            **{name: np.array(values) for name, values in params.items()},
        )


def kmeans_from(
    df: DataFrame,
    columns: Sequence[str],
    centres: Sequence,
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Run Lloyd's algorithm from the given centres until convergence. Empty clusters keep their centres."""
    with cached_blocks(complete_numeric(df, columns).select(*columns)) as blocks:
        return _run_lloyd(blocks, columns, [np.array(centres, float)], max_iterations)[
            0
        ]


def kmeans_fit(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    ks: Sequence[int] = K_RANGE,
    n_starts: int = 100,
    n_best_starts: int = 3,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Return the best clustering found for each k, using only rows where all columns are finite.

    Samples `n_starts` initialisations from all rows by their unique `key` and ranks them by inertia over
    all rows. The top `n_best_starts` for each k then run until convergence, or for `max_iterations`.
    """
    random_exprs = (
        UNIFORM_RANDOM_SQL.format(seed=seed, number=round_index, key=quoted(key))
        + f" AS _draw_{round_index}"
        for round_index in range(SAMPLING_ROUNDS)
    )
    points_df = complete_numeric(df, columns).selectExpr(
        *map(quoted, columns), *random_exprs
    )
    with cached_blocks(points_df) as blocks:
        if not (candidates := columns and sample_weighted_candidates(blocks)):
            n_rows = points_df.count()
            return {k: _build_single_cluster(columns, k, n_rows) for k in ks}
        starts_per_k = [
            select_initial_centres(
                *candidates, k, n_starts, np.random.default_rng([seed, k])
            )
            for k in ks
        ]
        inertias_per_k = blocks.fold(
            lambda matrix: [
                _compute_inertias(matrix[:, :-SAMPLING_ROUNDS], starts)
                for starts in starts_per_k
            ],
            add_each,
        )
        best_starts = [
            starts[index]
            for starts, inertias in zip(starts_per_k, inertias_per_k)
            for index in np.argsort(inertias)[:n_best_starts]
        ]
        fits = _run_lloyd(blocks, columns, best_starts, max_iterations)
    fits.sort(key=lambda fit: fit.within_ss.sum())
    return {k: next(fit for fit in fits if len(fit.centres) == k) for k in ks}


def _compute_inertias(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute the inertia (within-cluster sum of squares) of the points for each set of centres."""
    chunks = squared_distances(points, np.concatenate(starts.swapaxes(0, 1)))
    return sum(
        chunk.reshape(len(chunk), starts.shape[1], len(starts)).min(axis=1).sum(axis=0)
        for chunk in chunks
    )


def _build_single_cluster(columns: Sequence[str], k: int, n_rows: int) -> Clustering:
    sizes = np.array([n_rows] + [0] * (k - 1))
    return Clustering(tuple(columns), np.zeros((k, len(columns))), sizes, np.zeros(k))


def _squared_distances(coordinates: np.ndarray, centre: np.ndarray) -> np.ndarray:
    diffs = coordinates - centre[:, np.newaxis]
    return np.einsum("ij,ij->j", diffs, diffs)


def _compute_cluster_sums(coordinates: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the count, total squared distance and coordinate sums of the points nearest each centre."""
    distances = np.array(
        [_squared_distances(coordinates, centre) for centre in centres]
    )
    nearest = distances.argmin(axis=0)
    weights = [None, distances.min(axis=0), *coordinates]
    return np.column_stack(
        [np.bincount(nearest, weight, len(centres)) for weight in weights]
    )


def _update_centres(
    columns: Sequence[str], centres: np.ndarray, sums: np.ndarray
) -> tuple[Clustering, float]:
    """Move each centre to the mean of its points and return the clustering and the reduction in inertia."""
    sizes = sums[:, :1]
    inertias = sums[:, 1]
    coordinate_sums = sums[:, 2:]
    means = np.where(sizes > 0, coordinate_sums / sizes.clip(1), centres)
    reductions = (sizes * (means - centres) ** 2).sum(axis=1, where=sizes > 0)
    return (
        Clustering(tuple(columns), means, sizes[:, 0], (inertias - reductions).clip(0)),
        reductions.sum(),
    )


def _run_lloyd(
    blocks: MatrixBlocks,
    columns: Sequence[str],
    initial_centres: Sequence[np.ndarray],
    max_iterations: int,
) -> list[Clustering]:
    active_runs = dict(enumerate(initial_centres))
    fits = {}

    def compute_block_sums(matrix: np.ndarray) -> list[np.ndarray]:
        return [
            _compute_cluster_sums(matrix.T[: len(columns)], centres)
            for centres in active_runs.values()
        ]

    for _ in range(max_iterations):
        sums = blocks.fold(compute_block_sums, add_each) or compute_block_sums(
            np.empty((0, len(columns)))
        )
        for run_id, run_sums in zip(list(active_runs), sums):
            fits[run_id], inertia_reduction = _update_centres(
                columns, active_runs.pop(run_id), run_sums
            )
            if inertia_reduction > 0:
                active_runs[run_id] = fits[run_id].centres
        if not active_runs:
            break
    return list(fits.values())


def elbow_table(spark: SparkSession, fits: dict[int, Clustering]) -> DataFrame:
    """Return the sums of squares for each k and the change from the previous k, flagging the largest change."""
    within_ss = {k: float(fit.within_ss.sum()) for k, fit in fits.items()}
    changes = {
        k: abs(within_ss[k] - within_ss[previous_k])
        for previous_k, k in pairwise(sorted(fits))
    }
    chosen_k = max(changes, key=changes.get, default=None)

    def build_row(k: int, fit: Clustering) -> tuple:
        share_change = (
            changes[k] / fit.total_ss if k in changes and fit.total_ss else None
        )
        metrics = (fit.total_ss, within_ss[k], fit.between_share)
        return (
            k,
            int(fit.sizes.sum()),
            *metrics,
            changes.get(k),
            share_change,
            k == chosen_k,
        )

    return small_table(
        spark,
        [build_row(k, fit) for k, fit in fits.items()],
        """k int, n bigint, total_ss double, within_ss double, between_share double,
           within_change double, share_change double, is_chosen boolean""",
    )


def grouping_quality(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Measure how well a grouping separates the data, using only rows where all columns are finite.

    Returns `n`, `centre` and `within_ss` for each group. The overall `total_within_ss`,
    `total_ss`, `between_ss` and `between_share` are repeated on every row.
    """
    variance = coalesce(
        sum_columns(sample_variance(name) for name in columns), lit(0.0)
    )
    rollup_df = checkpoint(
        complete_numeric(df, columns)
        .rollup(group)
        .agg(
            count("*").alias("n"),
            array(*map(avg, columns)).cast("array<double>").alias("centre"),
            (variance * (count("*") - 1)).alias("within_ss"),
            (grouping(group) == 1).alias("_overall"),
        )
    )
    sums = dict(rollup_df.groupBy("_overall").sum("within_ss").collect())
    within_ss = double(sums.get(False))
    total_ss = double(sums.get(True))
    overall_metrics = {
        "total_within_ss": within_ss,
        "total_ss": total_ss,
        "between_ss": total_ss - within_ss,
        "between_share": try_divide(total_ss - within_ss, total_ss),
    }
    return rollup_df.where("NOT _overall").drop("_overall").withColumns(overall_metrics)
