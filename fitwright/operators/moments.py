"""Means and centred cross-products: the sufficient statistics for correlations and linear models."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitwright.functions.columns import quoted
from fitwright.operators.blocks import MatrixBlocks
from fitwright.operators.frames import complete_numeric
from fitwright.sources.tables import small_table

# Use Spark's built-in aggregates up to this many columns. Beyond that, one matrix product is cheaper than pairwise aggregates.
AGGREGATED_COLUMNS = 16

_PartialMoments = tuple[int, np.ndarray, np.ndarray]


def _aggregate_moments(df: DataFrame) -> _PartialMoments | None:
    names = list(map(quoted, df.columns))
    upper_indices = np.triu_indices(len(names))
    column_exprs = [
        f"{stat}({name})" for stat in ("min", "max", "avg") for name in names
    ]
    covariance_exprs = [
        f"covar_pop({names[i]}, {names[j]})" for i, j in zip(*upper_indices)
    ]
    n, *stats = df.selectExpr("count(*)", *column_exprs, *covariance_exprs).first()
    if not n:
        return None
    low, high, mean = np.reshape(stats[: len(column_exprs)], (3, len(names)))
    covariance = np.zeros((len(names), len(names)))
    covariance[upper_indices] = covariance.T[upper_indices] = stats[len(column_exprs) :]
    # Zero out constant columns: rounding error from merging partial sums would otherwise look like real variance.
    return (
        n,
        np.where(low < high, mean, low),
        n * covariance * np.outer(low < high, low < high),
    )


def _compute_matrix_moments(matrix: np.ndarray) -> _PartialMoments:
    # Shift by the first row so that constant columns become exactly zero.
    shifted = matrix - matrix[0]
    mean = shifted.mean(axis=0)
    centred = shifted - mean
    return len(matrix), matrix[0] + mean, centred.T @ centred


def _merge_moments(first: _PartialMoments, second: _PartialMoments) -> _PartialMoments:
    """Merge partial moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    (n_first, mean, scatter), (n_second, other_mean, other_scatter) = first, second
    if not (n_first and n_second):
        return first if n_first else second
    n, delta = n_first + n_second, other_mean - mean
    between_scatter = np.outer(delta, delta) * (n_first * n_second / n)
    return n, mean + delta * (n_second / n), scatter + other_scatter + between_scatter


@dataclass(frozen=True)
class Moments:
    """The row count, column means and scatter matrix (sums of centred cross-products)."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute the moments in one pass over the rows where all of `columns` are finite."""
        complete_df = complete_numeric(df, columns).select(*columns)
        n_columns = len(columns)
        empty_moments = (0, np.zeros(n_columns), np.zeros((n_columns, n_columns)))
        moments = (
            _aggregate_moments(complete_df)
            if n_columns <= AGGREGATED_COLUMNS
            else MatrixBlocks(complete_df).fold(_compute_matrix_moments, _merge_moments)
        )
        return cls(tuple(columns), *(moments or empty_moments))

    def __add__(self, other: Self) -> Self:
        """Return the combined moments of both sets of rows."""
        other = other.select(self.columns)
        merged = _merge_moments(
            (self.n, self.mean, self.scatter), (other.n, other.mean, other.scatter)
        )
        return type(self)(self.columns, *merged)

    def select(self, columns: Sequence[str]) -> Self:
        """Return the moments for a subset of the columns over the same rows."""
        indices = [self.columns.index(name) for name in columns]
        return type(self)(
            tuple(columns),
            self.n,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    def correlation(self, first: str, second: str) -> float | None:
        """Return Pearson's r, or None if either column is constant."""
        scatter = self.select([first, second]).scatter
        scale = np.sqrt(scatter.diagonal()).prod()
        return float(np.clip(scatter[0, 1] / scale, -1, 1)) if scale else None

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to a DataFrame with one row per column, readable by `from_table`."""
        return small_table(
            spark,
            [
                (index, name, self.n, self.mean[index], self.scatter[index])
                for index, name in enumerate(self.columns)
            ],
            "position int, column_name string, n bigint, mean double, scatter array<double>",
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Load moments from a DataFrame produced by `to_table`."""
        _, columns, counts, means, scatter = zip(*sorted(df.collect()))
        return cls(columns, counts[0], np.array(means), np.array(scatter))
