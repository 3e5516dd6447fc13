"""Winsorization: clamp extreme values to quantile limits."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from fitwright.functions.columns import as_column
from fitwright.operators.frames import coerce_numeric
from fitwright.operators.outliers import HINGES, compute_fences
from fitwright.operators.quantiles import (
    LOWER_HINGE,
    UPPER_HINGE,
    Quantiles,
    compute_quantiles,
)

# Candidate probabilities for each tail, ordered from least to most aggressive clamping.
LOWER_CANDIDATES = (0.0, 0.05, 0.06, 0.075)
UPPER_CANDIDATES = (1.0, 0.95, 0.94, 0.925)


@dataclass(frozen=True)
class Clamp:
    """Clamps each column to its (lower, upper) limits. Missing values remain missing."""

    limits: Mapping[str, Sequence[float | None]]

    @classmethod
    def between(
        cls, quantiles: Quantiles, probabilities: Mapping[str, tuple[float, float]]
    ) -> Self:
        """Build a clamp from precomputed quantiles at each column's (lower, upper) probabilities."""
        return cls(
            {
                name: [quantiles[name][p] for p in pair]
                for name, pair in probabilities.items()
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Return `df` with the columns clamped to their limits."""

        def clamp(value: Column, lower: float | None, upper: float | None) -> Column:
            return (
                when(value < lower, lower).when(value > upper, upper).otherwise(value)
            )

        return coerce_numeric(df, list(self.limits)).withColumns(
            {
                name: clamp(as_column(name), *limits)
                for name, limits in self.limits.items()
            }
        )


def winsorize(
    df: DataFrame, probabilities: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Clamp each column to its exact quantiles at the given (lower, upper) probabilities."""
    quantiles = compute_quantiles(
        df, list(probabilities), set(chain(*probabilities.values()))
    )
    return Clamp.between(quantiles, probabilities).apply(df)


class ClampChoice(NamedTuple):
    """A column's chosen probabilities, the resulting limits, and whether clamping leaves no outliers."""

    lower_p: float | None = None
    upper_p: float | None = None
    lower_limit: float | None = None
    upper_limit: float | None = None
    is_clean: bool | None = None


def choose_clamp_limits(
    df: DataFrame,
    columns: Sequence[str],
    lower_candidates: Sequence[float] = LOWER_CANDIDATES,
    upper_candidates: Sequence[float] = UPPER_CANDIDATES,
) -> tuple[Clamp, dict[str, ClampChoice]]:
    """For each tail, choose the first candidate within the box-plot fence, falling back to the last.

    All candidate quantiles are computed together, so adding candidates needs no extra pass over the data.
    """
    quantiles = compute_quantiles(
        df, columns, [*HINGES, *lower_candidates, *upper_candidates]
    )
    choices = dict.fromkeys(columns, ClampChoice())
    for name, values in quantiles.items():
        if values[LOWER_HINGE] is not None:
            lower_fence, upper_fence = compute_fences(
                values[LOWER_HINGE], values[UPPER_HINGE]
            )
            lower_p = next(
                (p for p in lower_candidates if values[p] >= lower_fence),
                lower_candidates[-1],
            )
            upper_p = next(
                (p for p in upper_candidates if values[p] <= upper_fence),
                upper_candidates[-1],
            )
            is_clean = lower_fence <= values[lower_p] and values[upper_p] <= upper_fence
            choices[name] = ClampChoice(
                lower_p, upper_p, values[lower_p], values[upper_p], is_clean
            )
    return (
        Clamp({name: [c.lower_limit, c.upper_limit] for name, c in choices.items()}),
        choices,
    )
