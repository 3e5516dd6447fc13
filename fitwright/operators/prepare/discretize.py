"""Discretization of numeric columns into bins and binary labels."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fitwright.functions.columns import as_column, double_sql, quoted
from fitwright.operators.frames import coerce_numeric, unpivot_columns
from fitwright.operators.quantiles import Quantiles, quantile, compute_quantiles
from fitwright.sources.tables import small_table

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def get_bin_probabilities(*bin_counts: int) -> set[Fraction]:
    """Return the quantile probabilities needed to split columns into the given numbers of bins."""
    return {
        Fraction(step, n_bins) for n_bins in bin_counts for step in range(n_bins + 1)
    }


@dataclass(frozen=True)
class Bins:
    """Maps each value to a 1-based bin index: 1 plus the number of cut points below it. Bins are right-closed."""

    cuts: Mapping[str, Sequence[float]]

    @classmethod
    def equal_frequency(cls, quantiles: Quantiles, bins: Mapping[str, int]) -> Self:
        """Use the distinct, evenly spaced quantiles above the minimum as cut points. Ties yield fewer bins."""

        def compute_cuts(column_quantiles: Mapping, n_bins: int) -> list[float]:
            return sorted(
                {column_quantiles[Fraction(step, n_bins)] for step in range(1, n_bins)}
                - {column_quantiles[0]}
            )

        return cls(
            {
                name: compute_cuts(quantiles[name], n_bins)
                for name, n_bins in bins.items()
            }
        )

    @classmethod
    def equal_width(cls, quantiles: Quantiles, bins: Mapping[str, int]) -> Self:
        """Split the range from the minimum to the maximum into equal-width bins."""

        def compute_cuts(
            low: float | None, high: float | None, n_bins: int
        ) -> list[float]:
            if low == high:
                return []
            width = (Fraction(high) - Fraction(low)) / n_bins
            return [float(Fraction(low) + step * width) for step in range(1, n_bins)]

        return cls(
            {
                name: compute_cuts(quantiles[name][0], quantiles[name][1], n_bins)
                for name, n_bins in bins.items()
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each column's values with their bin indices. Missing values become null."""

        def build_bin_expr(column: str, cuts: Sequence[float]) -> Column:
            indicator_terms = "".join(
                f" + int({column} > {double_sql(cut)})" for cut in cuts
            )
            return expr(f"if({column} IS NULL, NULL, 1{indicator_terms})")

        return coerce_numeric(df, list(self.cuts)).withColumns(
            {
                name: build_bin_expr(quoted(name), cuts)
                for name, cuts in self.cuts.items()
            }
        )

    def sizes(self, binned_df: DataFrame) -> DataFrame:
        """Return the lower and upper cut points of each `bin`, and its row count `n` in `binned_df`."""
        counts_df = (
            unpivot_columns(binned_df, list(self.cuts))
            .groupBy("column_name", "value")
            .count()
        )
        sizes = {(name, bin_index): n for name, bin_index, n in counts_df.collect()}
        return small_table(
            binned_df.sparkSession,
            [
                (name, bin_index, lower, upper, sizes.get((name, bin_index), 0))
                for name, cuts in self.cuts.items()
                for bin_index, (lower, upper) in enumerate(
                    zip([None, *cuts], [*cuts, None]), 1
                )
            ],
            "column_name string, bin int, lower_cut double, upper_cut double, n bigint",
        )


def discretize(
    df: DataFrame,
    bins: Mapping[str, int],
    method: Literal["quantile", "width"] = "quantile",
) -> DataFrame:
    """Discretize each column in `bins` into the given number of equal-frequency or equal-width bins."""
    fit = {"quantile": Bins.equal_frequency, "width": Bins.equal_width}[method]
    probabilities = (
        get_bin_probabilities(*bins.values())
        if method == "quantile"
        else get_bin_probabilities(1)
    )
    return fit(compute_quantiles(df, list(bins), probabilities), bins).apply(df)


def label_by_quantile(
    df: DataFrame,
    label: str,
    column: str,
    comparison: Literal["<", "<=", ">", ">="],
    probability: float,
) -> DataFrame:
    """Add a boolean `label` comparing `column` with its quantile at `probability`. Missing values yield null."""
    threshold = quantile(df, column, probability)
    numeric_df = coerce_numeric(df.withColumn(label, as_column(column)), [label])
    return numeric_df.withColumn(
        label, _COMPARISONS[comparison](as_column(label), threshold)
    )
