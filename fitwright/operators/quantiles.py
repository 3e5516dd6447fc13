"""Quantiles and box-plot hinges, computed per column or per group.

The quantile at probability p is linearly interpolated at rank 1 + p(n - 1) (Hyndman and Fan type 7).
Tukey's hinges lie at rank floor((n + 3) / 2) / 2 from each end. Ranks use rational arithmetic, so
0.3 * 10 is exactly 3. Spark's `percentile` is avoided because it collects all of a group's
distinct values in a single task.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr, inline, lit, percentile_approx

from fitwright.functions.columns import quoted
from fitwright.operators.frames import coerce_numeric, unpivot_columns
from fitwright.operators.ordering import has_skewed_group
from fitwright.operators.selection import (
    OrderStatistics,
    compute_grouped_order_statistics,
    compute_order_statistics,
)

LOWER_HINGE = "lower_hinge"
UPPER_HINGE = "upper_hinge"
QUARTILES = (0.25, 0.5, 0.75)

# A probability, LOWER_HINGE or UPPER_HINGE.
QuantileSpec = float | Fraction | str
# Quantile values by column name and spec; None if the column has no values.
Quantiles = dict[str, dict[QuantileSpec, float | None]]


def exact_fraction(number: float | Fraction) -> Fraction:
    """Convert a number to a fraction via its string representation, so 0.1 becomes exactly 1/10."""
    return Fraction(str(number))


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    specs: Iterable[QuantileSpec],
    gaps_as_median: bool = False,
) -> Quantiles:
    """Compute exact quantiles of each column's finite values, sharing passes across columns.

    With `gaps_as_median`, missing values are treated as if imputed with the column median, which
    avoids recomputing the quantiles after imputation.
    """
    return _resolve_quantile_requests(df, columns, [(list(specs), gaps_as_median)])[0]


def compute_quantiles_before_and_after_imputation(
    df: DataFrame,
    columns: Sequence[str],
    specs_before: Iterable[QuantileSpec],
    specs_after: Iterable[QuantileSpec],
) -> list[Quantiles]:
    """Compute quantiles before and after median imputation in the same passes over the data."""
    return _resolve_quantile_requests(
        df, columns, [(list(specs_before), False), (list(specs_after), True)]
    )


def _resolve_quantile_requests(
    df: DataFrame,
    columns: Sequence[str],
    requests: Sequence[tuple[list[QuantileSpec], bool]],
) -> list[Quantiles]:
    """Compute quantiles for each `(specs, gaps_as_median)` request."""

    def get_weights(
        stats: OrderStatistics, specs: list[QuantileSpec], imputed: bool
    ) -> dict[QuantileSpec, list[tuple[int, Fraction]]]:
        return {
            spec: _get_interpolation_weights(
                spec, stats.count, stats.nulls if imputed else 0
            )
            for spec in specs
        }

    def get_target_ranks(stats: OrderStatistics) -> list[int]:
        return [
            rank
            for request in requests
            for weights in get_weights(stats, *request).values()
            for rank, _ in weights
        ]

    def interpolate(
        stats: OrderStatistics, specs: list[QuantileSpec], imputed: bool
    ) -> dict[QuantileSpec, float | None]:
        if not stats.count:
            return dict.fromkeys(specs)
        return {
            spec: float(
                sum(weight * Fraction(stats.at[rank]) for rank, weight in weights)
            )
            for spec, weights in get_weights(stats, specs, imputed).items()
        }

    unpivot_sql = (
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (series, value)"
    )
    order_stats = (
        compute_order_statistics(
            coerce_numeric(df, columns).selectExpr(unpivot_sql), get_target_ranks
        )
        if columns
        else {}
    )
    return [
        {
            name: interpolate(order_stats[index], *request)
            for index, name in enumerate(columns)
        }
        for request in requests
    ]


def quantile(df: DataFrame, column: str, spec: QuantileSpec) -> float | None:
    """Compute a single exact quantile of a column."""
    return compute_quantiles(df, [column], [spec])[column][spec]


def _get_interpolation_weights(
    spec: QuantileSpec, count: int, n_imputed: int = 0
) -> list[tuple[int, Fraction]]:
    """Return (rank, weight) pairs over `count` observed values, given `n_imputed` extra values at the median."""
    size = count + n_imputed
    if spec in (LOWER_HINGE, UPPER_HINGE):
        depth = Fraction((size + 3) // 2, 2)
        position = depth if spec == LOWER_HINGE else size + 1 - depth
    else:
        position = 1 + _to_probability(spec) * (size - 1)
    upper_weight = position % 1
    weights = []
    for rank, weight in (math.floor(position), 1 - upper_weight), (
        math.ceil(position),
        upper_weight,
    ):
        if rank <= count // 2:
            weights.append((rank, weight))
        elif rank <= count // 2 + n_imputed:
            weights.extend(
                (median_rank, weight * median_weight)
                for median_rank, median_weight in _get_interpolation_weights(0.5, count)
            )
        else:
            weights.append((rank - n_imputed, weight))
    return weights


def _to_probability(spec: QuantileSpec) -> Fraction:
    if not 0 <= spec <= 1:
        raise ValueError(f"A quantile needs a probability from 0 to 1, not {spec}.")
    return exact_fraction(spec)


def compute_grouped_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    specs: Mapping[str, QuantileSpec],
) -> DataFrame:
    """Compute exact quantiles per group, for any number of groups of any size.

    Returns `by`, `column_name`, `n` and one column per entry in `specs`, for each group and column
    with at least one finite value.
    """
    keys = [*by, "column_name"]
    rank_exprs, quantile_exprs = [], []
    for name, spec in specs.items():
        numerator, denominator = _rank_sql(spec)
        rank_exprs += [
            f"{numerator} div {denominator}",
            f"({numerator} + {denominator - 1}) div {denominator}",
        ]
        lower, upper = (
            f"max(value) FILTER (WHERE rank = {rank})" for rank in rank_exprs[-2:]
        )
        quantile_exprs.append(
            expr(
                f"{lower} + ({upper} - {lower}) * ({numerator} % {denominator}) / {denominator}"
            ).alias(name)
        )
    values_df = unpivot_columns(coerce_numeric(df, columns), columns, by).where(
        "value IS NOT NULL"
    )
    order_stats_df = compute_grouped_order_statistics(
        values_df, keys, rank_exprs, refine=has_skewed_group(df, by)
    )
    return (
        order_stats_df.groupBy(*keys, "size")
        .agg(*quantile_exprs)
        .withColumnRenamed("size", "n")
    )


def _rank_sql(spec: QuantileSpec) -> tuple[str, int]:
    """Return a quantile's rank among `size` values as (integer numerator SQL, denominator)."""
    if spec == LOWER_HINGE:
        return "((size + 3) div 2)", 2
    if spec == UPPER_HINGE:
        return "(2 * size + 2 - (size + 3) div 2)", 2
    numerator, denominator = _to_probability(spec).as_integer_ratio()
    return f"({denominator} + {numerator} * (size - 1))", denominator


def compute_approximate_quantiles(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles in one pass, with a relative rank error of at most `rank_error` per group.

    Returns `by`, `column_name`, `percent`, the exact count `n` and `estimate`.
    """
    # Double the required accuracy to allow for error from merging per-partition sketches.
    estimates = percentile_approx(
        "value", [p / 100 for p in percents], math.ceil(2 / rank_error)
    )
    pairs = arrays_zip(lit(list(percents)).alias("percent"), "estimate")
    return (
        unpivot_columns(coerce_numeric(df, columns), columns, by)
        .where("value IS NOT NULL")
        .groupBy(*by, "column_name")
        .agg(F.count("*").alias("n"), estimates.alias("estimate"))
        .select(*by, "column_name", "n", inline(pairs))
        .select(*by, "column_name", "percent", "n", "estimate")
    )
