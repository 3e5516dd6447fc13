"""Box plot statistics and outlier detection (Tukey 1977; McGill, Tukey and Larsen 1978)."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from fitwright.functions.columns import as_column, double, double_sql
from fitwright.operators.frames import coerce_numeric
from fitwright.operators.joins import attach
from fitwright.operators.profile import aggregate_per_column
from fitwright.operators.quantiles import (
    LOWER_HINGE,
    UPPER_HINGE,
    Quantiles,
    compute_grouped_quantiles,
    compute_quantiles,
)

HINGES = (LOWER_HINGE, UPPER_HINGE)
BOX_PLOT_QUANTILES = (LOWER_HINGE, 0.5, UPPER_HINGE)
FENCE_IQR_MULTIPLIER = 1.5
NOTCH_IQR_MULTIPLIER = 1.58

Number = TypeVar("Number", float, Column)


def compute_fences(
    lower_hinge: Number, upper_hinge: Number, spreads: float = FENCE_IQR_MULTIPLIER
) -> tuple[Number, Number]:
    """Return the lower and upper Tukey fences, `spreads` IQRs beyond the hinges. Values outside are outliers."""
    margin = spreads * (upper_hinge - lower_hinge)
    return lower_hinge - margin, upper_hinge + margin


def count_outliers(value: Column, lower_hinge: Column, upper_hinge: Column) -> Column:
    """Return an aggregate expression that counts the values strictly outside the fences."""
    return count_if(~value.between(*compute_fences(lower_hinge, upper_hinge)))


def box_stats(
    df: DataFrame,
    columns: Sequence[str],
    spreads: float = FENCE_IQR_MULTIPLIER,
    found: Quantiles | None = None,
) -> DataFrame:
    """Compute the count, whiskers, hinges, median, notch and outlier count of each column's finite values.

    To reuse precomputed quantiles, pass them as `found`. They must include `BOX_PLOT_QUANTILES`.
    """

    def build_agg_exprs(lower: str, median: str, upper: str) -> dict[str, str]:
        iqr = f"({upper} - {lower})"
        within_fences = f"{{x}} >= {lower} - {spreads} * {iqr} AND {{x}} <= {upper} + {spreads} * {iqr}"
        notch = f"try_divide({NOTCH_IQR_MULTIPLIER} * {iqr}, sqrt(count({{x}})))"
        return {
            "n": "count({x})",
            "lower_whisker": f"min({{x}}) FILTER (WHERE {within_fences})",
            "lower_hinge": lower,
            "median": median,
            "upper_hinge": upper,
            "upper_whisker": f"max({{x}}) FILTER (WHERE {within_fences})",
            "notch_low": f"{median} - {notch}",
            "notch_high": f"{median} + {notch}",
            "n_outliers": f"count_if(NOT ({within_fences}))",
        }

    found = found or compute_quantiles(df, columns, BOX_PLOT_QUANTILES)
    agg_exprs = {
        name: build_agg_exprs(*(double_sql(found[name][q]) for q in BOX_PLOT_QUANTILES))
        for name in columns
    }
    return coerce_numeric(df, columns).agg(aggregate_per_column(agg_exprs))


def find_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    spreads: float = FENCE_IQR_MULTIPLIER,
) -> DataFrame:
    """Return the rows outside their group's fences, adding `lower_fence`, `upper_fence` and `side` (low or high)."""
    numeric_df = coerce_numeric(df.withColumn("_value", as_column(column)), ["_value"])
    if by:
        hinges_df = compute_grouped_quantiles(
            df, by, [column], {name: name for name in HINGES}
        )
        numeric_df = attach(numeric_df, hinges_df.select(*by, *HINGES), by)
    else:
        hinges = compute_quantiles(df, [column], HINGES)[column]
        numeric_df = numeric_df.withColumns(
            {name: double(value) for name, value in hinges.items()}
        )
    lower, upper = compute_fences(col(LOWER_HINGE), col(UPPER_HINGE), spreads)
    side = when(col("_value") < lower, "low").otherwise("high")
    return (
        numeric_df.where(~col("_value").between(lower, upper))
        .withColumns({"lower_fence": lower, "upper_fence": upper, "side": side})
        .drop("_value", *HINGES)
    )
