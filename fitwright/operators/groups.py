"""Group profiles and helpers for applying custom functions to many columns.

A function that depends on a whole column, such as a z-score, cannot receive that column at scale.
Instead, it declares the statistics it needs as extra parameters and receives them as columns:

    def z_score(value, mean, sd):
        return F.try_divide(value - mean, sd)

The supported names are the keys of `MOMENT_STATISTICS` and `RANK_STATISTICS`. Only the requested
statistics are computed.
"""

import inspect
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    when,
)

from fitwright.functions.columns import as_column, double, quoted, text_sql
from fitwright.functions.text import format_mean_sd
from fitwright.operators.frames import coerce_numeric
from fitwright.operators.joins import attach
from fitwright.operators.profile import MOMENT_STATISTICS, compute_column_stats
from fitwright.operators.quantiles import (
    LOWER_HINGE,
    UPPER_HINGE,
    compute_grouped_quantiles,
    compute_quantiles,
)

RANK_STATISTICS = {
    "q1": 0.25,
    "median": 0.5,
    "q3": 0.75,
    "lower_hinge": LOWER_HINGE,
    "upper_hinge": UPPER_HINGE,
}

ColumnFunction = Callable[..., Column]


def map_columns(
    df: DataFrame, columns: Sequence[str], func: ColumnFunction, by: Sequence[str] = ()
) -> DataFrame:
    """Transform each numeric column with `func`, passing it global or per-group statistics."""
    with_stats_df, expressions = _build_column_expressions(df, by, columns, func)
    return with_stats_df.withColumns(expressions).select(*map(as_column, df.columns))


def aggregate_by(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    func: ColumnFunction,
    suffix: str = "",
) -> DataFrame:
    """Aggregate each numeric column per group with `func`, along with the row count `n_rows`."""
    with_stats_df, expressions = _build_column_expressions(df, by, columns, func)
    aggregates = (expr.alias(name + suffix) for name, expr in expressions.items())
    return with_stats_df.groupBy(*by).agg(count("*").alias("n_rows"), *aggregates)


def _build_column_expressions(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], func: ColumnFunction
) -> tuple[DataFrame, dict[str, Column]]:
    _, *parameters = inspect.signature(func).parameters.values()
    required_stats = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    if unknown := set(required_stats) - {*MOMENT_STATISTICS, *RANK_STATISTICS}:
        raise ValueError(f"No such statistics: {sorted(unknown)}.")
    aliases = {
        (c, stat): f"_{stat}_{index}"
        for index, c in enumerate(columns)
        for stat in required_stats
    }
    numeric_df = coerce_numeric(df, columns)
    if by:
        with_stats_df = _add_group_statistics(numeric_df, by, columns, aliases)
    else:
        with_stats_df = _add_global_statistics(numeric_df, columns, aliases)
    return with_stats_df, {
        name: func(
            as_column(name),
            **{stat: col(aliases[name, stat]) for stat in required_stats},
        )
        for name in columns
    }


def _add_global_statistics(
    numeric_df: DataFrame, columns: Sequence[str], aliases: dict[tuple, str]
) -> DataFrame:
    points = {RANK_STATISTICS[stat] for _, stat in aliases if stat in RANK_STATISTICS}
    quantiles = compute_quantiles(numeric_df, columns, points) if points else {}
    needs_moments = any(stat in MOMENT_STATISTICS for _, stat in aliases)
    moments = compute_column_stats(numeric_df, columns) if needs_moments else {}

    def get_statistic(name: str, stat: str) -> float | None:
        return (
            quantiles[name][RANK_STATISTICS[stat]]
            if stat in RANK_STATISTICS
            else moments[name][stat]
        )

    return numeric_df.select(
        "*",
        *(double(get_statistic(*key)).alias(alias) for key, alias in aliases.items()),
    )


def _add_group_statistics(
    numeric_df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    aliases: dict[tuple, str],
) -> DataFrame:
    moment_exprs, quantile_exprs, points = [], [], {}
    for (name, stat), alias in aliases.items():
        if stat in RANK_STATISTICS:
            points[stat] = RANK_STATISTICS[stat]
            quantile_exprs.append(
                F.max(when(col("column_name") == name, col(stat))).alias(alias)
            )
        else:
            moment_exprs.append(
                F.expr(MOMENT_STATISTICS[stat].format(x=quoted(name))).alias(alias)
            )
    result_df = numeric_df
    if moment_exprs:
        result_df = attach(result_df, numeric_df.groupBy(*by).agg(*moment_exprs), by)
    if quantile_exprs:
        quantiles_df = compute_grouped_quantiles(numeric_df, by, columns, points)
        result_df = attach(
            result_df, quantiles_df.groupBy(*by).agg(*quantile_exprs), by
        )
    return result_df


def profile_groups(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """Return each group's row count `freq` and a "mean (sd)" summary of each column's finite values."""
    summaries = (
        format_mean_sd(avg(as_column(name)), stddev_samp(as_column(name))).alias(name)
        for name in columns
    )
    return (
        coerce_numeric(df, columns)
        .groupBy(by)
        .agg(count("*").alias("freq"), *summaries)
    )


def transpose_profile(profile: DataFrame, by: str, groups: Sequence[Any]) -> DataFrame:
    """Transpose a group profile to one row per `attribute` and one `<by>_<group>` column per group."""

    def build_cell_sql(attribute: str, index: int, group: Any) -> str:
        value_sql = f"max({quoted(attribute)}) FILTER (WHERE _group = {index})"
        formatted_sql = (
            f"string(coalesce({value_sql}, 0))" if attribute == "freq" else value_sql
        )
        return f"{formatted_sql} AS {quoted(f'{by}_{group}')}"

    def build_row_sql(attribute: str) -> str:
        cells = (
            build_cell_sql(attribute, index, group)
            for index, group in enumerate(groups, 1)
        )
        return f"struct({text_sql(attribute)} AS attribute, {', '.join(cells)})"

    rows_sql = ", ".join(build_row_sql(name) for name in profile.columns if name != by)
    return (
        profile.where(as_column(by).isin(*groups))
        .withColumn("_group", array_position(lit(list(groups)), as_column(by)))
        .agg(inline(F.expr(f"array({rows_sql})")))
    )
