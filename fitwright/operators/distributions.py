"""Histograms and kernel density estimates as DataFrames, ready for any charting tool."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, expr

from fitwright.operators.frames import coerce_numeric, unpivot_columns
from fitwright.operators.profile import compute_column_stats
from fitwright.operators.quantiles import compute_quantiles
from fitwright.sources.tables import small_table

# Binning at this resolution changes the density estimate by about 0.01%.
_BINS_PER_BANDWIDTH = 20
# Beyond this many bandwidths the Gaussian kernel is below 1e-13 of its peak.
_KERNEL_CUTOFF = 8


def compute_histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Compute an equal-width histogram for each column that has values, including empty bins.

    Returns `bin`, both edges and the count `n`. A value on an inner edge belongs to the upper bin.
    """
    ranges_df = small_table(
        df.sparkSession,
        [
            (name, s.minimum, s.maximum)
            for name, s in compute_column_stats(df, columns).items()
            if s.n
        ],
        "column_name string, low double, high double",
    )
    bin_index_sql = (
        f"coalesce(floor(try_divide({bins} * (value - low), high - low)), 0)"
    )
    binned_df = _join_values_with_stats(df, columns, ranges_df).selectExpr(
        *ranges_df.columns, f"int(least({bins}, 1 + {bin_index_sql})) AS bin", "1 AS n"
    )
    empty_bins_df = ranges_df.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin", "0 AS n"
    )
    return (
        binned_df.unionByName(empty_bins_df)
        .groupBy(*ranges_df.columns, "bin")
        .agg(F.sum("n").alias("n"))
        .selectExpr(
            "column_name",
            "bin",
            f"low + (bin - 1) * (high - low) / {bins} AS lower_edge",
            f"low + bin * (high - low) / {bins} AS upper_edge",
            "n",
        )
    )


def density(df: DataFrame, columns: Sequence[str], points: int = 512) -> DataFrame:
    """Compute Gaussian kernel density estimates on a shared grid spanning all the columns' values.

    Returns `column_name`, `grid_point`, `x`, Silverman's `bandwidth` and `density`, which is null for
    a constant column. Values are binned first, and each bin contributes only to grid points within
    the kernel cutoff, so the cost after binning does not grow with the row count.
    """
    stats = compute_column_stats(df, columns)
    quartiles = compute_quantiles(df, columns, [0.25, 0.75])
    start = min((s.minimum for s in stats.values() if s.n), default=None)
    end = max((s.maximum for s in stats.values() if s.n), default=None)
    step = None if start is None else (end - start) / (points - 1)
    params_df = small_table(
        df.sparkSession,
        [
            (c, s.n, _estimate_bandwidth(s, *quartiles[c].values()), start, step)
            for c, s in stats.items()
        ],
        "column_name string, n bigint, bandwidth double, start double, step double",
    )

    cutoff_sql = f"{_KERNEL_CUTOFF} * bandwidth"
    first_index_sql = f"greatest(0, floor((value - {cutoff_sql} - start) / step))"
    last_index_sql = f"least({points - 1}, ceil((value + {cutoff_sql} - start) / step))"
    kernel_sql = "exp(-0.5 * pow((start + steps * step - value) / bandwidth, 2))"
    contributions_df = (
        _join_values_with_stats(df, columns, params_df.where("bandwidth > 0"))
        .groupBy(
            *params_df.columns,
            expr(f"rint((value - start) / bandwidth * {_BINS_PER_BANDWIDTH})"),
        )
        .agg(avg("value").alias("value"), count("*").alias("pooled"))
        .withColumn(
            "steps", expr(f"explode(sequence({first_index_sql}, {last_index_sql}))")
        )
        .selectExpr(*params_df.columns, "steps", f"pooled * {kernel_sql} AS mass")
    )
    grid_df = params_df.selectExpr(
        "*", f"explode(sequence(0L, {points - 1})) AS steps", "0D AS mass"
    )
    return (
        contributions_df.unionByName(grid_df)
        .groupBy(*params_df.columns, "steps")
        .agg(F.sum("mass").alias("mass"))
        .selectExpr(
            "column_name",
            "int(steps + 1) AS grid_point",
            "start + steps * step AS x",
            "bandwidth",
            f"try_divide(mass, n * bandwidth * {math.sqrt(math.tau)}D) AS density",
        )
    )


def _estimate_bandwidth(stats: Row, q1: float | None, q3: float | None) -> float | None:
    if stats.sd is None:
        return None
    spread = min(stats.sd, (q3 - q1) / 1.34) or stats.sd
    return 0.9 * spread * stats.n**-0.2


def _join_values_with_stats(
    df: DataFrame, columns: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    """Unpivot the finite values and join them to `stats_df`, which has one row per column."""
    values_df = unpivot_columns(coerce_numeric(df, columns), columns).where(
        "value IS NOT NULL"
    )
    return values_df.join(broadcast(stats_df), "column_name")
