"""Pearson correlations and correlation-based feature selection."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    sign,
    stddev_pop,
    try_divide,
    when,
)

from fitwright.functions.columns import as_column
from fitwright.operators.frames import coerce_numeric, unpivot_columns
from fitwright.operators.moments import Moments
from fitwright.sources.tables import small_table


def build_correlation_table(spark: SparkSession, moments: Moments) -> DataFrame:
    """Return the upper triangle of the correlation matrix as `column_a`, `column_b`, `n` and `r`."""
    pairs = combinations(moments.columns, 2)
    return small_table(
        spark,
        [
            (first, second, moments.n, moments.correlation(first, second))
            for first, second in pairs
        ],
        "column_a string, column_b string, n bigint, r double",
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise correlations over the rows where all of `columns` are finite."""
    return build_correlation_table(df.sparkSession, Moments.of(df, columns))


def pearson_correlation(x: Column, y: Column) -> Column:
    """Return an aggregate for Pearson's r over non-null pairs; null if either is constant in those rows."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, when(F.abs(r) > 1, sign(r)).otherwise(r))


def compute_target_correlations(
    df: DataFrame, target: str, predictors: Sequence[str], min_abs: float = 0.4
) -> DataFrame:
    """Compute each `predictor`'s correlation `r` with the target over the `n` rows that have both values.

    Predictors with an absolute correlation above `min_abs` are flagged as `selected`.
    """
    numeric_df = coerce_numeric(df, [target, *predictors]).withColumn(
        "_target", as_column(target)
    )
    pairs_df = unpivot_columns(
        numeric_df.where("_target IS NOT NULL"), predictors, ["_target"]
    )
    placeholder_df = small_table(
        df.sparkSession, [(None, name, None) for name in predictors], pairs_df.schema
    )
    return (
        pairs_df.unionByName(placeholder_df)
        .groupBy(col("column_name").alias("predictor"))
        .agg(
            count("value").alias("n"),
            pearson_correlation(col("value"), col("_target")).alias("r"),
        )
        .withColumn("selected", (F.abs("r") > min_abs).eqNullSafe(True))
    )


def drop_correlated(
    df: DataFrame, columns: Sequence[str], max_abs: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Drop each column whose absolute correlation with an earlier retained column exceeds `max_abs`.

    Returns the pruned DataFrame and a report of whether each `column_name` was `kept`. For dropped
    columns, `because_of` names the correlated column and `r` is their correlation.
    """
    moments = Moments.of(df, columns)
    retained, decisions = [], []
    for name in columns:
        candidates = ((other, moments.correlation(other, name)) for other in retained)
        correlated_with, r = next(
            ((other, r) for other, r in candidates if abs(r or 0) > max_abs),
            (None, None),
        )
        decisions.append((name, correlated_with is None, correlated_with, r))
        if correlated_with is None:
            retained.append(name)
    schema = "column_name string, kept boolean, because_of string, r double"
    return df.drop(*(set(columns) - set(retained))), small_table(
        df.sparkSession, decisions, schema
    )
