"""Normality checks: skewness and kurtosis per column, and the Shapiro-Wilk test per group and column."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    exp,
    expr,
    lit,
    nth_value,
    size,
    when,
)

from fitwright.functions.columns import as_column
from fitwright.functions.significance import shapiro_wilk
from fitwright.operators.frames import coerce_numeric, unpivot_columns
from fitwright.operators.joins import attach
from fitwright.operators.ordering import has_skewed_group
from fitwright.operators.profile import aggregate_per_column
from fitwright.operators.selection import (
    compute_grouped_order_statistics,
    compute_order_statistics,
)

# The published Shapiro-Wilk approximation is only defined up to this sample size.
MAX_SAMPLE_SIZE = 5000
MIN_P_VALUE = 1e-9


def shape_normality(
    df: DataFrame,
    columns: Sequence[str],
    max_skewness: float = 0.25,
    max_kurtosis: float = 0.5,
) -> DataFrame:
    """Assess each column's normality from the skewness and kurtosis of all its finite values, in one pass.

    Returns `column_name`, `n_values`, `skewness`, `excess_kurtosis`, and the `jarque_bera` statistic with its
    asymptotic `p_value`. On large samples that test rejects even tiny deviations, so `is_normal` instead checks
    that skewness and kurtosis are within their thresholds. All statistics except the count are null for a
    constant column.
    """
    null_if_constant = "if(min({{x}}) < max({{x}}), {}({{x}}), NULL)".format
    agg_exprs = {
        "n_values": "count({x})",
        "skewness": null_if_constant("skewness"),
        "excess_kurtosis": null_if_constant("kurtosis"),
    }
    return (
        coerce_numeric(df, columns)
        .agg(aggregate_per_column(dict.fromkeys(columns, agg_exprs)))
        .withColumn(
            "jarque_bera",
            expr("n_values / 6 * (pow(skewness, 2) + pow(excess_kurtosis, 2) / 4)"),
        )
        .withColumn("p_value", exp(-col("jarque_bera") / 2))
        .withColumn(
            "is_normal",
            (F.abs("skewness") <= max_skewness)
            & (F.abs("excess_kurtosis") <= max_kurtosis),
        )
    )


def check_normality(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Run the Shapiro-Wilk test on the finite values of each group and column.

    Samples are limited to the 5,000 values with the lowest `key`, a unique row number. Returns
    `by`, `column_name`, `n_values`, `n_tested`, `w`, `p_value` and `is_normal`; the last three are
    null for fewer than three values, or if all tested values are equal.
    """
    numeric_df = coerce_numeric(df, columns).select(
        *by, as_column(key).alias("_key"), *columns
    )
    if by:
        limited_df, count_exprs = _limit_sample_per_group(
            numeric_df, columns, by
        ), dict.fromkeys(columns, "count({x})")
    else:
        limited_df, count_exprs = _limit_sample_globally(numeric_df, columns)
    agg_exprs = {
        name: {
            "n_values": count_exprs[name],
            "tested": f"collect_list(if(_key > _last_{index}, NULL, {{x}}))",
        }
        for index, name in enumerate(columns)
    }
    shapiro_wilk_udf = arrow_udf(_run_shapiro_wilk, "w double, p_value double")
    p_value = col("test.p_value")
    return (
        limited_df.groupBy(*by)
        .agg(aggregate_per_column(agg_exprs))
        .withColumn("test", shapiro_wilk_udf("tested"))
        .select(
            *by,
            "column_name",
            "n_values",
            size("tested").alias("n_tested"),
            "test.w",
            when(p_value < MIN_P_VALUE, MIN_P_VALUE)
            .otherwise(p_value)
            .alias("p_value"),
            (p_value > alpha).alias("is_normal"),
        )
    )


def _unpivot_row_keys(
    numeric_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    unpivoted_df = unpivot_columns(numeric_df, columns, [*by, "_key"]).where(
        "value IS NOT NULL"
    )
    return unpivoted_df.select(
        *by, col("column_name").alias("series"), col("_key").alias("value")
    )


def _limit_sample_globally(
    numeric_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the rows needed for the samples, with each column's cutoff key, and the value counts as SQL literals.

    The cutoff keys are selected without sorting, and filtering on them lets the scan skip most files.
    """
    order_stats = compute_order_statistics(
        _unpivot_row_keys(numeric_df, columns),
        lambda series: [min(series.count, MAX_SAMPLE_SIZE)],
    )
    cutoff_keys = [
        lit(max(order_stats[name].at.values(), default=None)) for name in columns
    ]
    filtered_df = numeric_df.where(col("_key") <= array_max(array(*cutoff_keys)))
    cutoff_columns = {f"_last_{index}": key for index, key in enumerate(cutoff_keys)}
    return filtered_df.withColumns(cutoff_columns), {
        name: f"{order_stats[name].count}L" for name in columns
    }


def _limit_sample_per_group(
    numeric_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add each column's cutoff key, the last key sampled in the group. It may be null for rows before the cutoff."""
    columns_by_alias = {f"_last_{index}": name for index, name in enumerate(columns)}
    if not has_skewed_group(numeric_df, by):
        running_window = (
            Window.partitionBy(*by)
            .orderBy("_key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        keys = {
            alias: when(as_column(name).isNotNull(), col("_key"))
            for alias, name in columns_by_alias.items()
        }
        return numeric_df.withColumns(
            {
                alias: nth_value(key, MAX_SAMPLE_SIZE, ignoreNulls=True).over(
                    running_window
                )
                for alias, key in keys.items()
            }
        )
    cutoffs_df = compute_grouped_order_statistics(
        _unpivot_row_keys(numeric_df, columns, by),
        [*by, "series"],
        [str(MAX_SAMPLE_SIZE)],
    )
    cutoff_columns = (
        F.max(when(col("series") == name, col("value"))).alias(alias)
        for alias, name in columns_by_alias.items()
    )
    return attach(numeric_df, cutoffs_df.groupBy(*by).agg(*cutoff_columns), by)


def _run_shapiro_wilk(samples: pa.Array) -> pa.Array:
    results = [shapiro_wilk(sample.values.to_numpy()) for sample in samples]
    return pa.array(results, pa.struct({"w": pa.float64(), "p_value": pa.float64()}))
