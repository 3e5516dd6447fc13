"""Missing value imputation using the mean, median or mode."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, when

from fitwright.functions.columns import as_column
from fitwright.operators.frames import (
    coerce_numeric,
    sentinels_to_null,
    unpivot_columns,
)
from fitwright.operators.joins import attach, null_safe_join
from fitwright.operators.normality import check_normality
from fitwright.operators.profile import modes
from fitwright.operators.quantiles import (
    Quantiles,
    compute_grouped_quantiles,
    compute_quantiles,
)
from fitwright.sources.scratch import checkpoint


@dataclass(frozen=True)
class FillNumbers:
    """Casts columns to double and replaces null and non-finite values with a constant per column."""

    values: Mapping[str, float | None]

    @classmethod
    def medians(cls, quantiles: Quantiles, columns: Sequence[str]) -> Self:
        """Use the medians from precomputed quantiles as fill values."""
        return cls({name: quantiles[name][0.5] for name in columns})

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame with missing values imputed."""
        return _fill_nulls(coerce_numeric(df, list(self.values)), self.values)


@dataclass(frozen=True)
class FillText:
    """Replaces nulls and placeholder values with a constant string per column."""

    values: Mapping[str, str | None]
    placeholders: Sequence[str] = ()

    @classmethod
    def modes(
        cls, df: DataFrame, columns: Sequence[str], placeholders: Sequence[str] = ()
    ) -> Self:
        """Use each column's mode, excluding placeholders, as its fill value."""
        return cls(
            modes(sentinels_to_null(df, columns, placeholders), columns), placeholders
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the DataFrame with missing values imputed."""
        return _fill_nulls(
            sentinels_to_null(df, list(self.values), self.placeholders), self.values
        )


def _fill_nulls(
    df: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    return df.fillna(
        {name: value for name, value in fill_values.items() if value is not None}
    )


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values in each numeric column with its exact median."""
    return FillNumbers.medians(compute_quantiles(df, columns, [0.5]), columns).apply(df)


def impute_mode(
    df: DataFrame, columns: Sequence[str], placeholders: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values in each string column with its mode. Ties go to the value that sorts first."""
    return FillText.modes(df, columns, placeholders).apply(df)


def impute_mean_or_median(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> tuple[DataFrame, DataFrame]:
    """Impute missing values per group with the mean if the column passes a normality test, otherwise the median.

    Returns the imputed DataFrame and a summary with `p_value`, `choice` and `fill_value` per group and column.
    """
    keys = [*by, "column_name"]
    numeric_df = coerce_numeric(df, columns)
    means_df = (
        unpivot_columns(numeric_df, columns, by)
        .groupBy(*keys)
        .agg(avg("value").alias("mean"))
    )
    medians_df = compute_grouped_quantiles(df, by, columns, {"median": 0.5})
    normality_df = check_normality(df, columns, key, by, alpha)
    summary_df = checkpoint(
        null_safe_join(
            null_safe_join(normality_df, means_df, keys), medians_df, keys
        ).select(
            *keys,
            "p_value",
            expr("if(is_normal, 'mean', 'median') AS choice"),
            expr("if(is_normal, mean, median) AS fill_value"),
        )
    )
    if not by:
        fill_values = dict(summary_df.select("column_name", "fill_value").collect())
        return FillNumbers(fill_values).apply(df), summary_df

    fill_columns = (
        F.max(when(col("column_name") == name, col("fill_value"))).alias(
            f"_fill_{index}"
        )
        for index, name in enumerate(columns)
    )
    imputed_df = attach(
        numeric_df, summary_df.groupBy(*by).agg(*fill_columns), by
    ).withColumns(
        {
            name: coalesce(as_column(name), f"_fill_{index}")
            for index, name in enumerate(columns)
        }
    )
    return imputed_df.select(*map(as_column, df.columns)), summary_df
