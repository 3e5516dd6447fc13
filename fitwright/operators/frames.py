"""Row-wise cleaning and reshaping helpers shared by the other operators."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, expr, inline, lit, struct, when

from fitwright.functions.columns import as_column, quoted
from fitwright.functions.numbers import finite, parse_number
from fitwright.functions.text import ALL_PLACEHOLDERS, without_placeholders

FLOATING_TYPES = ("float", "double")


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double, replacing NaN, infinities and non-numeric strings with null."""
    dtypes = dict(df.dtypes)

    def to_double(name: str) -> Column:
        if dtypes[name] == "string":
            return parse_number(name)
        return (
            finite(name)
            if dtypes[name] in FLOATING_TYPES
            else expr(f"double({quoted(name)})")
        )

    return df.withColumns({name: to_double(name) for name in columns})


def complete_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and keep only the rows where all of them are finite."""
    parsed = {
        name: parse_number(name) for name in get_string_columns(df) if name in columns
    }
    numeric_df = coerce_numeric(df, [name for name in columns if name not in parsed])
    return (
        with_columns_no_pushdown(numeric_df, parsed) if parsed else numeric_df
    ).dropna(subset=list(columns))


def sentinels_to_null(
    df: DataFrame,
    columns: Sequence[str],
    placeholders: Sequence[str] = ALL_PLACEHOLDERS,
) -> DataFrame:
    """Replace placeholder strings in the columns with null."""
    return df.withColumns(
        {name: without_placeholders(name, placeholders) for name in columns}
    )


def replace_where(
    df: DataFrame, column: str, condition: Column, value: Any
) -> DataFrame:
    """Set the column to `value` in the rows where the condition holds."""
    return df.withColumn(column, when(condition, value).otherwise(as_column(column)))


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format: the `id_columns`, `column_name` and `value`."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "value")


def union_with_label(dfs: Mapping[Any, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames by name, prepending a column that holds each one's key."""
    labelled_dfs = (
        df.select(lit(key).alias(label_column), "*") for key, df in dfs.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), labelled_dfs)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but block predicate pushdown so expensive expressions are not re-evaluated.

    Spark pushes a filter below a projection by copying the projected expression into it. It does
    not push one below a generator, so the values are passed through a single-row generator.
    """
    values_struct = struct(*(value.alias(name) for name, value in columns.items()))
    other_columns = [as_column(name) for name in df.columns if name not in columns]
    output_columns = map(quoted, dict.fromkeys([*df.columns, *columns]))
    return df.select(*other_columns, inline(array(values_struct))).selectExpr(
        *output_columns
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism, if needed, ahead of compute-heavy work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def apply_in_groups(
    df: DataFrame,
    group_column: str,
    n_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply a compute-heavy function to groups of bounded size with IDs numbered from 0.

    Groups are distributed evenly across partitions. Hash partitioning would leave cores idle, and
    adaptive query execution would coalesce the groups into one task because they hold few bytes.
    """
    return _repartition_and_group(df, group_column, n_groups).applyInArrow(func, schema)


def apply_in_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    group_column: str,
    n_groups: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like `apply_in_groups`, but apply the function to the cogrouped rows of two DataFrames."""
    # Re-alias the columns, because Spark cannot disambiguate them when both sides derive from the same DataFrame.
    left_groups, right_groups = (
        _repartition_and_group(df.toDF(*df.columns), group_column, n_groups)
        for df in (left_df, right_df)
    )
    return left_groups.cogroup(right_groups).applyInArrow(
        lambda left, right: func(left, right), schema
    )


def _repartition_and_group(
    df: DataFrame, group_column: str, n_groups: int
) -> GroupedData:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(
        n_groups, max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)
    )
    return df.repartitionById(n_partitions, group_column).groupBy(group_column)
