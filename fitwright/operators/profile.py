"""Data profiling: summary statistics, missing values, cardinality and frequencies."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    size,
    try_divide,
    when,
)

from fitwright.functions.columns import double_sql, quoted, text_sql
from fitwright.functions.numbers import SAMPLE_VARIANCE_SQL
from fitwright.functions.text import BLANK_PLACEHOLDERS, PLACEHOLDERS
from fitwright.operators.frames import FLOATING_TYPES, coerce_numeric, unpivot_columns
from fitwright.operators.ordering import scan_in_order
from fitwright.operators.quantiles import QUARTILES, Quantiles, compute_quantiles
from fitwright.sources.tables import small_table

MOMENT_STATISTICS = {
    "n": "count({x})",
    "minimum": "min({x})",
    "maximum": "max({x})",
    "total": "sum({x})",
    "mean": "avg({x})",
    "sd": f"sqrt({SAMPLE_VARIANCE_SQL})",
}


def aggregate_per_column(aggregates: Mapping[str, Mapping[str, str]]) -> Column:
    """Build a single-pass aggregate that yields one row per column: `column_name` and its statistics.

    `aggregates` maps each column to named SQL aggregates, with `{x}` as a placeholder for the column.
    """

    def build_struct_sql(column: str) -> str:
        fields = (
            f"{sql.format(x=quoted(column))} AS {name}"
            for name, sql in aggregates[column].items()
        )
        return f"struct({text_sql(column)} AS column_name, {', '.join(fields)})"

    return inline(expr(f"array({', '.join(map(build_struct_sql, aggregates))})"))


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Compute `MOMENT_STATISTICS` over the finite values of each column."""
    stats_df = coerce_numeric(df, columns).agg(
        aggregate_per_column(dict.fromkeys(columns, MOMENT_STATISTICS))
    )
    return {row.column_name: row for row in stats_df.collect()}


def summarize(
    df: DataFrame, columns: Sequence[str], found: Quantiles | None = None
) -> DataFrame:
    """Compute counts, range, exact quartiles, sum, mean and dispersion of each column's finite values.

    Pass precomputed quantiles that include `QUARTILES` as `found` to avoid recomputing them.
    """

    def build_aggregates(
        q1: float | None, median: float | None, q3: float | None
    ) -> dict[str, str]:
        return {
            "n_values": "count({x})",
            "n_missing": "count(*) - count({x})",
            "minimum": "min({x})",
            "q1": double_sql(q1),
            "median": double_sql(median),
            "q3": double_sql(q3),
            "maximum": "max({x})",
            "total": "sum({x})",
            "mean": "avg({x})",
            "variance": SAMPLE_VARIANCE_SQL,
            "sd": f"sqrt({SAMPLE_VARIANCE_SQL})",
        }

    found = found or compute_quantiles(df, columns, QUARTILES)
    aggregates = {
        name: build_aggregates(*(found[name][p] for p in QUARTILES)) for name in columns
    }
    return coerce_numeric(df, columns).agg(aggregate_per_column(aggregates))


def _is_missing_sql(dtype: str) -> str:
    return "{x} IS NULL OR isnan({x})" if dtype in FLOATING_TYPES else "{x} IS NULL"


def missing_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    placeholders: Mapping[str, str] = PLACEHOLDERS,
) -> DataFrame:
    """Count nulls, NaNs and placeholder values per column in a single aggregation.

    Returns `by`, `column_name`, `n_rows`, `n_null`, one `n_<name>` per placeholder and the combined
    `missing_share`. Also supports streaming DataFrames.
    """
    dtypes = dict(df.dtypes)

    def build_aggregates(dtype: str) -> dict[str, str]:
        counts = {"n_rows": "count(*)", "n_null": f"count_if({_is_missing_sql(dtype)})"}
        for name, text in placeholders.items():
            counts[f"n_{name}"] = (
                f"count_if({{x}} = {text_sql(text)})" if dtype == "string" else "0L"
            )
        return counts

    columns = columns or [name for name in df.columns if name not in by]
    missing_count_sql = " + ".join(f"n_{name}" for name in ("null", *placeholders))
    return (
        df.groupBy(*by)
        .agg(
            aggregate_per_column(
                {name: build_aggregates(dtypes[name]) for name in columns}
            )
        )
        .withColumn("missing_share", expr(f"try_divide({missing_count_sql}, n_rows)"))
    )


def _build_missing_predicates(df: DataFrame) -> dict[str, str]:
    return {
        name: _is_missing_sql(dtype).format(x=quoted(name)) for name, dtype in df.dtypes
    }


def rows_with_gaps(df: DataFrame) -> DataFrame:
    """Return rows containing a null or NaN, adding `missing_columns` (their names) and `n_missing`."""
    predicates = _build_missing_predicates(df)
    names_sql = ", ".join(
        f"if({predicate}, {text_sql(name)}, NULL)"
        for name, predicate in predicates.items()
    )
    return (
        df.where(" OR ".join(predicates.values()))
        .withColumn("missing_columns", expr(f"array_compact(array({names_sql}))"))
        .withColumn("n_missing", size("missing_columns"))
    )


def all_complete(df: DataFrame) -> DataFrame:
    """Return a single-row completeness summary with `n_rows`, `n_incomplete` and `is_complete`."""
    incomplete_sql = f"count_if({' OR '.join(_build_missing_predicates(df).values())})"
    return df.selectExpr(
        "count(*) AS n_rows",
        f"{incomplete_sql} AS n_incomplete",
        f"{incomplete_sql} = 0 AS is_complete",
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each distinct value per column, including null.

    Returns `by`, `column_name`, `value` (cast to string) and the count `n`.
    """
    string_df = df.withColumns(
        {name: expr(f"string({quoted(name)})") for name in columns}
    )
    unpivoted_df = unpivot_columns(string_df, columns, by)
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(count("*").alias("n"))


def cardinality(
    df: DataFrame,
    columns: Sequence[str],
    placeholders: Sequence[str] = BLANK_PLACEHOLDERS,
) -> DataFrame:
    """Compute each column's exact `n_distinct` (counting null as a value) and `missing_share`."""
    # Hash long strings to reduce shuffle size. A 64-character SHA-256 digest cannot collide with
    # the shorter, unhashed values.
    hash_if_long_sql = (
        "if(octet_length(string({x})) < 64, string({x}), sha2(string({x}), 256))"
    )
    counts_df = value_counts(
        df.withColumns(
            {c: expr(hash_if_long_sql.format(x=quoted(c))) for c in columns}
        ),
        columns,
    )
    zero_counts_df = small_table(
        df.sparkSession, [(name, None, 0) for name in columns], counts_df.schema
    )
    is_missing = col("value").isNull() | col("value").isin(*placeholders)
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy("column_name")
        .agg(
            count_if(col("n") > 0).alias("n_distinct"),
            try_divide(F.sum(col("n") * is_missing.cast("int")), F.sum("n")).alias(
                "missing_share"
            ),
        )
    )


def approximate_cardinality(
    df: DataFrame, columns: Sequence[str], lg_config_k: int = 14
) -> DataFrame:
    """Estimate distinct counts of string columns with HyperLogLog sketches, without shuffling the values.

    Returns `column_name`, `n_rows`, `has_null` and `estimate`, which counts null as a value. The
    standard error is about 0.8% with the default of 2^14 registers.
    """
    has_null_sql = "count({x}) < count(*)"
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    sketch_sql = (
        f"hll_sketch_agg(if({{x}} IS NULL, NULL, xxhash64({{x}})), {lg_config_k})"
    )
    estimate_sql = f"hll_sketch_estimate({sketch_sql}) + int({has_null_sql})"
    aggregates = {
        "n_rows": "count(*)",
        "has_null": has_null_sql,
        "estimate": estimate_sql,
    }
    return df.agg(aggregate_per_column(dict.fromkeys(columns, aggregates)))


def frequencies(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's non-null `category` values with `n`, `share` and `sort_position` (rarest first)."""
    counts_df = (
        value_counts(df, columns, by)
        .where("value IS NOT NULL")
        .withColumn("one", lit(1))
    )
    keys = [*by, "column_name"]
    return scan_in_order(counts_df, ["n", "value"], keys, sums=["n", "one"]).selectExpr(
        *map(quoted, keys),
        "value AS category",
        "n",
        "n / n_total AS share",
        "one_running AS sort_position",
    )


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each string column's mode, or None if it has no values. Ties go to the first in sort order."""
    modes_df = (
        value_counts(df, columns)
        .where("value IS NOT NULL")
        .groupBy("column_name")
        .agg(expr("min(struct(-n, value)).value"))
    )
    return dict.fromkeys(columns) | dict(modes_df.collect())


def drop_unusable_columns(
    df: DataFrame,
    columns: Iterable[str],
    max_levels: int = 200,
    max_missing: float = 0.5,
) -> tuple[DataFrame, DataFrame]:
    """Drop columns whose missing share or cardinality is too high for modeling.

    Returns `df` without those columns, and a cardinality report with a `verdict` for each checked column.
    """
    verdict = (
        when(col("missing_share") > max_missing, "mostly_missing")
        .when(col("n_distinct") > max_levels, "too_many_values")
        .otherwise("keep")
    )
    report_df = cardinality(df, list(columns)).withColumn("verdict", verdict)
    report_rows = report_df.collect()
    columns_to_drop = [row.column_name for row in report_rows if row.verdict != "keep"]
    return df.drop(*columns_to_drop), small_table(
        df.sparkSession, report_rows, report_df.schema
    )
