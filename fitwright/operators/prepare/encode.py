"""Ordinal encoding of categorical string columns, including those whose cardinality grows with the table."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from fitwright.operators.joins import LevelTable
from fitwright.operators.ordering import add_row_number
from fitwright.operators.profile import value_counts
from fitwright.sources.scratch import checkpoint
from fitwright.sources.tables import small_table


def levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as `level`, with a 1-based `code` in sorted order."""
    distinct_df = (
        value_counts(df, columns).selectExpr("column_name", "value AS level").dropna()
    )
    return add_row_number(distinct_df, ["level"], ["column_name"], "code")


@dataclass(frozen=True)
class Codes:
    """Maps categorical levels to integer codes. Null and unseen values become null."""

    columns: Sequence[str]
    levels: LevelTable

    @classmethod
    def sorted_levels(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Assign codes to each column's levels in Unicode code point order."""
        return cls(list(columns), LevelTable.measure(checkpoint(levels(df, columns))))

    @classmethod
    def given(
        cls,
        spark: SparkSession,
        levels_by_column: Mapping[str, Sequence[str]],
        first_code: int = 1,
    ) -> Self:
        """Assign codes to each column's levels in the order provided."""
        rows = [
            (c, level, code)
            for c in levels_by_column
            for code, level in enumerate(levels_by_column[c], first_code)
        ]
        byte_sizes = {
            name: sum(48 + len(level.encode()) for level in levels_by_column[name])
            for name in levels_by_column
        }
        lookup_df = small_table(
            spark, rows, "column_name string, level string, code bigint"
        )
        return cls(list(levels_by_column), LevelTable(lookup_df, byte_sizes))

    def texts(
        self, column_codes: Iterable[tuple[str, int]]
    ) -> dict[tuple[str, int], str]:
        """Look up the original level for each (column, code) pair."""
        keys_df = small_table(
            self.levels.table.sparkSession,
            column_codes,
            "column_name string, code bigint",
        )
        matches = self.levels.table.join(broadcast(keys_df), keys_df.columns).collect()
        return {(row.column_name, row.code): row.level for row in matches}

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each column's values with their codes."""
        for name in self.columns:
            encoded_df = self.levels.attach(df, name, {"_code": col("code")})
            df = encoded_df.withColumn(name, col("_code")).drop("_code")
        return df


def encode_ordinal(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value with its 1-based index among the column's sorted distinct values."""
    return Codes.sorted_levels(df, columns).apply(df)
