"""Joins of large tables to derived tables: broadcast if the measured size is small, salted otherwise."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from fitwright.functions.columns import as_column, quoted
from fitwright.sources.scratch import checkpoint
from fitwright.sources.tables import small_table

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 500_000
# Keys beyond this limit each account for under 0.01% of the rows and are joined without salting.
MAX_SALTED_KEYS = 10_000
_SAMPLED_ROWS_PER_SALT = 500


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named key columns with null-safe equality, so nulls match as they do in `groupBy`."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(alias)}" for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_rows_per_key: float = math.inf,
) -> DataFrame:
    """Left or inner join that salts the hot keys of `rows` to spread them across tasks.

    Key frequencies are estimated, which affects only task balance; pass a small `max_rows_per_key`,
    if known, to skip the sampling pass. The salt is a hash of the row and its partition ID, so
    duplicates spread out and task retries are deterministic. Neither side is ever broadcast, since
    Spark's size estimate for a derived table can be far too low.
    """
    hot_keys_df = _find_hot_keys(rows, on) if max_rows_per_key > ROWS_PER_SALT else None
    if hot_keys_df is None:
        return null_safe_join(rows, table.hint("merge"), on, how)
    n_salts = coalesce("_salts", lit(1))
    hashable_columns = [
        as_column(name) for name, dtype in rows.dtypes if "map<" not in dtype
    ]
    left = null_safe_join(rows, hot_keys_df, on).withColumn(
        "_salt", pmod(xxhash64(spark_partition_id(), *hashable_columns), n_salts)
    )
    right = null_safe_join(table, hot_keys_df, on).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return null_safe_join(left, right.hint("merge"), [*on, "_salt"], how).drop(
        "_salt", "_salts"
    )


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    max_rows_per_key: tuple[float, float],
) -> DataFrame:
    """Inner join that salts the right side for its hot keys and the left side for the remaining keys."""
    if max_rows_per_key[0] <= ROWS_PER_SALT:
        return salted_join(right, left, on, "inner", max_rows_per_key[1])
    left = checkpoint(left)
    hot_keys_df = _find_hot_keys(right, on)
    if hot_keys_df is None:
        return salted_join(left, right, on, "inner")
    hot_joined_df = salted_join(
        null_safe_join(right, hot_keys_df, on, "semi"),
        null_safe_join(left, hot_keys_df, on, "semi"),
        on,
        "inner",
    )
    return hot_joined_df.unionByName(
        salted_join(left, null_safe_join(right, hot_keys_df, on, "anti"), on, "inner")
    )


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return up to `MAX_SALTED_KEYS` hot keys and their salt counts with a broadcast hint, or None."""
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    hot_keys_df = (
        rows.sample(sample_fraction, seed=0)
        .groupBy(*on)
        .agg(ceil(count("*") / (sample_fraction * ROWS_PER_SALT)).alias("_salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"))
    )
    top_keys = hot_keys_df.take(MAX_SALTED_KEYS)
    return (
        broadcast(small_table(rows.sparkSession, top_keys, hot_keys_df.schema))
        if top_keys
        else None
    )


def attach(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join a per-key lookup table to `rows`."""
    table = checkpoint(table)
    return broadcast_or_salted_join(rows, table, on, measure_size_bytes(table))


def measure_size_bytes(materialized_df: DataFrame) -> int:
    """Return the in-memory size of a checkpointed or written DataFrame, or 0 if it is empty."""
    return materialized_df.agg(_total_size_bytes(materialized_df)).first()[0] or 0


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], size: int, how: str = "left"
) -> DataFrame:
    """Broadcast `table` if its `size` in bytes allows; otherwise use a salted join (sort-merge if streaming)."""
    if size <= BROADCAST_BYTES:
        return null_safe_join(rows, broadcast(table), on, how)
    if rows.isStreaming:
        return null_safe_join(rows, table.hint("merge"), on, how)
    return salted_join(rows, table, on, how)


@dataclass(frozen=True)
class LevelTable:
    """A lookup table keyed by `column_name` and string `level`, with the size in bytes per column."""

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def measure(cls, materialized_df: DataFrame) -> Self:
        """Create a lookup table from a checkpointed or written DataFrame, measuring its size per column."""
        return cls(
            materialized_df,
            dict(
                materialized_df.groupBy("column_name")
                .agg(_total_size_bytes(materialized_df))
                .collect()
            ),
        )

    def attach(
        self, rows: DataFrame, column: str, values: Mapping[str, Column]
    ) -> DataFrame:
        """Left join `values`, computed from this table, to `rows` on the level in `column`."""
        lookup_df = self.table.where(col("column_name") == column).select(
            col("level").alias("_level"),
            *(value.alias(name) for name, value in values.items()),
        )
        keyed_df = rows.withColumn("_level", as_column(column).cast("string"))
        return broadcast_or_salted_join(
            keyed_df, lookup_df, ["_level"], self.sizes.get(column, 0)
        ).drop("_level")


def _total_size_bytes(table: DataFrame) -> Column:
    """Return an aggregate for the table's in-memory size in bytes."""
    return F.expr(
        f"sum({' + '.join(_size_bytes_sql(quoted(field.name), field.dataType) for field in table.schema)})"
    )


def _size_bytes_sql(expr: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return f"16L + 8L * coalesce(array_size({expr}), 0)"
    if isinstance(kind, ArrayType):
        return f"coalesce(aggregate({expr}, 16L, (total, item) -> total + {_size_bytes_sql('item', kind.elementType)}), 16L)"
    return "16L"
