"""Intermediate tables checkpointed to shared storage, and joins that choose a strategy by measured table size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fitwright.operators.joins import null_safe_join, measure_size_bytes, salted_join
from fitwright.sources.scratch import checkpoint

BROADCAST_BYTES = 8 * 2**20


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. With `session.CORPUS_SETTINGS`, Spark then cleans up the upstream shuffle files."""
    return _drop_size_estimates(checkpoint(df))


def _drop_size_estimates(df: DataFrame) -> DataFrame:
    """Return the same rows without the size estimate inherited from the original query plan.

    Spark estimates a join's size as the product of its input sizes, and a checkpoint preserves that estimate.
    In a loop, its number of digits multiplies with every iteration until query planning runs out of memory.
    """
    spark = df.sparkSession
    java_rdd = df._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(java_rdd, df._jdf.schema(), False),
        spark,
    )


def join_large(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "inner",
    hot_keys: bool = True,
) -> DataFrame:
    """Join like `LookupTable.join`, but skip the broadcast size check for a table that scales with the corpus."""
    return salted_join(rows, materialize(table), [on], how, math.inf if hot_keys else 1)


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one row per key, and its size in bytes. Falsy if the table is empty."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize a DataFrame and measure its size."""
        table = materialize(df)
        return cls(table, measure_size_bytes(table))

    def __bool__(self) -> bool:
        return self.size > 0

    def named(self, *columns: str) -> Self:
        """Return the same table with its columns renamed."""
        return replace(self, table=self.table.toDF(*columns))

    def join(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        hot_keys: bool = True,
    ) -> DataFrame:
        """Join `rows` to this table using null-safe equality.

        A small table is broadcast. Otherwise the hot keys of `rows` are salted. Pass `hot_keys=False`
        to skip hot key detection when the join keys are known not to be skewed.
        """
        join_keys = [on] if isinstance(on, str) else on
        if self.size <= BROADCAST_BYTES:
            return null_safe_join(rows, broadcast(self.table), join_keys, how)
        return salted_join(
            rows, self.table, join_keys, how, math.inf if hot_keys else 1
        )
