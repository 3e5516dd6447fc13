"""Reproducible random splits and folds with exact sizes.

Each row gets a seeded hash of its unique key. The hashes at the split boundaries are computed as
exact order statistics, and each row is assigned by comparing its hash with them. This avoids
shuffling rows, supports classes of any size, and is independent of input order and task retries.
The stratification column must have low cardinality, as a class label does.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from fitwright.functions.columns import as_column, case_when, quoted
from fitwright.operators.prepare.discretize import discretize
from fitwright.operators.quantiles import exact_fraction
from fitwright.operators.selection import compute_order_statistics

SEED = 1010
TRAIN_FRACTION = 0.8
NUM_FOLDS = 10

# Hashes are uniformly distributed, so bucketing by their leading bits gives balanced buckets.
_LEADING_BITS_SQL = "shiftright(value, 52)"


def _assign_stratified_splits(
    df: DataFrame,
    key: str,
    stratum: Column,
    cumulative_sizes: Callable[[int], Sequence[int]],
    seed: int,
) -> Column:
    """Assign each stratum's rows to splits 1, 2, ... by cumulative size; remaining rows get 0."""
    hash_sql = f"xxhash64({seed}, {quoted(key)})"
    order_stats = compute_order_statistics(
        df.select(stratum.alias("series"), expr(hash_sql).alias("value")),
        lambda stats: filter(None, cumulative_sizes(stats.count)),
        _LEADING_BITS_SQL,
    )
    cases = []
    for stratum_value, stats in order_stats.items():
        when_clauses = " ".join(
            f"WHEN {hash_sql} <= {stats.at[rank]}L THEN {split_id}"
            for split_id, rank in enumerate(cumulative_sizes(stats.count), 1)
            if rank
        )
        if when_clauses:
            cases.append(
                (
                    stratum.eqNullSafe(stratum_value),
                    expr(f"CASE {when_clauses} ELSE 0 END"),
                )
            )
    return case_when(cases, otherwise=0)


def assign_folds(
    df: DataFrame,
    label: str,
    key: str,
    num_folds: int = NUM_FOLDS,
    train_share: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified `fold` column: 1 to `num_folds` for training rows, 0 for all other rows.

    The training row count of each class is rounded up and divided evenly across the folds.
    """

    def cumulative_sizes(size: int) -> list[int]:
        n_train = math.ceil(exact_fraction(train_share) * size)
        return [n_train * fold // num_folds for fold in range(1, num_folds + 1)]

    return df.withColumn(
        "fold",
        _assign_stratified_splits(df, key, as_column(label), cumulative_sizes, seed),
    )


def split_stratified(
    df: DataFrame,
    label: str,
    key: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add an `in_train` flag that is true for `train_share` of each class, rounded up."""
    fraction = exact_fraction(train_share)
    split_id = _assign_stratified_splits(
        df, key, as_column(label), lambda size: [math.ceil(fraction * size)], seed
    )
    return df.withColumn("in_train", split_id == 1)


def split_by_target(
    df: DataFrame,
    target: str,
    key: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add an `in_train` flag, stratified by the quartile bins of a numeric target."""
    binned = discretize(df.withColumn("_bin", as_column(target)), {"_bin": 4})
    return split_stratified(binned, "_bin", key, train_share, seed).drop("_bin")


def split_shuffled(
    df: DataFrame, weights: Sequence[float], key: str, seed: int = SEED
) -> DataFrame:
    """Add a 1-based `part` column with split sizes proportional to `weights`; the last takes the remainder."""
    cumulative_weights = list(accumulate(map(exact_fraction, weights)))

    def cumulative_sizes(size: int) -> list[int]:
        return [
            math.floor(size * weight / cumulative_weights[-1])
            for weight in cumulative_weights
        ]

    return df.withColumn(
        "part", _assign_stratified_splits(df, key, lit(0), cumulative_sizes, seed)
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows whose unique key is in the stored table `keys_df` and all other rows."""
    join_keys = keys_df.select(key).hint("merge")
    return df.join(join_keys, key, "left_semi"), df.join(join_keys, key, "left_anti")
