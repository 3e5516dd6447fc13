"""Exact order statistics for large series, without sorting or shuffling the input rows.

Each pass builds a histogram of ordered buckets, recording each bucket's count, minimum and maximum.
A rank is resolved once its bucket contains a single distinct value, regardless of duplicates. The next
pass subdivides only the buckets containing unresolved target ranks. Millions of rows take two passes
and trillions take about four. The number of buckets per series is independent of its row count.

`compute_order_statistics` collects the buckets to the driver and suits a small number of series.
`compute_grouped_order_statistics` keeps them in DataFrames and scales to any number of groups.
Both re-read their input on every pass, so it must not change between passes.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from fitwright.operators.joins import (
    broadcast_or_salted_join,
    null_safe_join,
    measure_size_bytes,
)
from fitwright.sources.scratch import checkpoint
from fitwright.sources.tables import small_table

SUBDIVISIONS = 4096
# In grouped selection, buckets with at most this many rows are split by distinct value.
EXACT_BUCKET_ROWS = 100_000


def log_bucket_sql(resolution: int) -> str:
    """Return SQL for log-scale buckets with a relative width of 1 / `resolution`, for any value range.

    The offset keeps the logarithm positive even for the smallest double, so negative and positive
    values never share a bucket.
    """
    return f"bigint(if(value = 0, 0, sign(value) * (ln(abs(double(value))) + 750) * {resolution}))"


@dataclass
class OrderStatistics:
    """The non-null and null counts of a series, and its values at the requested 1-based ranks."""

    count: int = 0
    nulls: int = 0
    at: dict[int, float] = field(default_factory=dict)


class _Bucket(NamedTuple):
    series: Hashable
    coarse: int
    low: float
    high: float
    below: int


def compute_order_statistics(
    values: DataFrame,
    get_target_ranks: Callable[[OrderStatistics], Iterable[int]],
    coarse_bucket_sql: str = log_bucket_sql(512),
) -> dict[Hashable, OrderStatistics]:
    """Compute order statistics from `series` and finite `value` columns, for a small number of series.

    `get_target_ranks` is called once per non-empty series, as soon as its counts are known.
    `coarse_bucket_sql` defines the first-pass buckets. It must assign a unique ID to each value
    interval and keep negative and positive values in separate buckets.
    """
    values = values.withColumn("coarse", expr(coarse_bucket_sql))
    stats_by_series: dict[Hashable, OrderStatistics] = defaultdict(OrderStatistics)
    unresolved: dict[_Bucket, list[int]] = {}
    for series, counts in _collect_bucket_counts(values, "series").items():
        non_null_counts = counts.filter(counts["low"].is_valid())
        stats = stats_by_series[series]
        stats.count = int(non_null_counts["n"].to_numpy().sum())
        stats.nulls = int(counts["n"].to_numpy().sum()) - stats.count
        if stats.count:
            unresolved |= _resolve_ranks(
                series, stats, non_null_counts, 0, set(get_target_ranks(stats))
            )

    while unresolved:
        buckets, unresolved = list(unresolved.items()), {}
        subdivided_df = _subdivide_buckets(values, [bucket for bucket, _ in buckets])
        for index, counts in _collect_bucket_counts(
            subdivided_df, "bucket", "part"
        ).items():
            bucket, ranks = buckets[index]
            unresolved |= _resolve_ranks(
                bucket.series,
                stats_by_series[bucket.series],
                counts,
                bucket.below,
                ranks,
            )
    return stats_by_series


def _aggregate_buckets(values: DataFrame, *keys: str) -> DataFrame:
    aggregates = ("count(*) AS n", "min(value) AS low", "max(value) AS high")
    return values.groupBy(*keys).agg(*map(expr, aggregates))


def _collect_bucket_counts(
    values: DataFrame, group_key: str, *parts: str
) -> dict[Hashable, pa.Table]:
    sort_keys = [(group_key, "ascending"), ("low", "ascending")]
    counts = (
        _aggregate_buckets(values, group_key, "coarse", *parts)
        .toArrow()
        .sort_by(sort_keys)
    )
    tables, offset = {}, 0
    for group in counts[group_key].value_counts().to_pylist():
        tables[group["values"]] = counts.slice(offset, group["counts"])
        offset += group["counts"]
    return tables


def _resolve_ranks(
    series: Hashable,
    found: OrderStatistics,
    counts: pa.Table,
    below: int,
    ranks: Iterable[int],
) -> dict[_Bucket, list[int]]:
    """Record resolved ranks in `found` and return the rest by bucket. `counts` must be in ascending order."""
    sizes = counts["n"].to_numpy()
    last_ranks = below + np.cumsum(sizes)
    unresolved = defaultdict(list)
    for rank in ranks:
        index = int(np.searchsorted(last_ranks, rank))
        coarse, low, high = (
            counts[name][index].as_py() for name in ("coarse", "low", "high")
        )
        rank_offset = int(last_ranks[index] - sizes[index])
        if low == high or rank == rank_offset + 1:
            found.at[rank] = low
        elif rank == last_ranks[index]:
            found.at[rank] = high
        else:
            unresolved[_Bucket(series, coarse, low, high, rank_offset)].append(rank)
    return unresolved


def _subdivide_buckets(values: DataFrame, buckets: list[_Bucket]) -> DataFrame:
    """Filter to the values in `buckets` and assign each to a sub-bucket.

    There is at most one bucket per target rank, so the bounds are small enough to broadcast.
    """
    dtypes = dict(values.dtypes)
    bounds_df = small_table(
        values.sparkSession,
        [(index, b.series, b.coarse, b.low, b.high) for index, b in enumerate(buckets)],
        f"bucket int, series {dtypes['series']}, coarse bigint, "
        f"low {dtypes['value']}, high {dtypes['value']}",
    )
    return (
        null_safe_join(values, broadcast(bounds_df), ["series", "coarse"], "inner")
        .where("value BETWEEN low AND high")
        .withColumn("part", expr(_sub_bucket_sql()))
    )


def _sub_bucket_sql() -> str:
    return f"floor((value - low) / (high - low) * {SUBDIVISIONS})"


def compute_grouped_order_statistics(
    values: DataFrame, by: Sequence[str], rank_exprs: Sequence[str], refine: bool = True
) -> DataFrame:
    """Compute order statistics of the non-null, finite `value` column for each `by` group.

    Returns `by`, `size`, `rank` and `value`. `rank_exprs` are SQL expressions over the group's `size`.
    `refine` can be disabled if `has_skewed_group` shows that every group is small enough to sort
    its distinct values directly.
    """
    keys = [f"key_{index}" for index in range(len(by))]
    coarse_bucket = expr(log_bucket_sql(32) if refine else "value")
    values = (
        values.select(*by, "value")
        .toDF(*keys, "value")
        .withColumn("coarse", coarse_bucket)
    )

    def filter_target_buckets(
        buckets_df: DataFrame, parent_keys: Sequence[str]
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*parent_keys)
            .orderBy("low")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            buckets_df.withColumn(
                "below", col("below") + F.sum("n").over(running_window) - col("n")
            )
            .where(
                " OR ".join(
                    f"{rank} BETWEEN below + 1 AND below + n" for rank in rank_exprs
                )
            )
            .drop("part")
        )

    group_window = (
        Window.partitionBy(*keys)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    initial_columns = {"size": F.sum("n").over(group_window), "below": lit(0)}
    levels = [
        filter_target_buckets(
            _aggregate_buckets(values, *keys, "coarse").withColumns(initial_columns),
            keys,
        )
    ]
    while refine:
        levels[-1] = checkpoint(levels[-1])
        unresolved_df = levels[-1].where("low < high")
        if not (size_bytes := measure_size_bytes(unresolved_df)):
            break
        subdivided_df = (
            broadcast_or_salted_join(
                values, unresolved_df, [*keys, "coarse"], size_bytes, "inner"
            )
            .where("value BETWEEN low AND high")
            .withColumn(
                "part",
                expr(f"if(n <= {EXACT_BUCKET_ROWS}, value, {_sub_bucket_sql()})"),
            )
        )
        levels.append(
            filter_target_buckets(
                _aggregate_buckets(
                    subdivided_df, *keys, "coarse", "size", "below", "part"
                ),
                [*keys, "below"],
            )
        )

    return (
        reduce(lambda acc, df: acc.unionByName(df), levels)
        .withColumn(
            "rank", expr(f"explode(array_distinct(array({', '.join(rank_exprs)})))")
        )
        .where("low = high AND rank BETWEEN below + 1 AND below + n")
        .select(*keys, "size", "rank", "low")
        .toDF(*by, "size", "rank", "value")
    )
