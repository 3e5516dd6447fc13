"""Row numbers, running sums and lagged values in sorted order, for groups of any size.

A plain window processes a whole group in one task. Here the table is range-partitioned by its sort
order, so a large group spans many partitions. Windows run within each partition, and the state that
crosses partition boundaries comes from an offsets table with at most two rows per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, lit, row_number

from fitwright.functions.columns import as_column, quoted
from fitwright.operators.joins import null_safe_join
from fitwright.sources.scratch import checkpoint

# Skew threshold bounds: groups below the first size are never worth splitting, and those above the second always are.
GROUP_ROWS = (25_000, 100_000)

_NARROW_INTEGER_TYPES = ("tinyint", "smallint", "int")


def has_skewed_group(df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether any group is too large for one task or exceeds one core's share of the rows."""
    if not by:
        return True
    max_group_size, total_rows = (
        df.groupBy(*by).count().selectExpr("max(count)", "sum(count)").first()
    )
    rows_per_core = (total_rows or 0) / df.sparkSession.sparkContext.defaultParallelism
    return (max_group_size or 0) > min(max(rows_per_core, GROUP_ROWS[0]), GROUP_ROWS[1])


def scan_in_order(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
    sliced: bool = True,
) -> DataFrame:
    """Add running sums and lagged values per group, in ascending order of `order_by`.

    `order_by` must be unique within each group, and the columns in `sums` must be non-null.
    Each column `c` in `sums` adds `c_running`, which includes the current row, and the group's
    `c_total`. Each column `c` in `previous` adds `c_previous`, which is null in the first row.
    Pass `sliced=False` to skip range partitioning when `has_skewed_group` finds no skew.
    """
    rows = df
    window_spec = (
        f"PARTITION BY {_column_list_sql(by)} ORDER BY {_column_list_sql(order_by)}"
    )
    n_partitions = 1
    if sliced:
        partitioned_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
            *by, *order_by
        )
        # Checkpointing fixes the sampled range boundaries, so every later read sees the same partitions.
        helper_columns = (
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
            "0 AS _all",
        )
        rows = checkpoint(partitioned_df.selectExpr("*", *helper_columns))
        window_spec = f"PARTITION BY {_column_list_sql(['_slice', *by])} ORDER BY _row"
        n_partitions = rows.rdd.getNumPartitions()
    if n_partitions > 1:
        offsets_df = _compute_partition_offsets(rows, ["_all", *by], sums, previous)
        rows = null_safe_join(
            rows.repartitionById(n_partitions, "_slice"),
            broadcast(offsets_df),
            ["_slice", "_all", *by],
        )

    new_columns = {}
    for name, column in zip(sums, map(quoted, sums)):
        running = f"sum({column}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        total = f"sum({column}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        if n_partitions > 1:
            running = f"coalesce(_before.{column}, 0) + {running}"
            total = f"coalesce(_total.{column}, {total})"
        new_columns |= {f"{name}_running": running, f"{name}_total": total}
    for name, column in zip(previous, map(quoted, previous)):
        lagged = f"lag({column}) OVER ({window_spec})"
        if n_partitions > 1:
            lagged = (
                f"if(row_number() OVER ({window_spec}) = 1, _last.{column}, {lagged})"
            )
        new_columns[f"{name}_previous"] = lagged
    select_exprs = (f"{expr} AS {quoted(name)}" for name, expr in new_columns.items())
    return rows.selectExpr(*map(quoted, df.columns), *select_exprs)


def _compute_partition_offsets(
    sliced: DataFrame,
    group: Sequence[str],
    sums: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    """Compute the preceding sums, totals and lagged values of groups that span multiple partitions.

    Only the first and last group of a partition can cross its boundaries.
    """
    group_window = f"PARTITION BY {_column_list_sql(group)}"
    preceding_window = f"{group_window} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    def build_window_struct(
        columns: Sequence[str], agg_template: str, window: str
    ) -> Column:
        fields = (
            f"{agg_template.format(name)} OVER ({window}) AS {name}"
            for name in map(quoted, columns)
        )
        return F.expr(f"struct({', '.join(fields)})")

    return (
        sliced.groupBy("_slice", *group)
        .agg(
            build_window_struct(sums, "sum(sum({}))", preceding_window).alias(
                "_before"
            ),
            build_window_struct(sums, "sum(sum({}))", group_window).alias("_total"),
            build_window_struct(
                previous, "lag(max_by({}, _row))", f"{group_window} ORDER BY _slice"
            ).alias("_last"),
            F.expr(f"count(*) OVER ({group_window})").alias("_slices"),
        )
        .where("_slices > 1")
    )


def _column_list_sql(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))


def add_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending order of `order_by`."""
    numbered_df = scan_in_order(
        df.withColumn("_one", lit(1)), order_by, by, sums=["_one"]
    )
    return numbered_df.withColumnRenamed("_one_running", name).drop(
        "_one", "_one_total"
    )


def add_successive_differences(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `<column>_difference`, the absolute difference from the previous row in the group."""
    dtypes = dict(df.dtypes)
    differences = {}
    for name in columns:
        value = as_column(name).cast(
            "bigint" if dtypes[name] in _NARROW_INTEGER_TYPES else dtypes[name]
        )
        differences[f"{name}_difference"] = F.abs(value - as_column(f"{name}_previous"))
    lagged_df = scan_in_order(
        df, order_by, by, previous=columns, sliced=has_skewed_group(df, by)
    )
    return lagged_df.withColumns(differences).select(*df.columns, *differences)


def select_head_and_tail(
    df: DataFrame,
    order_by: Sequence[str],
    head: int = 6,
    tail: int = 6,
    also: Sequence[int] = (),
) -> DataFrame:
    """Return the first `head` rows, last `tail` rows and rows at the positions in `also`, with `sort_position`.

    Both ends use top-k selection, which avoids a full sort.
    """
    n_rows = df.count()
    head_limit = max([head, *also])

    def select_top_k(sort_columns: list, k: int) -> DataFrame:
        position = row_number().over(Window.orderBy(*sort_columns)).cast("bigint")
        return (
            df.orderBy(*sort_columns)
            .limit(k)
            .select(position.alias("sort_position"), "*")
        )

    position = col("sort_position")
    head_df = select_top_k([asc(name) for name in order_by], head_limit)
    tail_df = select_top_k([desc(name) for name in order_by], tail)
    head_filter = ((position <= head) | position.isin(*also)) & (
        position <= n_rows - tail
    )
    return head_df.where(head_filter).unionByName(
        tail_df.withColumn("sort_position", n_rows + 1 - position)
    )
