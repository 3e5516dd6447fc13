"""Feature ranking by the Gini gain of each feature's best single split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, expr, inline, lit, struct

from fitwright.functions.columns import as_column, double
from fitwright.operators.frames import coerce_numeric
from fitwright.operators.ordering import scan_in_order
from fitwright.sources.tables import small_table


def rank_splits(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str] = (),
    categories: Sequence[str] = (),
) -> DataFrame:
    """Return each `feature` with its row count `n`, best Gini `gain`, numeric `threshold` and `gain_rank`.

    Cumulative class counts are ordered by value for numeric features and by each level's positive
    rate for categorical features. There is no limit on feature cardinality.
    """

    def build_feature_struct(name: str):
        numeric_value = as_column(name) if name in numeric_cols else double(None)
        level = lit(None) if name in numeric_cols else as_column(name)
        return struct(
            lit(name).alias("feature"),
            numeric_value.alias("number"),
            level.cast("string").alias("level"),
        )

    features = [*numeric_cols, *categories]
    counts_df = (
        coerce_numeric(df, numeric_cols)
        .select(
            as_column(label_col).alias("_label"),
            inline(array(*map(build_feature_struct, features))),
        )
        .where("_label IS NOT NULL AND (number IS NOT NULL OR level IS NOT NULL)")
        .groupBy("feature", "number", "level")
        .agg(count("*").alias("n"), count_if("_label").alias("pos"))
        .withColumn("at", expr("coalesce(number, pos / n)"))
    )
    imbalance_sql = (
        "double(pos_running - pos) * n_total - double(n_running - n) * pos_total"
    )
    size_product_sql = "double(n_running - n) * (n_total - n_running + n)"
    best_splits_df = (
        scan_in_order(
            counts_df,
            ["at", "level"],
            ["feature"],
            sums=["n", "pos"],
            previous=["number"],
        )
        .withColumn(
            "gain",
            expr(
                f"coalesce(try_divide(2 * pow({imbalance_sql}, 2), {size_product_sql} * n_total), 0)"
            ),
        )
        .withColumn("threshold", expr("number_previous / 2 + number / 2"))
        .groupBy("feature", "n_total")
        .agg(
            expr(
                "min_by(struct(gain, threshold), struct(-gain, threshold IS NULL, threshold))"
            )
        )
    )
    split_stats = dict.fromkeys(features, (0, 0.0, None))
    split_stats |= {
        feature: (n, *split) for feature, n, split in best_splits_df.collect()
    }
    ranked_features = sorted(features, key=lambda name: (-split_stats[name][1], name))
    return small_table(
        df.sparkSession,
        [
            (name, *split_stats[name], rank)
            for rank, name in enumerate(ranked_features, 1)
        ],
        "feature string, n bigint, gain double, threshold double, gain_rank int",
    )
