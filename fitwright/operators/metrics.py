"""Classification and regression metrics, each computed in one aggregation and optionally per group."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)

from fitwright.functions.columns import ColumnOrName, as_column, double


def confusion_counts(
    df: DataFrame,
    actual: str,
    predicted: str,
    labels: Sequence[Any],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the count `n` for every (`actual`, `predicted`) pair of `labels`, including zero counts."""
    labels_array = lit(list(labels))
    has_known_labels = col("actual").isin(*labels) & col("predicted").isin(*labels)
    count_entry = when(has_known_labels, struct(struct("actual", "predicted"), "count"))
    return (
        df.groupBy(
            *by,
            as_column(actual).alias("actual"),
            as_column(predicted).alias("predicted")
        )
        .count()
        .groupBy(*by)
        .agg(map_from_entries(collect_list(count_entry)).alias("counts"))
        .withColumn("actual", explode(labels_array))
        .withColumn("predicted", explode(labels_array))
        .withColumn("n", expr("coalesce(counts[struct(actual, predicted)], 0)"))
        .drop("counts")
    )


def with_binary_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 from `tp`, `fp`, `fn` and `tn`; null where undefined."""
    return counts_df.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "if(tp > 0, 2 * tp / (2 * tp + fp + fn), NULL) AS f1",
    )


def binary_metrics(
    df: DataFrame,
    actual: str,
    predicted: str,
    by: Sequence[str] = (),
    positive: Any = True,
) -> DataFrame:
    """Compute the confusion counts, accuracy, precision, recall and F1 for the positive class."""
    is_positive = as_column(actual) == positive
    predicted_positive = as_column(predicted) == positive
    counts_df = df.groupBy(*by).agg(
        count_if(is_positive & predicted_positive).alias("tp"),
        count_if(~is_positive & predicted_positive).alias("fp"),
        count_if(is_positive & ~predicted_positive).alias("fn"),
        count_if(~is_positive & ~predicted_positive).alias("tn"),
    )
    return with_binary_metrics(counts_df)


def accuracy(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Return an aggregate for the fraction of rows predicted correctly."""
    return avg(as_column(actual).eqNullSafe(as_column(predicted)).cast("int"))


def mean_class_accuracy(
    actual: ColumnOrName, predicted: ColumnOrName, n_classes: int
) -> Column:
    """Return an aggregate for one-vs-rest accuracy, (TP + TN) / n, averaged over all declared classes.

    A misclassified row counts against exactly two classes, so with more than two classes this is
    higher than plain accuracy, and a class that never occurs raises it further.
    """
    return 1 - 2 * (1 - accuracy(actual, predicted)) / n_classes


def half_mse(targets: ColumnOrName, outputs: ColumnOrName) -> Column:
    """Return an aggregate for half the squared error, summed over vector elements and averaged over rows."""
    errors = zip_with(targets, outputs, lambda target, output: target - output)
    return avg(aggregate(errors, lit(0.0), lambda acc, error: acc + error * error)) / 2


def compute_regression_metrics(
    test_df: DataFrame,
    actual: str,
    predicted: str,
    train_mean: float | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_test`, `rss`, `tss`, `r_squared`, `rmse` and `relative_rmse` on held-out rows.

    TSS is computed around the training mean, which is the baseline prediction without a model.
    """
    y_true = as_column(actual)
    y_pred = as_column(predicted)
    error = y_true - y_pred
    deviation = y_true - double(train_mean)
    rss = F.sum(error * error)
    tss = F.sum(when(y_pred.isNotNull(), deviation * deviation))
    rmse = sqrt(avg(error * error))
    return test_df.groupBy(*by).agg(
        count("*").alias("n_test"),
        rss.alias("rss"),
        tss.alias("tss"),
        (1 - try_divide(rss, tss)).alias("r_squared"),
        rmse.alias("rmse"),
        try_divide(rmse, avg(y_true)).alias("relative_rmse"),
    )


def select_best_rows(
    df: DataFrame,
    metric: str,
    tiebreaker: str,
    maximize: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the best non-null metric per group, breaking ties by the smallest `tiebreaker`."""
    score = as_column(metric)
    row_struct = struct(*(as_column(name) for name in df.columns if name not in by))
    best_row = min_by(
        row_struct, struct(-score if maximize else score, as_column(tiebreaker))
    ).alias("_best")
    best_df = df.where(score.isNotNull()).groupBy(*by).agg(best_row)
    return best_df.where("_best IS NOT NULL").select(*by, "_best.*")
