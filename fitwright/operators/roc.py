"""Exact ROC curves, AUC and optimal thresholds, for groups of any size.

Higher scores indicate the `positive` class, which is evaluated one-vs-rest and may be a literal or a column.
Rows with tied scores always fall on the same side of a threshold.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, lit

from fitwright.functions.columns import as_column
from fitwright.functions.numbers import finite
from fitwright.operators.metrics import select_best_rows
from fitwright.operators.ordering import has_skewed_group, scan_in_order

# The objective each criterion maximizes, as an exact integer. For Youden, sensitivity + specificity
# is scaled by both class sizes. The single-rate criteria use the other rate as a tiebreaker.
THRESHOLD_CRITERIA = {
    "youden": "cast(tp AS decimal(18)) * (tn + fp) + cast(tn AS decimal(18)) * (tp + fn)",
    "sensitivity": "cast(tp AS decimal(18)) * (tn + fp + 1) + tn",
    "specificity": "cast(tn AS decimal(18)) * (tp + fn + 1) + tp",
    "accuracy": "tp + tn",
}


def _cumulative_counts_by_score(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    positive: Any,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Compute class counts per distinct score and their running totals in ascending score order."""
    counts_df = (
        df.select(
            *by,
            (as_column(label) == positive).alias("_label"),
            finite(score).alias("score"),
        )
        .dropna(subset=["_label", "score"])
        .groupBy(*by, "score")
        .agg(expr("count_if(_label) AS pos"), expr("count_if(NOT _label) AS neg"))
        .withColumn("one", lit(1))
    )
    return scan_in_order(
        counts_df,
        ["score"],
        by,
        ["pos", "neg", "one"],
        previous,
        has_skewed_group(df, by),
    )


def compute_roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), positive: Any = True
) -> DataFrame:
    """Compute the ROC curve for each group that has both positive and negative rows.

    `curve_point` i classifies all but the i lowest distinct scores as positive. Each point has a
    `threshold` (the midpoint of the adjacent scores, null at both endpoints), `tp`, `fp`, `fn`, `tn`,
    `sensitivity`, `specificity`, `accuracy`, `is_corner` (true if no other point is at least as good
    on both rates) and `area` (the AUC contribution of the segment to the next point).
    """
    # Each score emits the point just below it, and the highest score also emits the point above it. A
    # point is a corner if the previous step gained specificity and the next step loses sensitivity.
    point_below_sql = """struct(one_running - 1 AS curve_point, score_previous / 2 + score / 2 AS threshold,
                      pos_running - pos AS fn, neg_running - neg AS tn,
                      pos > 0 AND coalesce(neg_previous > 0, true) AS is_corner,
                      pos * (neg_running - neg / 2) / pos_total / neg_total AS area)"""
    point_above_sql = """struct(one_total AS curve_point, double(NULL) AS threshold,
                      pos_total AS fn, neg_total AS tn, neg > 0 AS is_corner, 0D AS area)"""
    points_sql = f"if(one_running < one_total, array({point_below_sql}), array({point_below_sql}, {point_above_sql}))"
    return (
        _cumulative_counts_by_score(
            df, label, score, by, positive, previous=["score", "neg"]
        )
        .where("pos_total > 0 AND neg_total > 0")
        .select(*by, "pos_total", "neg_total", inline(expr(points_sql)))
        .select(
            *by,
            "curve_point",
            "threshold",
            expr("pos_total - fn AS tp"),
            expr("neg_total - tn AS fp"),
            "fn",
            "tn",
            expr("(pos_total - fn) / pos_total AS sensitivity"),
            expr("tn / neg_total AS specificity"),
            expr("(pos_total - fn + tn) / (pos_total + neg_total) AS accuracy"),
            "is_corner",
            "area",
        )
    )


def area_under(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `auc` from the output of `compute_roc_curve`."""
    return curve.groupBy(*by).agg(F.sum("area").alias("auc"))


def compute_roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), positive: Any = True
) -> DataFrame:
    """Compute `n_positive`, `n_negative` and `auc`, the probability that a positive ranks above a negative.

    Tied scores count as 0.5. The AUC is null unless both classes are present.
    """
    u_statistic_sql = "sum(pos * (neg_running - neg / 2))"
    return (
        _cumulative_counts_by_score(df, label, score, by, positive)
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(pos), 0) AS n_positive"),
            expr("coalesce(sum(neg), 0) AS n_negative"),
            expr(f"try_divide({u_statistic_sql}, double(sum(pos)) * sum(neg)) AS auc"),
        )
    )


def find_best_thresholds(
    curve: DataFrame, by: Sequence[str] = (), criteria: Sequence[str] = ("youden",)
) -> DataFrame:
    """Find each curve's best interior point for each of the requested `THRESHOLD_CRITERIA`.

    Ties go to the lowest threshold. Returns `by`, `criterion`, `threshold`, `tp`, `fp`, `fn` and `tn`.
    """
    objectives = [expr(THRESHOLD_CRITERIA[name]).alias(name) for name in criteria]
    id_columns = [*by, "threshold", "tp", "fp", "fn", "tn"]
    candidates_df = curve.where("threshold IS NOT NULL").unpivot(
        id_columns, objectives, "criterion", "_merit"
    )
    return select_best_rows(
        candidates_df, "_merit", "threshold", by=[*by, "criterion"]
    ).drop("_merit")
