"""Tests for classification, regression and ROC metrics, using cases that can be checked by hand."""

import numpy as np
import pandas as pd
import pytest

from fitwright.operators.metrics import (
    accuracy,
    select_best_rows,
    binary_metrics,
    confusion_counts,
    half_mse,
    mean_class_accuracy,
    compute_regression_metrics,
)
from fitwright.operators.roc import (
    area_under,
    find_best_thresholds,
    compute_roc_auc,
    compute_roc_curve,
)
from fitwright.sources.tables import small_table
from tests.brute_force import youden_threshold
from tests.helpers import to_indexed_pandas, rows, to_spark_df


@pytest.mark.parametrize(
    ("counts", "scores"),
    [
        ((5, 0, 2, 34), (0.9512, 1.0, 0.7143, 0.8333)),
        ((461, 65, 81, 1557), (0.9325, 0.8764, 0.8506, 0.8633)),
        ((128, 74, 75, 400), (0.7799, 0.6337, 0.6305, 0.6321)),
        ((15, 7, 7, 11), (0.65, 0.6818, 0.6818, 0.6818)),
        ((128, 64, 78, 143), (0.6562, 0.6667, 0.6214, 0.6432)),
        ((98, 49, 80, 450), (0.8095, 0.6667, 0.5506, 0.6031)),
        ((266, 92, 31, 1610), (0.9385, 0.743, 0.8956, 0.8122)),
        ((0, 1, 1, 2), (0.5, 0, 0, None)),
        ((0, 0, 0, 3), (1, None, None, None)),
    ],
)
def test_binary_metrics(spark, counts, scores):
    pairs = np.repeat(
        [("yes", "yes"), ("no", "yes"), ("yes", "no"), ("no", "no")], counts, axis=0
    )
    df = small_table(spark, pairs.tolist(), "actual string, predicted string")
    metrics_df = binary_metrics(df, "actual", "predicted", positive="yes")
    assert rows(metrics_df) == [pytest.approx((*counts, *scores), abs=5e-5)]


def test_absent_class_stays_in_confusion_matrix_and_increases_mean_accuracy(spark):
    df = small_table(spark, [(0, 0), (0, 1), (1, 1), (1, 1)], "a int, p int")
    assert [n for *_, n in rows(confusion_counts(df, "a", "p", range(3)))] == [
        1,
        1,
        0,
        0,
        2,
        0,
        0,
        0,
        0,
    ]
    assert tuple(
        df.agg(accuracy("a", "p"), mean_class_accuracy("a", "p", 3)).first()
    ) == (0.75, (3 + 3 + 4) / 12)


def test_half_mse_sums_over_outputs_and_halves_the_mean(spark):
    df = small_table(
        spark,
        [([1, 0], [0.5, 0.5]), ([0, 1], [0, 0])],
        "t array<double>, o array<double>",
    )
    assert df.agg(half_mse("t", "o")).first()[0] == 1.5 / 4


def test_r_squared_uses_training_mean_as_baseline(spark):
    df = small_table(spark, [(4, 5), (6, 5)], "actual double, predicted double")
    assert rows(
        compute_regression_metrics(df, "actual", "predicted", train_mean=3)
    ) == [(2, 2, 10, 0.8, 1, 0.2)]


def test_select_best_rows_breaks_ties_by_first_run_and_ignores_nulls(spark):
    runs_df = small_table(
        spark, [(3, 0.9), (2, 0.9), (1, None), (4, 0.1)], "run int, score double"
    )
    assert rows(select_best_rows(runs_df, "score", "run")) == [(2, 0.9)]
    assert rows(select_best_rows(runs_df, "score", "run", maximize=False)) == [(4, 0.1)]
    assert rows(select_best_rows(runs_df.limit(0), "score", "run")) == []


def test_roc_curve_matches_brute_force(spark, any_group_size):
    rng = np.random.default_rng(7)
    actual = rng.random(400) < 0.3
    scores = (rng.normal(size=400) + actual).round(1)
    df = to_spark_df(spark, pd.DataFrame({"actual": actual, "score": scores}))
    curve_df = compute_roc_curve(df, "actual", "score")
    curve_pdf = to_indexed_pandas(curve_df, "curve_point")

    predicted_positive = scores >= np.append(np.unique(scores), np.inf)[:, None]
    sensitivity = predicted_positive[:, actual].mean(axis=1)
    specificity = (~predicted_positive[:, ~actual]).mean(axis=1)
    weakly_dominated_by = (sensitivity >= sensitivity[:, None]) & (
        specificity >= specificity[:, None]
    )
    assert curve_pdf.sensitivity.tolist() == sensitivity.tolist()
    assert curve_pdf.specificity.tolist() == specificity.tolist()
    assert (
        curve_pdf.is_corner.tolist() == (weakly_dominated_by.sum(axis=1) == 1).tolist()
    )
    assert find_best_thresholds(curve_df).first().threshold == youden_threshold(
        scores, actual
    )
    for sort_cols in (["sensitivity", "specificity"], ["specificity", "sensitivity"]):
        expected = curve_pdf.dropna().sort_values(sort_cols).threshold.iloc[-1]
        assert (
            find_best_thresholds(curve_df, criteria=sort_cols[:1]).first().threshold
            == expected
        )

    expected_auc = (np.sign(scores[actual, None] - scores[~actual]).mean() + 1) / 2
    assert rows(compute_roc_auc(df, "actual", "score")) == [
        (actual.sum(), (~actual).sum(), pytest.approx(expected_auc))
    ]
    assert area_under(curve_df).first().auc == pytest.approx(expected_auc)


def test_roc_accepts_any_label_as_positive_class(spark):
    df = small_table(
        spark,
        [("no", 1), ("maybe", 2), ("yes", 2), ("yes", 3)],
        "answer string, score int",
    )
    assert rows(compute_roc_auc(df, "answer", "score", positive="yes")) == [
        (2, 2, 0.875)
    ]
    assert rows(
        area_under(compute_roc_curve(df, "answer", "score", positive="no"))
    ) == [(0,)]


def test_single_class_gives_empty_roc_curve_and_null_auc(spark):
    df = spark.range(5).selectExpr("true AS actual", "id AS score")
    assert rows(compute_roc_curve(df, "actual", "score")) == []
    assert rows(compute_roc_auc(df, "actual", "score")) == [(5, 0, None)]
