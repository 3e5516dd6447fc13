"""Tests for linear models on degenerate inputs, such as perfect fits and collinear predictors."""

import math

import pytest

from fitwright.models.linear import (
    LinearModel,
    fit_lines,
    variance_inflation_factors,
    select_backward,
)
from fitwright.operators.moments import Moments
from fitwright.sources.tables import small_table
from tests.helpers import rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(60).selectExpr(
        "double(id) AS a",
        "sin(id) AS b",
        "a + 0.1 * b AS both",
        "0.1D AS same",
        "cos(7 * id) AS other",
        "3 + 2 * a - b AS exact",
        "exact + sin(id * id) AS noisy",
    )


@pytest.fixture(scope="module")
def moments(table):
    return Moments.of(table, table.columns)


def test_perfect_fit_has_zero_error_and_null_test_statistics(moments):
    model = LinearModel.from_moments(moments, "exact", ["a", "b"])
    assert [model.intercept, *model.slopes] == pytest.approx([3, 2, -1])
    assert model.summary() == (1, 1, 0, None, None)
    assert {term.t_value for term in model.coefficients()} == {None}


@pytest.mark.parametrize("redundant", ["both", "same"])
def test_collinear_predictor_gives_null_coefficients_but_valid_predictions(
    table, moments, redundant
):
    model = LinearModel.from_moments(moments, "exact", ["a", "b", redundant])
    assert not model.is_unique
    assert {term.estimate for term in model.coefficients()} == {None}
    assert (
        model.diagnose(table)
        .where("fitted IS NOT NULL OR leverage IS NOT NULL")
        .isEmpty()
    )
    assert (
        table.withColumn("predicted", model.prediction())
        .where("abs(predicted - exact) < 1e-8")
        .count()
        == 60
    )


def test_vif_is_infinite_only_for_collinear_predictors(moments):
    vifs = variance_inflation_factors(moments, ["a", "b", "both", "same", "other"])
    assert [name for name, vif in vifs.items() if vif < math.inf] == ["other"]


def test_backward_selection_drops_later_predictor_first_on_ties(moments):
    model, dropped = select_backward(
        moments, "noisy", ["a", "b", "both", "same", "other"]
    )
    assert list(dropped.items()) == [
        ("same", "collinear"),
        ("both", "collinear"),
        ("other", "insignificant"),
    ]
    assert model.predictors == ("a", "b")


def test_partial_moments_merge_to_full_moments_after_round_trip(spark, table, moments):
    partial_moments = [
        Moments.of(table.where(predicate), table.columns)
        for predicate in ("a < 0", "a < 13", "a >= 13")
    ]
    empty, first, second = (
        Moments.from_table(partial.to_table(spark)) for partial in partial_moments
    )
    assert (empty + first + second).scatter == pytest.approx(moments.scatter)


def test_save_and_load_preserves_coefficients(spark, moments, tmp_path):
    model = LinearModel.from_moments(moments, "noisy", ["a", "b"])
    model.save(spark, f"{tmp_path}/model")
    assert (
        LinearModel.load(spark, f"{tmp_path}/model").coefficients()
        == model.coefficients()
    )


def test_standardised_residual_is_null_when_leverage_is_one(spark):
    df = small_table(spark, [(0, 1), (0, 2), (0, 3), (1, 9)], "x double, y double")
    diagnostics_df = (
        LinearModel.fit(df, "y", ["x"])
        .diagnose(df)
        .select("y", "leverage", "std_residual")
    )
    assert rows(diagnostics_df)[-1] == (9, pytest.approx(1), None)


def test_fit_lines_requires_three_rows_and_non_constant_predictor(spark):
    points = [("flat", x, 0.1) for x in range(3)] + [
        ("upright", 0.1, y) for y in range(3)
    ]
    points += [("short", 0, 0), ("short", 1, 1), ("short", None, 2)]
    lines_df = fit_lines(
        small_table(spark, points, "name string, x double, y double"),
        "y",
        "x",
        ["name"],
    )
    assert rows(lines_df) == [
        ("flat", 3, pytest.approx(0.1), 0, None),
        ("short", 2, None, None, None),
        ("upright", 3, None, None, None),
    ]
