"""Test preprocessing steps on small tables with edge-case rows."""

import math

import pytest

from fitwright.operators.prepare.discretize import Bins, discretize, label_by_quantile
from fitwright.operators.prepare.encode import Codes, levels
from fitwright.operators.prepare.impute import (
    FillNumbers,
    FillText,
    impute_mean_or_median,
    impute_median,
    impute_mode,
)
from fitwright.operators.prepare.recipe import Recipe
from fitwright.operators.prepare.scale import Scale, scale_max_abs, scale_standard
from fitwright.operators.prepare.winsorize import Clamp, choose_clamp_limits, winsorize
from fitwright.sources.tables import small_table
from tests.helpers import rows


def min_max(df):
    return Scale.min_max(df, ["x"]).apply(df)


NUMERIC_CASES = {
    "median": (
        lambda df: impute_median(df, ["x"]),
        [1, None, math.nan, 2, -math.inf],
        [1, 1.5, 1.5, 2, 1.5],
    ),
    "median of nothing": (
        lambda df: impute_median(df, ["x"]),
        [None, math.nan],
        [None, None],
    ),
    "mean if normal": (
        lambda df: impute_mean_or_median(df, ["x"], "id")[0],
        [1, 2, 6, None],
        [1, 2, 6, 3],
    ),
    "median if not": (
        lambda df: impute_mean_or_median(df, ["x"], "id")[0],
        [1, 1, 7, None],
        [1, 1, 7, 1],
    ),
    "clamp": (
        lambda df: winsorize(df, {"x": (0.25, 0.875)}),
        [0, 1, None, 2, 3, 9],
        [1, 1, None, 2, 3, 6],
    ),
    "min-max": (min_max, [2, 4, None, 10], [0, 0.25, None, 1]),
    "min-max of a zero sum": (min_max, [-3, 1, 2], [-3, 1, 2]),
    "min-max of a constant": (min_max, [5, 5], [None, None]),
    "unit range of a constant": (
        lambda df: Scale.unit_range(df, ["x"]).apply(df),
        [5, 5],
        [0, 0],
    ),
    "z-score": (lambda df: scale_standard(df, ["x"], "zscore"), [2, 4, 6], [-1, 0, 1]),
    "robust": (
        lambda df: scale_standard(df, ["x"]),
        [1, 2, 3, 4, 100],
        [-1, -0.5, 0, 0.5, 48.5],
    ),
    "robust without spread": (
        lambda df: scale_standard(df, ["x"]),
        [1, 2, 2, 2, 9],
        [1, 2, 2, 2, 9],
    ),
    "right-closed bins": (
        lambda df: discretize(df, {"x": 3}),
        [1, 2, 3, 4, None],
        [1, 1, 2, 3, None],
    ),
    "tied cuts merge": (
        lambda df: discretize(df, {"x": 5}),
        [0, 0, 0, 7, 7, 9],
        [1, 1, 1, 1, 1, 2],
    ),
    "equal width": (
        lambda df: discretize(df, {"x": 5}, "width"),
        [0, 2, 3, 10],
        [1, 1, 2, 5],
    ),
    "label": (
        lambda df: label_by_quantile(df, "x", "x", "<=", 0.5),
        [1, 2, 3, math.nan],
        [True, True, False, None],
    ),
}


@pytest.mark.parametrize("name", NUMERIC_CASES)
def test_numeric_step(spark, name):
    step, values, expected = NUMERIC_CASES[name]
    assert [
        x
        for _, x in rows(
            step(small_table(spark, enumerate(values), "id int, x double"))
        )
    ] == expected


def test_impute_mode_ignores_placeholders_and_breaks_ties_by_sort_order(spark):
    df = small_table(spark, enumerate(["-", "-", "b", "B", None]), "id int, x string")
    assert [x for _, x in rows(impute_mode(df, ["x"], ["-"]))] == [
        "B",
        "B",
        "b",
        "B",
        "B",
    ]


def test_levels_are_in_code_point_order(spark, any_group_size):
    texts = ["", " a", "B", "a", "a ", "é", "￮", "🏠"]
    df = small_table(
        spark, [[text] for text in [None, *reversed(texts), *texts]], "x string"
    )
    assert rows(levels(df, ["x"]).select("code", "level")) == list(enumerate(texts, 1))


def test_clamp_falls_back_to_tightest_limits_when_outliers_remain(spark):
    df = spark.range(100).selectExpr(
        "if(id < 97, id, 999) AS few", "if(id < 85, id, 999) AS many"
    )
    _, choices = choose_clamp_limits(df, df.columns)
    assert [(c.lower_p, c.upper_p, c.is_clean) for c in choices.values()] == [
        (0, 0.95, True),
        (0, 0.925, False),
    ]


def test_vectors_are_scaled_per_position_and_group(spark):
    vectors = [("a", [-4, 0], [2]), ("a", [2, 0], [1]), ("b", [5], [3, 6])]
    df = small_table(spark, vectors, "kind string, x array<double>, y array<double>")
    expected = [("a", [-1, 0], [1]), ("a", [0.5, 0], [0.5]), ("b", [1], [1, 1])]
    assert rows(scale_max_abs(df, ["x", "y"], ["kind"])) == expected
    assert rows(scale_max_abs(df.where("kind = 'a'"), ["x", "y"])) == expected[:2]


def test_reloaded_recipe_transforms_new_rows_identically(spark, tmp_path):
    recipe = Recipe(
        [
            FillNumbers({"x": 0.1 + 0.2, "y": None}),
            Clamp({"x": (0.0, 2.0)}),
            Scale({"x": (0.0, 3.0)}),
            Bins({"y": [1.5]}),
            FillText({"name": "it's"}, ["-"]),
            Codes.given(spark, {"name": ["z", "it's"]}),
        ]
    )
    recipe.save(spark, str(tmp_path))
    new_df = small_table(
        spark,
        [(None, 1.5, "-"), (9, None, "unseen")],
        "x double, y double, name string",
    )
    expected = [((0.1 + 0.2) / 3, 1, 2), (2 / 3, None, None)]
    assert (
        rows(Recipe.load(spark, str(tmp_path)).apply(new_df))
        == rows(recipe.apply(new_df))
        == expected
    )
