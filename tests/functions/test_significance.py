"""Test p-values against closed-form solutions and published reference values."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitwright.functions.significance import (
    f_test_p_value,
    shapiro_wilk,
    t_test_p_value,
)


@given(st.floats(-1e4, 1e4))
def test_t_test_matches_closed_form_for_one_and_two_degrees_of_freedom(t):
    assert t_test_p_value(t, 1) == pytest.approx(1 - 2 * math.atan(abs(t)) / math.pi)
    assert t_test_p_value(t, 2) == pytest.approx(1 - abs(t) / math.sqrt(2 + t * t))


@pytest.mark.parametrize(
    ("t", "freedom"),
    [(2.570582, 5), (2.042272, 30), (1.962339, 1000), (1.959964, 10**12)],
)
def test_t_test_critical_values(t, freedom):
    assert t_test_p_value(t, freedom) == pytest.approx(0.05, rel=1e-5)


@given(st.floats(0, 50), st.integers(1, 10**6))
def test_f_test_matches_closed_form_for_two_predictors(statistic, dof):
    assert f_test_p_value(statistic, 2, dof) == pytest.approx(
        (1 + 2 * statistic / dof) ** (-dof / 2)
    )


def test_shapiro_wilk_matches_original_paper_example():
    w, p_value = shapiro_wilk(
        np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236.0])
    )
    assert (w, p_value) == pytest.approx((0.78881, 0.006704), rel=1e-4)


def test_shapiro_wilk_matches_royston_example():
    values = [
        0.139,
        0.157,
        0.175,
        0.256,
        0.344,
        0.413,
        0.503,
        0.577,
        0.614,
        0.655,
        0.954,
        1.392,
        1.557,
    ]
    values += [
        1.648,
        1.690,
        1.994,
        2.174,
        2.206,
        3.245,
        3.510,
        3.571,
        4.354,
        4.980,
        6.084,
        8.351,
    ]
    assert shapiro_wilk(np.array(values)) == pytest.approx(
        (0.83467, 0.000914), rel=1e-3
    )


@pytest.mark.parametrize("size", [3, 4, 5, 6, 11, 12, 200])
def test_shapiro_wilk_false_positive_rate_is_five_percent(size):
    samples = np.random.default_rng(size).normal(size=(3000, size))
    assert np.mean(
        [shapiro_wilk(sample)[1] < 0.05 for sample in samples]
    ) == pytest.approx(0.05, abs=0.015)


@pytest.mark.parametrize("values", [[], [1, 2], [4, 4, 4, 4]])
def test_shapiro_wilk_is_undefined_for_too_few_or_constant_values(values):
    assert shapiro_wilk(np.array(values, float)) == (None, None)
