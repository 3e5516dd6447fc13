"""P-values that Spark has no built-in function for: the F-test, t-test and Shapiro-Wilk test."""

import math
from statistics import NormalDist

import numpy as np
from numpy.polynomial.polynomial import polyval

# Beyond this many degrees of freedom the tail probabilities have converged, but log-gamma loses precision.
_MAX_DEGREES_OF_FREEDOM = 10**8

# Polynomial coefficients, constant term first, from Royston (1995), "Remark AS R94".
_LAST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_LAST_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_SAMPLE_GAMMA = (-2.273, 0.459)
_SMALL_SAMPLE_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_SAMPLE_LOG_SD = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_SAMPLE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_SAMPLE_LOG_SD = (-0.4803, -0.082676, 0.0030302)


def f_test_p_value(statistic: float, model_dof: int, residual_dof: int) -> float:
    """Return the upper-tail p-value of an F statistic."""
    residual_dof = min(residual_dof, _MAX_DEGREES_OF_FREEDOM)
    odds = model_dof * statistic / residual_dof
    if odds <= 0:
        return 1.0
    a, b = residual_dof / 2, model_dof / 2
    if 1 / (1 + odds) < (a + 1) / (a + b + 2):
        return _incomplete_beta(a, b, odds)
    return 1 - _incomplete_beta(b, a, 1 / odds)


def t_test_p_value(statistic: float, dof: int) -> float:
    """Return the two-sided p-value of a t statistic."""
    return f_test_p_value(statistic * statistic, 1, dof)


def _incomplete_beta(a: float, b: float, odds: float, depth: int = 1000) -> float:
    """Evaluate I_x(a, b) at x = 1 / (1 + odds) using continued fraction 8.17.22 of the NIST DLMF."""
    x = 1 / (1 + odds)
    fraction = 1.0
    for m in range(depth, -1, -1):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = 1 + odd_term / (1 + even_term / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(-a * math.log1p(odds) - b * math.log1p(1 / odds) - log_beta) / (
        a * fraction
    )


def shapiro_wilk(values: np.ndarray) -> tuple[float | None, float | None]:
    """Return W and its p-value for 3 to 5,000 values. Both are None for fewer values or a constant sample."""
    n = len(values)
    sorted_values = np.sort(values)
    if n < 3 or sorted_values[0] == sorted_values[-1]:
        return None, None
    scaled = (sorted_values - sorted_values[n // 2]) / (
        sorted_values[-1] - sorted_values[0]
    )
    scaled -= scaled.mean()
    w = min(1.0, float((_shapiro_weights(n) @ scaled) ** 2 / (scaled @ scaled)))
    return w, _shapiro_p_value(w, n)


def _shapiro_weights(n: int) -> np.ndarray:
    if n == 3:
        return np.array([-1.0, 0.0, 1.0]) / math.sqrt(2)
    normal_quantile = NormalDist().inv_cdf
    scores = np.array(
        [normal_quantile((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    corrections = (
        (_SECOND_LAST_WEIGHT_COEFFS, _LAST_WEIGHT_COEFFS)
        if n > 5
        else (_LAST_WEIGHT_COEFFS,)
    )
    n_outer = len(corrections)
    outer = scores[-n_outer:] / np.linalg.norm(scores) + [
        polyval(n**-0.5, c) for c in corrections
    ]
    inner = scores[n_outer:-n_outer]
    inner = inner * math.sqrt((1 - 2 * outer @ outer) / (inner @ inner))
    return np.concatenate([-outer[::-1], inner, outer])


def _shapiro_p_value(w: float, n: int) -> float:
    if w == 1:
        return 1.0
    if n == 3:
        return max(0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.pi / 3))
    score = math.log1p(-w)
    if n <= 11:
        score = -math.log(polyval(n, _SMALL_SAMPLE_GAMMA) - score)
        mean = polyval(n, _SMALL_SAMPLE_MEAN)
        log_sd = polyval(n, _SMALL_SAMPLE_LOG_SD)
    else:
        log_n = math.log(n)
        mean = polyval(log_n, _LARGE_SAMPLE_MEAN)
        log_sd = polyval(log_n, _LARGE_SAMPLE_LOG_SD)
    return math.erfc((score - mean) / math.exp(log_sd) / math.sqrt(2)) / 2
