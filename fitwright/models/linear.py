"""Ordinary least squares (OLS) regression with an intercept.

A single pass computes the `Moments` of the target and all candidate predictors. Any number of
models, significance tests, variance inflation factors and backward selection are derived from
them without rescanning the data. Predictions and diagnostics are plain column expressions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regr_slope,
    sqrt,
    try_divide,
    when,
)

from fitwright.functions.columns import as_column, double, sum_columns
from fitwright.functions.significance import f_test_p_value, t_test_p_value
from fitwright.functions.vectors import weighted_sum
from fitwright.operators.correlation import pearson_correlation
from fitwright.operators.frames import complete_numeric
from fitwright.operators.moments import Moments
from fitwright.operators.normality import MIN_P_VALUE
from fitwright.operators.prepare.discretize import discretize
from fitwright.operators.quantiles import compute_quantiles
from fitwright.sources.parameters import load_parameters, save_parameters
from fitwright.sources.tables import small_table

# A fraction of variance below this is treated as rounding error, implying exact linear dependence.
_EPSILON = 1e-12


class Coefficient(NamedTuple):
    """A coefficient estimate with its classical standard error and two-sided t-test."""

    term: str
    estimate: float | None = None
    std_error: float | None = None
    t_value: float | None = None
    p_value: float | None = None


class FitSummary(NamedTuple):
    """Goodness-of-fit statistics on the training data. Undefined statistics are None."""

    r_squared: float | None = None
    adjusted_r_squared: float | None = None
    residual_se: float | None = None
    f_statistic: float | None = None
    f_p_value: float | None = None


@dataclass(frozen=True)
class LinearModel:
    """A fitted OLS model. If `is_unique` is false, the slopes are one of many possible solutions.

    `whitening` maps centred predictors to uncorrelated ones whose squares sum to 1 over the
    training rows, so `whitening @ whitening.T` inverts the predictors' scatter matrix.
    """

    target: str
    predictors: tuple[str, ...]
    n: int
    target_mean: float | None
    means: np.ndarray
    slopes: np.ndarray
    whitening: np.ndarray
    rss: float
    tss: float

    @classmethod
    def fit(cls, df: DataFrame, target: str, predictors: Sequence[str]) -> Self:
        """Fit the model on rows where the target and all predictors are finite."""
        return cls.from_moments(
            Moments.of(df, [*predictors, target]), target, predictors
        )

    @classmethod
    def from_moments(
        cls, moments: Moments, target: str, predictors: Sequence[str]
    ) -> Self:
        """Fit the model from precomputed moments, which may cover additional columns."""
        selected = moments.select([*predictors, target])
        scatter = selected.scatter[:-1, :-1]
        cross_products = selected.scatter[:-1, -1]
        tss = selected.scatter[-1, -1]
        scale = np.sqrt(scatter.diagonal())
        scale[scale == 0] = 1
        eigenvalues, eigenvectors = np.linalg.eigh(scatter / np.outer(scale, scale))
        is_nonzero = eigenvalues > _EPSILON
        # Match the memory layout of a loaded model, so both sum floating-point products in the same order.
        whitening = np.ascontiguousarray(
            eigenvectors[:, is_nonzero]
            / np.sqrt(eigenvalues[is_nonzero])
            / scale[:, np.newaxis]
        )
        effects = cross_products @ whitening
        rss = tss - effects @ effects
        return cls(
            target=target,
            predictors=tuple(predictors),
            n=selected.n,
            target_mean=float(selected.mean[-1]) if selected.n else None,
            means=selected.mean[:-1],
            slopes=whitening @ effects,
            whitening=whitening,
            rss=float(rss) if rss > _EPSILON * tss else 0.0,
            tss=float(tss),
        )

    @property
    def is_unique(self) -> bool:
        """False if there are no training rows, or if a predictor is constant or perfectly collinear."""
        return self.n > 0 and self.whitening.shape[1] == len(self.predictors)

    @property
    def intercept(self) -> float | None:
        """The predicted value when all predictors are 0."""
        return float(self.target_mean - self.means @ self.slopes) if self.n else None

    @property
    def freedom(self) -> int:
        """The residual degrees of freedom."""
        return self.n - len(self.predictors) - 1

    def summary(self) -> FitSummary:
        """Return R-squared, the residual standard error and the F-test."""
        if not self.is_unique:
            return FitSummary()
        r_squared = 1 - self.rss / self.tss if self.tss else None
        if self.freedom < 1:
            return FitSummary(r_squared)
        variance = self.rss / self.freedom
        n_predictors = len(self.predictors)
        adjusted_r_squared = (
            1 - variance * (self.n - 1) / self.tss if self.tss else None
        )
        if not (variance and n_predictors):
            return FitSummary(r_squared, adjusted_r_squared, math.sqrt(variance))
        f_statistic = (self.tss - self.rss) / n_predictors / variance
        p_value = f_test_p_value(f_statistic, n_predictors, self.freedom)
        return FitSummary(
            r_squared, adjusted_r_squared, math.sqrt(variance), f_statistic, p_value
        )

    def coefficients(self) -> list[Coefficient]:
        """Return the intercept, then each predictor. Only `term` is set if standard errors are undefined."""
        terms = ("intercept", *self.predictors)
        residual_se = self.summary().residual_se
        if residual_se is None:
            return [Coefficient(term) for term in terms]
        origin_leverage = 1 / self.n + ((self.means @ self.whitening) ** 2).sum()
        std_errors = residual_se * np.sqrt(
            [origin_leverage, *(self.whitening**2).sum(axis=1)]
        )
        coefficients = []
        for term, estimate, std_error in zip(
            terms, [self.intercept, *self.slopes], std_errors
        ):
            t_value = float(estimate / std_error) if std_error else None
            p_value = None if t_value is None else t_test_p_value(t_value, self.freedom)
            coefficients.append(
                Coefficient(term, float(estimate), float(std_error), t_value, p_value)
            )
        return coefficients

    def prediction(self, only_if_unique: bool = False) -> Column:
        """Return a column expression for the fitted value, which is null if any predictor is missing."""
        baseline = self.target_mean if self.is_unique or not only_if_unique else None
        return double(baseline) + weighted_sum(self.predictors, self.slopes, self.means)

    def diagnose(self, train_df: DataFrame) -> DataFrame:
        """Add the diagnostics used in standard residual plots to the training rows.

        Adds `fitted`, `residual`, `leverage`, `std_residual`, `root_std_residual` and
        `cooks_distance`. Each is null where undefined, and all are null if the fit is not unique.
        """
        components = (
            weighted_sum(self.predictors, weights, self.means)
            for weights in self.whitening.T
        )
        base_leverage = double(1 / self.n if self.is_unique else None)
        fitted = self.prediction(only_if_unique=True)
        leverage = col("leverage")
        std_residual = col("std_residual")
        one_minus_leverage = when(leverage < 1 - 1e-9, 1 - leverage)
        scale = double(self.summary().residual_se) * sqrt(one_minus_leverage)
        cooks_distance = (
            std_residual**2
            * leverage
            / ((len(self.predictors) + 1) * one_minus_leverage)
        )
        return (
            train_df.withColumns(
                {"fitted": fitted, "residual": as_column(self.target) - fitted}
            )
            .withColumn(
                "leverage",
                sum_columns(
                    [
                        base_leverage,
                        *(component * component for component in components),
                    ]
                ),
            )
            .withColumn("std_residual", try_divide("residual", scale))
            .withColumn("root_std_residual", sqrt(F.abs(std_residual)))
            .withColumn("cooks_distance", cooks_distance)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_parameters(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        params = load_parameters(spark, path)
        arrays = {
            name: np.array(params.pop(name))
            for name in ("means", "slopes", "whitening")
        }
        return cls(predictors=tuple(params.pop("predictors")), **arrays, **params)


def coefficient_table(
    spark: SparkSession, models: Mapping[str, LinearModel], alpha: float = 0.05
) -> DataFrame:
    """Return the coefficients of each named model, and whether each is `significant` at level `alpha`."""

    def get_significance_fields(p_value: float | None) -> tuple:
        return (
            (None, None)
            if p_value is None
            else (max(p_value, MIN_P_VALUE), p_value < alpha)
        )

    return small_table(
        spark,
        [
            (name, *fields, *get_significance_fields(p_value))
            for name, model in models.items()
            for *fields, p_value in model.coefficients()
        ],
        """model_name string, term string, estimate double, std_error double, t_value double,
           p_value double, significant boolean""",
    )


def summary_table(spark: SparkSession, models: Mapping[str, LinearModel]) -> DataFrame:
    """Return one row of goodness-of-fit statistics per named model."""
    return small_table(
        spark,
        [
            (name, model.n, len(model.predictors), *model.summary())
            for name, model in models.items()
        ],
        """model_name string, n bigint, n_predictors int, r_squared double,
           adjusted_r_squared double, residual_se double, f_statistic double, f_p_value double""",
    )


def variance_inflation_factors(
    moments: Moments, predictors: Sequence[str]
) -> dict[str, float]:
    """Compute 1 / (1 - R-squared) of each predictor regressed on the others; infinite if perfectly collinear."""
    vifs = {}
    for name in predictors:
        fit = LinearModel.from_moments(
            moments, name, [other for other in predictors if other != name]
        )
        vifs[name] = fit.tss / fit.rss if fit.rss else math.inf
    return vifs


def inflation_table(
    spark: SparkSession,
    moments: Moments,
    models: Mapping[str, Sequence[str]],
    max_root_vif: float = 2.0,
) -> DataFrame:
    """Return `vif`, `root_vif` and `is_collinear` for each predictor in each named predictor set."""
    vif_df = small_table(
        spark,
        [
            (model_name, name, moments.n, vif if vif < math.inf else None)
            for model_name, predictors in models.items()
            for name, vif in variance_inflation_factors(moments, predictors).items()
        ],
        "model_name string, predictor string, n bigint, vif double",
    )
    is_collinear = coalesce(sqrt("vif") > max_root_vif, lit(True))
    return vif_df.withColumns({"root_vif": sqrt("vif"), "is_collinear": is_collinear})


def select_backward(
    moments: Moments,
    target: str,
    predictors: Sequence[str],
    max_root_vif: float = 2.0,
    alpha: float = 0.05,
) -> tuple[LinearModel, dict[str, str]]:
    """Drop the most collinear predictors one at a time, and then the least significant ones.

    Returns the final model and the reason ("collinear" or "insignificant") for each dropped predictor,
    in elimination order. Ties drop the later predictor, and at least one predictor is always kept.
    """
    selected, drop_reasons = list(predictors), {}

    def drop_worst(scores: Mapping[str, float], reason: str) -> None:
        tied = (
            name
            for name in reversed(selected)
            if math.isclose(scores[name], max(scores.values()))
        )
        worst = next(tied)
        selected.remove(worst)
        drop_reasons[worst] = reason

    while len(selected) > 1:
        vifs = variance_inflation_factors(moments, selected)
        if max(vifs.values()) <= max_root_vif**2:
            break
        drop_worst(vifs, "collinear")
    while len(selected) > 1:
        _, *slopes = LinearModel.from_moments(moments, target, selected).coefficients()
        p_values = {slope.term: slope.p_value or 0.0 for slope in slopes}
        if max(p_values.values()) < alpha:
            break
        drop_worst(p_values, "insignificant")
    return LinearModel.from_moments(moments, target, selected), drop_reasons


def residual_quantiles(
    diagnosed: DataFrame, percents: Sequence[int] = range(1, 100)
) -> DataFrame:
    """Return percentiles of the standardised residuals and of the standard normal, for a Q-Q plot."""
    quantiles = compute_quantiles(
        diagnosed, ["std_residual"], [p / 100 for p in percents]
    )["std_residual"]
    return small_table(
        diagnosed.sparkSession,
        [(p, quantiles[p / 100], NormalDist().inv_cdf(p / 100)) for p in percents],
        "percent int, residual_quantile double, normal_quantile double",
    )


def residual_trend(diagnosed: DataFrame, bins: int = 20) -> DataFrame:
    """Return the mean `residual` and `root_std_residual` per equal-frequency bin of the fitted values.

    Curvature in the former suggests a missing term; a trend in the latter suggests heteroscedasticity.
    """
    binned_df = discretize(diagnosed.withColumn("bin", col("fitted")), {"bin": bins})
    means = (
        avg(name).alias(f"mean_{name}")
        for name in ("fitted", "residual", "root_std_residual")
    )
    return (
        binned_df.where("bin IS NOT NULL")
        .groupBy("bin")
        .agg(count("*").alias("n"), *means)
    )


def fit_lines(
    df: DataFrame, target: str, predictor: str, by: Sequence[str]
) -> DataFrame:
    """Fit a simple linear regression per group in one aggregation: `n`, `intercept`, `slope` and `r_squared`.

    The estimates are null for groups with fewer than three rows or a constant predictor.
    """
    x, y = as_column(predictor), as_column(target)
    can_fit = (count("*") >= 3) & (F.min(x) < F.max(x))
    slope = when(can_fit, when(F.min(y) < F.max(y), regr_slope(y, x)).otherwise(0.0))
    return (
        complete_numeric(df, [target, predictor])
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            (avg(y) - slope * avg(x)).alias("intercept"),
            slope.alias("slope"),
            when(can_fit, pearson_correlation(x, y) ** 2).alias("r_squared"),
        )
    )
