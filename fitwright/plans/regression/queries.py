"""Standalone queries for fitting, diagnosing and evaluating linear models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitwright.models.linear import (
    LinearModel,
    coefficient_table,
    fit_lines,
    inflation_table,
    residual_quantiles,
    residual_trend,
    select_backward,
    summary_table,
)
from fitwright.operators.distributions import density
from fitwright.operators.frames import complete_numeric
from fitwright.operators.metrics import compute_regression_metrics
from fitwright.operators.moments import Moments
from fitwright.plans.datasets import (
    ACCOUNT_NUMERIC_COLUMNS,
    GAME_NUMERIC_COLUMNS,
    is_before_cutoff,
    load_non_student_accounts,
)
from fitwright.sources.tables import load_table, small_table


def _fit_balance_model(
    spark: SparkSession, data_dir: str
) -> tuple[LinearModel, DataFrame]:
    """Regress non-students' balance on income and rating, and return the model and its training data."""
    accounts = complete_numeric(
        load_non_student_accounts(spark, data_dir), ["balance", "income", "rating"]
    )
    return LinearModel.fit(accounts, "balance", ["income", "rating"]), accounts


def _compute_game_moments(spark: SparkSession, data_dir: str) -> Moments:
    return Moments.of(
        load_table(spark, data_dir, "video_games"),
        [*GAME_NUMERIC_COLUMNS, "user_score"],
    )


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients, standard errors and significance for non-students' balance on six numeric predictors."""
    model = LinearModel.fit(
        load_non_student_accounts(spark, data_dir), "balance", ACCOUNT_NUMERIC_COLUMNS
    )
    return coefficient_table(spark, {"balance": model}).drop("model_name")


def regression_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four user score models, all fitted on the same games."""
    moments = _compute_game_moments(spark, data_dir)
    model_specs = {
        "critic": ["critic_score"],
        "all": GAME_NUMERIC_COLUMNS,
        "no_global": [name for name in GAME_NUMERIC_COLUMNS if name != "global_sales"],
        "final": ["eu_sales", "jp_sales", "critic_score"],
    }
    models = {
        name: LinearModel.from_moments(moments, "user_score", predictors)
        for name, predictors in model_specs.items()
    }
    return summary_table(spark, models).drop("f_p_value")


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors to detect collinearity among the numeric game columns."""
    moments = Moments.of(
        load_table(spark, data_dir, "video_games"), GAME_NUMERIC_COLUMNS
    )
    return inflation_table(spark, moments, {"all": GAME_NUMERIC_COLUMNS}).drop(
        "model_name"
    )


def regression_backward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward selection on the user score model, dropping collinear and then insignificant predictors."""
    moments = _compute_game_moments(spark, data_dir)
    model, dropped = select_backward(
        moments, "user_score", GAME_NUMERIC_COLUMNS, alpha=0.01
    )
    rows = [
        (name, reason, step, None)
        for step, (name, reason) in enumerate(dropped.items(), 1)
    ]
    slopes = model.slopes if model.is_unique else [None] * len(model.predictors)
    rows += [
        (name, "kept", None, slope) for name, slope in zip(model.predictors, slopes)
    ]
    return small_table(
        spark, rows, "predictor string, outcome string, dropped_at int, estimate double"
    )


def regression_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's fitted value, residual, leverage and influence in the balance model."""
    model, accounts = _fit_balance_model(spark, data_dir)
    columns = [model.target, *model.predictors]
    return model.diagnose(accounts.select("account_id", *columns)).drop(*columns)


def residual_normal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the balance model's residual percentiles with those of a normal distribution (Q-Q plot data)."""
    model, accounts = _fit_balance_model(spark, data_dir)
    return residual_quantiles(model.diagnose(accounts))


def residuals_by_fitted_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the balance model's residuals by fitted value to reveal nonlinearity or heteroscedasticity."""
    model, accounts = _fit_balance_model(spark, data_dir)
    return residual_trend(model.diagnose(accounts))


def prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed density curves for the actual and predicted balances."""
    model, accounts = _fit_balance_model(spark, data_dir)
    scored_df = accounts.select(
        col("balance").alias("actual"), model.prediction().alias("predicted")
    )
    return density(scored_df, scored_df.columns).withColumnRenamed(
        "column_name", "series"
    )


def regression_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of price on mileage for each car model."""
    ads = load_table(spark, data_dir, "car_ads").where("car_model IS NOT NULL")
    return fit_lines(ads, "price", "mileage", by=["car_model"])


def regression_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on year and mileage for ads before the cutoff, and evaluate on the later ads."""
    predictors = ["build_year", "mileage"]
    ads = complete_numeric(
        load_table(spark, data_dir, "car_ads"), ["price", *predictors]
    )
    model = LinearModel.fit(ads.where(is_before_cutoff()), "price", predictors)
    holdout_df = ads.where(~is_before_cutoff()).withColumn(
        "predicted", model.prediction(only_if_unique=True)
    )
    metrics = compute_regression_metrics(
        holdout_df, "price", "predicted", model.target_mean
    )
    return metrics.select(lit(model.n).cast("bigint").alias("n_train"), "*")
