"""Test the naive Bayes jobs against brute-force posteriors computed row by row."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fitwright.models.bayes import NaiveBayes
from fitwright.operators.prepare.recipe import Recipe
from fitwright.plans.bayes.jobs import (
    car_price_bayes,
    trip_route_bayes,
    wine_price_bayes,
)
from fitwright.plans.datasets import TRIP_MEASURES
from fitwright.sources.tables import load_table
from tests import brute_force
from tests.helpers import as_numbers, to_indexed_pandas, read_output, read_table
from tests.plans.checks import (
    assert_outputs_not_empty,
    assert_profiles_raw_rows,
    assert_reports_skewness_and_kurtosis,
    assert_reports_test_scores,
    assert_stratified,
)


def check_job(
    result: pd.DataFrame,
    output_dir,
    features: pd.DataFrame,
    actual: pd.Series,
    normal_columns=(),
) -> None:
    assert result.actual.equals(actual)
    assert_stratified(result.actual, result.in_train)
    expected = brute_force.bayes_posterior(
        features, actual, result.in_train, normal_columns
    )
    assert_allclose(result.posterior, expected, rtol=1e-9)
    test = result[~result.in_train]
    threshold = brute_force.youden_threshold(
        test.posterior.to_numpy(), test.actual.to_numpy()
    )
    assert (result.threshold == threshold).all()
    assert result.predicted.equals(result.posterior > 0.5)
    assert result.predicted_tuned.equals(result.posterior >= threshold)

    mean_positive_rank = test.posterior.rank()[test.actual].mean()
    auc = (mean_positive_rank - (test.actual.sum() + 1) / 2) / (~test.actual).sum()
    assert read_output(output_dir, "auc").auc[0] == pytest.approx(auc)
    assert_outputs_not_empty(
        output_dir,
        "missing_values",
        "distinct_counts",
        "normality",
        "bins",
        "priors",
        "likelihoods",
    )
    assert_outputs_not_empty(output_dir, "roc_curve", "roc_corners")
    assert_reports_test_scores(output_dir, "default", test.actual, test.predicted)
    assert_reports_test_scores(output_dir, "tuned", test.actual, test.predicted_tuned)


def test_wine_price_posteriors_and_threshold(spark, data_dir, tmp_path):
    country_filter = "country in ('Argentina', 'France', 'Italy')"
    wines = (
        read_table(data_dir, "wine_reviews")
        .query(country_filter)
        .dropna(subset="price")
    )
    features = wines[["country", "province"]].assign(
        points=brute_force.quantile_bins(wines.points, 5)
    )
    result = to_indexed_pandas(wine_price_bayes(spark, data_dir, tmp_path), "review_id")
    check_job(result, tmp_path, features, wines.price <= wines.price.quantile(0.25))
    assert_profiles_raw_rows(tmp_path, data_dir, "wine_reviews", country_filter)
    assert_reports_skewness_and_kurtosis(tmp_path, wines[["points"]])


def test_car_price_posteriors_and_threshold(spark, data_dir, tmp_path):
    ads = read_table(data_dir, "car_ads").dropna(subset="price")
    features = ads[["mark", "car_model", "fuel"]].copy()
    for values, n_bins in (
        (ads.build_year, 5),
        (ads.mileage, 5),
        (as_numbers(ads.vol_engine), 3),
    ):
        features[values.name] = brute_force.quantile_bins(
            values.fillna(values.median()), n_bins
        )
    result = to_indexed_pandas(car_price_bayes(spark, data_dir, tmp_path), "ad_id")
    check_job(result, tmp_path, features, ads.price > ads.price.quantile(0.85))
    assert_profiles_raw_rows(tmp_path, data_dir, "car_ads")
    assert_reports_skewness_and_kurtosis(
        tmp_path,
        ads[["build_year", "mileage"]].assign(vol_engine=as_numbers(ads.vol_engine)),
    )

    recipe = Recipe.load(spark, f"{tmp_path}/recipe")
    model = NaiveBayes.load(spark, f"{tmp_path}/model")
    rescored = to_indexed_pandas(
        model.score(recipe.apply(load_table(spark, data_dir, "car_ads"))), "ad_id"
    )
    assert rescored.posterior[result.index].equals(result.posterior)


def test_only_features_normal_across_all_rows_skip_binning(spark, data_dir, tmp_path):
    rng = np.random.default_rng(0)
    trips = read_table(data_dir, "trips").sample(
        7000, replace=True, random_state=0, ignore_index=True
    )
    trips["max_speed"] = rng.normal(125, 4, 7000)
    trips["avg_speed"] = np.append(
        rng.normal(70, 4, 5500), 70 + rng.exponential(15, 1500)
    )
    trips.reset_index(names="trip_id").to_parquet(tmp_path / "trips.parquet")
    readings = pd.DataFrame(
        {"engine_temp": rng.normal(90, 3, 7000)}, index=range(100, 7100)
    )
    readings.reset_index(names="trip_id").to_parquet(tmp_path / "trip_readings.parquet")
    trips = trips.join(readings).dropna(subset="congestion")
    result = to_indexed_pandas(
        trip_route_bayes(spark, str(tmp_path), tmp_path), "trip_id"
    )
    normal_columns = set(
        read_output(tmp_path, "normality").query("is_normal").column_name
    )
    assert (
        {"max_speed", "engine_temp"}
        <= normal_columns
        == set(read_output(tmp_path, "normal_densities").feature)
    )
    assert "avg_speed" not in normal_columns
    assert_profiles_raw_rows(tmp_path, str(tmp_path), "trips")
    features = trips[["going_to", *TRIP_MEASURES, "engine_temp"]].copy()
    for name in set(TRIP_MEASURES) - normal_columns:
        features[name] = brute_force.quantile_bins(features[name], 5)
    actual = (trips.congestion < 0.61) & (trips.remarks.fillna("") == "")
    check_job(result, tmp_path, features, actual, normal_columns)
