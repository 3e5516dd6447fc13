"""Test the nearest-neighbour plans against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import lit

from fitwright.operators.splits import assign_folds
from fitwright.plans.datasets import (
    LISTING_FEATURES,
    TRIP_MEASURES,
    WEEKDAYS,
    load_valid_samples,
)
from fitwright.plans.neighbours.commutes import CommuteClassifier
from fitwright.plans.neighbours.jobs import (
    listing_price_knn,
    raw_trips_saved_knn,
    trip_route_knn,
    trip_weekday_knn,
)
from fitwright.plans.neighbours.queries import (
    approx_neighbours,
    knn_tuning_curve,
    nearest_neighbour_join,
)
from fitwright.sources.tables import load_table
from tests import brute_force
from tests.helpers import (
    as_numbers,
    to_indexed_pandas,
    read_output,
    read_samples,
    read_table,
    rows,
)
from tests.plans.checks import (
    assert_balanced_folds,
    assert_profiles_raw_rows,
    assert_reports_outliers,
    assert_reports_skewness_and_kurtosis,
    assert_reports_test_scores,
)

K_VALUES = range(3, 26, 2)


def impute_and_scale(df: pd.DataFrame) -> pd.DataFrame:
    imputed = df.fillna(df.median())
    iqr = imputed.quantile(0.75) - imputed.quantile(0.25)
    return (imputed - imputed.median().where(iqr > 0, 0)) / iqr.where(iqr > 0, 1)


def check_job(
    result: pd.DataFrame, output_dir, features: pd.DataFrame, actual: pd.Series
) -> None:
    assert result.actual.equals(actual)
    assert_balanced_folds(result.actual, result.fold)
    points = features.to_numpy(float)
    labels = actual.to_numpy()
    train_mask = result.fold.to_numpy() > 0
    accuracy = brute_force.knn_fold_accuracy(
        points[train_mask],
        labels[train_mask],
        result.fold[train_mask].to_numpy(),
        K_VALUES,
    )
    assert_allclose(
        read_output(output_dir, "tuning").sort_values("k").accuracy,
        list(accuracy.values()),
    )
    k = brute_force.select_best_param(accuracy)
    assert (result.k == k).all()
    assert result.predicted[train_mask].isna().all()
    expected = brute_force.knn_majority_vote(
        brute_force.distances(points[~train_mask], points[train_mask]),
        labels[train_mask],
        k,
    )
    assert result.predicted[~train_mask].tolist() == expected.tolist()
    assert_reports_skewness_and_kurtosis(output_dir, features)
    assert_reports_test_scores(
        output_dir, "knn", actual[~train_mask], result.predicted[~train_mask]
    )


@pytest.mark.parametrize("job", [trip_route_knn, trip_weekday_knn])
def test_trip_predictions_match_exact_knn(spark, data_dir, tmp_path, job):
    trips = read_table(data_dir, "trips").dropna(subset="congestion")
    features = impute_and_scale(
        trips[list(TRIP_MEASURES)].assign(fuel_economy=as_numbers(trips.fuel_economy))
    )
    features["going_to"] = np.where(trips.going_to == "Home", 1, 2)
    if job is trip_weekday_knn:
        days = trips.day_of_week.map(
            {day: number for number, day in enumerate(WEEKDAYS, 1)}
        )
        features["day_of_week"] = days.fillna(days.median())
    actual = (trips.congestion < trips.congestion.quantile(0.6)) & (
        trips.remarks.fillna("") == ""
    )
    result = to_indexed_pandas(job(spark, data_dir, tmp_path), "trip_id")
    check_job(result, tmp_path, features, actual)
    classifier = CommuteClassifier.load(spark, str(tmp_path))
    raw_df = load_table(spark, data_dir, "trips")
    assert_allclose(
        to_indexed_pandas(classifier.recipe.apply(raw_df), "trip_id").loc[
            features.index, list(features)
        ],
        features,
        atol=1e-9,
    )
    test_predictions = result.predicted.dropna()
    assert (
        to_indexed_pandas(classifier.classify(raw_df), "trip_id")
        .predicted[test_predictions.index]
        .tolist()
        == test_predictions.tolist()
    )
    assert_profiles_raw_rows(tmp_path, data_dir, "trips")
    assert_reports_outliers(
        tmp_path, trips[list(TRIP_MEASURES)].fillna(trips.median(numeric_only=True))
    )


def test_saved_classifier_scores_raw_trips(spark, any_data_dir, tmp_path):
    trips = read_table(any_data_dir, "trips")
    train_mask = trips.congestion.notna() & trips.trip_date.fillna("").str.startswith(
        "2021"
    )
    actual = (trips.congestion < trips.congestion[train_mask].quantile(0.6)) & (
        trips.remarks.fillna("") == ""
    )
    measures = trips[list(TRIP_MEASURES)].assign(
        fuel_economy=as_numbers(trips.fuel_economy)
    )
    imputed = measures.fillna(measures[train_mask].median())
    scaled = (imputed - imputed[train_mask].median()) / (
        imputed[train_mask].quantile(0.75) - imputed[train_mask].quantile(0.25)
    )
    days = trips.day_of_week.map(
        {day: number for number, day in enumerate(WEEKDAYS, 1)}
    )
    points = scaled.assign(
        to=np.where(trips.going_to == "Home", 1, 2),
        day=days.fillna(days[train_mask].mode()[0]),
    )
    distances = brute_force.distances(
        points[~train_mask].to_numpy(), points[train_mask].to_numpy()
    )
    neighbour_mask = distances <= np.sort(distances, axis=1)[:, [18]] + 1e-9
    vote_counts = zip(
        trips.index[~train_mask],
        neighbour_mask.sum(axis=1),
        neighbour_mask[:, actual[train_mask]].sum(axis=1),
    )
    expected = [
        (trip_id, n, n_true, 2 * n_true > n) for trip_id, n, n_true in vote_counts
    ]

    assert rows(raw_trips_saved_knn(spark, any_data_dir, tmp_path)) == expected
    unlabelled_df = load_table(spark, any_data_dir, "trips").drop(
        "congestion", "remarks"
    )
    assert set(expected) < set(
        rows(CommuteClassifier.load(spark, str(tmp_path)).classify(unlabelled_df))
    )


def test_drops_all_null_features_and_uses_all_rows_when_fewer_than_k(spark, data_dir):
    trips = (
        load_table(spark, data_dir, "trips")
        .where("congestion < 1")
        .orderBy("trip_id")
        .limit(5)
    )
    invalid_features_df = trips.withColumns(
        {"day_of_week": lit("sunday"), "fuel_economy": lit("-")}
    )
    classifier = CommuteClassifier.fit(invalid_features_df)
    assert classifier.model.columns == ["going_to", *TRIP_MEASURES]
    assert [row.n_neighbours for row in classifier.classify(trips).collect()] == [5] * 5
    assert [
        row[1:] for row in rows(CommuteClassifier.fit(trips.limit(0)).classify(trips))
    ] == [(0, 0, False)] * 5


def test_listing_predictions_match_exact_knn(spark, data_dir, tmp_path):
    listings = read_table(data_dir, "listings").dropna(
        subset=["amenities", "review_scores_rating"]
    )
    listings["price"] = as_numbers(
        listings.price.str.replace("[^0-9.]", "", regex=True)
    )
    n_amenities = listings.amenities.str.removesuffix(",").str.count(",") + 1
    listings = listings[(n_amenities > 11) & listings.price.notna()]
    features = impute_and_scale(listings[list(LISTING_FEATURES)])
    features["bedrooms"] = listings.bedrooms.fillna(listings.bedrooms.median())
    result = to_indexed_pandas(
        listing_price_knn(spark, data_dir, tmp_path), "listing_id"
    )
    check_job(result, tmp_path, features, listings.price > listings.price.median())
    assert_profiles_raw_rows(tmp_path, data_dir, "listings")


def test_knn_join_returns_nearest_accounts_including_ties(spark, data_dir):
    features = ["credit_limit", "rating", "cards", "age", "education"]
    accounts = read_table(data_dir, "credit_accounts").dropna(subset=features)
    candidates = accounts.query("student == 'No'")[features]
    expected = []
    for account_id, point in accounts.query("student == 'Yes'")[features].iterrows():
        squared_distances = ((candidates - point) ** 2).sum(axis=1)
        ranks = squared_distances.rank(method="min")
        expected += [
            (account_id, neighbour_id, squared_distances[neighbour_id], rank)
            for neighbour_id, rank in ranks[ranks <= 19].items()
        ]
    assert rows(nearest_neighbour_join(spark, data_dir)) == expected


def test_approximate_neighbours_have_high_recall(spark, data_dir):
    result = to_indexed_pandas(
        approx_neighbours(spark, data_dir), "line_id", "neighbour_rank"
    ).reset_index()
    samples = read_samples(data_dir, "tumour", 31).iloc[:, :30]
    points = (samples / samples.abs().max()).to_numpy()
    distances = brute_force.distances(points, points)
    np.fill_diagonal(distances, np.inf)
    query_idx, neighbour_idx = (
        samples.index.get_indexer(result[name]) for name in ("line_id", "neighbour_id")
    )
    assert result.neighbour_rank.tolist() == list(range(1, 20)) * len(samples)
    assert not result.duplicated(["line_id", "neighbour_id"]).any()
    assert result.equals(result.sort_values(["line_id", "distance", "neighbour_id"]))
    assert_allclose(result.distance, distances[query_idx, neighbour_idx], rtol=1e-12)
    assert (
        np.mean(
            distances[query_idx, neighbour_idx]
            <= np.sort(distances, axis=1)[query_idx, 18]
        )
        >= 0.94
    )


def test_tuning_curve_matches_brute_force_cross_validation(spark, data_dir):
    result = to_indexed_pandas(knn_tuning_curve(spark, data_dir), "k")
    samples = read_samples(data_dir, "glass", 16).to_numpy()
    folds = to_indexed_pandas(
        assign_folds(load_valid_samples(spark, data_dir, "glass"), "actual", "line_id"),
        "line_id",
    ).fold
    accuracy = brute_force.knn_fold_accuracy(
        samples[:, :9], samples[:, 9:].argmax(axis=1), folds.to_numpy(), K_VALUES
    )
    assert (result.n == len(samples)).all()
    assert_allclose(result.accuracy, list(accuracy.values()))
    assert result.index[result.is_best].tolist() == [
        brute_force.select_best_param(accuracy)
    ]
