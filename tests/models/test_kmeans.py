"""Tests for k-means on synthetic data with known clusters."""

import numpy as np
import pandas as pd
import pytest

from fitwright.models import kmeans
from tests import brute_force
from tests.helpers import to_indexed_pandas, to_spark_df


def test_rare_outliers_get_separate_centres(spark):
    rng = np.random.default_rng(18)
    points = rng.normal(size=(16_000, 3)) + 2 * rng.integers(2, size=(16_000, 1))
    points[-10:] = 150 * rng.normal(size=(10, 3))
    df = to_spark_df(spark, pd.DataFrame(points, columns=list("xyz")).reset_index())
    for k, model in kmeans.kmeans_fit(df, list("xyz"), "index").items():
        # Initialising from the outliers beats random initialisation, which rarely samples one.
        initial_centres = (
            [points[0], *rng.choice(points[-11:], k - 1, replace=False)]
            for _ in range(12)
        )
        best_within_ss = min(
            brute_force.within_ss(
                points, brute_force.lloyd_kmeans(points, np.array(centres))[1]
            )
            for centres in initial_centres
        )
        assert model.within_ss.sum() <= 1.01 * min(
            best_within_ss, brute_force.best_within_ss(points, k, starts=3)
        )


def test_every_k_is_within_three_percent_of_best_of_1000_random_starts(spark):
    rng = np.random.default_rng(19)
    points = np.round(
        rng.normal(size=(16_000, 2)) + 3 * rng.integers(1, 3, size=(16_000, 1))
    )
    points[rng.choice(len(points), 10, replace=False)] *= 10
    df = to_spark_df(spark, pd.DataFrame(points, columns=["x", "y"]).reset_index())
    for k, model in kmeans.kmeans_fit(df, ["x", "y"], "index").items():
        assert model.within_ss.sum() <= 1.03 * brute_force.best_within_ss_deduplicated(
            points, k, starts=1000
        )


def test_recovers_clusters_with_many_duplicate_points(spark):
    rng = np.random.default_rng(9)
    true_labels = np.repeat([0, 1, 2], 2000)
    points = (
        np.array([[0, 0], [20, 0], [0, 20]])[true_labels]
        + rng.normal(size=(6000, 2)) * (true_labels > 0)[:, None]
    )
    df = to_spark_df(spark, pd.DataFrame(points, columns=["x", "y"]).reset_index())
    model = kmeans.kmeans_fit(df, ["x", "y"], "index", ks=[3])[3]
    assert model.sizes.tolist() == [2000] * 3
    assert model.within_ss.sum() == pytest.approx(
        brute_force.within_ss(points, true_labels)
    )
    assert model.total_ss == pytest.approx(points.var(axis=0).sum() * 6000)
    assert to_indexed_pandas(model.assign(df), "index").cluster.groupby(
        true_labels
    ).nunique().tolist() == [1, 1, 1]
    repartitioned_model = kmeans.kmeans_fit(
        df.repartition(3), ["x", "y"], "index", ks=[3]
    )[3]
    np.testing.assert_allclose(repartitioned_model.centres, model.centres)


def test_ties_go_to_first_centre_and_empty_clusters_keep_their_centres(spark):
    model = kmeans.kmeans_from(spark.range(3), ["id"], [[1], [1], [50]])
    assert model.centres.tolist() == [[1], [1], [50]]
    assert (model.sizes.tolist(), model.within_ss.tolist()) == ([3, 0, 0], [2, 0, 0])


def test_more_clusters_than_distinct_points(spark):
    model = kmeans.kmeans_fit(
        spark.range(10).selectExpr("id", "id % 2 AS x"), ["x"], "id", ks=[4]
    )[4]
    assert (sorted(model.sizes), model.within_ss.sum()) == ([0, 0, 5, 5], 0)
