"""Test the k-means plans against Lloyd's algorithm with many random restarts."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pandas.testing import assert_frame_equal

from fitwright.models.kmeans import Clustering
from fitwright.operators.prepare.recipe import Recipe
from fitwright.plans.clustering.jobs import (
    happiness_2016_clustering,
    happiness_2017_clustering,
)
from fitwright.plans.clustering.queries import kmeans_elbow, kmeans_given_start
from fitwright.plans.datasets import HAPPINESS_MEASURES
from fitwright.sources.tables import load_table
from tests import brute_force
from tests.helpers import to_indexed_pandas, read_output, read_table
from tests.plans.checks import assert_outputs_not_empty, assert_reports_outliers


def unit_range(df: pd.DataFrame) -> pd.DataFrame:
    return (df - df.min()) / (df.max() - df.min())


@pytest.mark.parametrize(
    ("job", "chosen", "clamps"),
    [
        (
            happiness_2016_clustering,
            "edition == 2016",
            {"trust": (0, 0.925), "dystopia_residual": (0.05, 0.95)},
        ),
        (
            happiness_2017_clustering,
            "edition == 2017 and economy > 0",
            {"family_support": (0.05, 1), "trust": (0, 0.95)},
        ),
    ],
    ids=["2016", "2017"],
)
def test_happiness_preprocessing_and_cluster_quality(
    spark, data_dir, tmp_path, job, chosen, clamps
):
    result = to_indexed_pandas(job(spark, data_dir, tmp_path), "row_id")
    clusters = result.pop("cluster").to_numpy()
    happiness = read_table(data_dir, "happiness_scores").query(chosen)[result.columns]
    assert_reports_outliers(tmp_path, happiness)
    summary = (
        read_output(tmp_path, "summary").set_index("column_name").loc[result.columns]
    )
    stat_columns = [
        "n_values",
        "mean",
        "sd",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
    ]
    assert_allclose(summary[stat_columns], happiness.describe().T)
    happiness = happiness.fillna(happiness.median())
    for name, points in clamps.items():
        happiness[name] = happiness[name].clip(*happiness[name].quantile(points))
    assert_frame_equal(result, unit_range(happiness), rtol=1e-9)

    points = result.to_numpy()
    centroids = result.groupby(clusters).mean().to_numpy()
    within_ss = brute_force.within_ss(points, clusters)
    assert set(clusters) == {1, 2, 3}
    assert within_ss <= 1.01 * brute_force.best_within_ss(points, 3, starts=100)
    assert (
        np.mean(brute_force.distances(centroids, points).argmin(axis=0) + 1 == clusters)
        >= 0.98
    )

    assert_outputs_not_empty(
        tmp_path,
        "summary",
        "missing_values",
        "incomplete_rows",
        "outliers",
        "correlations",
    )
    assert sorted(read_output(tmp_path, "elbow").k) == list(range(2, 9))
    assert read_output(tmp_path, "cluster_quality").within_ss.sum() == pytest.approx(
        within_ss
    )
    sizes = read_output(tmp_path, "cluster_profile").set_index("attribute").loc["freq"]
    assert sizes.tolist() == [str(size) for size in np.bincount(clusters)[1:]]

    recipe = Recipe.load(spark, f"{tmp_path}/recipe")
    model = Clustering.load(spark, f"{tmp_path}/model")
    reassigned = to_indexed_pandas(
        model.assign(recipe.apply(load_table(spark, data_dir, "happiness_scores"))),
        "row_id",
    )
    assert (reassigned.cluster[result.index] == clusters).all()


def test_fixed_initial_centroids_match_lloyd_reference(spark, data_dir):
    features = ["income", "credit_limit", "age", "balance"]
    result = to_indexed_pandas(kmeans_given_start(spark, data_dir), "cluster")
    points = unit_range(
        read_table(data_dir, "credit_accounts")[features].dropna()
    ).to_numpy()
    centroids, clusters = brute_force.lloyd_kmeans(
        points, np.quantile(points, [0.25, 0.5, 0.75], axis=0)
    )
    assert result.n.tolist() == np.bincount(clusters, minlength=3).tolist()
    assert_allclose(result[features], centroids, rtol=1e-9)
    assert_allclose(
        result.within_ss,
        np.bincount(clusters, ((points - centroids[clusters]) ** 2).sum(1)),
    )


def test_elbow_curve_is_near_optimal_for_every_k(spark, data_dir):
    result = to_indexed_pandas(kmeans_elbow(spark, data_dir), "k")
    happiness = read_table(data_dir, "happiness_scores")[list(HAPPINESS_MEASURES)]
    points = unit_range(happiness.dropna()).to_numpy()
    assert (result.n == len(points)).all()
    assert_allclose(result.total_ss, points.var(axis=0).sum() * len(points))
    for k in range(2, 9):
        assert result.within_ss[k] == pytest.approx(
            brute_force.best_within_ss(points, k, 40), rel=0.02
        )
    assert_allclose(result.between_share, 1 - result.within_ss / result.total_ss)
    assert_allclose(result.within_change, result.within_ss.diff().abs())
    assert_allclose(result.share_change, result.between_share.diff().abs())
    assert result.index[result.is_chosen].tolist() == [result.within_change.idxmax()]
