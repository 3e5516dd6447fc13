"""Tests for the naive Bayes, k-NN and nearest-centroid classifiers, using cases small enough to check by hand."""

import math

import pytest

from fitwright.models import centroids
from fitwright.models.bayes import NaiveBayes
from fitwright.models.classes import distinct_classes
from fitwright.models.knn import NeighbourClassifier, knn_classify
from fitwright.models.tuning import TuningCurve
from fitwright.sources.tables import small_table
from tests.helpers import rows


@pytest.fixture
def fruit(spark):
    records = [
        ("apple", "red", 1.0),
        ("apple", "green", 3.0),
        ("lime", "green", 1.0),
        ("lime", None, 1.0),
    ]
    records += [("plum", "red", 2.0), (None, "red", 9.0)]
    return small_table(spark, records, "kind string, colour string, size double")


def posteriors(
    spark, model: NaiveBayes, colour: str | None, size: float | None = None
) -> list[float]:
    scored_row = model.predict(
        small_table(spark, [(colour, size)], "colour string, size double")
    ).first()
    assert scored_row.predicted == max(model.classes, key=scored_row.posteriors.get)
    return [scored_row.posteriors[label] for label in model.classes]


def shares(*weights: float):
    return pytest.approx([weight / sum(weights) for weight in weights])


def test_bayes_floors_zero_likelihoods_and_skips_nulls_and_unseen_levels(spark, fruit):
    model = NaiveBayes.fit(fruit, "kind", ["colour"], ["size"])
    assert not model.means_and_sds
    assert posteriors(spark, model, "red") == shares(0.4 * 0.5, 0.4 * 0.001, 0.2)
    assert (
        posteriors(spark, model, None)
        == posteriors(spark, model, "blue")
        == shares(2, 2, 1)
    )


def test_bayes_save_and_load_preserves_laplace_smoothing(spark, fruit, tmp_path):
    NaiveBayes.fit(fruit, "kind", ["colour"], laplace=1).save(spark, str(tmp_path))
    loaded = NaiveBayes.load(spark, str(tmp_path))
    assert posteriors(spark, loaded, "red") == shares(
        0.4 * 2 / 4, 0.4 * 1 / 3, 0.2 * 2 / 3
    )


def test_bayes_densities_do_not_underflow_for_outliers(spark):
    df = small_table(
        spark, [("a", -1), ("a", 1), ("b", -2), ("b", 2)], "kind string, size double"
    )
    model = NaiveBayes.fit(df, "kind", numbers=["size"])
    assert rows(model.normal_table()) == [
        ("size", "a", 0, math.sqrt(2)),
        ("size", "b", 0, math.sqrt(8)),
    ]
    assert posteriors(spark, model, None, 0) == shares(2, 1)
    assert posteriors(spark, model, None, 1e4) == [0, 1]


def test_knn_includes_ties_at_kth_distance_and_breaks_vote_ties_by_lowest_label(spark):
    records = [(0.1, "z"), (0.5, "b"), (0.5, "b"), (10, "z"), (12, "c"), (0.3, None)]
    train_df = small_table(spark, records, "x double, label string")
    test_df = small_table(
        spark, [(1, 0.3), (2, 11), (3, None), (4, 0)], "id int, x double"
    )
    predictions_df = knn_classify(train_df, test_df, ["x"], "label", k=1)
    assert rows(predictions_df) == [
        (1, 0.3, "b"),
        (2, 11, "c"),
        (3, None, None),
        (4, 0, "z"),
    ]


def test_knn_uses_exact_nearest_neighbours_for_extreme_outlier(spark):
    train_df = small_table(
        spark, [(3, "near"), (2, "far"), (2, "far")], "x double, label string"
    )
    test_df = small_table(spark, [[1e12]], "x double")
    assert rows(knn_classify(train_df, test_df, ["x"], "label", k=1)) == [
        (1e12, "near")
    ]


@pytest.mark.parametrize("inlined", [64, 1])
def test_nearest_centre_is_independent_of_inlining_threshold(
    spark, monkeypatch, inlined
):
    monkeypatch.setattr(centroids, "INLINED_CENTRES", inlined)
    train_df = small_table(
        spark, [("b", -1), ("b", 1), ("a", 4), ("c", 4)], "region string, x double"
    )
    points_df = small_table(
        spark, [(1, 1), (2, 2), (3, 9), (4, None)], "id int, x double"
    )
    centres_df = centroids.compute_group_centres(train_df, "region", ["x"])
    assigned_df = centroids.assign_nearest_centre(
        points_df, centres_df, "region", ["x"], "id"
    )
    assert rows(assigned_df) == [(1, "b", 1), (2, "a", 2), (3, "a", 5)]
    assert rows(
        centroids.assign_nearest_centre(
            points_df, centres_df.limit(0), "region", ["x"], "id"
        )
    )[0] == (1, None, None)


def test_tuning_averages_folds_and_prefers_larger_hyperparameter_on_ties():
    curve = TuningCurve.from_folds(
        [10, 0, 20], {3: [1, 0, 4], 5: [3, 0, 0], 7: [0, 0, 5]}
    )
    assert (curve.n, float(curve.accuracy[3]), curve.best) == (30, 0.15, 5)


def test_rejects_high_cardinality_label(spark):
    with pytest.raises(ValueError, match="too many"):
        distinct_classes(spark.range(5000), "id")


def test_saved_knn_classifier_counts_duplicates_and_ties_with_string_labels(
    spark, tmp_path
):
    examples = [
        (0, "b"),
        (0, "b"),
        (2, "a"),
        (2, "a"),
        (9, "c"),
        (1, None),
        (None, "c"),
    ]
    train_df = small_table(spark, examples, "x int, name string")
    NeighbourClassifier.fit(train_df, ["x"], "name", k=2).save(spark, str(tmp_path))
    test_df = small_table(spark, enumerate("018?", 1), "id int, x string").selectExpr(
        "*", "'old' AS votes"
    )
    assert sorted(
        map(
            tuple,
            NeighbourClassifier.load(spark, str(tmp_path)).classify(test_df).collect(),
        )
    ) == [
        (1, "0", 2, {"a": 0, "b": 2, "c": 0}, "b"),
        (2, "1", 4, {"a": 2, "b": 2, "c": 0}, "a"),
        (3, "8", 3, {"a": 2, "b": 0, "c": 1}, "a"),
        (4, "?", 0, {"a": 0, "b": 0, "c": 0}, None),
    ]
