"""Test the three compared classifiers against reference implementations on the job's train/test split."""

import numpy as np
from numpy.testing import assert_allclose

from fitwright.plans.evaluation.jobs import FEATURES, MODELS, classifier_comparison
from tests import brute_force, plain_tree
from tests.helpers import to_indexed_pandas, read_output, read_table
from tests.plans.checks import assert_stratified


def test_classifiers_match_references_on_shared_split(spark, data_dir, tmp_path):
    result = to_indexed_pandas(
        classifier_comparison(spark, data_dir, tmp_path), "model_name"
    ).loc[list(MODELS)]
    split = read_output(tmp_path, "split").set_index("trip_id").sort_index()
    trips = read_table(data_dir, "trips").dropna(subset=["congestion", *FEATURES])
    assert split.actual.equals(
        (trips.congestion < 0.61) & (trips.remarks.fillna("") == "")
    )
    assert_stratified(split.actual, split.in_train)
    raw = trips[list(FEATURES)].to_numpy()
    train_mask = split.in_train.to_numpy()
    q1, median, q3 = np.quantile(raw[train_mask], [0.25, 0.5, 0.75], axis=0)
    points = split[list(FEATURES)].to_numpy()
    assert_allclose(points, (raw - median) / (q3 - q1), atol=1e-12)

    x_train = points[train_mask]
    y_train = split.actual[train_mask].to_numpy()
    x_test = points[~train_mask]
    y_test = split.actual[~train_mask]

    def log_joint(class_points: np.ndarray) -> np.ndarray:
        mean = class_points.mean(axis=0)
        sd = class_points.std(axis=0, ddof=1)
        return np.log(len(class_points)) - (
            ((x_test - mean) / sd) ** 2 / 2 + np.log(sd)
        ).sum(axis=1)

    expected = {
        "knn": brute_force.knn_majority_vote(
            brute_force.distances(x_test, x_train), y_train, 19
        ),
        "tree": plain_tree.shares(
            plain_tree.prune(plain_tree.grow(x_train, y_train), 0.01), x_test
        )[:, 1]
        > 0.5,
        "bayes": log_joint(x_train[y_train]) > log_joint(x_train[~y_train]),
    }
    predictions = read_output(tmp_path, "predictions").set_index("trip_id").sort_index()
    for name, y_pred in expected.items():
        assert (predictions[name] == y_pred).all()
        assert result.tp[name] == (y_pred & y_test).sum()
        assert result.accuracy[name] == (y_pred == y_test).mean()
    assert (
        result[["n_train", "n_test", "n_test_positive"]]
        == [len(x_train), len(x_test), y_test.sum()]
    ).all(axis=None)
    assert result.index[result.is_best].tolist() == [result.accuracy.idxmax()]
