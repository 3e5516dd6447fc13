"""Test the neural network jobs on held-out metrics, and against NumPy references where the initial weights are fixed."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fitwright.models.network.model import Network
from fitwright.operators.prepare.recipe import Recipe
from fitwright.plans.datasets import load_valid_samples
from fitwright.plans.networks import jobs
from tests import brute_force
from tests.helpers import to_indexed_pandas, read_output, read_samples, read_table, rows


def check_job(
    spark, data_dir, output_dir, result: pd.DataFrame, dataset: str, train_percent: int
) -> np.ndarray:
    """Run the assertions common to all jobs and return the saved network's outputs for every sample."""
    network = Network.load(spark, str(output_dir / "best_network"))
    samples = read_samples(data_dir, dataset, network.layers[0] + network.layers[-1])
    n_lines = (read_table(data_dir, "sample_lines").dataset == dataset).sum()
    assert read_output(output_dir, "line_counts").n_rejected[0] == n_lines - len(
        samples
    )
    for _, run_result in result.groupby("run"):
        assert run_result.droplevel("run").in_train.equals(result.loc[1].in_train)
    assert result.loc[1].index.equals(samples.index)
    assert result.loc[1].in_train.sum() == len(samples) * train_percent // 100
    iterations = result.groupby("run").iterations.first()
    assert iterations.between(1000 if dataset in ("tumour", "glass") else 1, 1000).all()
    assert (
        read_output(output_dir, "training_history").groupby("run").size().tolist()
        == iterations.tolist()
    )
    assert read_output(output_dir, "mean_iterations").mean_iterations[
        0
    ] == pytest.approx(iterations.mean())
    inputs = samples.iloc[:, : network.layers[0]]
    outputs = network.signals((inputs / inputs.abs().max()).to_numpy())[-1]
    raw_df = load_valid_samples(spark, data_dir, dataset).select("line_id", "inputs")
    rescored_df = (
        Recipe.load(spark, str(output_dir / "recipe"))
        .apply(raw_df)
        .withColumn("outputs", network.outputs("inputs"))
    )
    assert_allclose(
        np.stack(to_indexed_pandas(rescored_df, "line_id").outputs), outputs, atol=1e-12
    )
    return outputs


def test_tumour_grid_saves_network_with_lowest_error(spark, data_dir, tmp_path):
    result = to_indexed_pandas(
        jobs.tumour_network_grid(spark, data_dir, tmp_path), "run", "line_id"
    )
    outputs = check_job(spark, data_dir, tmp_path, result, "tumour", 65)
    hyperparams = result.groupby("run")[["learning_rate", "hidden_units"]].first()
    assert hyperparams.to_numpy().tolist() == [
        [rate, units] for rate in (0.2, 0.4, 0.6) for units in (10, 20, 30)
    ]
    errors = ((result.actual - result.predicted)[~result.in_train] ** 2).groupby(
        "run"
    ).mean() / 2
    assert errors.min() < 0.04
    assert set(result[result.is_best].index.get_level_values("run")) == {
        errors.idxmin()
    }
    assert_allclose(
        read_output(tmp_path, "test_metrics").sort_values("run").error, errors
    )
    assert_allclose(result.predicted[result.is_best], outputs[:, 0], atol=1e-12)


@pytest.mark.parametrize(
    ("job", "dataset", "train_percent", "classes", "least_accuracy", "max_error"),
    [
        (jobs.glass_network_grid, "glass", 65, 7, 0.8, None),
        (jobs.diabetes_network_grid, "diabetes", 60, 2, 0.76, 0.07),
        (jobs.wine_chemistry_network_grid, "wine", 70, 3, 0.95, 0.02),
    ],
    ids=["glass", "diabetes", "wine"],
)
def test_grid_saves_most_accurate_network(
    spark,
    data_dir,
    tmp_path,
    job,
    dataset,
    train_percent,
    classes,
    least_accuracy,
    max_error,
):
    result = to_indexed_pandas(job(spark, data_dir, tmp_path), "run", "line_id")
    outputs = check_job(spark, data_dir, tmp_path, result, dataset, train_percent)
    accuracy = (
        (result.actual == result.predicted)[~result.in_train].groupby("run").mean()
    )
    assert accuracy.max() >= least_accuracy
    assert set(result[result.is_best].index.get_level_values("run")) == {
        accuracy.idxmax()
    }
    expected_labels = outputs.argmax(axis=1) if classes > 2 else outputs[:, 0] >= 0.5
    assert (result.predicted[result.is_best] == expected_labels).all()
    confusion = read_output(tmp_path, "test_confusion")
    assert len(confusion) == len(accuracy) * classes**2
    assert confusion.n.sum() == (~result.in_train).sum()
    if max_error:
        history = read_output(tmp_path, "training_history").sort_values("iteration")
        for _, errors in history.groupby("run").training_error:
            assert (errors.iloc[:-1] >= max_error).all()
            assert errors.iloc[-1] < max_error or len(errors) == 1000


def test_resumed_training_history_matches_reference_gradient_descent(
    spark, data_dir, tmp_path
):
    partial_history = rows(
        jobs.network_training_history(spark, data_dir, tmp_path, iterations=23)
    )
    resumed_df = jobs.network_training_history(spark, data_dir, tmp_path)
    assert rows(resumed_df.where("iteration <= 23")) == partial_history
    result = to_indexed_pandas(resumed_df, "run", "iteration")
    samples = read_samples(data_dir, "glass", 16).to_numpy()
    weights = brute_force.sine_weights([9, 10, 7])
    for run, rate in enumerate((0.2, 0.4, 0.6), 1):
        errors = brute_force.sigmoid_descent_errors(
            samples[:, :9], samples[:, 9:], weights, rate, 0.6, 50
        )
        assert (result.loc[run].learning_rate == rate).all()
        assert_allclose(result.loc[run].training_error, errors, rtol=1e-10)


def test_saved_network_scores_match_numpy_forward_pass(spark, data_dir):
    result = to_indexed_pandas(jobs.saved_network_scoring(spark, data_dir), "line_id")
    samples = read_samples(data_dir, "wine", 16).to_numpy()
    activations = samples[:, :13]
    for weights in brute_force.sine_weights([13, 22, 3]):
        activations = np.tanh(weights[:, 0] + activations @ weights[:, 1:].T)
    assert_allclose(np.stack(result.outputs), activations, atol=1e-12)
    assert (result.predicted == activations.argmax(axis=1)).all()
    assert (result.actual == samples[:, 13:].argmax(axis=1)).all()
