"""Tests for neural network gradients, training and persistence."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from fitwright.models.network import training
from fitwright.models.network.model import Network
from fitwright.models.network.training import (
    TrainingRun,
    cached_samples,
    train_averaged,
)
from fitwright.operators.blocks import COLLECTED_PARTIALS
from fitwright.sources.tables import small_table
from tests.helpers import to_spark_df


@pytest.mark.parametrize("activation", ["sigmoid", "tanh"])
def test_gradient_matches_finite_differences(activation):
    network = Network.random([3, 4, 3, 2], activation, seed=0)
    samples = np.random.default_rng(0).random((20, 5))

    def central_difference(step: np.ndarray) -> float:
        loss_plus, loss_minus = (
            network.with_parameters(network.parameters + s).error(samples)
            for s in (step, -step)
        )
        return (loss_plus - loss_minus) / 2e-6

    expected = [
        central_difference(step) for step in 1e-6 * np.eye(len(network.parameters))
    ]
    assert_allclose(network.backpropagate(samples)[0], expected, atol=1e-7)


def test_averaged_training_learns_nonlinear_boundary_and_is_independent_of_row_order(
    spark,
):
    inputs = np.random.default_rng(1).uniform(-1, 1, (2000, 2))
    targets = (inputs[:, :1] * inputs[:, 1:] > 0).astype(float)
    df = to_spark_df(
        spark,
        pd.DataFrame({"inputs": list(inputs), "targets": list(targets)}).reset_index(),
    )
    initial_run = TrainingRun(
        Network.random([2, 8, 1], "tanh", seed=0), learning_rate=0.2, momentum=0.6
    )

    def train(train_df) -> TrainingRun:
        with cached_samples(train_df, "index") as samples:
            return train_averaged(samples, [initial_run], max_error=0.03)[0]

    run = train(df)
    assert run.errors[-1] < 0.03 <= min(run.errors[:-1])
    assert run.errors[-1] == pytest.approx(
        run.network.error(np.hstack([inputs, targets])) / 2000
    )
    assert np.mean((run.network.signals(inputs)[-1] > 0.5) == targets) > 0.9
    assert train(df.orderBy("targets").repartition(3)).errors == run.errors


def test_runs_without_early_stopping_complete_all_epochs_independently(spark):
    inputs = np.random.default_rng(3).random((300, 2))
    df = to_spark_df(
        spark,
        pd.DataFrame({"inputs": list(inputs), "targets": [[0.5]] * 300}).reset_index(),
    )
    initial_runs = [
        TrainingRun(Network.random([2, units, 1], "sigmoid", 0), rate, 0.5)
        for units in (3, 4)
        for rate in (0.0, 0.3)
    ]
    with cached_samples(df, "index", shard_rows=100) as samples:
        batched_runs = train_averaged(
            samples, initial_runs, max_iterations=23, passes_apart=10
        )
        (single_run,) = train_averaged(
            samples, initial_runs[3:], max_iterations=15, passes_apart=10
        )
    assert [run.iterations for run in batched_runs] == [23] * 4
    assert_allclose(single_run.errors, batched_runs[3].errors[:15], rtol=1e-4)
    for run in (*batched_runs, single_run):
        assert run.errors[-1] == pytest.approx(
            run.network.error(np.insert(inputs, 2, 0.5, axis=1)) / 300
        )


def test_results_from_many_shards_are_collected_without_shuffle(spark):
    df = spark.range(3000).selectExpr(
        "id", "array(id / 3000) AS inputs", "array(1D) AS targets"
    )
    with cached_samples(df, "id", shard_rows=10) as samples:
        assert samples.blocks.partitions <= COLLECTED_PARTIALS
        shard_ids = samples.blocks.fold(
            lambda matrix: np.unique(matrix[:, 0]).tolist(), list.__add__
        )
    assert sorted(shard_ids) == list(range(300))


def train_single_run(run: TrainingRun, shard: np.ndarray, epochs: int) -> np.ndarray:
    rng = np.random.default_rng((5, 0))
    weights = run.network.parameters
    velocity = run.velocity
    weight_history = []
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(shard), -(-len(shard) // 32)):
            gradient = run.network.with_parameters(weights).backpropagate(batch)[0]
            velocity = (
                run.momentum * velocity - run.learning_rate / len(batch) * gradient
            )
            weights = weights + velocity
        weight_history.append(weights)
    return np.array([*weight_history, velocity])


@pytest.mark.parametrize("outputs", [1, 3])
def test_vectorised_training_matches_weights_and_errors_of_individual_runs(outputs):
    shard_sizes = [70, 1, 128, 33, 100]
    samples = np.random.default_rng(4).random((sum(shard_sizes), 4 + outputs))
    architectures = [
        ([5], "sigmoid"),
        ([2], "sigmoid"),
        ([5], "sigmoid"),
        ([5], "tanh"),
        ([3, 1], "tanh"),
        ([3, 4], "tanh"),
    ]
    runs = [
        TrainingRun(
            Network.random([4, *hidden, outputs], activation, n),
            0.1 + n / 50,
            n / 10,
            np.full(1, 0.01),
        )
        for n, (hidden, activation) in enumerate(architectures)
    ]
    shards = np.split(samples, np.cumsum(shard_sizes)[:-1])
    weighted_sums = [
        sum(len(shard) * train_single_run(run, shard, 3) for shard in shards)
        for run in runs
    ]
    weight_histories = [
        list(weighted_sum[:-1] / len(samples)) for weighted_sum in weighted_sums
    ]
    results = training._LocalTrainingRound(runs, 3, 32, (5, 0)).run(
        weight_histories, np.column_stack([np.arange(5).repeat(shard_sizes), samples])
    )
    for run, weight_history, expected, errors, actual in zip(
        runs, weight_histories, weighted_sums, results, results[len(runs) :]
    ):
        assert_allclose(actual / len(samples), expected / len(samples), atol=1e-5)
        assert_allclose(
            errors,
            [
                run.network.with_parameters(weights).error(samples)
                for weights in weight_history
            ],
            rtol=1e-12,
        )


def test_training_is_vectorised_across_runs_and_shards(monkeypatch):
    calls, original_tanh = [], np.tanh
    monkeypatch.setattr(
        np,
        "tanh",
        lambda *args, **kwargs: calls.append(1) or original_tanh(*args, **kwargs),
    )

    def count_activation_calls(hidden_sizes: list[int], shards: int) -> int:
        runs = [
            TrainingRun(Network.random([2, units, 2], "sigmoid", 0), 0.2, 0.6)
            for units in hidden_sizes
        ]
        calls.clear()
        matrix = np.column_stack(
            [np.arange(shards).repeat(100), np.ones((100 * shards, 4))]
        )
        training._LocalTrainingRound(runs, 2, 32, (5, 0)).run([[]] * len(runs), matrix)
        return len(calls)

    assert (
        count_activation_calls([3, 4, 5], shards=8)
        == count_activation_calls([3], shards=1)
        > 0
    )


def test_saved_network_round_trips_and_propagates_nulls(spark, tmp_path):
    network = Network.random([2, 3, 2], "sigmoid", seed=2)
    network.save(spark, str(tmp_path / "network"))
    loaded = Network.load(spark, str(tmp_path / "network"))
    assert (loaded.layers, loaded.activation) == (network.layers, "sigmoid")
    assert_array_equal(loaded.parameters, network.parameters)
    df = small_table(spark, [[None], [[0.5, -1]], [None]], "inputs array<double>")
    expected = [
        None,
        pytest.approx(network.signals(np.array([[0.5, -1]]))[-1][0]),
        None,
    ]
    for input_df in (df, df.coalesce(1)):
        assert [
            row[0] for row in input_df.select(loaded.outputs("inputs")).collect()
        ] == expected
