"""Jobs that train and compare neural networks and save the best models.

Each grid job returns one row per run and valid sample, with the run's hyperparameters and `iterations`,
the sample's `actual` and `predicted` values, and whether the run `is_best` on the test set. It writes:

- input profile: `line_counts`
- training: `training_history`, `mean_iterations`, and the saved `recipe` and `best_network`
- evaluation: `predictions`, `test_metrics`, and `test_confusion` for classification jobs
"""

import math
from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from fitwright.functions.vectors import argmax, class_of
from fitwright.models.network.model import Activation, Network
from fitwright.models.network.training import (
    TrainingRun,
    TrainingSamples,
    cached_samples,
    mean_iterations,
    train_averaged,
    train_full_batch,
    training_history,
)
from fitwright.operators.metrics import (
    accuracy,
    select_best_rows,
    confusion_counts,
    half_mse,
    mean_class_accuracy,
)
from fitwright.operators.prepare.recipe import Recipe
from fitwright.operators.prepare.scale import ScaleVectors
from fitwright.operators.splits import SEED, split_shuffled
from fitwright.plans.datasets import (
    SAMPLE_WIDTHS,
    load_parsed_samples,
    load_valid_samples,
)
from fitwright.sources.outputs import JobOutput
from fitwright.sources.scratch import checkpoint
from fitwright.sources.snapshots import SnapshotStore

GRID_LEARNING_RATES = (0.2, 0.4, 0.6)
GRID_HIDDEN_UNITS = (10, 20, 30)

_TrainFunction = Callable[[TrainingSamples], list[TrainingRun]]


def tumour_network_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train nine networks on tumour measurements, and save the one with the lowest test error."""
    with JobOutput(spark, "tumour_network_grid", output_dir) as output:
        samples_df = _split_samples(output, data_dir, "tumour", train_percent=65)
        return _compare_runs(
            output,
            samples_df,
            _make_grid_search_trainer("tumour", momentum=0.7),
            classes=None,
        )


def glass_network_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train nine networks to classify seven types of glass, and save the most accurate."""
    with JobOutput(spark, "glass_network_grid", output_dir) as output:
        samples_df = _split_samples(output, data_dir, "glass", train_percent=65)
        return _compare_runs(
            output,
            samples_df,
            _make_grid_search_trainer("glass", momentum=0.6),
            classes=7,
        )


def diabetes_network_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a deep network on diabetes screenings at three successive learning rates; save the best run."""
    network = _init_network("diabetes", [20, 16], "sigmoid")
    train_fn = _make_warm_start_trainer(
        network, rates=(0.2, 0.3, 0.4), momentum=0.5, max_error=0.07
    )
    with JobOutput(spark, "diabetes_network_grid", output_dir) as output:
        samples_df = _split_samples(output, data_dir, "diabetes", train_percent=60)
        return _compare_runs(output, samples_df, train_fn, classes=2).drop(
            "hidden_units"
        )


def wine_chemistry_network_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a tanh network on three wine types at three successive learning rates; save the best run."""
    network = _init_network("wine", [22], "tanh")
    train_fn = _make_warm_start_trainer(
        network, rates=GRID_LEARNING_RATES, momentum=0.6, max_error=0.02
    )
    with JobOutput(spark, "wine_chemistry_network_grid", output_dir) as output:
        samples_df = _split_samples(output, data_dir, "wine", train_percent=70)
        return _compare_runs(output, samples_df, train_fn, classes=3).drop(
            "hidden_units"
        )


def network_training_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = 50,
) -> DataFrame:
    """Record a glass network's training error at three learning rates, from the same initial weights.

    Runs are checkpointed to `state` during training, and the final networks are saved to `network-<run>`.
    Rerunning the job with the same `output_dir` resumes from the latest checkpoint.
    """
    network = Network.from_formula(
        _get_layer_sizes("glass", [10]), "sigmoid", _deterministic_weight
    )
    runs = [TrainingRun(network, rate, momentum=0.6) for rate in GRID_LEARNING_RATES]
    with (
        JobOutput(spark, "network_training_history", output_dir) as output,
        cached_samples(
            load_valid_samples(spark, data_dir, "glass"), "line_id"
        ) as samples,
    ):
        runs = train_full_batch(
            samples, runs, iterations, SnapshotStore(spark, output.path("state"))
        )
        for run_id, run in enumerate(runs, 1):
            SnapshotStore(spark, output.path(f"network-{run_id}")).write(
                iterations, run.network.to_table(spark)
            )
    return training_history(spark, runs)


def saved_network_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a wine network with fixed weights to `network`, then reload it and score every sample."""
    network = Network.from_formula(
        _get_layer_sizes("wine", [22]), "tanh", _deterministic_weight
    )
    with JobOutput(spark, "saved_network_scoring", output_dir) as output:
        network.save(spark, output.path("network"))
        loaded_network = Network.load(spark, output.path("network"))
    scored_df = load_valid_samples(spark, data_dir, "wine").withColumn(
        "outputs", loaded_network.outputs("inputs")
    )
    return scored_df.select(
        "line_id", "outputs", argmax("outputs").alias("predicted"), "actual"
    )


def _deterministic_weight(layer: int, source: int, unit: int) -> float:
    """Return a pseudo-random weight from a closed-form formula, so that other tools can reproduce it."""
    return math.sin(layer + unit * (source + 1)) / 2


def _get_layer_sizes(dataset: str, hidden_sizes: Sequence[int]) -> list[int]:
    return [
        SAMPLE_WIDTHS[dataset].inputs,
        *hidden_sizes,
        SAMPLE_WIDTHS[dataset].targets,
    ]


def _init_network(
    dataset: str, hidden_sizes: Sequence[int], activation: Activation
) -> Network:
    return Network.random(_get_layer_sizes(dataset, hidden_sizes), activation, SEED)


def _make_grid_search_trainer(dataset: str, momentum: float) -> _TrainFunction:
    """Return a trainer with a new network per learning rate and hidden size, trained together without early stopping."""
    runs = [
        TrainingRun(_init_network(dataset, [hidden_units], "sigmoid"), rate, momentum)
        for rate, hidden_units in product(GRID_LEARNING_RATES, GRID_HIDDEN_UNITS)
    ]
    return lambda samples: train_averaged(samples, runs)


def _make_warm_start_trainer(
    initial_network: Network, rates: Sequence[float], momentum: float, max_error: float
) -> _TrainFunction:
    """Return a trainer that warm-starts each run from the previous run's network."""

    def train(samples: TrainingSamples) -> list[TrainingRun]:
        runs = []
        for rate in rates:
            network = runs[-1].network if runs else initial_network
            runs += train_averaged(
                samples, [TrainingRun(network, rate, momentum)], max_error
            )
        return runs

    return train


def _split_samples(
    output: JobOutput, data_dir: str, dataset: str, train_percent: int
) -> DataFrame:
    """Return the dataset's valid samples, scaled and with an `in_train` flag for the train/test split."""
    parsed_df = checkpoint(
        load_parsed_samples(output.spark, data_dir, dataset).drop("dataset", "raw_line")
    )
    count_exprs = ("count(*) AS n_lines", "count_if(NOT is_valid) AS n_rejected")
    output.report("line_counts", parsed_df.selectExpr(*count_exprs))
    valid_df = parsed_df.where("is_valid")
    recipe = Recipe([ScaleVectors.by_max(valid_df, ["inputs", "targets"])])
    output.save("recipe", recipe)
    split_df = split_shuffled(
        recipe.apply(valid_df), [train_percent, 100 - train_percent], "line_id"
    )
    return split_df.selectExpr("line_id", "inputs", "targets", "part = 1 AS in_train")


def _compare_runs(
    output: JobOutput,
    samples_df: DataFrame,
    train_fn: _TrainFunction,
    classes: int | None,
) -> DataFrame:
    """Train the runs, score every sample with each, and save the network that performs best on the test set.

    If `classes` is set, runs predict a class and are ranked by accuracy. Otherwise they are ranked by squared error.
    """
    with cached_samples(samples_df.where("in_train"), "line_id") as train_samples:
        runs = train_fn(train_samples)
    history_df = training_history(output.spark, runs)
    output.report("training_history", history_df)
    output.report("mean_iterations", mean_iterations, history_df)

    decode = class_of if classes else lambda vector_col: col(vector_col)[0]
    scored_df = output.write(
        "predictions",
        _score_runs(samples_df, runs).withColumns(
            {"actual": decode("targets"), "predicted": decode("outputs")}
        ),
    )
    test_df = scored_df.where("NOT in_train")
    metric_exprs = [half_mse("targets", "outputs").alias("error")]
    if classes:
        metric_exprs.append(accuracy("actual", "predicted").alias("accuracy"))
        metric_exprs.append(
            mean_class_accuracy("actual", "predicted", classes).alias(
                "mean_class_accuracy"
            )
        )
        confusion_cols = ("actual", "predicted")
        labels = range(classes)
        output.report(
            "test_confusion",
            confusion_counts,
            test_df,
            *confusion_cols,
            labels,
            ["run"],
        )
    metrics_df = output.write("test_metrics", test_df.groupBy("run").agg(*metric_exprs))
    best_row = select_best_rows(
        metrics_df, "accuracy" if classes else "error", "run", bool(classes)
    ).first()
    best_run_id = best_row.run if best_row else 1
    output.save("best_network", runs[best_run_id - 1].network)
    columns = (
        "learning_rate",
        "hidden_units",
        "actual",
        "in_train",
        "predicted",
        "iterations",
    )
    return scored_df.select(
        "run", "line_id", *columns, (col("run") == best_run_id).alias("is_best")
    )


def _score_runs(samples_df: DataFrame, runs: Sequence[TrainingRun]) -> DataFrame:
    run_structs = (
        struct(
            lit(run_id).alias("run"),
            lit(run.learning_rate).alias("learning_rate"),
            lit(run.network.layers[1]).alias("hidden_units"),
            lit(run.iterations).alias("iterations"),
            run.network.outputs("inputs").alias("outputs"),
        )
        for run_id, run in enumerate(runs, 1)
    )
    scored_df = samples_df.withColumn("runs", array(*run_structs))
    return scored_df.select("line_id", "in_train", "targets", inline("runs"))
