"""Data-parallel network training. Runs that are trained together share each pass over the samples.

`train_full_batch` sums the exact gradients across partitions and applies one update per epoch.
`train_averaged` trains a replica of the network on each shard with mini-batch SGD and then averages
the parameters (McDonald, Hall and Mann 2010), which makes far more progress per epoch.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, pmod, xxhash64

from fitwright.models.network.model import NETWORK_SCHEMA, Network
from fitwright.models.network.stacks import (
    MAX_STACKED_WEIGHTS,
    NetworkStack,
    compute_trajectory_errors,
)
from fitwright.operators.blocks import (
    COLLECTED_PARTIALS,
    MatrixBlocks,
    add_each,
    cached_blocks,
    sum_in_strips,
)
from fitwright.operators.splits import SEED
from fitwright.sources.snapshots import SnapshotStore
from fitwright.sources.tables import small_table

MAX_ITERATIONS = 1000
SHARD_ROWS = 1000

# Each task returns the weights for every epoch, regardless of its row count. The number of tasks is therefore
# capped at what can be collected without a shuffle, until each task holds this many shards.
_SHARDS_PER_TASK = 64

_STATE_SCHEMA = f"""run int, {NETWORK_SCHEMA}, learning_rate double, momentum double,
                    velocity array<double>, errors array<double>"""


@dataclass(frozen=True)
class TrainingRun:
    """Training state of a network: its hyperparameters, velocity and per-iteration training errors."""

    network: Network
    learning_rate: float
    momentum: float
    velocity: np.ndarray = field(default_factory=lambda: np.zeros(1))
    errors: tuple[float, ...] = ()

    @property
    def iterations(self) -> int:
        """The number of completed epochs."""
        return len(self.errors)

    def moved(self, parameters: np.ndarray, velocity: np.ndarray) -> Self:
        """Return a copy of the run with the given parameters and velocity."""
        return replace(
            self, network=self.network.with_parameters(parameters), velocity=velocity
        )


@dataclass(frozen=True)
class TrainingSamples:
    """Training samples cached on the executors. The first column of each row is its shard ID."""

    blocks: MatrixBlocks
    n: int
    seed: int


@contextmanager
def cached_samples(
    df: DataFrame, key: str, shard_rows: int = SHARD_ROWS, seed: int = SEED
) -> Iterator[TrainingSamples]:
    """Cache the array columns `inputs` and `targets`, sharded by a hash of the unique key.

    Shards hold up to roughly `shard_rows` rows regardless of table size. Shard assignment depends only on
    the data, so training is reproducible across clusters and input orderings.
    """
    n_rows = df.count()
    n_shards = max(math.ceil(n_rows / shard_rows), 1)
    n_partitions = max(
        min(n_shards, COLLECTED_PARTIALS), math.ceil(n_shards / _SHARDS_PER_TASK)
    )
    key_hash = xxhash64(lit(seed), lit("order"), key)
    shard_id = pmod(key_hash, n_shards)
    sharded_df = df.repartitionById(
        n_partitions, (shard_id % n_partitions).cast("int")
    ).sortWithinPartitions(shard_id, key_hash)
    with cached_blocks(
        sharded_df.select(shard_id.alias("shard"), "inputs", "targets"),
        n_partitions,
        grouped=True,
    ) as blocks:
        yield TrainingSamples(blocks, n_rows, seed)


def train_full_batch(
    samples: TrainingSamples,
    runs: Sequence[TrainingRun],
    iterations: int,
    snapshots: SnapshotStore | None = None,
    save_every: int = 10,
) -> list[TrainingRun]:
    """Run full-batch gradient descent on half the mean squared error, recording the error before each update.

    If `snapshots` is given, the runs are checkpointed periodically and a later call resumes from the latest snapshot.
    """
    if snapshots and (snapshot_df := snapshots.latest(before=iterations + 1)):
        runs = runs_from_table(snapshot_df)
    while samples.n and runs[0].iterations < iterations:
        runs = _full_batch_step(samples, runs)
        iteration = runs[0].iterations
        if snapshots and (iteration % save_every == 0 or iteration == iterations):
            snapshots.write(iteration, runs_to_table(snapshots.spark, runs).coalesce(1))
    return list(runs)


def _full_batch_step(
    samples: TrainingSamples, runs: Sequence[TrainingRun]
) -> list[TrainingRun]:
    networks = [run.network for run in runs]

    def sum_gradients_and_errors(matrix: np.ndarray) -> list[np.ndarray]:
        return [
            sum_in_strips(
                lambda rows: np.append(*net.backpropagate(rows)), matrix[:, 1:]
            )
            for net in networks
        ]

    updated_runs = []
    for run, sums in zip(runs, samples.blocks.fold(sum_gradients_and_errors, add_each)):
        gradient = sums[:-1] / samples.n
        error = float(sums[-1]) / samples.n
        velocity = run.momentum * run.velocity - run.learning_rate * gradient
        updated_runs.append(
            replace(
                run.moved(run.network.parameters + velocity, velocity),
                errors=(*run.errors, error),
            )
        )
    return updated_runs


def train_averaged(
    samples: TrainingSamples,
    runs: Sequence[TrainingRun],
    max_error: float = 0.0,
    max_iterations: int = MAX_ITERATIONS,
    batch_size: int = 32,
    passes_apart: int = 25,
) -> list[TrainingRun]:
    """Train with mini-batch SGD on each shard, resetting the replicas to their average every `passes_apart` epochs.

    After each epoch, a run's network is the average of its replicas, and its exact training error is recorded.
    A run stops only at the first epoch with an error below `max_error`, or after `max_iterations` epochs.
    Each Spark job evaluates the epochs trained by the previous job and trains the next round.
    """
    runs = list(runs)
    # Averaged parameters of each active run for the epochs that have been trained but not yet evaluated.
    pending = {index: [] for index in range(len(runs)) if samples.n and max_iterations}
    epochs_trained = 0
    while pending:
        epochs = min(passes_apart, max_iterations - epochs_trained)
        local_round = _LocalTrainingRound(
            [runs[index] for index in pending],
            epochs,
            batch_size,
            (samples.seed, epochs_trained),
        )
        means = [
            total / samples.n
            for total in samples.blocks.fold(
                partial(local_round.run, [*pending.values()]), add_each
            )
        ]
        for index, errors, (*next_trajectory, velocity) in zip(
            list(pending), means, means[len(pending) :]
        ):
            run = runs[index]
            trajectory = pending.pop(index)
            converged_epochs = np.flatnonzero(errors < max_error)
            if len(converged_epochs):
                run = run.moved(trajectory[converged_epochs[0]], run.velocity)
                errors = errors[: converged_epochs[0] + 1]
            elif next_trajectory:
                run, pending[index] = (
                    run.moved(next_trajectory[-1], velocity),
                    next_trajectory,
                )
            runs[index] = replace(run, errors=(*run.errors, *errors.tolist()))
        epochs_trained += epochs
    return runs


@dataclass(frozen=True)
class _LocalTrainingRound:
    """One round of local SGD: the epochs that each shard trains independently between averaging steps."""

    runs: Sequence[TrainingRun]
    passes: int
    batch_rows: int
    seed: tuple[int, int]

    def run(
        self, prev_trajectories: Sequence[Sequence[np.ndarray]], matrix: np.ndarray
    ) -> list[np.ndarray]:
        """Return the errors along each run's previous trajectory, then each new trajectory, summed over a block's rows."""
        samples = np.ascontiguousarray(matrix[:, 1:])
        errors = [
            compute_trajectory_errors(run.network, trajectory, samples)
            for run, trajectory in zip(self.runs, prev_trajectories)
        ]
        shards = sorted(
            np.split(
                samples.astype(np.float32), np.flatnonzero(np.diff(matrix[:, 0])) + 1
            ),
            key=len,
        )
        run_groups, trajectories = {}, {}
        for index, run in sorted(
            enumerate(self.runs), key=lambda indexed_run: indexed_run[1].network.layers
        ):
            layers = run.network.layers
            run_groups.setdefault((layers[0], len(layers), run.network.activation), {})[
                index
            ] = run
        for runs in run_groups.values():
            trajectories |= zip(runs, self._train_copies(list(runs.values()), shards))
        return errors + [trajectories[index] for index in range(len(self.runs))]

    def _train_copies(
        self, runs: Sequence[TrainingRun], shards: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Sum `NetworkStack.train` over chunks of shards. Float32 rounding is negligible next to mini-batch noise."""
        networks, *optimiser_args = zip(
            *(
                (run.network, run.velocity, run.learning_rate, run.momentum)
                for run in runs
            )
        )
        chunk_size = max(
            MAX_STACKED_WEIGHTS // sum(len(net.parameters) for net in networks), 1
        )
        stacks = (
            NetworkStack(networks, shards[i : i + chunk_size], self.batch_rows)
            for i in range(0, len(shards), chunk_size)
        )
        return reduce(
            add_each,
            (stack.train(*optimiser_args, self.passes, self.seed) for stack in stacks),
        )


def runs_to_table(spark: SparkSession, runs: Sequence[TrainingRun]) -> DataFrame:
    """Serialise the full state of the runs, numbered from 1, to a DataFrame that `runs_from_table` can restore."""

    def to_row(run_id: int, run: TrainingRun) -> tuple:
        network_fields = (
            run.network.layers,
            run.network.activation,
            run.network.parameters,
        )
        return (
            run_id,
            *network_fields,
            run.learning_rate,
            run.momentum,
            run.velocity,
            run.errors,
        )

    return small_table(
        spark,
        [to_row(*indexed_run) for indexed_run in enumerate(runs, 1)],
        _STATE_SCHEMA,
    )


def runs_from_table(state_df: DataFrame) -> list[TrainingRun]:
    """Restore the runs from a DataFrame produced by `runs_to_table`."""
    return [
        TrainingRun(
            Network.from_row(row),
            row.learning_rate,
            row.momentum,
            np.array(row.velocity),
            tuple(row.errors),
        )
        for row in sorted(state_df.collect())
    ]


def training_history(spark: SparkSession, runs: Sequence[TrainingRun]) -> DataFrame:
    """Return the `training_error` for each `run` and `iteration`."""
    return small_table(
        spark,
        [
            (run_id, iteration, run.learning_rate, error)
            for run_id, run in enumerate(runs, 1)
            for iteration, error in enumerate(run.errors, 1)
        ],
        "run int, iteration int, learning_rate double, training_error double",
    )


def mean_iterations(history: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the run count (`n_runs`) and average iterations per run (`mean_iterations`)."""
    iterations_df = history.groupBy("run").agg(F.max("iteration").alias("iterations"))
    return iterations_df.agg(
        count("*").alias("n_runs"), avg("iterations").alias("mean_iterations")
    )
