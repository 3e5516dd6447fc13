"""The output directory for the tables and reports of a single job run."""

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fitwright.sources.parameters import Saveable
from fitwright.sources.scratch import new_scratch_path

MAX_CONCURRENT_REPORTS = 4

log = logging.getLogger(__name__)


class JobOutput:
    """Writes a job's Parquet tables under one directory, without overwriting existing ones.

    If `folder` is not given, a new path under the shared scratch directory is used. Reports
    run as background Spark jobs. Exiting the `with` block waits for them and raises the
    first failure.
    """

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_path(spark, job)
        self._pool = ThreadPoolExecutor(MAX_CONCURRENT_REPORTS, thread_name_prefix=job)
        self._reports: list[Future] = []
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the output path for the named table or model."""
        return f"{self.folder}/{name}"

    def write(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table synchronously and read it back, so downstream steps do not recompute it."""
        self._store(name, table)
        return self.spark.read.schema(table.schema).parquet(self.path(name))

    def report(
        self,
        name: str,
        table: DataFrame | Callable[..., DataFrame],
        *args: Any,
        **kwargs: Any,
    ) -> None:
        """Write a table, or the result of `table(*args, **kwargs)`, asynchronously."""
        self._start(
            lambda: self._store(
                name, table if isinstance(table, DataFrame) else table(*args, **kwargs)
            )
        )

    def save(self, name: str, model: Saveable) -> None:
        """Save a model or recipe asynchronously."""
        self._start(lambda: model.save(self.spark, self.path(name)))

    def _start(self, task: Callable[[], None]) -> None:
        self._reports.append(
            self._pool.submit(inheritable_thread_target(self.spark)(task))
        )

    def _store(self, name: str, table: DataFrame) -> None:
        # Coalesce small local DataFrames, which would otherwise be written as one file per core.
        (table.coalesce(1) if table.isLocal() else table).write.parquet(self.path(name))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._pool.shutdown(cancel_futures=error is not None)
        if error is None:
            for future in self._reports:
                future.result()
