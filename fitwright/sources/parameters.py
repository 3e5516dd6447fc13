"""Persist model parameters as JSON in a single-row Parquet table, on any file system Spark can write to."""

import json
from typing import Any, Protocol

from pyspark.sql import SparkSession

from fitwright.sources.tables import small_table

_SCHEMA = "parameters string"


class Saveable(Protocol):
    """A fitted model or recipe that can be saved, then restored with its class's `load(spark, path)`."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this object to a new directory."""


def save_parameters(spark: SparkSession, path: str, parameters: Any) -> None:
    """Serialize nested lists, dicts and arrays to a new directory. Doubles keep full precision."""
    payload = json.dumps(parameters, default=lambda array: array.tolist())
    small_table(spark, [[payload]], _SCHEMA).write.parquet(path)


def load_parameters(spark: SparkSession, path: str) -> Any:
    """Load parameters written by `save_parameters`. Arrays and tuples are returned as lists."""
    return json.loads(spark.read.schema(_SCHEMA).parquet(path).first().parameters)
