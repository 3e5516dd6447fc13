"""Runtime setup for corpus jobs: Spark session defaults and tokenizer file lookup."""

import os
from collections.abc import Callable
from functools import wraps
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fitwright.session import CORPUS_SETTINGS, apply_default_settings


def corpus_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a built-in job to apply any unset `CORPUS_SETTINGS` first. Operators never change session settings."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        apply_default_settings(spark, CORPUS_SETTINGS)
        return job(spark, *args, **kwargs)

    return wrapper


def resolve_tokenizer_path(path: str | Path | None, default_filename: str) -> Path:
    """Return `path` if given, otherwise `default_filename` in the `TOKENIZER_DIR` directory."""
    if not (path or os.environ.get("TOKENIZER_DIR")):
        raise FileNotFoundError(
            f"Give the path of a tokenizer, or set TOKENIZER_DIR to the folder of {default_filename}."
        )
    resolved_path = Path(path or Path(os.environ["TOKENIZER_DIR"], default_filename))
    if not resolved_path.is_file():
        raise FileNotFoundError(f"There is no tokenizer file at {resolved_path}.")
    return resolved_path
