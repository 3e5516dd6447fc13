"""Shared pytest fixtures: the Spark session, test data directories and config overrides."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fitwright.operators import ordering, selection
from fitwright.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On tables this small, the JVM's optimising compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("fitwright-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / os.environ.get("TEST_SCALE", "sf0.01"))


@pytest.fixture(params=["usual tables", "odd tables"])
def any_data_dir(request: pytest.FixtureRequest, data_root: Path, data_dir: str) -> str:
    """Run a test on the standard dataset and, if available, on its variant with nulls and duplicates."""
    if request.param == "usual tables":
        return data_dir
    return (
        str(data_root / "odd")
        if (data_root / "odd").is_dir()
        else pytest.skip("There are no odd tables.")
    )


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small groups span multiple tasks."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def small_file_parts(spark: SparkSession) -> Iterator[None]:
    """Lower the input split size so that even small files are read as many partitions, if splittable."""
    conf_key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(conf_key, "3001")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(params=["small groups", "large groups"])
def any_group_size(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice: with the default thresholds, and with every group treated as too large for one task."""
    if request.param == "large groups":
        request.getfixturevalue("many_slices")
        monkeypatch.setattr(ordering, "GROUP_ROWS", (0, 0))
        monkeypatch.setattr(selection, "EXACT_BUCKET_ROWS", 5)
