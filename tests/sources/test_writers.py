"""Tests for job outputs, snapshots and the shared scratch directory."""

from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from fitwright.sources.outputs import JobOutput
from fitwright.sources.scratch import get_scratch_root
from fitwright.sources.snapshots import SnapshotStore
from tests.helpers import read_output, rows


def test_reports_are_fully_written_on_context_exit(spark, tmp_path):
    with JobOutput(spark, "job", tmp_path) as output:
        output.report("given", spark.range(2))
        output.report("built", spark.range, 3)
    assert [len(read_output(tmp_path, name)) for name in ("given", "built")] == [2, 3]


def test_failed_report_fails_job_without_overwriting_output(spark, tmp_path):
    with pytest.raises(AnalysisException, match="exists"), JobOutput(
        spark, "job", tmp_path
    ) as output:
        output.write("table", spark.range(2))
        output.report("table", spark.range(5))
    assert len(read_output(tmp_path, "table")) == 2


def test_output_defaults_to_unique_scratch_directory(spark):
    first_dir, second_dir = (JobOutput(spark, "job").folder for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.startswith(get_scratch_root(spark))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)


def test_snapshots_ignore_incomplete_and_duplicate_writes(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    assert snapshots.latest() is None
    snapshots.write(2, spark.range(1))
    (tmp_path / "version-00000010-unfinished").mkdir()
    assert rows(snapshots.latest()) == [(0,)]
    snapshots.write(10, spark.range(2))
    snapshots.write(10, spark.range(9))
    assert list(snapshots.paths()) == [2, 10]
    assert (snapshots.latest().count(), snapshots.latest(before=10).count()) == (2, 1)
