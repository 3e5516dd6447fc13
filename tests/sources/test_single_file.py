"""Tests for writing multiple partitions to a single file."""

import math

import pytest
from py4j.protocol import Py4JJavaError

from fitwright.sources import single_file
from fitwright.sources.single_file import write_single_file


@pytest.mark.parametrize("n", [0, 3, 5000])
def test_writes_header_followed_by_all_lines(spark, tmp_path, n):
    path = tmp_path / "new folder" / "lines.csv"
    write_single_file(
        spark.range(0, n, numPartitions=7).selectExpr("'é\\n' || id"),
        str(path),
        "naïve",
    )
    assert (
        path.read_bytes()
        == "".join(["naïve\n", *(f"é\n{i}\n" for i in range(n))]).encode()
    )
    assert spark.read.text(str(path)).count() == 1 + 2 * n


@pytest.mark.parametrize(
    ("task_bytes", "letters"), [(1001, 5), (1100, 5), (1_500_001, 10_000)]
)
def test_each_large_part_file_is_copied_by_multiple_tasks(
    spark, tmp_path, monkeypatch, task_bytes, letters
):
    monkeypatch.setattr(single_file, "TASK_BYTES", task_bytes, raising=False)
    lines_df = spark.range(10_000, 10_550, numPartitions=2).selectExpr(
        f"id || repeat('é', {letters})"
    )
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        write_single_file(lines_df, str(tmp_path / "n.csv"), "n")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    body = "".join(f"{i}{'é' * letters}\n" for i in range(10_000, 10_550)).encode()
    assert (tmp_path / "n.csv").read_bytes() == b"n\n" + body
    [copy_stage_id] = tracker.getJobInfo(
        max(tracker.getJobIdsForGroup(str(tmp_path)))
    ).stageIds
    assert (
        tracker.getStageInfo(copy_stage_id).numTasks
        == 2 * math.ceil(len(body) / 2 / task_bytes)
        > 2
    )


def test_writes_to_non_local_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.single.link./out", tmp_path.as_uri()
    )
    write_single_file(
        spark.range(0, 9, numPartitions=3).selectExpr("string(id)"),
        "viewfs://single/out/n.csv",
        "n",
    )
    assert (tmp_path / "n.csv").read_text().splitlines() == list("n012345678")


def test_does_not_overwrite_existing_file(spark, tmp_path):
    (tmp_path / "n.csv").write_text("kept")
    with pytest.raises(Py4JJavaError, match="already exists"):
        write_single_file(
            spark.range(3).selectExpr("string(id)"), str(tmp_path / "n.csv"), "n"
        )
    assert (tmp_path / "n.csv").read_text() == "kept"
