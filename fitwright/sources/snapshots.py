"""Versioned table snapshots for jobs that must resume after a restart."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fitwright.sources.files import glob_paths


@dataclass(frozen=True)
class SnapshotStore:
    """Stores each version of a table in its own Parquet directory under `folder`.

    A version is committed once Spark writes its `_SUCCESS` marker. Each attempt uses a new
    directory, so partial writes are ignored and nothing is ever overwritten.
    """

    spark: SparkSession
    folder: str

    def paths(self) -> dict[int, str]:
        """Return the path of each committed version, keyed by version number in ascending order."""
        markers = glob_paths(self.spark, self.folder, "version-*/_SUCCESS")
        committed_paths = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return dict(
            sorted((int(path.split("-")[-2]), path) for path in committed_paths)
        )

    def write(self, number: int, table: DataFrame) -> None:
        """Write a version. This is a no-op if that version is already committed."""
        if number not in self.paths():
            writer = table.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(f"{self.folder}/version-{number:08d}-{uuid.uuid4().hex}")

    def latest(self, before: int | None = None) -> DataFrame | None:
        """Read the latest version, or the latest one lower than `before`. Return None if there is none."""
        paths = [
            path
            for version, path in self.paths().items()
            if before is None or version < before
        ]
        return self.spark.read.parquet(paths[-1]) if paths else None
