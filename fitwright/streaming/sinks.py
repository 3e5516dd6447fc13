"""Exactly-once sinks for appended rows, complete results and tables backed by Spark's state store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fitwright.session import STATE_SETTINGS, apply_default_settings
from fitwright.sources.files import glob_paths
from fitwright.sources.snapshots import SnapshotStore


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location, output path and trigger interval of a streaming job.

    Without an `interval`, such as "1 minute", the job processes all available data and then stops. Its
    state can outgrow executor memory, so queries start with `session.STATE_SETTINGS`.
    """

    spark: SparkSession
    path: str
    interval: str | None = None

    @property
    def table_path(self) -> str:
        """The job's output directory."""
        return f"{self.path}/table"

    @property
    def progress_path(self) -> str:
        """The checkpoint directory, which holds the job's offsets and state."""
        return f"{self.path}/progress"

    def versions(self, name: str = "table") -> SnapshotStore:
        """Return the named snapshot store, which holds one version per micro-batch."""
        return SnapshotStore(self.spark, f"{self.path}/{name}")

    def has_committed(self) -> bool:
        """Return whether the job has committed at least one micro-batch."""
        return bool(glob_paths(self.spark, self.progress_path, "commits/[0-9]*"))

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append the stream to the output table. Spark's file sink commits each batch exactly once."""
        return self._writer(df).format("parquet").start(self.table_path)

    def hold(self, aggregated_df: DataFrame) -> StreamingQuery:
        """Maintain an aggregation in the state store only, using the noop sink to avoid a second copy."""
        return self._writer(aggregated_df).outputMode("update").format("noop").start()

    def appended(self) -> DataFrame:
        """Read all rows committed by `append`."""
        return self.spark.read.parquet(self.table_path)

    def for_each_batch(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and its ID. The last batch may be replayed after a restart."""
        return self._writer(df).outputMode(mode).foreachBatch(write_batch).start()

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        apply_default_settings(self.spark, STATE_SETTINGS)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", self.progress_path).trigger(
            **trigger
        )
