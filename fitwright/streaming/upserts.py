"""Streaming upserts into a keyed table backed by Spark's state store.

Spark commits the table together with the stream's checkpoint, writes only each batch's changes, and handles
compaction and file cleanup. The state data source can read the table even while the stream is running.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from fitwright.functions.columns import as_column
from fitwright.streaming.sinks import StreamConfig

# The state data source names each value field after its aggregate function.
_COLUMNS = ("key.*", "value.max.*")


@dataclass(frozen=True)
class UpsertTable:
    """Keeps the latest row per `key`, ordered by `newest_by` with the remaining columns as tiebreakers.

    Null is a valid key and sorts before any other value. The key columns come first, followed by `newest_by`.
    """

    folder: StreamConfig
    key: Sequence[str]
    newest_by: Sequence[str]

    def follow(self, df: DataFrame) -> StreamingQuery:
        """Upsert a stream of rows. Older rows never overwrite newer ones, and duplicates have no effect.

        Partial aggregation reduces each task's rows to one per key before the shuffle, so hot keys cause no skew.
        """
        value_columns = [
            name for name in df.columns if name not in (*self.key, *self.newest_by)
        ]
        latest_row = F.max(struct(*map(as_column, [*self.newest_by, *value_columns])))
        return self.folder.hold(df.groupBy(*map(as_column, self.key)).agg(latest_row))

    def read(self, batch: int | None = None) -> DataFrame | None:
        """Read the table as of `batch`, by default the last committed one. Return None before the first commit.

        Spark retains the last `spark.sql.streaming.minBatchesToRetain` batches (100 by default).
        """
        if not self.folder.has_committed():
            return None
        return (
            self._reader(batchId=batch)
            .load(self.folder.progress_path)
            .select(*_COLUMNS)
        )

    def changes(self, first_batch: int, last_batch: int | None = None) -> DataFrame:
        """Read the change feed: for each `batch` in the range, the resulting row for every key it received."""
        reader = self._reader(
            readChangeFeed=True,
            changeStartBatchId=first_batch,
            changeEndBatchId=last_batch,
        )
        return reader.load(self.folder.progress_path).selectExpr(
            "batch_id AS batch", *_COLUMNS
        )

    def _reader(self, **options: int | None) -> DataFrameReader:
        non_null_options = {
            name: value for name, value in options.items() if value is not None
        }
        return self.folder.spark.read.format("statestore").options(**non_null_options)
