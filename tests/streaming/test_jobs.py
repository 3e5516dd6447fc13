"""Tests for streaming jobs on small synthetic inputs, covering late data, duplicates and crashes before commit."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from fitwright.models.bayes import NaiveBayes
from fitwright.sources.snapshots import SnapshotStore
from fitwright.sources.tables import SCHEMAS, small_table, stream_table
from fitwright.streaming.adverts import (
    profile_adverts,
    score_adverts,
    update_price_model,
)
from fitwright.streaming.decisions import (
    answer_advice_requests,
    keep_premiums_current,
    premium_table,
)
from fitwright.streaming.sinks import StreamConfig
from fitwright.streaming.upserts import UpsertTable
from tests.helpers import rows

JANUARY = datetime(2021, 1, 31, 23, 59)
JUNE = datetime(2021, 6, 1)
KEYED_SCHEMA = "key int, at int"


@pytest.fixture
def two_partitions(spark):
    """Use two shuffle partitions, since committing every state store partition dominates a tiny batch's runtime."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


class StreamHarness:
    def __init__(self, spark, root: Path, table: str):
        self.spark = spark
        self.table = table
        self.inbox = str(root / "inbox")
        self.folder = StreamConfig(spark, str(root / "job"))

    def deliver(self, *records: dict) -> None:
        schema = StructType.fromDDL(SCHEMAS[self.table])
        batch_df = small_table(
            self.spark, [map(record.get, schema.names) for record in records], schema
        )
        batch_df.coalesce(1).write.mode("append").parquet(self.inbox)

    def run(self, job, *args) -> None:
        job(
            stream_table(self.spark, self.inbox, self.table, 1), self.folder, *args
        ).awaitTermination()

    def crash_after_a_write(self, job) -> None:
        """Run the job and inject a failure after it writes a snapshot but before Spark commits the batch."""
        original_write = SnapshotStore.write

        def write_and_fail(*args, **kwargs) -> None:
            original_write(*args, **kwargs)
            raise OSError("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="on purpose"
        ):
            patch.setattr(SnapshotStore, "write", write_and_fail)
            self.run(job)

    def crash_before_the_commit(self, job) -> None:
        """Run the job, then delete its last commit log entry to simulate a crash between state update and commit."""
        self.run(job)
        commits_dir = Path(self.folder.progress_path, "commits")
        last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


def test_stale_or_duplicate_request_does_not_overwrite_newer_premium(spark, tmp_path):
    def make_request(request_id, policy_id, requested_at, grade):
        return dict(
            request_id=request_id,
            policy_id=policy_id,
            requested_at=requested_at,
            previous_grade=grade,
        )

    harness = StreamHarness(spark, tmp_path, "policy_requests")
    harness.deliver(make_request(1, 10, JUNE, 4), make_request(2, 20, JUNE, 4))
    harness.crash_before_the_commit(keep_premiums_current)
    assert premium_table(harness.folder).read() is None
    harness.deliver(
        make_request(3, 10, JANUARY, 0),
        make_request(4, 20, JUNE, 0),
        make_request(2, 20, JUNE, 4),
    )
    harness.run(keep_premiums_current)
    assert rows(premium_table(harness.folder).read().drop("requested_at")) == [
        (10, 1, 3, 9500),
        (20, 4, 0, 8000),
    ]


def test_upsert_table_keeps_latest_records_and_history_across_restart(
    spark, tmp_path, two_partitions
):
    input_dir = tmp_path / "inbox"
    table = UpsertTable(StreamConfig(spark, str(tmp_path)), ["key"], ["at"])
    batches = [
        [(key, 5) for key in range(400)],
        [],
        *([(7 * n % 25, n % 11), (390 + n, n)] for n in range(40)),
    ]

    def get_latest_records(num_batches: int) -> list[tuple]:
        return sorted(dict(sorted(sum(batches[:num_batches], []))).items())

    input_dir.mkdir()
    assert table.read() is None
    for batch_ids in (range(20), range(20, 42)):
        for batch_id in batch_ids:
            (input_dir / f"{batch_id}.csv").write_text(
                "".join(f"{key},{at}\n" for key, at in batches[batch_id]) + "\n"
            )
            os.utime(input_dir / f"{batch_id}.csv", (batch_id + 1, batch_id + 1))
        table.follow(
            spark.readStream.option("maxFilesPerTrigger", 1).csv(
                str(input_dir), KEYED_SCHEMA
            )
        ).awaitTermination()
    assert rows(table.read()) == get_latest_records(42)
    assert rows(table.read(batch=9)) == get_latest_records(10)
    assert rows(table.changes(41)) == [
        (41, key, dict(get_latest_records(42))[key]) for key, _ in batches[41]
    ]
    assert "RocksDB" in (tmp_path / "progress/offsets/0").read_text()


def test_empty_upsert_table_preserves_schema(spark, tmp_path, two_partitions):
    table = UpsertTable(StreamConfig(spark, str(tmp_path)), ["key"], ["at"])
    small_table(spark, [], KEYED_SCHEMA).write.parquet(str(tmp_path / "inbox"))
    table.follow(
        spark.readStream.schema(KEYED_SCHEMA).parquet(str(tmp_path / "inbox"))
    ).awaitTermination()
    assert (table.read().dtypes, table.read().count()) == (
        [("key", "int"), ("at", "int")],
        0,
    )


def test_requests_are_deduplicated_regardless_of_lateness(spark, tmp_path):
    rental_request = dict(
        request_id=1, kind="rental", requested_at=JANUARY, rental=(True, 30, 4.0)
    )
    harness = StreamHarness(spark, tmp_path, "advice_requests")
    harness.deliver(
        rental_request,
        rental_request,
        dict(request_id=2, kind="roof", requested_at=JUNE),
    )
    harness.run(answer_advice_requests)
    harness.deliver(
        rental_request, dict(request_id=3, kind="aircon", requested_at=JANUARY)
    )
    harness.run(answer_advice_requests)
    assert rows(harness.folder.appended()) == [
        (1, "rental", None, None, True, 30),
        (2, "roof", 0, None, None, None),
        (3, "aircon", None, 9000, None, None),
    ]
    assert "RocksDB" in (tmp_path / "job/progress/offsets/0").read_text()


def test_streaming_scores_match_batch_scores(spark, tmp_path):
    train_df = small_table(
        spark, [("a", True), ("a", False), ("b", False)], "mark string, high boolean"
    )
    model = NaiveBayes.fit(train_df, "high", ["mark"])
    model_path = str(tmp_path / "model")
    model.save(spark, model_path)
    harness = StreamHarness(spark, tmp_path, "car_ads")
    for ad_id, mark in enumerate(["a", None, "b"]):
        harness.deliver(dict(ad_id=ad_id, mark=mark))
        harness.run(score_adverts, model_path)
    batch_scores_df = model.score(spark.read.parquet(harness.inbox)).select(
        "ad_id", "posterior", "predicted"
    )
    assert rows(harness.folder.appended()) == rows(batch_scores_df)


def test_late_ads_are_counted_once_in_their_event_time_month(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "car_ads")
    harness.deliver(
        dict(posted_at=JANUARY, fuel="Petrol"), dict(posted_at=JUNE, fuel="-")
    )
    harness.crash_after_a_write(profile_adverts)
    harness.deliver(dict(posted_at=JANUARY), dict(fuel=""))
    harness.run(profile_adverts)
    assert rows(
        harness.folder.versions()
        .latest()
        .where("column_name = 'fuel'")
        .drop("column_name")
    ) == [
        ("2021-01", 2, 1, 0, 0.5),
        ("2021-06", 1, 0, 1, 1),
        ("unknown", 1, 0, 1, 1),
    ]


def test_price_model_update_is_idempotent_on_batch_replay(spark, tmp_path):
    def make_ad(year, mileage):
        return dict(build_year=year, mileage=mileage, price=7 + 10 * year - 2 * mileage)

    harness = StreamHarness(spark, tmp_path, "car_ads")
    harness.deliver(make_ad(2000, 5), dict(price=1))
    harness.run(update_price_model)
    assert rows(harness.folder.versions().latest()) == [
        (1, None, None, None, None, None)
    ]
    harness.deliver(make_ad(2010, 9), make_ad(2015, 1))
    harness.crash_after_a_write(update_price_model)
    harness.deliver(make_ad(2020, 40))
    harness.run(update_price_model)
    assert rows(harness.folder.versions().latest()) == [
        pytest.approx((4, 7, 10, -2, 1, 0))
    ]
