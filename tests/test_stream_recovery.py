"""Tests for stream restarts, crash recovery and state persistence."""

from dataclasses import replace

import pyarrow
import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from driftdock import Source
from driftdock.runtime.frames import create_local_df, read_folders
from driftdock.storage import stream_outputs
from driftdock.storage.stream_outputs import BatchLog, CompactingLog, StateTable
from driftdock.streaming.ingest import start_archiving
from driftdock.streaming.lateness import LateDeliveries
from driftdock.streaming.matchmaking import MatchmakingWaits
from driftdock.streaming.monitors import InvalidRateAlerts
from driftdock.streaming.new_fields import NewFieldAlerts
from driftdock.streaming.runner import MicroBatch
from tests.support import (
    assert_same_rows,
    column_list,
    write_deliveries,
    envelope,
    failing,
    rows_of,
)


@pytest.fixture
def inbox(work, tmp_path):
    (tmp_path / "inbox").mkdir()
    return work / "inbox"


@pytest.fixture
def stream(spark, inbox):
    return Source(str(inbox)).stream(spark)


def remove_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after a micro-batch's last write."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in (
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ):
        path.unlink()


def test_archiving_is_idempotent_across_restarts(spark, stream, inbox, tmp_path):
    for seq in (1, 2):
        write_deliveries(inbox, ["anything"], first_seq=seq)
        start_archiving(
            stream, str(tmp_path / "raw"), tmp_path / "checkpoint"
        ).awaitTermination()
        remove_last_commit(tmp_path / "checkpoint")
    assert_same_rows(
        Source(str(tmp_path / "raw")).read(spark).select("seq"), [(1,), (2,)]
    )


def test_new_field_alerts_are_emitted_once_across_restarts(
    spark, stream, inbox, work, tmp_path
):
    catalog_df = column_list(spark, t={"table_name": "string"})
    for seq, data in enumerate([{"a": 1}, {"a": 2}, {"a": "x"}]):
        write_deliveries(inbox, [envelope("t", **data)], first_seq=seq)
        job = NewFieldAlerts(work, catalog_df)
        job.start(stream).awaitTermination()
        remove_last_commit(tmp_path / "checkpoint")
    alerts_df = job.alerts.read().select("field_type", "first_seq", "novelty")
    assert_same_rows(alerts_df, [("double", 0, "new_field"), ("string", 2, "new_type")])


def test_high_water_mark_is_restored_after_crash(stream, inbox, work):
    job = LateDeliveries(work)
    write_deliveries(inbox, ["", ""], minutes=[0, 60])
    job.start(stream).awaitTermination()
    write_deliveries(
        inbox, ["", "", ""], first_seq=3, message_ids=[1, 4, 5], minutes=[0, 49, 50]
    )
    with failing(BatchLog, "append"), pytest.raises(StreamingQueryException):
        job.start(stream).awaitTermination()
    LateDeliveries(work).start(stream).awaitTermination()
    late_df = job.late.read().selectExpr(
        "seq", "behind_micros DIV 60000000", "is_redelivery"
    )
    assert_same_rows(late_df, [(3, 60, True), (4, 11, False)])


def test_late_valid_messages_retract_alert(stream, inbox, work):
    job = InvalidRateAlerts(work, min_messages=2, max_rate=0.5)
    write_deliveries(inbox, ["not json"] * 2)
    job.start(stream).awaitTermination()
    assert job.alerts.read().count() == 4
    write_deliveries(inbox, [envelope("t")] * 2, first_seq=3)
    job.start(stream).awaitTermination()
    assert job.alerts.read().count() == 0


def test_state_table_is_consistent_across_snapshots_and_replays(spark, work):
    schema = "key STRING, value INT"
    table = StateTable(work, schema, ["key"], snapshot_every=2)
    upserts = [{"a": 5, None: 1}, {"a": 4}, {"b": 3}, {}, {None: 0}]
    for batch_id in (0, 0, 1, 1, 2, 3, 4, 4):
        rows = [
            {"key": key, "value": value} for key, value in upserts[batch_id].items()
        ]
        table.upsert(create_local_df(spark, rows, schema), batch_id)
    assert_same_rows(table.read(), [("a", 4), ("b", 3), (None, 0)])
    assert len((work / "snapshots").names()) == 2


def test_log_is_consistent_across_compaction_and_replays(spark, work):
    log = CompactingLog(work, "id BIGINT, day BIGINT", partition="day")
    for batch_id in (*range(10), 9, 10, 11):
        batch_df = spark.range(batch_id, batch_id + (batch_id != 3))
        log.append(batch_df.selectExpr("id", "id % 2 - 1 AS day"), batch_id)
    assert_same_rows(
        log.read(before=11).select("id"), [(n,) for n in range(11) if n != 3]
    )
    pruned_df = log.read(before=12, only=[0, 5])
    assert_same_rows(pruned_df.select("id"), [(1,), (5,), (7,), (9,), (11,)])
    assert len(pruned_df.inputFiles()) == 2


def test_folder_reads_stay_bounded_after_1000_batches(
    spark, work, tmp_path, monkeypatch
):
    def write_fake_history(name, make_row):
        for batch_ids in (
            *(range(batch_id, batch_id + 1) for batch_id in range(1000)),
            range(1000),
        ):
            partition_dir = (
                tmp_path / name / f"{batch_ids[0]}-{batch_ids[-1]}" / "part=0"
            )
            partition_dir.mkdir(parents=True)
            pyarrow.parquet.write_table(
                pyarrow.Table.from_pylist([*map(make_row, batch_ids)]),
                partition_dir / "rows",
            )

    base_field = {"table_name": "t", "field_type": "double"}
    write_fake_history("announced", lambda n: base_field | {"column_name": f"c{n}"})
    write_fake_history(
        "results", lambda n: {"match_id": f"m{n}", "step": "failed", "at": 9, "day": 0}
    )
    alerts_job = NewFieldAlerts(work, column_list(spark))
    waits_job = MatchmakingWaits(work)
    observed_fields_df = spark.sql("""
        SELECT 't' table_name, array('c7 double', 'new double') fields,
            1L seq, now() publish_time, 1L publisher_id
    """)
    match_start_df = spark.sql(
        "SELECT 'm7' match_id, STRING(NULL) step, BIGINT(NULL) at, 5L started"
    )
    opened_folders = []

    def spy_read_folders(spark, folders, schema):
        opened_folders.extend(folders := list(folders))
        return read_folders(spark, folders, schema)

    monkeypatch.setattr(stream_outputs, "read_folders", spy_read_folders)
    for batch_id in (1000, 1001):
        opened_folders.clear()
        alerts_job._announce(MicroBatch(observed_fields_df, batch_id, ""))
        waits_job._pair(MicroBatch(match_start_df, batch_id, ""))
    assert len(opened_folders) <= 5
    assert rows_of(alerts_job.alerts.read().select("column_name")) == [("new",)]
    assert rows_of(waits_job.waits.read().select("outcome", "wait_micros")) == [
        ("failed", 4)
    ]
