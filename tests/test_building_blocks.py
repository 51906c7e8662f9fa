"""Tests for the general-purpose operators, sources and runtime helpers."""

import gzip
import random
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from driftdock import Folder, RetryPolicy
from driftdock.operators.components import connected_components
from driftdock.operators.running import with_running_aggregates
from driftdock.runtime.actions import is_transient
from driftdock.runtime.frames import create_local_df
from driftdock.runtime.scratch import shared_folder
from driftdock.sources import text_files
from driftdock.sources.messages import MESSAGE_SCHEMA, messages_from_kafka
from driftdock.sources.replay import replay_in_order
from driftdock.sources.text_files import read_numbered_lines
from driftdock.storage.journal import Journal
from driftdock.streaming.runner import for_each_batch
from tests.model.world import group_by
from tests.support import assert_same_rows, rows_of, session_settings


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_span_partitions(spark, keys):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, f"k{i}"]),
            "at": i,
            "n": rng.randrange(99),
        }
        for i in range(600)
    ]
    expected = []
    for group in group_by(rows, lambda row: row["key"] if keys else None).values():
        for position, row in enumerate(group):
            preceding = [other["n"] for other in group[:position]]
            expected.append(
                (*row.values(), sum(preceding), max(preceding, default=None))
            )

    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "key STRING, at INT, n INT"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = with_running_aggregates(
            df, keys, ["at"], sums={"total": "n"}, maxima={"best": "n"}
        )
        assert_same_rows(totals_df, expected)


def test_connected_components_of_long_chains_and_large_stars(spark):
    nodes = random.Random(2).sample(range(10_000), 900)
    chain = nodes[:400]
    star = nodes[400:898]
    pair = nodes[898:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        pair,
        pair[::-1],
    ]
    rows = [{"node": node, "other": neighbor} for node, neighbor in edges]
    expected = [
        (node, min(members)) for members in (chain, star, pair) for node in members
    ]
    edges_df = create_local_df(spark, rows, "node INT, other INT")
    assert_same_rows(connected_components(edges_df), expected)


def test_lines_are_numbered_in_order_regardless_of_file_splits(spark, tmp_path):
    files = {
        "a b+c%20.txt": [f"first {number}" for number in range(300)],
        "b-10.txt.gz": ["", "zipped"],
        "b-2.txt": [f"last {number}" for number in range(200)],
    }
    for name, lines in files.items():
        content = "\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
    expected_lines = [(name, line) for name, lines in files.items() for line in lines]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_numbered_lines(spark, str(tmp_path))
        assert_same_rows(
            lines_df, [(seq, *line) for seq, line in enumerate(expected_lines)]
        )


@pytest.mark.parametrize("largest_read_whole", [0, 2**20])
def test_lines_are_preserved_with_misleading_extension_or_bom(
    spark, tmp_path, monkeypatch, largest_read_whole
):
    monkeypatch.setattr(text_files, "_LARGEST_FILE_READ_WHOLE", largest_read_whole)
    files = {
        "a b.bz2": "\ufeffplain",
        "a.gz": "one\r\n\ntwo\n",
        "b": "\ufeffone\n\ufefftwo\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    expected_lines = [
        (name, line) for name, content in files.items() for line in content.splitlines()
    ]
    lines_df = read_numbered_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df, [(seq, *line) for seq, line in enumerate(expected_lines)]
    )


def test_replay_sizes_micro_batches_by_bytes(spark, work):
    df = spark.range(60_000, numPartitions=30).selectExpr(
        "id", "sha2(STRING(id), 256) AS text"
    )
    source = replay_in_order(df, "id", work / "replay", most_bytes=500_000)
    files_per_trigger = int(source.options["maxFilesPerTrigger"])
    file_sizes = (work / "replay").file_sizes()
    assert (
        250_000 < files_per_trigger * max(file_sizes) <= 500_000 < sum(file_sizes) / 5
    )


def test_replay_delivers_multiple_micro_batches_in_order(spark, work):
    batches = []
    source = replay_in_order(spark.range(500).repartition(5), "id", work / "replay")
    for_each_batch(
        source.stream(spark),
        lambda batch: batches.append(sorted(rows_of(batch.rows))),
        work / "at",
    ).awaitTermination()
    assert len(batches) >= 3
    assert [number for batch in batches for (number,) in batch] == list(range(500))


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.sql("""
        SELECT *, 'events' AS topic, X'ff' AS key, X'7b7d' AS value, now() AS timestamp,
            array(struct('id' AS key, X'61' AS value),
                struct('id' AS key, BINARY('m' || offset) AS value)) AS headers
        FROM VALUES (0, 5L), (1, 5L), (0, 6L) AS records(partition, offset)
    """)
    messages_df = messages_from_kafka(records_df)
    assert messages_df.dtypes == create_local_df(spark, [], MESSAGE_SCHEMA).dtypes
    first, other_partition, second = rows_of(messages_df.select("seq"))
    assert first < other_partition < second
    assert messages_df.filter("message_id IS NOT NULL").count() == 0

    with_ids_df = messages_from_kafka(records_df, id_header="id")
    assert rows_of(with_ids_df.select("message_id")) == [("m5",), ("m5",), ("m6",)]
    assert with_ids_df.first().attributes == {
        "id": "m5",
        "topic": "events",
        "key": "\ufffd",
    }


def test_exactly_one_concurrent_publish_succeeds(work, tmp_path):
    write_barrier = Barrier(6)

    def publish(writer_id):
        def write(staging_dir):
            staging_dir.write_text("winner", str(writer_id))
            write_barrier.wait()

        return work.publish("prize", write)

    with ThreadPoolExecutor(6) as pool:
        results = list(pool.map(publish, range(6)))
    assert results.count(True) == 1
    assert (work / "prize").read_text("winner") == str(results.index(True))
    assert not list(tmp_path.rglob("_draft*"))


def test_long_journal_is_read_from_compacted_files(work):
    writer = Journal(work, bundle_size=4)
    stale_writer = Journal(work, bundle_size=4)
    entries = [{"number": number} for number in range(10)]
    for entry in entries:
        assert writer.try_append(entry)
        assert list(writer.unread()) == [entry]
    assert not stale_writer.try_append({"number": "too late"})

    with patch.object(
        Folder, "read_text", autospec=True, side_effect=Folder.read_text
    ) as read_spy:
        assert list(stale_writer.unread()) == entries
    assert read_spy.call_count == 4


@pytest.mark.parametrize(("error", "expected_calls"), [(OSError, 3), (ValueError, 1)])
def test_only_transient_errors_are_retried(error, expected_calls):
    calls = []

    def action():
        calls.append(None)
        raise error

    with pytest.raises(error):
        RetryPolicy(attempts=3, first_pause_seconds=0).run(action)
    assert len(calls) == expected_calls


def test_java_storage_error_is_transient(work):
    with pytest.raises(Py4JJavaError) as exc_info:
        work.read_text("absent")
    assert is_transient(exc_info.value)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
