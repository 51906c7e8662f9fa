"""Queries that run a streaming job on the inputs and report its output."""

from pyspark.sql import DataFrame, SparkSession

from driftdock.queries.trial import Sandbox, ordered_stream
from driftdock.runtime.scratch import new_work_folder
from driftdock.sources.inputs import Inputs
from driftdock.sources.messages import Source
from driftdock.streaming.headers import HeaderIngestion
from driftdock.streaming.ingest import start_archiving, start_ingestion
from driftdock.streaming.lateness import LateDeliveries
from driftdock.streaming.latest_rows import LatestRows
from driftdock.streaming.matchmaking import MatchmakingWaits
from driftdock.streaming.monitors import (
    DeadLetterIncidents,
    InvalidRateAlerts,
    TableTraffic,
)
from driftdock.streaming.new_fields import NewFieldAlerts

LATEST_LOGIN_COLUMNS = {
    "player_id": "string",
    "event_timestamp": "timestamp",
    "event_id": "string",
    "platform": "string",
    "app_version": "string",
}


def _run_stream_ingestion(
    spark: SparkSession, folder: str, drop_redeliveries: bool
) -> DataFrame:
    inputs = Inputs(spark, folder)
    sandbox = Sandbox(spark, inputs.column_list())
    messages = ordered_stream(inputs.deliveries())
    start_ingestion(
        messages,
        sandbox.loader,
        sandbox.checkpoint,
        drop_redeliveries=drop_redeliveries,
    ).awaitTermination()
    return sandbox.outcomes()


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the stream into a raw archive and return metadata for each archived delivery."""
    work_dir = new_work_folder(spark)
    messages = Inputs(spark, folder).message_stream()
    archive_path = (work_dir / "archive").path
    start_archiving(messages, archive_path, work_dir / "checkpoint").awaitTermination()
    archived = Source(archive_path).read(spark)
    return archived.selectExpr(
        "seq",
        "message_id",
        "publish_time",
        "length(payload) AS payload_bytes",
        "sha2(payload, 256) AS payload_sha256",
        "IF(attributes IS NULL, 0, size(attributes)) AS attribute_count",
        "attributes['sdk'] AS sdk",
    )


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the stream and report whether each message was loaded or dead-lettered."""
    outcomes = _run_stream_ingestion(spark, folder, drop_redeliveries=False)
    return outcomes.select("seq", "table_name", "outcome", "filled_columns")


def ingest_stream_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the stream, deduplicating redeliveries, and report each message's outcome."""
    outcomes = _run_stream_ingestion(spark, folder, drop_redeliveries=True)
    return outcomes.select("message_id", "seq", "table_name", "outcome")


def ingest_with_headers(
    spark: SparkSession, folder: str, id_header: str = "message-id"
) -> DataFrame:
    """Ingest the second broker's stream and report each delivery's attributes and outcome."""
    inputs = Inputs(spark, folder)
    sandbox = Sandbox(spark, inputs.column_list())
    job = HeaderIngestion(sandbox.folder, sandbox.loader, id_header)
    job.start(ordered_stream(inputs.relayed())).awaitTermination()
    pairs = "transform(sort_array(map_entries(attributes)), a -> concat_ws('=', a.key, a.value))"
    outcomes = sandbox.outcomes().selectExpr(
        "seq", "table_name AS loaded_into", "outcome"
    )
    return (
        job.deliveries.read()
        .join(outcomes, "seq", "left")
        .selectExpr(
            "seq",
            "message_id",
            f"array_join({pairs}, ',') AS attributes",
            "coalesce(loaded_into, table_name) AS table_name",
            "coalesce(outcome, IF(is_redelivery, 'redelivered', NULL)) AS outcome",
        )
    )


def stream_table_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of messages, invalid messages and bytes per destination table."""
    job = TableTraffic(new_work_folder(spark))
    job.start(Inputs(spark, folder).message_stream()).awaitTermination()
    return job.hours.read()


def stream_invalid_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid message rate and alert status for each one-hour sliding window."""
    job = InvalidRateAlerts(new_work_folder(spark))
    job.start(Inputs(spark, folder).message_stream()).awaitTermination()
    return job.windows.read()


def stream_new_field_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the first occurrence of each field or field type absent from the warehouse schemas."""
    inputs = Inputs(spark, folder)
    job = NewFieldAlerts(new_work_folder(spark), inputs.column_list())
    job.start(ordered_stream(inputs.deliveries())).awaitTermination()
    return job.alerts.read()


def stream_dead_letter_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise the dead-letter stream into incidents by table and reason."""
    job = DeadLetterIncidents(new_work_folder(spark))
    job.start(Inputs(spark, folder).letter_stream()).awaitTermination()
    return job.incidents()


def stream_late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return late deliveries that lagged far behind the stream's progress."""
    job = LateDeliveries(new_work_folder(spark))
    deliveries = Inputs(spark, folder).deliveries().drop("payload", "attributes")
    job.start(ordered_stream(deliveries)).awaitTermination()
    return job.late.read()


def stream_upsert_latest_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's latest login, seeded from stored logins and upserted from the stream."""
    inputs = Inputs(spark, folder)
    sandbox = Sandbox(spark, inputs.column_list())
    job = LatestRows(sandbox.folder, sandbox.loader, "login", LATEST_LOGIN_COLUMNS)
    job.seed(inputs.stored("login"))
    job.start(ordered_stream(inputs.deliveries())).awaitTermination()
    return job.state.read()


def stream_matchmaking_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each matchmaking start event with its result and wait time."""
    job = MatchmakingWaits(new_work_folder(spark))
    job.start(Inputs(spark, folder).message_stream()).awaitTermination()
    return job.waits.read()
