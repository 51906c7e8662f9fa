"""Streaming ingestion."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from driftdock.operators.dead_letters import DEAD_LETTER_AS_JSON
from driftdock.plans.loader import Loader
from driftdock.runtime.folders import Folder, safe_name
from driftdock.storage.dead_letters import DeadLetters
from driftdock.streaming.redeliveries import first_deliveries, with_first_seqs
from driftdock.streaming.runner import MicroBatch, for_each_batch, with_trigger


def start_ingestion(
    messages: DataFrame,
    loader: Loader,
    checkpoint: str | Folder,
    interval: timedelta | None = None,
    drop_redeliveries: bool = False,
) -> StreamingQuery:
    """Load a stream of messages, creating tables and evolving their schemas as needed.

    Each micro-batch is loaded as one dataset batch, named after the checkpoint's query id and the
    batch id. A restart therefore completes an interrupted batch instead of duplicating it, and
    batch names never collide across checkpoints. If messages arrive in ``seq`` order, the result
    is independent of micro-batch boundaries.

    With ``drop_redeliveries``, only the first delivery of each ``message_id`` is loaded.
    """

    def load(batch: MicroBatch) -> None:
        loader.load(
            first_deliveries(batch.rows) if drop_redeliveries else batch.rows,
            batch.name,
        )

    loader.dataset.register()
    stream = with_first_seqs(messages) if drop_redeliveries else messages
    return for_each_batch(
        stream, load, checkpoint, interval, stateful=drop_redeliveries
    )


def start_concurrent_ingestion(
    streams: Mapping[str, DataFrame],
    loader: Loader,
    checkpoint_root: Folder,
    interval: timedelta | None = None,
) -> list[StreamingQuery]:
    """Load several named streams into one dataset concurrently.

    Each stream gets its own checkpoint and view of the dataset, as if it ran in a separate
    application. The first stream to register a table or column determines its type; the others
    detect the conflict and replan their batch.
    """
    return [
        start_ingestion(
            messages, loader.reopened(), checkpoint_root / safe_name(name), interval
        )
        for name, messages in streams.items()
    ]


def start_archiving(
    messages: DataFrame,
    path: str,
    checkpoint: str | Folder,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Archive each raw delivery to Parquet exactly once, so that ingestion can be replayed."""
    writer = messages.writeStream.format("parquet").option(
        "checkpointLocation", str(checkpoint)
    )
    return with_trigger(writer, interval).start(path)


def start_forwarding(
    dead_letters: DeadLetters,
    sink_format: str,
    sink_options: Mapping[str, str],
    checkpoint: str | Folder,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Forward dead letters to any sink that accepts a ``value`` column, such as a Kafka topic.

    Forwarding runs as a separate query, so a sink outage does not block ingestion.
    """
    values = dead_letters.stream().selectExpr(f"{DEAD_LETTER_AS_JSON} AS value")
    writer = values.writeStream.format(sink_format).options(**sink_options)
    return with_trigger(
        writer.option("checkpointLocation", str(checkpoint)), interval
    ).start()
