"""Helpers for running streaming queries with ``foreachBatch``."""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from driftdock.runtime.folders import Folder
from driftdock.runtime.frames import cached


class MicroBatch(NamedTuple):
    """A micro-batch. Its ``name`` is stable across replays and unique across streams."""

    rows: DataFrame
    number: int
    name: str


def with_trigger(
    writer: DataStreamWriter, interval: timedelta | None
) -> DataStreamWriter:
    """Set a processing-time trigger, or an available-now trigger if ``interval`` is None."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str | Folder,
    interval: timedelta | None = None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch, with at-least-once semantics.

    Set ``stateful`` if the stream aggregates or deduplicates. Each micro-batch, which contains the
    updated keys, is then cached and fully materialized once, because Spark only commits state for
    partitions that are fully consumed.
    """
    spark = stream.sparkSession

    def process_batch(df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = MicroBatch(
            _rebind_to_session(spark, df), batch_id, f"stream-{query_id}-{batch_id}"
        )
        if not stateful:
            handler(batch)
            return
        with cached(batch.rows):
            batch.rows.count()
            handler(batch)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", str(checkpoint)
    )
    return with_trigger(writer.foreachBatch(process_batch), interval).start()


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to ``spark``, as the stream's session disables adaptive execution."""
    view_name = f"micro_batch_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
