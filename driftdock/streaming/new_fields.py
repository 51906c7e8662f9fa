"""Alert on schema drift: fields and field types that are new to the warehouse."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by
from pyspark.sql.streaming import StreamingQuery

from driftdock.operators.fields import explode_schema
from driftdock.operators.inference import filter_valid_events, parse_events
from driftdock.runtime.folders import Folder
from driftdock.storage.stream_outputs import BatchLog, CompactingLog
from driftdock.streaming.runner import MicroBatch, for_each_batch

_FIELD = ("table_name", "column_name", "field_type")


class NewFieldAlerts:
    """Appends one row to ``alerts`` per (table, column, type) missing from ``known_columns``.

    ``novelty`` is ``new_type`` if the column was known or seen earlier with another type, otherwise
    ``new_field``. The job keeps state only for fields that it has alerted on.
    """

    def __init__(self, folder: Folder, known_columns: DataFrame):
        self.checkpoint = folder / "checkpoint"
        self.alerts = BatchLog(
            folder / "alerts",
            "table_name STRING, column_name STRING, field_type STRING, first_seq BIGINT, "
            "publish_time TIMESTAMP, publisher_id BIGINT, novelty STRING",
        )
        self._announced = CompactingLog(
            folder / "announced", ", ".join(f"{f} STRING" for f in _FIELD)
        )
        self._listed = known_columns.withColumnRenamed(
            "column_type", "field_type"
        ).select(*_FIELD)

    def start(
        self, messages: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume monitoring a stream of messages that arrive in ``seq`` order."""
        events = filter_valid_events(parse_events(messages)).selectExpr(
            "table_name", "fields", "seq", "publish_time", "publisher_id"
        )
        return for_each_batch(events, self._announce, self.checkpoint, interval)

    def _announce(self, batch: MicroBatch) -> None:
        schemas = _first_occurrences(batch.rows, "table_name", "fields")
        known_fields = self._listed.union(self._announced.read(before=batch.number))
        new_fields = _first_occurrences(explode_schema(schemas), *_FIELD).join(
            known_fields, list(_FIELD), "left_anti"
        )
        # Each column has at most one row per type here. Known types have a null seq and sort first.
        rank_expr = "row_number() OVER (PARTITION BY table_name, column_name ORDER BY seq NULLS FIRST)"
        alerts = (
            new_fields.unionByName(known_fields, allowMissingColumns=True)
            .selectExpr("*", f"IF({rank_expr} = 1, 'new_field', 'new_type') AS novelty")
            .filter("seq IS NOT NULL")
            .withColumnRenamed("seq", "first_seq")
        )
        self.alerts.append(alerts, batch.number)
        self._announced.append(
            self.alerts.read([batch.number]).select(*_FIELD), batch.number
        )


def _first_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.min("seq").alias("seq"),
        min_by("publish_time", "seq").alias("publish_time"),
        min_by("publisher_id", "seq").alias("publisher_id"),
    )
