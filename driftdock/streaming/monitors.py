"""Streaming metrics for messages and dead letters.

These jobs set no watermark, because every delivery must be counted no matter how late it is. The
counts need one small state row per window. ``DeadLetterIncidents`` also retains every
``letter_id`` indefinitely, so its state grows with the number of dead letters. Each job stores its
checkpoint and tables under the given ``folder``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, window
from pyspark.sql.streaming import StreamingQuery

from driftdock.functions.times import to_microseconds, period_number
from driftdock.operators.dead_letters import parse_dead_letters
from driftdock.operators.inference import parse_events
from driftdock.runtime.folders import Folder
from driftdock.storage.stream_outputs import StateTable
from driftdock.streaming.runner import MicroBatch, for_each_batch


class TableTraffic:
    """Hourly counts of messages, invalid messages and bytes per target table, in ``hours``."""

    def __init__(self, folder: Folder):
        self.checkpoint = folder / "checkpoint"
        self.hours = StateTable(
            folder / "hours",
            "hour_start TIMESTAMP, table_name STRING, message_count BIGINT, "
            "invalid_count BIGINT, payload_bytes BIGINT, largest_payload INT",
            keys=["hour_start", "table_name"],
        )

    def start(
        self, messages: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume aggregating a stream of messages."""
        size_expr = "coalesce(length(payload), 0)"
        counts = (
            parse_events(messages)
            .groupBy(window("publish_time", "1 hour"), "table_name")
            .agg(
                count("*").alias("message_count"),
                count("error").alias("invalid_count"),
                expr(f"sum({size_expr}) AS payload_bytes"),
                expr(f"max({size_expr}) AS largest_payload"),
            )
            .selectExpr("window.start AS hour_start", "* EXCEPT (window)")
        )
        return for_each_batch(
            counts, self._save, self.checkpoint, interval, stateful=True
        )

    def _save(self, batch: MicroBatch) -> None:
        self.hours.upsert(batch.rows, batch.number)


class InvalidRateAlerts:
    """Tracks the invalid message rate over a one-hour window that slides every 15 minutes.

    ``windows`` holds every window. ``alerts`` holds those with at least ``min_messages`` messages
    and a rate above ``max_rate``. Late-arriving valid messages can clear an alert.
    """

    def __init__(self, folder: Folder, min_messages: int = 10, max_rate: float = 0.25):
        schema = (
            "window_start TIMESTAMP, message_count BIGINT, invalid_count BIGINT, "
            "invalid_rate DOUBLE, is_alert BOOLEAN"
        )
        self.checkpoint = folder / "checkpoint"
        self.windows = StateTable(folder / "windows", schema, keys=["window_start"])
        self.alerts = StateTable(folder / "alerts", schema, keys=["window_start"])
        self._is_alert = (
            f"message_count >= {min_messages} AND invalid_rate > {max_rate}D"
        )

    def start(
        self, messages: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume monitoring a stream of messages."""
        rates = (
            parse_events(messages)
            .select("publish_time", "error")
            .groupBy(window("publish_time", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("message_count"),
                count("error").alias("invalid_count"),
            )
            .selectExpr(
                "window.start AS window_start",
                "* EXCEPT (window)",
                "invalid_count / message_count AS invalid_rate",
            )
            .withColumn("is_alert", expr(self._is_alert))
        )
        return for_each_batch(
            rates, self._save, self.checkpoint, interval, stateful=True
        )

    def _save(self, batch: MicroBatch) -> None:
        self.windows.upsert(batch.rows, batch.number)
        self.alerts.replace(
            self.windows.read(as_of=batch.number).filter("is_alert"), batch.number
        )


class DeadLetterIncidents:
    """Sessionizes dead letters into incidents by table and reason.

    A session window would send all rows of an incident through one task. Instead, the stream
    counts dead letters in tumbling windows of length ``gap``. Rows in the same window always
    belong to the same incident, so each window's first and last timestamps are enough to
    reconstruct the incidents exactly.
    """

    def __init__(self, folder: Folder, gap: timedelta = timedelta(minutes=10)):
        self.gap = gap
        self.checkpoint = folder / "checkpoint"
        self._periods = StateTable(
            folder / "periods",
            "table_name STRING, reason STRING, period BIGINT, "
            "first_time TIMESTAMP, last_time TIMESTAMP, letters BIGINT",
            keys=["table_name", "reason", "period"],
        )

    def start(
        self, deliveries: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume consuming a dead-letter topic, deduplicating on ``letter_id``."""
        period_expr = period_number(
            "publish_time", max(self.gap, timedelta(microseconds=1))
        )
        period_stats = (
            parse_dead_letters(deliveries)
            .groupBy("table_name", "reason", expr(period_expr).alias("period"))
            .agg(
                F.min("publish_time").alias("first_time"),
                F.max("publish_time").alias("last_time"),
                count("*").alias("letters"),
            )
        )
        return for_each_batch(
            period_stats, self._save, self.checkpoint, interval, stateful=True
        )

    def _save(self, batch: MicroBatch) -> None:
        self._periods.upsert(batch.rows, batch.number)

    def incidents(self) -> DataFrame:
        """Return all incidents so far, including open ones. Late data may still merge incidents."""
        window_spec = "OVER (PARTITION BY table_name, reason ORDER BY period)"
        gap_expr = (
            f"unix_micros(first_time) - lag(unix_micros(last_time)) {window_spec}"
        )
        return (
            self._periods.read()
            .selectExpr("*", f"{gap_expr} > {to_microseconds(self.gap)} AS follows_gap")
            .selectExpr("*", f"count_if(follows_gap) {window_spec} AS incident")
            .groupBy("table_name", "reason", "incident")
            .agg(
                F.min("first_time").alias("started_at"),
                F.max("last_time").alias("ended_at"),
                F.sum("letters").alias("letter_count"),
            )
            .drop("incident")
        )
