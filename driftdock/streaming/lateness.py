"""Flag late-arriving deliveries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftdock.functions.times import to_microseconds
from driftdock.operators.running import with_running_aggregates
from driftdock.runtime.folders import Folder
from driftdock.storage.stream_outputs import BatchLog
from driftdock.streaming.redeliveries import all_deliveries, first_seqs, with_first_seqs
from driftdock.streaming.runner import MicroBatch, for_each_batch


class LateDeliveries:
    """Appends to ``late`` each delivery published more than ``tolerance`` before its watermark.

    A delivery's watermark is the maximum ``publish_time`` of all preceding deliveries. Spark's own
    watermark advances only between micro-batches; this one advances per row, so the result shows
    exactly how much lateness a downstream job has to allow.
    """

    def __init__(self, folder: Folder, tolerance: timedelta = timedelta(minutes=10)):
        self.tolerance = tolerance
        self.checkpoint = folder / "checkpoint"
        self.late = BatchLog(
            folder / "late",
            "seq BIGINT, publisher_id BIGINT, behind_micros BIGINT, is_redelivery BOOLEAN",
        )
        self._marks = BatchLog(folder / "marks", "published BIGINT")

    def start(
        self, messages: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume monitoring a stream of messages that arrive in ``seq`` order."""
        deliveries = messages.selectExpr(
            "seq",
            "message_id",
            "publisher_id",
            "unix_micros(publish_time) AS published",
        )
        stream = with_first_seqs(deliveries)
        return for_each_batch(
            stream, self._flag, self.checkpoint, interval, stateful=True
        )

    def _flag(self, batch: MicroBatch) -> None:
        # Carry the previous watermark forward as an extra row. Its seq is null, so it sorts first.
        watermark = self._marks.read([batch.number - 1])
        deliveries = all_deliveries(batch.rows).unionByName(
            watermark, allowMissingColumns=True
        )
        first_seen = first_seqs(batch.rows).selectExpr("seq", "true AS is_first")
        late = (
            with_running_aggregates(
                deliveries, [], ["seq"], maxima={"mark": "published"}
            )
            .selectExpr("seq", "publisher_id", "mark - published AS behind_micros")
            .filter(f"behind_micros > {to_microseconds(self.tolerance)}")
            .join(first_seen, "seq", "left")
            .selectExpr("* EXCEPT (is_first)", "is_first IS NULL AS is_redelivery")
        )
        self.late.append(late, batch.number)
        self._marks.append(
            deliveries.agg(F.max("published").alias("published")), batch.number
        )
