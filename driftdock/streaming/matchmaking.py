"""Join each matchmaking start to its result."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from driftdock.functions.event_fields import field_value
from driftdock.functions.sql_text import look_up
from driftdock.functions.times import to_microseconds
from driftdock.operators.inference import parse_events_for_tables
from driftdock.operators.parsing import with_computed
from driftdock.runtime.folders import Folder
from driftdock.storage.stream_outputs import CompactingLog, StateTable
from driftdock.streaming.runner import MicroBatch, for_each_batch

_STEP_BY_TABLE = {
    "matchmaking_start": "start",
    "matchmaking_complete": "complete",
    "matchmaking_failed": "failed",
}
_DAY = to_microseconds(timedelta(days=1))


class MatchmakingWaits:
    """Tracks each match's first start and its first result within ``max_wait`` in ``waits``.

    A stream-stream join would drop events that arrive behind the watermark, and could not retract
    a joined row when an earlier start arrives. Instead, the state store holds only the earliest
    start time per match, and results are partitioned by day. Each micro-batch recomputes only the
    affected matches and reads only the partitions that overlap their wait windows.
    """

    def __init__(self, folder: Folder, max_wait: timedelta = timedelta(minutes=10)):
        self.patience = max_wait
        self.checkpoint = folder / "checkpoint"
        self.waits = StateTable(
            folder / "waits",
            "match_id STRING, started_at TIMESTAMP, outcome STRING, wait_micros BIGINT",
            keys=["match_id"],
        )
        self._results = CompactingLog(
            folder / "results",
            "match_id STRING, step STRING, at BIGINT, day BIGINT",
            "day",
        )

    def start(
        self, messages: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume processing a stream of messages, which may arrive out of order."""
        steps = _extract_matchmaking_steps(messages)
        starts = steps.groupBy("match_id").agg(
            expr("min(IF(step = 'start', at, NULL)) AS started")
        )
        updates = steps.filter("step != 'start'").unionByName(
            starts, allowMissingColumns=True
        )
        return for_each_batch(
            updates, self._pair, self.checkpoint, interval, stateful=True
        )

    def _pair(self, batch: MicroBatch) -> None:
        new_results = batch.rows.filter("step IS NOT NULL").selectExpr(
            "match_id", "step", "at", f"at DIV {_DAY} AS day"
        )
        self._results.append(new_results.distinct(), batch.number)

        starts = batch.rows.filter("started IS NOT NULL").select("match_id", "started")
        day_range = f"sequence(started DIV {_DAY}, (started + {to_microseconds(self.patience)}) DIV {_DAY})"
        # Only distinct days are collected, so the size is bounded by the date range.
        days = [
            day
            for (day,) in starts.selectExpr(f"explode({day_range})")
            .distinct()
            .collect()
        ]
        results = self._results.read(before=batch.number + 1, only=days)
        self.waits.upsert(
            pair_with_results(starts, results, self.patience), batch.number
        )


def _extract_matchmaking_steps(messages: DataFrame) -> DataFrame:
    """Return valid matchmaking events as ``(match_id, step, at)``, with ``at`` in microseconds."""
    step_expr = f"""struct(
        {field_value("match_id", "string")} AS match_id,
        {look_up("table_name", _STEP_BY_TABLE)} AS step,
        unix_micros({field_value("event_timestamp", "timestamp")}) AS at
    )"""
    events = parse_events_for_tables(messages, list(_STEP_BY_TABLE))
    return with_computed(events, "step", step_expr).select("step.*").dropna()


def pair_with_results(
    starts: DataFrame, results: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Join each start to its earliest result within ``max_wait``, preferring ``complete`` on ties.

    ``starts`` has one row per match, so the join never fans out results. It is an inner join so
    that Spark can split the results of a skewed ``match_id`` across tasks.
    """
    earliest_results = (
        results.join(starts, "match_id")
        .filter(f"at - started BETWEEN 0 AND {to_microseconds(max_wait)}")
        .groupBy("match_id")
        .agg(F.min(struct("at", "step")).alias("result"))
    )
    return starts.join(earliest_results, "match_id", "left").selectExpr(
        "match_id",
        "timestamp_micros(started) AS started_at",
        "coalesce(result.step, 'none') AS outcome",
        "result.at - started AS wait_micros",
    )
