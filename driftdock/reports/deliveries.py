"""Message delivery reports: publishers, duplicates, volume, payload size and lag."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from driftdock.functions.event_fields import field_value
from driftdock.functions.times import to_microseconds, period_number, utc_day
from driftdock.operators.inference import filter_valid_events
from driftdock.operators.parsing import with_computed
from driftdock.operators.routing import REJECTION_REASONS
from driftdock.operators.running import with_running_aggregates
from driftdock.runtime.frames import broadcast_if_small
from driftdock.runtime.scratch import checkpoint, checkpoint_with_metrics

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_HOUR = timedelta(hours=1)


def publisher_scorecard(validated_events: DataFrame) -> DataFrame:
    """Summarise volume, rejections, top rejection reason and schema changes per publisher.

    ``validated_events`` must include ``publisher_id``, ``message_id`` and ``payload_bytes``.
    """
    reason_counts = ", ".join(
        f"struct(-count_if(reason = '{reason}') AS rarity, '{reason}' AS reason)"
        for reason in REJECTION_REASONS
    )
    return validated_events.groupBy("publisher_id").agg(
        count("*").alias("message_count"),
        count_distinct("message_id").alias("distinct_messages"),
        expr("coalesce(sum(payload_bytes), 0) AS payload_bytes"),
        count("reason").alias("rejected"),
        expr("count(reason) / count(*) AS reject_rate"),
        expr(
            f"IF(count(reason) > 0, least({reason_counts}).reason, NULL) AS top_reason"
        ),
        expr("count_if(route IN ('create', 'evolve')) AS schema_changes"),
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Find duplicate events by table and ``event_id``, and classify the ``cause``.

    Duplicates are ``changed`` if their payloads differ, ``resent`` if the publisher sent the same
    payload as separate messages, and otherwise ``redelivered`` by the broker. Payloads are compared
    by SHA-256 to avoid shuffling them, and only for the few keys an initial count finds duplicated.
    """
    events_with_id = with_computed(
        events, "event_id", field_value("event_id", "string")
    )
    cause = """CASE
        WHEN payloads > 1 THEN 'changed' WHEN message_ids > 1 THEN 'resent' ELSE 'redelivered'
    END"""
    event_key = ["table_name", "event_id"]
    deliveries = checkpoint(
        events_with_id.filter("event_id != ''").selectExpr(
            *event_key,
            "seq",
            "message_id",
            "publish_time",
            "unhex(sha2(payload, 256)) AS digest",
        )
    )
    duplicate_keys, metrics = checkpoint_with_metrics(
        deliveries.groupBy(event_key).count().filter("count > 1"),
        size="coalesce(sum(octet_length(table_name || event_id) + 64), 0)",
    )
    return (
        deliveries.join(
            broadcast_if_small(duplicate_keys, metrics["size"]), event_key, "left_semi"
        )
        .groupBy(event_key)
        .agg(
            count("*").alias("copies"),
            count_distinct("message_id").alias("message_ids"),
            count_distinct("digest").alias("payloads"),
            F.min("seq").alias("first_seq"),
            expr(
                "unix_micros(max(publish_time)) - unix_micros(min(publish_time)) span_micros"
            ),
        )
        .selectExpr("*", f"{cause} AS cause")
    )


def arrival_lag_by_table(
    events: DataFrame, late_threshold: timedelta = _HOUR
) -> DataFrame:
    """Summarise the device-to-broker lag of valid events per table and day.

    Computes the exact lower median without moving a table's entire day into a single task.
    """
    event_time = field_value("event_timestamp", "timestamp")
    group_keys = ["table_name", "publish_day"]
    lags = checkpoint(
        filter_valid_events(events).selectExpr(
            "table_name",
            "seq",
            f"{utc_day('publish_time')} AS publish_day",
            f"unix_micros(publish_time) - unix_micros({event_time}) AS lag",
        )
    )
    totals = lags.groupBy(*group_keys).agg(
        count("*").alias("event_count"),
        count("lag").alias("timed_count"),
        F.max("lag").alias("max_lag_micros"),
        expr(f"count_if(lag > {to_microseconds(late_threshold)}) AS late_count"),
        count_if(col("lag") < 0).alias("early_count"),
    )
    medians = (
        with_running_aggregates(
            lags.filter("lag IS NOT NULL"), group_keys, ["lag", "seq"], {"shorter": "1"}
        )
        .join(totals, group_keys)
        .filter("shorter = (timed_count - 1) DIV 2")
        .selectExpr(*group_keys, "lag AS median_lag_micros")
    )
    return totals.join(medians, group_keys, "left").select(
        *group_keys,
        "event_count",
        "timed_count",
        "median_lag_micros",
        "max_lag_micros",
        "late_count",
        "early_count",
    )


def estimate_payload_sizes(messages: DataFrame) -> DataFrame:
    """Estimate the payload size distribution per destination table, for batch sizing."""
    percentiles = (
        f"percentile_approx(bytes, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    )
    return (
        messages.filter("payload IS NOT NULL")
        .selectExpr("table_name", "length(payload) AS bytes")
        .groupBy("table_name")
        .agg(
            count("*").alias("message_count"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("max_bytes"),
            expr(f"{percentiles}[0] AS p50_bytes"),
            expr(f"{percentiles}[1] AS p90_bytes"),
            expr(f"{percentiles}[2] AS p99_bytes"),
        )
    )


def detect_volume_anomalies(
    messages: DataFrame, mad_threshold: float = 4.0
) -> DataFrame:
    """Compare each table's hourly counts, including empty hours, with its hour-of-day baseline.

    The baseline is the median over all days with traffic, and ``spread`` is the median absolute
    deviation (MAD). An hour is ``high`` or ``low`` if it deviates from the baseline by more than
    ``mad_threshold * max(spread, 1)``.
    """
    hour = expr(period_number("publish_time", _HOUR)).alias("hour")
    hourly_counts = checkpoint(messages.groupBy("table_name", hour).count())
    # The number of days is bounded by the date range, so they safely fit in a single array.
    days = hourly_counts.selectExpr("collect_set(hour - pmod(hour, 24))").scalar()
    hour_spine = (
        hourly_counts.filter("table_name IS NOT NULL")
        .select("table_name")
        .distinct()
        .withColumn("midnights", days)
        .selectExpr("table_name", "explode(midnights) AS midnight")
        .selectExpr("table_name", "explode(sequence(midnight, midnight + 23)) AS hour")
    )
    hour_of_day_window = "OVER (PARTITION BY table_name, hour_of_day)"
    max_deviation = f"{mad_threshold}D * greatest(spread, 1)"
    return (
        hour_spine.join(hourly_counts, ["table_name", "hour"], "left")
        .selectExpr(
            "*", "coalesce(count, 0) AS message_count", "pmod(hour, 24) AS hour_of_day"
        )
        .selectExpr("*", f"median(message_count) {hour_of_day_window} AS usual_count")
        .selectExpr(
            "*",
            f"median(abs(message_count - usual_count)) {hour_of_day_window} AS spread",
        )
        .selectExpr(
            "table_name",
            f"timestamp_micros(hour * {to_microseconds(_HOUR)}) AS hour_start",
            "message_count",
            "usual_count",
            "spread",
            f"""CASE
                WHEN message_count - usual_count > {max_deviation} THEN 'high'
                WHEN usual_count - message_count > {max_deviation} THEN 'low'
                ELSE 'normal'
            END AS status""",
        )
    )
