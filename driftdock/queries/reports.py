"""Read-only queries that analyse the inputs."""

from pyspark.sql import DataFrame, SparkSession

from driftdock.operators import envelope
from driftdock.operators.dead_letters import parse_dead_letters
from driftdock.operators.evolution import merge_schemas
from driftdock.operators.inference import materialise_events
from driftdock.operators.rows import preview_rows
from driftdock.queries.messages import all_fields
from driftdock.queries.verdicts import validated_events
from driftdock.reports import (
    deliveries,
    destinations,
    field_profiles,
    gameplay,
    rejections,
    releases,
    schema_changes,
    shapes,
)
from driftdock.sources.inputs import Inputs


def _events_and_schemas(
    spark: SparkSession, folder: str, with_values: bool = True
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, folder)
    events = materialise_events(
        inputs.events(), ["publish_time", "publisher_id"], None, with_values
    )
    return events, merge_schemas(events, inputs.schemas())


def _messages_with_table_name(spark: SparkSession, folder: str) -> DataFrame:
    return envelope.extract_table_name(
        envelope.decode_payload(Inputs(spark, folder).messages())
    )


def _old_and_new_rows(
    inputs: Inputs, table: str, column_types: dict[str, str]
) -> DataFrame:
    new_rows = preview_rows(inputs.messages(), inputs.schemas(), [table], column_types)
    return (
        inputs.stored(table).select(*column_types).union(new_rows.select(*column_types))
    )


def plan_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the tables a load would create or alter, with accepted and rejected message counts."""
    return schema_changes.plan_schema_changes(*_events_and_schemas(spark, folder))


def schema_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """List each table's schema versions, with the cause and loaded row count of each."""
    return schema_changes.schema_version_history(*_events_and_schemas(spark, folder))


def find_blocked_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Find new fields not added as columns due to a type conflict, with the conflicting field."""
    events, schemas = _events_and_schemas(spark, folder, with_values=False)
    return schema_changes.find_blocked_fields(events, schemas)


def find_stale_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns publishers still populate, no longer populate, or never populated."""
    return schema_changes.find_stale_columns(*_events_and_schemas(spark, folder))


def signature_census(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each table's distinct event schemas by frequency."""
    return shapes.signature_census(Inputs(spark, folder).events())


def group_shape_families(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster message shapes that are related by incremental schema drift."""
    return shapes.group_shape_families(
        envelope.well_formed(Inputs(spark, folder).messages())
    )


def profile_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each field's presence, JSON types and value range."""
    return field_profiles.profile_fields(all_fields(spark, folder))


def audit_time_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-timestamp values in timestamp-named fields, and timestamps in other fields."""
    return field_profiles.audit_time_names(all_fields(spark, folder))


def audit_number_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Find integers, such as long IDs, that lose precision as all numbers are stored as doubles."""
    return field_profiles.audit_number_precision(Inputs(spark, folder).messages())


def approx_field_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct values in each field."""
    return field_profiles.estimate_cardinalities(Inputs(spark, folder).events())


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent values of each string field, such as defaults and hot keys."""
    return field_profiles.find_frequent_values(Inputs(spark, folder).events())


def drift_by_app_version(spark: SparkSession, folder: str) -> DataFrame:
    """Report field additions, removals and type changes per application version."""
    return releases.drift_by_app_version(Inputs(spark, folder).events())


def suggest_column_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Find column pairs that likely represent one field renamed in a release."""
    inputs = Inputs(spark, folder)
    return releases.suggest_column_renames(inputs.events(), inputs.column_list())


def find_mistyped_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables that misspelt names would create, with the likely intended table."""
    inputs = Inputs(spark, folder)
    return destinations.find_mistyped_tables(inputs.events(), inputs.schemas())


def predict_missing_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the destination table of each message with a missing or invalid table name."""
    envelopes = envelope.parse_envelope(Inputs(spark, folder).messages())
    return destinations.predict_missing_destination(envelopes)


def sample_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return a random sample of rejected messages, stratified by table and reason."""
    validated = validated_events(spark, folder)
    return rejections.sample_rejected_messages(
        validated, Inputs(spark, folder).deliveries()
    )


def triage_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the dead-letter backlog by table, reason and field."""
    return rejections.triage_dead_letters(
        parse_dead_letters(Inputs(spark, folder).letters())
    )


def cluster_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each dead letter in the backlog to a cluster by likely root cause."""
    return rejections.cluster_dead_letters(
        parse_dead_letters(Inputs(spark, folder).letters())
    )


def publisher_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise message volume, rejections and schema changes per publisher."""
    extra_columns = ["publisher_id", "message_id", "length(payload) AS payload_bytes"]
    return deliveries.publisher_scorecard(
        validated_events(spark, folder, extra_columns)
    )


def find_duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate events and classify them as redelivered, resent or changed."""
    return deliveries.find_duplicate_events(Inputs(spark, folder).events())


def arrival_lag_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise device-to-broker event lag per table and day."""
    return deliveries.arrival_lag_by_table(Inputs(spark, folder).events())


def approx_payload_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the payload size distribution per destination table."""
    return deliveries.estimate_payload_sizes(_messages_with_table_name(spark, folder))


def detect_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each table's hourly volume with its baseline to flag outages and spikes."""
    return deliveries.detect_volume_anomalies(_messages_with_table_name(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily revenue per currency from stored and incoming purchases."""
    inputs = Inputs(spark, folder)
    purchases = _old_and_new_rows(inputs, "iap_transaction", gameplay.PURCHASE_COLUMNS)
    return gameplay.daily_revenue(purchases)


def level_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the players who start, fail and complete each level."""
    inputs = Inputs(spark, folder)
    tables = gameplay.LEVEL_TABLES
    columns = gameplay.LEVEL_COLUMNS
    return gameplay.level_funnel(
        preview_rows(inputs.messages(), inputs.schemas(), tables, columns)
    )


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate latency percentiles per region and server from stored and incoming readings."""
    readings = _old_and_new_rows(
        Inputs(spark, folder), "client_latency", gameplay.LATENCY_COLUMNS
    )
    return gameplay.estimate_latency_percentiles(readings)


def approx_active_players(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing seven-day active players across all destination tables."""
    return gameplay.estimate_active_players(Inputs(spark, folder).events())
