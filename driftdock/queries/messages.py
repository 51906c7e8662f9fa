"""Queries that expose each stage from raw payload to inferred schema."""

from pyspark.sql import DataFrame, SparkSession

from driftdock.functions.event_fields import RECORD_AS_JSON, RECORD_ENTRIES
from driftdock.functions.json_text import may_be_inexact
from driftdock.functions.times import DEFAULT_TIME_RULE
from driftdock.operators import envelope, fields, legacy
from driftdock.operators.inference import parse_events
from driftdock.reports.field_profiles import count_scalar_types
from driftdock.runtime.frames import spread
from driftdock.sources.inputs import Inputs


def all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per top-level field of each well-formed message."""
    return fields.explode_fields(envelope.well_formed(Inputs(spark, folder).messages()))


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each payload to a string and flag whether it was valid UTF-8."""
    decoded = envelope.decode_payload(Inputs(spark, folder).deliveries())
    return decoded.select("seq", "message", "was_valid")


def extract_table_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's destination table or extraction error, without validating its data."""
    decoded = envelope.decode_payload(Inputs(spark, folder).messages())
    return envelope.extract_table_name(decoded).select("seq", "table_name", "error")


def parse_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's destination table and first envelope validation error."""
    parsed = envelope.parse_envelope(Inputs(spark, folder).messages())
    return parsed.select("seq", "table_name", "error", "location")


def unwrap_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each well-formed message's record as a JSON string, with its table name added."""
    keys = "array_append(map_keys(members), 'table_name')"
    is_altered = f"abridged IS NOT NULL OR {may_be_inexact('message')}"
    record = f"IF({is_altered}, {RECORD_AS_JSON}, to_json(map_from_entries({RECORD_ENTRIES})))"
    return envelope.well_formed(Inputs(spark, folder).messages()).selectExpr(
        "seq",
        "table_name",
        f"{record} AS record",
        f"array_join(sort_array({keys}), ',') AS record_keys",
        f"size({keys}) AS field_count",
    )


def explode_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the JSON type and value of each field in every well-formed message."""
    return all_fields(spark, folder).select(
        "seq",
        "field_name",
        "json_kind",
        "text_value",
        "number_value",
        "boolean_value",
        "element_count",
    )


def infer_scalar_types(spark: SparkSession, folder: str) -> DataFrame:
    """Count the column types inferred for each destination table's scalar fields."""
    return count_scalar_types(all_fields(spark, folder))


def infer_timestamp_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and validate every field whose name identifies it as a timestamp."""
    timestamps = fields.infer_timestamp_fields(all_fields(spark, folder))
    return timestamps.select("seq", "field_name", "is_valid", "parsed_time")


def infer_array_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each array's type from its first element and flag mixed-type arrays."""
    candidates = (
        Inputs(spark, folder)
        .messages()
        .filter("contains(CAST(payload AS STRING), '[')")
    )
    arrays = fields.infer_array_types(
        fields.explode_fields(envelope.well_formed(candidates))
    )
    return arrays.select("seq", "field_name", "field_type", "element_count", "is_mixed")


def infer_event_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's inferred schema, or the error that prevented inference."""
    events = Inputs(spark, folder).events()
    return events.select("seq", "table_name", "signature", "error", "location")


def adapt_legacy_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Convert archived lines to the current envelope format and report the inference results."""
    lines = spread(Inputs(spark, folder).archive_lines(), "line_id")
    event_time = DEFAULT_TIME_RULE.parse("members['event_timestamp']")
    return parse_events(legacy.adapt_legacy_envelopes(lines)).selectExpr(
        "line_id",
        "is_legacy",
        "message",
        "table_name",
        "error",
        f"IF(error IS NULL, {event_time}, NULL) AS event_timestamp",
    )
