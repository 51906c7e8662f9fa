"""Deduplicate rows before writing them to tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from driftdock.operators.envelope import prefilter_by_tables
from driftdock.operators.inference import filter_valid_events, materialise_events
from driftdock.operators.routing import validate_events
from driftdock.operators.rows import coerce_values
from driftdock.operators.shapes import event_shapes
from driftdock.plans.loader import Loader
from driftdock.runtime.scratch import shared_folder, stored


def write_deduplicated(df: DataFrame, destination: str) -> DataFrame:
    """Write the distinct rows to a new folder and return the written data.

    Null equals null and NaN equals NaN. Rows that differ in any column are all kept.
    """
    df.distinct().write.parquet(destination)
    return df.sparkSession.read.schema(df.schema).parquet(destination)


def merge_new_rows(
    loader: Loader, messages: DataFrame, table: str, key: str, batch_name: str
) -> None:
    """Merge messages into an existing table, inserting only the first row for each new ``key``.

    The schema evolves as in any load, and existing rows are never updated or deleted. Every row
    with a null key is inserted once. The merge is idempotent: repeating it under any batch name
    adds nothing. Rejected messages are left to the job that loads the full stream.
    """
    dataset = loader.dataset
    parsed = loader.parse(prefilter_by_tables(messages, [table]), batch_name)
    table_events = filter_valid_events(parsed).filter(col("table_name") == table)
    with shared_folder(dataset.spark).temporary_child("staged") as staging:
        events = materialise_events(table_events, ["origin"], staging / "events")
        shapes = event_shapes(events)
        batch = loader.begin(shapes, batch_name)
        # Use the full schema history so a message rejected for a missing column fails on replay too.
        validated = validate_events(
            events, dataset.schemas(batch, whole_history=True), shapes
        )
        accepted = coerce_values(validated.filter("accepted"))
        column_types = dataset.column_types(batch)[table]
        incoming = stored(loader.table_rows(accepted, column_types), staging / "rows")
        dataset.write_segment(
            batch, table, _filter_new_rows(incoming, dataset.table(table), key)
        )
    dataset.finish(batch, written=[table])


def _filter_new_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the first incoming row for each new deduplication key: ``key``, or ``_seq`` if null.

    Only keys are shuffled to find them, and partial aggregation cuts a hot key to one row per task.
    """
    fallback = when(col(key).isNull(), col("_seq"))
    dedup_key = struct(col(key).alias("key"), fallback.alias("seq")).alias("identity")
    first_per_key = incoming.groupBy(dedup_key).agg(F.min("_seq").alias("_seq"))
    new_keys = first_per_key.join(
        existing.select(dedup_key).distinct(), "identity", "left_anti"
    )
    return incoming.join(new_keys, "_seq", "left_semi")
