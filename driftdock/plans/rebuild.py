"""Rebuild a dataset using each column's most common type instead of its first-seen type."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, min_by

from driftdock.operators.fields import explode_schema
from driftdock.operators.inference import filter_valid_events
from driftdock.operators.rows import list_coercions
from driftdock.operators.shapes import match_columns
from driftdock.plans.loader import Loader
from driftdock.plans.tables import declare_tables
from driftdock.runtime.scratch import checkpoint, new_work_folder

_BATCH_NAME = "rebuild"


def infer_majority_types(events: DataFrame) -> DataFrame:
    """Return a column list with each field's most common type across valid events.

    Ties go to the type seen first. ``votes`` counts events with the selected type, and
    ``first_type`` is the type in the earliest event. Columns are ordered by first appearance.
    """
    type_counts = (
        filter_valid_events(events)
        .groupBy("table_name", "fields")
        .agg(count("*").alias("votes"), F.min("seq").alias("seq"))
        .transform(explode_schema)
        .groupBy("table_name", "column_name", "field_type")
        .agg(F.sum("votes").alias("votes"), F.min("seq").alias("seq"))
    )
    majority_types = type_counts.groupBy("table_name", "column_name").agg(
        expr("min_by(field_type, struct(-votes, seq)) AS column_type"),
        min_by("field_type", "seq").alias("first_type"),
        F.max("votes").alias("votes"),
        F.min("seq").alias("first_seq"),
    )
    ordinal = (
        "row_number() OVER (PARTITION BY table_name ORDER BY first_seq, column_name)"
    )
    return majority_types.selectExpr("* EXCEPT (first_seq)", f"{ordinal} AS ordinal")


def rebuild_with_majority_types(loader: Loader, messages: DataFrame) -> DataFrame:
    """Load messages into a new dataset, declaring every column up front with its majority type.

    This corrects types that were inferred from an early outlier. Returns the declared columns,
    each with ``misfits``: the number of events whose value could not be stored in that column.
    """
    staged = loader.stage(messages, _BATCH_NAME, new_work_folder(messages.sparkSession))
    majority_types = checkpoint(infer_majority_types(staged.events))
    declare_tables(loader.dataset, majority_types)
    loader.retry.run(partial(replace(loader, evolve=False).land, staged, _BATCH_NAME))

    matched = match_columns(
        filter_valid_events(staged.events), loader.dataset.schemas(), staged.shapes
    )
    coercions = list_coercions(matched)
    key_columns = ["table_name", "column_name"]
    failure_counts = coercions.groupBy(key_columns).agg(
        count_if(~col("fits")).alias("misfits")
    )
    return majority_types.join(failure_counts, key_columns, "left").fillna(
        {"misfits": 0}
    )
