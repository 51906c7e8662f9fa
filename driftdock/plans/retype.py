"""Change the type of a column in a populated table."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftdock.functions.column_types import COLUMN_TYPES, cast_stored_value
from driftdock.functions.sql_text import quoted
from driftdock.runtime.frames import read_folders
from driftdock.storage.dataset import Dataset
from driftdock.storage.table import file_schema


def retype_column(dataset: Dataset, table: str, column: str, new_type: str) -> int:
    """Cast a column's stored values to ``new_type`` so future events of that type are accepted.

    Returns the number of cast failures. If there are any, nothing changes. Otherwise the table is
    rewritten, and the new rows and type are committed atomically in one journal entry, so an
    interrupted change has no effect. The old files are retained; see ``retired_folders``.

    Stop the table's loaders first. If a batch runs concurrently with the change, whichever commits
    second fails with ``TableChanged`` and must be rerun under a new name.
    """
    if new_type not in COLUMN_TYPES:
        raise ValueError(f"no column can have type {new_type!r}")
    dataset.refresh()
    column_types = dataset.tables[table].column_types
    segments = dict(dataset.tables[table].segments)
    if column_types[column] == new_type:
        dataset.register()
        return 0

    df = read_folders(dataset.spark, segments.values(), file_schema(column_types))
    cast_expr = cast_stored_value(quoted(column), column_types[column], new_type)
    if failure_count := _count_cast_failures(df, column, cast_expr):
        return failure_count
    batch = dataset.begin(f"retype-{uuid4().hex}")
    dataset.write_segment(batch, table, df.withColumn(column, expr(cast_expr)))
    changes = {"replaced": {table: segments}, "retyped": {table: {column: new_type}}}
    dataset.finish(batch, written=[table], **changes)
    return 0


def _count_cast_failures(df: DataFrame, column: str, cast_expr: str) -> int:
    """Count values that fail the cast. Scans only one column, so rejecting a change is cheap."""
    return df.filter(f"{quoted(column)} IS NOT NULL AND {cast_expr} IS NULL").count()
