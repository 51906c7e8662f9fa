"""Create and alter a dataset's tables without loading any messages."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from driftdock.operators.evolution import (
    select_added_columns,
    first_schemas,
    merge_schemas,
)
from driftdock.operators.schemas import columns_to_schemas
from driftdock.runtime.folders import Folder
from driftdock.storage.dataset import Dataset, Grow


def declare_tables(dataset: Dataset, column_list: DataFrame) -> None:
    """Add any tables and columns in ``column_list`` that are missing from the dataset.

    Use this to register manually defined tables. Declaring an existing column with a different
    type is an error.
    """
    _alter(dataset, "declare", lambda current_schemas: columns_to_schemas(column_list))


def create_tables(dataset: Dataset, events: DataFrame) -> None:
    """Create each missing table, empty, from its first valid event. Skip existing tables."""
    _alter(dataset, "create", partial(first_schemas, events))


def evolve_tables(dataset: Dataset, events: DataFrame) -> None:
    """Add the events' new columns to existing tables. The columns are null for existing rows."""

    def get_added_columns(schemas: DataFrame) -> DataFrame:
        return select_added_columns(
            merge_schemas(events.join(schemas, "table_name", "left_semi"), schemas)
        )

    _alter(dataset, "evolve", get_added_columns)


def _alter(dataset: Dataset, operation: str, evolve_fn: Grow) -> None:
    dataset.finish(dataset.begin(f"{operation}-{uuid4().hex}", evolve_fn))


def import_parquet(dataset: Dataset, table: str, path: str) -> None:
    """Import existing Parquet data into a declared table. The import is idempotent.

    A folder is referenced in place, without copying, and must not be modified afterwards. A single
    file cannot be a table partition, so it is copied.
    """
    source = Folder(dataset.spark, path).qualified()
    df = dataset.spark.read.parquet(source.path)
    dataset.refresh()
    declared_types = dataset.tables[table].column_types
    for field in df.schema:
        if declared_types.get(field.name) != field.dataType.simpleString():
            raise ValueError(
                f"{table} has no column {field.simpleString()}, which {path} holds"
            )

    batch = dataset.begin(f"adopt-{table}-{source}")
    if source.is_file():
        dataset.write_segment(batch, table, df)
        dataset.finish(batch, written=[table])
    else:
        if len(source.file_sizes()) < len(source.names()):
            raise ValueError(f"{path} has subfolders; adopt each of them instead")
        dataset.finish(batch, adopted={table: source})
