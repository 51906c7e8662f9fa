"""Sync the session catalog with a dataset so that its tables can be queried by name."""

import threading
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from driftdock.functions.sql_text import to_ddl, literal, quoted
from driftdock.runtime.actions import run_concurrently
from driftdock.runtime.folders import Folder
from driftdock.storage.table import Table, file_schema

# Spark adds columns with a read-modify-write of the table definition, so updates need a lock.
_DDL_LOCK = threading.Lock()


@dataclass
class _CatalogState:
    """The state of a table as last registered in the catalog."""

    width: int = 0
    last_retyped: int = 0
    segments: set[str] = field(default_factory=set)
    retired: set[str] = field(default_factory=set)


class CatalogMirror:
    """A database of external Parquet tables, each with one ``_batch`` partition per segment.

    The dataset's journal is the source of truth. If the catalog is lost or stale, the next
    ``update`` brings it up to date. All statements are metadata-only and never modify data files.
    """

    def __init__(self, spark: SparkSession, database: str, location: Folder):
        self.spark = spark
        self.database = database
        self.location = location
        self._registered: dict[str, _CatalogState] = {}

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{quoted(self.database)}.{quoted(table)}"

    def update(self, tables: Iterable[Table]) -> None:
        """Create missing tables, add missing columns and sync partitions with current segments."""
        stale_tables = [
            table
            for table in tables
            if self._registered.get(table.name) != _catalog_state(table)
        ]
        if not stale_tables:
            return
        with _DDL_LOCK:
            if not self._registered:
                self._claim_database()
            run_concurrently(
                self.spark,
                (partial(self._update_table, table) for table in stale_tables),
            )

    def _claim_database(self) -> None:
        name = quoted(self.database)
        location = self.location.path
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} COMMENT {literal(location)} "
            f"LOCATION {literal(location)}"
        )
        if self.spark.catalog.getDatabase(name).description != location:
            raise ValueError(
                f"database {name} exists and does not belong to {location}"
            )

    def _update_table(self, table: Table) -> None:
        name = self.full_name(table.name)
        registered = self._registered.get(table.name, _CatalogState())
        if registered.last_retyped < table.last_retyped and self._has_old_types(table):
            # Spark cannot change a column's type. The table is external, so DROP keeps its data.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            registered = _CatalogState()
        if not registered.width:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({file_schema(table.column_types)}) "
                f"USING parquet PARTITIONED BY (_batch STRING) "
                f"LOCATION {literal(table.folder.path)}"
            )
        if registered.width < len(table.columns):
            add_missing_columns(self.spark, name, table.column_types)
        if labels_to_drop := table.retired.keys() - registered.retired:
            partitions = ", ".join(map(_partition_spec, labels_to_drop))
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partitions}")
        if labels_to_add := table.segments.keys() - registered.segments:
            partitions = " ".join(
                f"{_partition_spec(label)} LOCATION {literal(table.segments[label].path)}"
                for label in labels_to_add
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
        self._registered[table.name] = _catalog_state(table)

    def _has_old_types(self, table: Table) -> bool:
        name = self.full_name(table.name)
        expected_types = table.column_types
        catalog_dtypes = (
            self.spark.table(name).dtypes
            if self.spark.catalog.tableExists(name)
            else []
        )
        return any(
            expected_types.get(column, dtype) != dtype
            for column, dtype in catalog_dtypes
        )


def add_missing_columns(
    spark: SparkSession, table: str, column_types: Mapping[str, str]
) -> None:
    """Add missing columns to a catalog table, retrying if another process adds some first."""

    def find_missing_columns() -> dict[str, str]:
        existing = {name.lower() for name in spark.table(table).columns}
        return {
            name: dtype for name, dtype in column_types.items() if name not in existing
        }

    missing = find_missing_columns()
    while missing:
        try:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({to_ddl(missing)})")
            return
        except AnalysisException:
            spark.catalog.refreshTable(table)
            attempted, missing = missing, find_missing_columns()
            if missing == attempted:
                raise


def _catalog_state(table: Table) -> _CatalogState:
    segments = set(table.segments)
    retired = set(table.retired)
    return _CatalogState(len(table.columns), table.last_retyped, segments, retired)


def _partition_spec(label: str) -> str:
    return f"PARTITION (_batch = {literal(label)})"
