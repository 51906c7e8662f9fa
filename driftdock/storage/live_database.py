"""Load target for an existing catalog database that is created and altered externally."""

import json
import re
from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from driftdock.functions.column_types import COLUMN_TYPES
from driftdock.functions.names import IDENTIFIER_PATTERN, RESERVED_NAMES
from driftdock.functions.sql_text import to_ddl, literal, quoted
from driftdock.operators.schemas import create_schemas_df
from driftdock.runtime.actions import run_concurrently
from driftdock.runtime.folders import Folder, safe_name
from driftdock.storage.catalog import add_missing_columns
from driftdock.storage.dataset import Batch, Grow

# Added to a table on first write, so that a retried batch can identify the rows it already wrote.
_METADATA_COLUMNS = {"_seq": "bigint", "_batch": "string"}

# Placeholder for any column type that no JSON value maps to.
_UNSUPPORTED_TYPE = "void"

_PLAN_FILE = "plan.json"


class LiveDatabase:
    """An alternative to ``Dataset`` for a ``Loader``, with the catalog as the only source of truth.

    Every batch rereads the tables, columns and partitioning, and appends to the tables in place,
    regardless of format. Columns of unsupported types are left null. Events that set such a column
    or target a view are rejected.

    Each batch saves the schemas it validates against in ``progress``. A retry after a failure gets
    the same validation results and appends only the missing rows. Unlike in a dataset, rows become
    visible one table at a time, and only one loader at a time should add tables and columns.
    """

    def __init__(self, spark: SparkSession, database: str, progress: str | Folder):
        if not spark.catalog.databaseExists(quoted(database)):
            raise ValueError(f"there is no database {database}")
        self.spark = spark
        self.database = database
        self.progress = Folder(spark, progress)
        self._resumed: Batch | None = None

    def reopened(self) -> "LiveDatabase":
        """Return a new instance for the same database, with only the persisted state."""
        return LiveDatabase(self.spark, self.database, self.progress)

    def register(self) -> None:
        """No-op: the tables are already in the catalog."""

    def has_finished(self, batch_name: str) -> bool:
        """Return whether the named batch is complete."""
        return (self.progress / safe_name(batch_name) / "finished").exists()

    def begin(self, name: str, evolve: Grow | None = None) -> Batch:
        """Start or resume the named batch and add its new columns to the tables."""

        def write_plan(staging: Folder) -> None:
            tables, altered_tables = self._read_catalog(), []
            for table, new_columns in (
                evolve(create_schemas_df(self.spark, tables)).collect()
                if evolve
                else []
            ):
                tables[table] = tables.get(table, []) + new_columns
                altered_tables.append(table)
            label = f"{safe_name(name)}-{uuid4().hex[:12]}"
            plan = {"label": label, "tables": tables, "altered": altered_tables}
            staging.write_text(_PLAN_FILE, json.dumps(plan))

        is_new = self.progress.publish(safe_name(name), write_plan)
        plan = self._plan(name)
        batch = Batch(name, plan["label"], 0)
        self._resumed = None if is_new else batch
        types = self.column_types(batch)
        run_concurrently(
            self.spark,
            (partial(self._alter, table, types[table]) for table in plan["altered"]),
        )
        return batch

    def schemas(self, batch: Batch) -> DataFrame:
        """Return the schemas that a batch's events are validated against."""
        return create_schemas_df(self.spark, self._plan(batch.name)["tables"])

    def column_types(self, batch: Batch) -> dict[str, dict[str, str]]:
        """Return the types of the columns that a batch can write, keyed by table."""
        writable_types = {
            table: {
                name: dtype for name, dtype, _ in columns if dtype != _UNSUPPORTED_TYPE
            }
            for table, columns in self._plan(batch.name)["tables"].items()
        }
        return {table: types for table, types in writable_types.items() if types}

    def write_segment(self, batch: Batch, table: str, df: DataFrame) -> None:
        """Append a batch's rows to one table, skipping any written by an earlier attempt."""
        name = self._full_name(table)
        add_missing_columns(self.spark, name, _METADATA_COLUMNS)
        target_df = self.spark.table(name)
        df = df.drop("_metadata").withColumn("_batch", lit(batch.label))
        if batch == self._resumed:
            df = df.join(
                target_df.filter(col("_batch") == batch.label), "_seq", "left_anti"
            )
        if partition_cols := self._describe(table).get("partition_columns"):
            df = df.to(target_df.schema).hint("rebalance", *map(quoted, partition_cols))
        self.spark.sql(f"INSERT INTO {name} BY NAME SELECT * FROM {{rows}}", rows=df)

    def finish(self, batch: Batch, written: Iterable[str] = ()) -> None:
        """Mark the batch as complete."""
        batch_folder = self.progress / safe_name(batch.name)
        batch_folder.publish(
            "finished", lambda staging: staging.write_text("tables", "\n".join(written))
        )

    def _read_catalog(self) -> dict[str, list[tuple]]:
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        names = [row.tableName.lower() for row in table_rows if not row.isTemporary]
        columns = run_concurrently(
            self.spark, (partial(self._read_columns, name) for name in names)
        )
        return dict(zip(names, columns))

    def _read_columns(self, table: str) -> list[tuple]:
        """Return the columns that fields can map to, or a placeholder that rejects all events."""
        self.spark.catalog.refreshTable(self._full_name(table))
        is_view = self._describe(table)["type"] == "VIEW"
        return [
            (name.lower(), dtype if dtype in COLUMN_TYPES else _UNSUPPORTED_TYPE, None)
            for name, dtype in (
                [] if is_view else self.spark.table(self._full_name(table)).dtypes
            )
            if re.fullmatch(IDENTIFIER_PATTERN, name)
            and name.lower() not in RESERVED_NAMES
        ] or [("table_name", _UNSUPPORTED_TYPE, None)]

    def _alter(self, table: str, column_types: dict[str, str]) -> None:
        name = self._full_name(table)
        required_columns = column_types | _METADATA_COLUMNS
        # A relative location is resolved against the database directory.
        location_clause = (
            "" if safe_name(table) == table else f"LOCATION {literal(safe_name(table))}"
        )
        definition = (
            f"{name} ({to_ddl(required_columns)}) USING parquet {location_clause}"
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {definition}")
        add_missing_columns(self.spark, name, required_columns)

    def _describe(self, table: str) -> dict:
        (row,) = self.spark.sql(
            f"DESC EXTENDED {self._full_name(table)} AS JSON"
        ).collect()
        return json.loads(row[0])

    def _plan(self, batch_name: str) -> dict:
        return json.loads((self.progress / safe_name(batch_name)).read_text(_PLAN_FILE))

    def _full_name(self, table: str) -> str:
        return f"{quoted(self.database)}.{quoted(table)}"
