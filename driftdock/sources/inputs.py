"""Readers for the input tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from driftdock.operators.inference import parse_events
from driftdock.operators.schemas import columns_to_schemas
from driftdock.runtime.frames import spread
from driftdock.sources.messages import (
    MESSAGE_WITH_HEADERS_SCHEMA,
    LETTER_DELIVERY_SCHEMA,
    MESSAGE_SCHEMA,
    Source,
    micro_batch_bytes,
)

COLUMN_LIST_SCHEMA = (
    "table_name STRING, column_name STRING, column_type STRING, ordinal INT"
)

# Warehouse tables whose existing rows are provided as stored_<table>.parquet inputs.
STORED_TABLES = ("login", "iap_transaction", "client_latency")


class Inputs:
    """Parquet input tables at ``<folder>/<name>.parquet``, each a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def deliveries(self) -> DataFrame:
        """Read ``broker_messages``: one row per delivery from the subscription."""
        return self._read("broker_messages", MESSAGE_SCHEMA)

    def messages(self) -> DataFrame:
        """Return the deliveries, partitioned for parallel parsing across all cores."""
        return spread(self.deliveries(), "seq")

    def message_stream(self) -> DataFrame:
        """Stream the messages directly from the input files, with no ordering guarantee."""
        return spread(
            self._stream("broker_messages", MESSAGE_SCHEMA), "seq", self.deliveries()
        )

    def events(self) -> DataFrame:
        """Parse the messages into events, each with its inferred schema or an error."""
        return parse_events(self.messages())

    def relayed(self) -> DataFrame:
        """Read ``relay_messages``: one row per delivery from a second broker, with headers."""
        return self._read("relay_messages", MESSAGE_WITH_HEADERS_SCHEMA)

    def column_list(self) -> DataFrame:
        """Read ``catalog_columns``: the warehouse columns that exist before the first delivery."""
        return self._read("catalog_columns", COLUMN_LIST_SCHEMA)

    def schemas(self) -> DataFrame:
        """Return the catalog columns grouped into one schema row per table."""
        return columns_to_schemas(self.column_list())

    def letters(self) -> DataFrame:
        """Read ``dead_letter_backlog``: one row per delivery from the dead-letter topic."""
        return self._read("dead_letter_backlog", LETTER_DELIVERY_SCHEMA)

    def letter_stream(self) -> DataFrame:
        """Stream ``dead_letter_backlog``, with no ordering guarantee."""
        return self._stream("dead_letter_backlog", LETTER_DELIVERY_SCHEMA)

    def archive_lines(self) -> DataFrame:
        """Read ``archive_lines``: one row per line of the files uploaded by clients."""
        return self._read(
            "archive_lines", "line_id BIGINT, file_name STRING, line STRING"
        )

    def stored_path(self, table: str) -> str:
        """Return the path to a warehouse table's existing rows."""
        return self._path(f"stored_{table}")

    def stored(self, table: str) -> DataFrame:
        """Read a warehouse table's existing rows."""
        return self.spark.read.parquet(self.stored_path(table))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _stream(self, name: str, schema: str) -> DataFrame:
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        pattern = f"{self.folder}/{{{name}}}.parquet"
        options = {
            "maxBytesPerTrigger": str(micro_batch_bytes(self.spark)),
            "maxFileAge": "36500d",
        }
        return Source(pattern, "parquet", options, schema).stream(self.spark)
