"""Scan all tables of a dataset, regardless of their schemas."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame

from driftdock.functions.names import RESERVED_NAMES
from driftdock.functions.sql_text import quoted
from driftdock.runtime.folders import Folder
from driftdock.runtime.frames import create_local_df, read_folders, union_all
from driftdock.storage.dataset import Dataset
from driftdock.storage.table import file_schema

# Spark disables whole-stage code generation for scans of more than 100 columns.
_MAX_SHARED_SCAN_COLUMNS = 90

# A table is large if it meets the minimum size and holds at least 1/_MAX_LARGE_TABLES of all bytes.
_MIN_LARGE_TABLE_BYTES = 2 * 2**20
_MAX_LARGE_TABLES = 64


def scan_tables(
    dataset: Dataset,
    transform: Callable[[DataFrame, dict[str, str]], DataFrame],
    labels: Collection[str] | None = None,
    busy_apart: bool = True,
) -> DataFrame:
    """Apply ``transform(df, column_types)`` to all ingested rows and union the results.

    Tables whose common columns have matching types share one scan, with nulls for missing columns.
    This keeps the query plan small regardless of the table count. The nulls add overhead to every
    row, so the few large tables are scanned separately. ``_metadata.table_name`` identifies each
    row's table. Pre-existing rows that were adopted rather than ingested are excluded.

    If ``labels`` is given, only segments containing rows from those batches are read. After
    compaction, these segments also contain rows from other batches.

    If ``transform`` aggregates, disable ``busy_apart`` to avoid a shuffle per large table. Omit the
    grouping key from its result, or a single task allocates aggregation memory for all scans.
    """
    dataset.refresh()
    segments = {
        name: (
            list(table.segments.values())
            if labels is None
            else table.segments_holding(labels)
        )
        for name, table in dataset.tables.items()
    }
    large_tables = _find_large_tables(segments) if busy_apart else []
    dedicated_scans = [
        (dataset.tables[name].column_types, segments.pop(name)) for name in large_tables
    ]
    shared_scans: list[tuple[dict[str, str], list]] = [({}, [])]
    for name, folders in segments.items():
        table_types = dataset.tables[name].column_types if folders else {}
        scan = next(
            (scan for scan in shared_scans if _can_share_scan(scan[0], table_types)),
            None,
        )
        if scan is None:
            shared_scans.append(scan := ({}, []))
        scan[0].update(table_types)
        scan[1].extend(folders)
    return union_all(
        transform(
            read_folders(dataset.spark, folders, file_schema(types)).filter(
                "_seq IS NOT NULL"
            ),
            types,
        )
        for types, folders in dedicated_scans + shared_scans
    )


def _find_large_tables(segments: Mapping[str, list[Folder]]) -> list[str]:
    sizes = {
        name: sum(map(Folder.total_bytes, folders))
        for name, folders in segments.items()
    }
    threshold = max(_MIN_LARGE_TABLE_BYTES, sum(sizes.values()) / _MAX_LARGE_TABLES)
    return [name for name, size in sizes.items() if size >= threshold]


def _can_share_scan(scan_types: dict[str, str], table_types: dict[str, str]) -> bool:
    types_match = all(
        scan_types.get(name, dtype) == dtype for name, dtype in table_types.items()
    )
    return types_match and len(scan_types | table_types) <= max(
        _MAX_SHARED_SCAN_COLUMNS, len(table_types), len(scan_types)
    )


def read_landed_rows(
    dataset: Dataset, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read ``_seq``, ``_metadata`` and the columns in ``column_types`` for every ingested row.

    A requested column is null for tables where it is missing or has a different type.
    """

    def select_columns(df: DataFrame, scan_types: dict[str, str]) -> DataFrame:
        columns = (
            (
                quoted(name)
                if scan_types.get(name) == dtype
                else f"CAST(NULL AS {dtype}) AS {quoted(name)}"
            )
            for name, dtype in (column_types or {}).items()
        )
        return df.selectExpr("_seq", "_metadata", *columns)

    return scan_tables(dataset, select_columns)


def registered_columns(dataset: Dataset) -> DataFrame:
    """List the columns of all tables as defined in the catalog, excluding metadata columns."""
    rows = []
    for table, columns in dataset.registered_types().items():
        data_columns = (
            (name, dtype) for name, dtype in columns if name not in RESERVED_NAMES
        )
        rows.extend(
            {
                "table_name": table,
                "column_name": name,
                "column_type": dtype,
                "ordinal": ordinal,
            }
            for ordinal, (name, dtype) in enumerate(data_columns, 1)
        )
    schema = "table_name STRING, column_name STRING, column_type STRING, ordinal INT"
    return create_local_df(dataset.spark, rows, schema)
