"""Small DataFrame helpers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_LIMIT_BYTES = 16 * 2**20

# Spark estimates a source of unknown size at 2**63 bytes, and a projection at a fraction of that.
_UNKNOWN_SIZE_THRESHOLD_BYTES = 2**53


def is_broadcastable(size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit."""
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size allows, and a sort-merge join otherwise."""
    return broadcast(rows) if is_broadcastable(size_bytes) else rows.hint("merge")


def should_broadcast_expr(entry_bytes: str, row_fraction: str) -> str:
    """Return a SQL predicate for whether a lookup entry should be broadcast.

    An entry qualifies if the fraction of join rows it matches is at least the fraction of the
    broadcast limit it uses. The qualifying entries therefore fit within that limit in total.
    """
    return f"({entry_bytes}) <= ({row_fraction}) * {BROADCAST_LIMIT_BYTES}"


def estimated_bytes(rows: DataFrame) -> int | None:
    """Return the optimizer's size estimate without running a job, or None if it is unknown."""
    estimate = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return estimate if estimate < _UNKNOWN_SIZE_THRESHOLD_BYTES else None


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a metadata DataFrame via Arrow, so it has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def read_folders(
    spark: SparkSession,
    folders: Iterable[object],
    schema: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read zero or more folders with the given schema. Columns missing from a file are null."""
    paths = [str(folder) for folder in folders]
    if not paths:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).format(file_format).load(paths)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def spread(
    rows: DataFrame, key: str, reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan by an evenly distributed key if it has fewer partitions than cores.

    Parsing costs far more than shuffling a small input. Large inputs are unchanged. A streaming
    DataFrame has no partition count, so pass a batch scan of the same files as ``reference_df``.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        rows if reference_df is None else reference_df
    ).rdd.getNumPartitions()
    return rows.repartition(parallelism, key) if num_partitions < parallelism else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
