"""Helpers for running NumPy and Arrow code over text columns in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftdock.functions.sql_text import quoted
from driftdock.runtime.shipping import ship_library

BLOCK_BYTES = 8 * 2**20

Batches = Iterator[pa.RecordBatch]

# One Arrow array, NumPy array or list per field, in schema order.
Columns = Sequence


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains a dot."""
    return F.col(quoted(name))


def valid_text(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(column(name).cast("string"))


def text_or_empty(name: str) -> Column:
    """Apply ``valid_text`` and replace nulls with the empty string."""
    return coalesce(valid_text(name), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid4().hex}"


def split_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Split batches at row boundaries into blocks whose first column holds about ``block_bytes``.

    Spark sizes batches by row count, but processing a text takes many times its size in memory.
    """
    for batch in batches:
        values = batch.column(0)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        ends = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 1, dtype=np.int64)
        if len(ends):
            split_offsets = np.linspace(0, ends[-1], -(-ends[-1] // block_bytes) + 1)
            for start, stop in pairwise(
                np.unique(np.searchsorted(ends, split_offsets, "right"))
            ):
                yield batch.slice(start, stop - start)


def with_derived_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    derive: Callable[..., Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``derive`` computes from one Arrow array per input.

    Existing columns with the same names are replaced. All others stay in the JVM, untouched.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def derive_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in split_batches(
            map(pa.RecordBatch.from_struct_array, batches), block_bytes
        ):
            yield _to_record_batch(
                derive(*block.columns), arrow_schema
            ).to_struct_array()

    input_struct = struct(*(col.alias(f"input_{i}") for i, col in enumerate(inputs)))
    result_column = temp_column_name()
    # Catalyst would inline a deterministic UDF into every filter on its result and run it twice.
    return (
        df.withColumn(result_column, derive_udf.asNondeterministic()(input_struct))
        .withColumns({name: F.col(result_column)[name] for name in spark_schema.names})
        .drop(result_column)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    return df.mapInArrow(_make_batch_function(df, func, schema), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to the Arrow batches of each group."""
    return df.groupBy(*keys).applyInArrow(
        _make_batch_function(df, func, schema), schema
    )


def _make_batch_function(df: DataFrame, func: Callable, schema: str) -> Callable:
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)

    return process_batches


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
