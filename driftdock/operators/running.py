"""Running aggregates over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, spark_partition_id, struct

from driftdock.runtime.scratch import checkpoint


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows in each row's group.

    ``sums`` and ``maxima`` map new column names to expressions. For a group's first row, a sum is
    0 and a maximum is null. Summing ``1`` gives a zero-based row number, and the maximum of a
    struct that starts with the sort key gives the previous row. The ``order_by`` expressions must
    uniquely identify each row within a group. Without ``keys``, all rows form one group.

    A plain window would send a whole group to one task. Here the rows are range-partitioned by
    group and sort key, so a large group spans many evenly sized partitions. Each partition is
    windowed independently, then combined with the aggregates of its group's preceding partitions.
    Sampling the range bounds scans ``df`` an extra time, so pass a cheap or materialised DataFrame.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    inputs = {name: expr(expression) for name, expression in {**sums, **maxima}.items()}
    order_cols = [expr(expression) for expression in order_by]

    # Every job resamples the range bounds, so checkpoint the partitions before using them twice.
    ranged = df.repartitionByRange(*keys, *order_cols)
    partitioned = checkpoint(ranged.withColumn("_slice", spark_partition_id()))
    partitioned = partitioned.withColumn("_piece", struct("_slice", *keys)).drop(
        "_slice"
    )

    prior_partitions = _preceding_rows_window(
        [f"_piece.{key}" for key in keys], ["_piece._slice"]
    )
    # Only a partition's first group can start earlier, so this has at most one row per partition.
    carryover = (
        partitioned.groupBy("_piece")
        .agg(*(agg(inputs[name]).alias(name) for name, agg in agg_funcs.items()))
        .select(
            "_piece",
            count("*").over(prior_partitions).alias("_earlier"),
            struct(
                *(
                    agg(name).over(prior_partitions).alias(name)
                    for name, agg in agg_funcs.items()
                )
            ).alias("_carried"),
        )
        .filter("_earlier > 0")
    )

    prior_rows = _preceding_rows_window(["_piece"], order_cols)
    combined = {
        name: f"coalesce(_carried.{name}, 0) + coalesce({name}, 0)" for name in sums
    }
    combined |= {name: f"greatest(_carried.{name}, {name})" for name in maxima}
    return (
        partitioned.withColumns(
            {
                name: agg(inputs[name]).over(prior_rows)
                for name, agg in agg_funcs.items()
            }
        )
        .join(broadcast(carryover), "_piece", "left")
        .withColumns({name: expr(expression) for name, expression in combined.items()})
        .select(*df.columns, *agg_funcs)
    )


def _preceding_rows_window(partition_by: Sequence, order_by: Sequence):
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
