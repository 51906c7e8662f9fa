"""Joins that handle skewed keys by broadcasting or salting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, lit, pmod, xxhash64

from driftdock.runtime.frames import is_broadcastable
from driftdock.runtime.scratch import checkpoint_with_metrics

# A key is salted if it holds more than 1 / _SHARES of the rows.
_SHARES = 8192

# Hash buckets for counting keys of unknown frequency, sized well below the salting threshold.
_BUCKETS = 8 * _SHARES


def skew_join_summaries(
    df: DataFrame,
    summaries_df: DataFrame,
    join_key: str,
    total_rows: int,
    size_bytes: int,
    how: str = "inner",
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join to one summary per ``join_key``, whose ``members`` is the key's row count.

    Small summaries are broadcast. Otherwise a key gets one salt per ``total_rows / _SHARES`` rows.
    Its rows are assigned a salt by hashing the ``deal_by`` columns (all columns by default), and
    its summary is replicated for each salt. The numbers of salted keys and of extra summary rows
    both stay below ``_SHARES``. ``members`` is dropped.
    """
    lookup_df = summaries_df.drop("members")
    if is_broadcastable(size_bytes):
        return df.join(broadcast(lookup_df), join_key, how)
    bucket = xxhash64(join_key)
    hot_buckets_df = _hot_buckets(
        summaries_df.select(bucket.alias("_hot"), "members"), total_rows
    )
    return _join_salted(
        df, lookup_df, join_key, how, bucket, hot_buckets_df, deal_by or df.columns
    )


def skew_join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    size_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Join to ``lookup_df`` when the hot keys are unknown. Supports inner and all left join types.

    A small lookup is broadcast. Otherwise one pass over the keys, which shuffles only a count per
    hash bucket, finds the buckets to salt. This also handles hot keys that are null or unmatched.
    """
    if is_broadcastable(size_bytes):
        return df.join(broadcast(lookup_df), join_key, how)
    bucket = pmod(xxhash64(join_key), lit(_BUCKETS))
    bucket_counts_df, metrics = checkpoint_with_metrics(
        df.groupBy(bucket.alias("_hot")).agg(count("*").alias("members")),
        total="coalesce(sum(members), 0)",
    )
    hot_buckets_df = _hot_buckets(bucket_counts_df, metrics["total"])
    return _join_salted(
        df, lookup_df, join_key, how, bucket, hot_buckets_df, df.columns
    )


def _hot_buckets(bucket_counts_df: DataFrame, total_rows: int) -> DataFrame:
    """Return the buckets to salt. At most ``16 * _SHARES`` bytes, so always safe to broadcast."""
    num_salts = ceil(col("members") / max(1, math.ceil(total_rows / _SHARES)))
    skewed_df = bucket_counts_df.select("_hot", num_salts.alias("_salts")).filter(
        "_salts > 1"
    )
    return broadcast(skewed_df.groupBy("_hot").agg(F.max("_salts").alias("_salts")))


def _join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str,
    bucket: Column,
    hot_buckets_df: DataFrame,
    deal_by: Sequence[str],
) -> DataFrame:
    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return side_df.join(hot_buckets_df, bucket == col("_hot"), "left").fillna(
            1, "_salts"
        )

    salted_df = with_salt_count(df).withColumn(
        "_salt", pmod(xxhash64(*deal_by), "_salts")
    )
    replicated_df = with_salt_count(lookup_df).selectExpr(
        "*", "explode(sequence(0L, _salts - 1)) AS _salt"
    )
    joined_df = salted_df.join(replicated_df.hint("merge"), [join_key, "_salt"], how)
    return joined_df.drop("_hot", "_salts", "_salt")
