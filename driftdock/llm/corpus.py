"""Helpers for reading corpus tables in the folder layout that the built-in queries expect."""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.driftdock.pseudonyms.secret"

_INSECURE_FALLBACK_KEY = "a public key, good only for trial runs"

_MIN_BYTES_PER_TASK = 2**20

_log = logging.getLogger(__name__)


def read_table(
    spark: SparkSession, corpus_dir: str, name: str, partition_key: str
) -> DataFrame:
    """Read the Parquet table ``<corpus_dir>/<name>.parquet``, partitioned to suit its size."""
    return repartition_small_scan(
        spark.read.parquet(f"{corpus_dir}/{name}.parquet"), partition_key
    )


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, corpus_dir, "documents", "doc_id")


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a file scan to use every core, with at most one partition per megabyte.

    Text processing costs far more than shuffling a small input. Large inputs are left unchanged.
    """
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    max_partitions = max(1, math.ceil(size_bytes / _MIN_BYTES_PER_TASK))
    min_partitions = min(
        max_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    num_partitions = df.rdd.getNumPartitions()
    if num_partitions < min_partitions:
        return df.repartition(min_partitions, partition_key).sortWithinPartitions(
            partition_key
        )
    return df.coalesce(max_partitions) if num_partitions > max_partitions else df


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Hash each id to a deterministic fold in ``[0, num_folds)``, for train/holdout splits."""
    return crc32(col(id_column).cast("string").cast("binary")) % num_folds


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymisation key, or warn and fall back to an insecure default."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return (key or _INSECURE_FALLBACK_KEY).encode()
