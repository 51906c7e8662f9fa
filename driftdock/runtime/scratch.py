"""Scratch storage, kept in the cluster's shared folder so that it survives executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from driftdock.runtime.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scratch_space: ContextVar[Folder | None] = ContextVar(
    "open_space", default=None
)
_application_scratch_paths: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    configured_path = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_path and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_path or tempfile.mkdtemp(prefix="driftdock-"))
    return Folder(spark, configured_path or sc.getCheckpointDir())


def new_work_folder(spark: SparkSession) -> Folder:
    """Return a unique path under the shared folder. Its name is a valid identifier.

    It is deleted when the enclosing ``scratch_space`` exits, or otherwise at application shutdown.
    """
    return (
        _active_scratch_space.get() or application_scratch_folder(spark)
    ) / f"driftdock_{uuid4().hex}"


def application_scratch_folder(spark: SparkSession) -> Folder:
    """Get or create the application's scratch folder, which is deleted at shutdown."""
    sc = spark.sparkContext
    if sc not in _application_scratch_paths:
        scratch_folder = shared_folder(spark).qualified() / f"application-{uuid4().hex}"
        scratch_folder.file_system.mkdirs(scratch_folder.hadoop_path)
        scratch_folder.file_system.deleteOnExit(scratch_folder.hadoop_path)
        _application_scratch_paths[sc] = scratch_folder.path
    return Folder(spark, _application_scratch_paths[sc])


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Folder]:
    """Open a scratch space and, on exit, delete the work folders created in it.

    DataFrames built inside the block may read from those folders, so consume them before exiting.
    """
    with shared_folder(spark).temporary_child("scratch") as scratch_folder:
        token = _active_scratch_space.set(scratch_folder)
        try:
            yield scratch_folder
        finally:
            _active_scratch_space.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each job finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stored(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet, by default in a new work folder, and read it back.

    Unlike a checkpoint, Parquet supports column pruning, so it suits data as large as the input.
    """
    path = (folder or new_work_folder(df.sparkSession)).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_with_metrics(
    df: DataFrame, folder: Folder | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame as Parquet and compute the named aggregates in the same job."""
    observed_df, observation = _observe(df, aggregates)
    return stored(observed_df, folder), observation.get


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute the named aggregates in the same job."""
    observed_df, observation = _observe(df, aggregates)
    return checkpoint(observed_df), observation.get


def _observe(
    df: DataFrame, aggregates: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = (expr(expression).alias(name) for name, expression in aggregates.items())
    return df.observe(observation, *metrics), observation
