"""Replay stored deliveries through the streaming jobs, in their original order."""

import math
import time

from pyspark.sql import DataFrame

from driftdock.runtime.folders import Folder
from driftdock.sources.messages import Source, micro_batch_bytes


def replay_in_order(
    df: DataFrame,
    order_col: str,
    folder: Folder,
    min_batches: int = 3,
    most_bytes: int | None = None,
) -> Source:
    """Write rows to a new folder and return a source that streams them by ascending ``order_col``.

    Rows are range-partitioned into files with increasing modification times, because Spark's file
    source processes files in that order. Each micro-batch spans many files to keep all cores busy.
    Its size is capped at ``most_bytes`` regardless of input size; the default scales with the core
    count. Given enough rows, the stream has at least ``min_batches`` micro-batches.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = max(num_cores, math.ceil(df.rdd.getNumPartitions() / min_batches))
    df.repartitionByRange(files_per_batch * min_batches, order_col).write.parquet(
        folder.path
    )

    files = sorted(folder.names(), key=_part_number)
    now = int(time.time())
    for age_seconds, name in enumerate(reversed(files)):
        folder.set_modified(name, (now - age_seconds) * 1000)
    max_batch_bytes = most_bytes or micro_batch_bytes(df.sparkSession)
    max_files = max_batch_bytes // max(folder.file_sizes(), default=1)
    options = {
        "maxFilesPerTrigger": str(max(1, min(max_files, len(files) // min_batches))),
        "maxFileAge": f"{len(files) + 1}d",
    }
    return Source(folder.path, "parquet", options, df.schema.toDDL())


def _part_number(file_name: str) -> int:
    return int(file_name.split("-")[1])
