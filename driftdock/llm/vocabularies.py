"""Locate and broadcast public tokenizer vocabularies. The files are only needed on the driver."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

_TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_MAX_FILE_BYTES = 64 * 2**20


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the local path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(_TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"set {_TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(folder, name)


def broadcast_vocabulary(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast a local vocabulary file's bytes, rejecting files over the size limit."""
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {_MAX_FILE_BYTES} bytes")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
