"""Distribute the library to executors so that Python workers can import it."""

import io
import zipfile
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from driftdock.runtime.scratch import application_scratch_folder

_PACKAGE = Path(__file__).resolve().parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors, once per application.

    This is a no-op when running from an archive, which ``spark-submit --py-files`` already ships.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = application_scratch_folder(spark)
    name = f"driftdock-{uuid4().hex}.zip"
    folder.write_bytes(name, buffer.getvalue())
    sc.addPyFile((folder / name).path)
    _shipped_contexts.add(sc)
