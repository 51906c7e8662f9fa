"""Folder operations on any Hadoop file system available to the session."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


def safe_name(text: str) -> str:
    """Return a safe folder name. Unsafe, hidden or overlong names are sanitized and hashed."""
    if re.fullmatch("[A-Za-z0-9][A-Za-z0-9_-]{0,127}", text):
        return text
    slug = re.sub("[^A-Za-z0-9_]+", "-", text)[:48]
    return f"{hashlib.sha256(text.encode()).hexdigest()[:32]}-{slug}"


class Folder:
    """A file system path that may not exist yet. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str | Folder):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        child = Folder(self.spark, f"{self.path}/{name}")
        child._path_class, child.file_system = self._path_class, self.file_system
        return child

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def hadoop_path(self):
        """The path as a Hadoop ``Path``."""
        return self._path_class(self.path)

    @cached_property
    def file_system(self):
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def qualified(self) -> Folder:
        """Return the fully qualified path, including its scheme."""
        return Folder(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self.file_system.getFileStatus(self.hadoop_path).isFile()

    def names(self) -> list[str]:
        """Return the sorted child names, excluding those that Spark treats as hidden."""
        return sorted(name for name, _ in self._children())

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each data file directly in the folder."""
        return [status.getLen() for _, status in self._children() if status.isFile()]

    def total_bytes(self) -> int:
        """Return the total size of all files at or below this path, which must exist."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def _children(self) -> Iterator[tuple[str, object]]:
        if self.exists():
            for status in self.file_system.listStatus(self.hadoop_path):
                name = status.getPath().getName()
                if "=" in name or not name.startswith(("_", ".")):
                    yield name, status

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set the modification time of a file in the folder."""
        self.file_system.setTimes((self / name).hadoop_path, epoch_millis, -1)

    def read_text(self, name: str) -> str:
        """Read a small text file in the folder."""
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_beginning(self, length: int) -> bytes:
        """Read up to ``length`` bytes from the start of the file at this path."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in the folder. The file must not already exist."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file in the folder. The file must not already exist."""
        stream = self.file_system.create((self / name).hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Yield a uniquely named child path and delete it on exit."""
        child = self / f"{prefix}-{uuid4().hex}"
        try:
            yield child
        finally:
            self.file_system.delete(child.hadoop_path, True)

    def publish(self, name: str, write: Callable[[Folder], None]) -> bool:
        """Atomically create the child folder ``name`` if absent. Return True if this call did so.

        ``write`` populates a hidden staging folder, which is then renamed. Nothing is overwritten:
        a repeated call is a no-op, and exactly one concurrent caller succeeds. This requires atomic
        folder renames, as provided by HDFS, POSIX file systems and hierarchical object stores.
        """
        target = self / name
        if target.exists():
            return False
        with self.temporary_child("_draft") as staging:
            write(staging)
            renamed = self.file_system.rename(staging.hadoop_path, target.hadoop_path)
        if not renamed and not target.exists():
            raise OSError(f"could not publish {target}")
        # If another writer published first, Hadoop moved our hidden staging folder into the target.
        orphaned_staging = target / staging.name
        return renamed and not self.file_system.delete(
            orphaned_staging.hadoop_path, True
        )
