"""Read and write archives with one gzip member per record (e.g. WARC) on any Hadoop file system."""

import gzip
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from driftdock.llm.batches import (
    BLOCK_BYTES,
    Batches,
    Columns,
    split_batches,
    map_batches,
)
from driftdock.runtime.folders import Folder

# Exceptions raised when reading a truncated or corrupt gzip stream.
CORRUPT_STREAM_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def read_archives(
    spark: SparkSession,
    path: str,
    parse: Callable[[str, BinaryIO], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Read archives into a DataFrame by calling ``parse`` with each file's path and byte stream.

    Gzip is detected by magic bytes, regardless of the file name. A task holds the entire raw file
    in memory, so it must be under 2 GB, but buffers only one block of parsed records at a time.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files_df, partial(_parse_files, parse), schema)


def _parse_files(parse: Callable, batches: Batches) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content_scalar in zip(batch["path"].to_pylist(), batch["content"]):
            content = content_scalar.as_py()
            stream = io.BytesIO(content)
            for row in parse(
                path, gzip.open(stream) if content[:2] == _GZIP_MAGIC else stream
            ):
                rows.append(row)
                buffered_bytes += 1024 + sum(
                    len(value) for value in row if type(value) is bytes
                )
                if buffered_bytes >= BLOCK_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes, in chunks so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, BLOCK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def write_archives(
    df: DataFrame,
    path: str,
    suffix: str,
    render: Callable[[Iterator[dict]], Iterable[bytes]],
    compression_level: int,
) -> None:
    """Write one file per partition into the new folder ``path``, published only when complete.

    ``render`` serialises a partition's rows into records. Batches are split by the size of the
    first column, so it must hold the bulk of each row's data.

    Uses Spark's text writer, whose commit protocol handles executor loss. The writer copies bytes
    unchanged but appends a line separator to each value. A gzip member ends with a zero byte (the
    high byte of its size field), so that byte is stripped and written as the separator instead.
    """
    members_df = map_batches(
        df, partial(_compress, render, compression_level), "member BINARY"
    )

    def write_files(staging: Folder) -> None:
        members_df.selectExpr("CAST(member AS STRING)").write.text(
            staging.path, lineSep="\0"
        )
        for name in staging.names():
            target = staging / (name.removesuffix(".txt") + suffix)
            if not staging.file_system.rename(
                (staging / name).hadoop_path, target.hadoop_path
            ):
                raise OSError(f"could not name {target}")

    parent, _, name = Folder(df.sparkSession, path).qualified().path.rpartition("/")
    if not Folder(df.sparkSession, parent).publish(name, write_files):
        raise FileExistsError(path)


def _compress(render: Callable, level: int, batches: Batches) -> Iterator[Columns]:
    members, buffered_bytes = [], 0
    for record in render(
        row for block in split_batches(batches) for row in block.to_pylist()
    ):
        member = zlib.compress(record, level, _GZIP_FORMAT)
        if member[-1]:
            # The last byte is nonzero for records >= 16 MB. Append an empty member to end in zero.
            member += zlib.compress(b"", level, _GZIP_FORMAT)
        members.append(member[:-1])
        buffered_bytes += len(member)
        if buffered_bytes >= BLOCK_BYTES:
            yield [members]
            members, buffered_bytes = [], 0
    yield [members]
