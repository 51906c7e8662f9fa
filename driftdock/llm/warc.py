"""Read, write and deduplicate WARC 1.1 (ISO 28500) records as DataFrames."""

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from driftdock.llm.archive_files import (
    CORRUPT_STREAM_ERRORS,
    read_archives,
    read_up_to,
    write_archives,
)
from driftdock.llm.batches import temp_column_name
from driftdock.runtime.scratch import checkpoint_with_metrics
from driftdock.runtime.skew import skew_join_summaries


class WarcRecord(NamedTuple):
    """A WARC record, or a corrupt section of a file if ``error`` is set.

    ``offset`` is the uncompressed byte offset in ``file``. The content block is ``http_headers``
    (empty for non-HTTP records) followed by ``payload``.
    """

    file: str
    offset: int
    error: str | None = None
    http_headers: bytes | None = None
    payload: bytes | None = None
    record_type: str | None = None
    record_id: str | None = None
    date: str | None = None
    target_uri: str | None = None
    ip_address: str | None = None
    content_type: str | None = None
    payload_digest: str | None = None
    profile: str | None = None
    refers_to: str | None = None
    refers_to_uri: str | None = None
    refers_to_date: str | None = None


# Maps column names to WARC header fields.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}

RECORD_SCHEMA = (
    "file STRING, offset BIGINT, error STRING, http_headers BINARY, payload BINARY, "
    + ", ".join(f"{name} STRING" for name in _HEADER_FIELDS)
)

# Standard profile URI for a revisit whose payload is stored in another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = re.compile(rb"\n\r?\n")
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC's ``sha1:<base32>`` format."""
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def split_http_message(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into headers (including the terminating blank line) and body."""
    blank_line = _BLANK_LINE.search(block)
    end = blank_line.end() if blank_line else len(block)
    return block[:end], block[end:]


def mark_revisits(
    records: DataFrame,
    min_payload_bytes: int = 0,
    order: Sequence[Column | str] = ("date",),
) -> DataFrame:
    """Deduplicate payloads by turning later responses with the same digest into ``revisit`` records.

    The first by ``order`` remains a response, with nulls last and ties broken by the smaller record
    id. A revisit keeps its HTTP headers and digest, has an empty payload and refers to that
    response. Responses under ``min_payload_bytes`` or without a digest, other record types and
    other columns are unchanged. Only duplicated digests are joined back to the records, using a
    broadcast join if there are few and a salted join otherwise.
    """
    is_eligible = (col("record_type") == "response") & (
        F.length("payload") >= min_payload_bytes
    )
    sort_keys = [part for key in order for part in (isnull(key), key)]
    first_response = F.min(
        struct(struct(*sort_keys).alias("rank"), "record_id", "target_uri", "date")
    )
    originals, metrics = checkpoint_with_metrics(
        records.filter(is_eligible & col("payload_digest").isNotNull())
        .groupBy(col("payload_digest").alias("key"))
        .agg(
            first_response.dropFields("rank").alias("original"),
            count("*").alias("members"),
        )
        .filter("members > 1"),
        size="coalesce(sum(192 + coalesce(octet_length(original.target_uri), 0)), 0)",
        copies="coalesce(sum(members), 0)",
    )
    # Avoid null-key skew: key the other records by a per-record hash that matches no digest.
    fallback_key = xxhash64("record_id", "payload").cast("string")
    key = coalesce(when(is_eligible, col("payload_digest")), fallback_key)
    keyed = records.select(key.alias("key"), "record_id", struct("*").alias("record"))
    joined = skew_join_summaries(
        keyed,
        originals,
        "key",
        metrics["copies"],
        metrics["size"],
        "left",
        deal_by=["record_id"],
    )
    temp_name = temp_column_name()
    original = col(temp_name)
    is_revisit = col("record_id") != original["record_id"]
    updates = {
        "record_type": lit("revisit"),
        "payload": lit(b""),
        "profile": lit(_IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": original["record_id"],
        "refers_to_uri": original["target_uri"],
        "refers_to_date": original["date"],
    }
    with_original = joined.select("record.*", col("original").alias(temp_name))
    return with_original.withColumns(
        {
            field: when(is_revisit, value).otherwise(col(field))
            for field, value in updates.items()
        }
    ).drop(temp_name)


def write_warc(records: DataFrame, path: str, compression_level: int = 4) -> None:
    """Write ``.warc.gz`` files with per-record compression to the new folder ``path``.

    Rows with an ``error`` are skipped. Null header fields are omitted, null HTTP headers and
    payloads are written as empty, and line breaks in fields are percent-encoded. Other columns are
    ignored. If the folder already exists, the write fails without modifying it.
    """
    rows = records.filter("error IS NULL").select(
        "payload", "http_headers", *_HEADER_FIELDS
    )
    write_archives(rows, path, ".warc.gz", _serialise_records, compression_level)


def _serialise_records(rows: Iterator[dict]) -> Iterator[bytes]:
    for row in rows:
        block = (row["http_headers"] or b"") + (row["payload"] or b"")
        lines = [
            f"{field}: {row[name]}".replace("\r", "%0D").replace("\n", "%0A")
            for name, field in _HEADER_FIELDS.items()
            if row[name] is not None
        ]
        lines += [
            f"WARC-Block-Digest: {compute_digest(block)}",
            f"Content-Length: {len(block)}",
        ]
        yield b"WARC/1.1\r\n%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(lines).encode(), block)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read compressed or uncompressed WARC files into a DataFrame of ``WarcRecord`` rows.

    Corrupt input never fails the job. It produces a row whose ``error`` is ``bad_header`` (parsing
    resumes at the next record), ``bad_digest``, ``truncated`` or ``bad_compression``.
    """
    return read_archives(spark, path, _parse_warc_records, RECORD_SCHEMA)


def _parse_warc_records(file: str, stream: BinaryIO) -> Iterator[WarcRecord]:
    offset, is_resyncing = 0, False
    try:
        while line := stream.readline():
            if line.strip():
                fields = (
                    _read_header_fields(stream) if _VERSION_LINE.fullmatch(line) else {}
                )
                has_length = re.fullmatch(
                    "[0-9]{1,18}", fields.get("content-length", "")
                )
                if has_length:
                    yield _read_record(file, offset, fields, stream)
                elif not is_resyncing:
                    yield WarcRecord(file, offset, "bad_header")
                is_resyncing, offset = not has_length, stream.tell()
            else:
                offset += len(line)
    except CORRUPT_STREAM_ERRORS:
        yield WarcRecord(file, offset, "bad_compression")


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, unfolding continuation lines."""
    fields, name = {}, ""
    while line := stream.readline().rstrip().decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[name] += " " + line.lstrip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.lstrip(" \t")
    return fields


def _read_record(
    file: str, offset: int, fields: dict[str, str], stream: BinaryIO
) -> WarcRecord:
    length = int(fields["content-length"])
    block = read_up_to(stream, length)
    expected_digest = fields.get("warc-block-digest", "")
    if len(block) < length:
        error = "truncated"
    elif re.fullmatch(
        "sha1:[A-Z2-7]{32}", expected_digest
    ) and expected_digest != compute_digest(block):
        error = "bad_digest"
    else:
        error = None
    is_http = fields.get("content-type", "").startswith("application/http")
    parts = split_http_message(block) if is_http else (b"", block)
    return WarcRecord(
        file,
        offset,
        error,
        *parts,
        *(fields.get(f.lower()) for f in _HEADER_FIELDS.values()),
    )
