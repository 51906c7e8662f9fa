"""Convert ARC files, the legacy web crawl format, into equivalent WARC records.

An ARC record is one header line followed by a content block of the declared length. A file starts
with a ``filedesc://`` record whose version determines the fields of all subsequent header
lines. ARC has no record ids, types or digests, so those are synthesised.
"""

import re
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote_from_bytes
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from driftdock.llm.archive_files import CORRUPT_STREAM_ERRORS, read_archives, read_up_to
from driftdock.llm.warc import (
    RECORD_SCHEMA,
    WarcRecord,
    compute_digest,
    mark_revisits,
    split_http_message,
    write_warc,
)

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types, and wrote
# dates that are not always 14 digits long. Version 2 adds the result code, checksum, redirect
# location, record offset and file name.
_SHARED_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<type>\S.{0,255}?) "
)
_HEADER_LINES = {
    b"1": re.compile(_SHARED_FIELDS + rb"(?P<length>\d{1,18})\r?\n"),
    b"2": re.compile(
        _SHARED_FIELDS + rb"(?:\d+|-) \S+ \S+ \d+ \S+ (?P<length>\d{1,18})\r?\n"
    ),
}

_VERSION_BLOCK = b"filedesc:"

# Punctuation allowed unescaped in a URI (RFC 3986), plus "%" to preserve existing escapes.
_URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read version 1 or 2 ARC files, compressed or not, as WARC records.

    - The type is ``warcinfo`` for a version block, ``response`` for an HTTP response or a DNS
      lookup, and ``resource`` for anything else.
    - The id is a UUID derived from the file path and offset, so it is stable across retries.
    - The date is the header date in ISO 8601, and the digest is the payload's SHA-1.

    Records are delimited only by their declared lengths, so a payload can be empty, very long, or
    look like a header. Duplicates are preserved. Corrupt input never fails the job; it produces a
    row whose ``error`` is ``bad_header`` (parsing resumes at the next header), ``bad_date``,
    ``unknown_version``, ``truncated`` or ``bad_compression``.
    """
    return read_archives(spark, path, _parse_arc_records, RECORD_SCHEMA)


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    min_payload_bytes: int = 0,
    order_by: Sequence[Column | str] = ("date",),
) -> dict[str, int]:
    """Convert the ARC files at ``source`` into WARC files in the new folder ``target``.

    Payloads are deduplicated; see ``mark_revisits``. Returns the counts of ``records`` and
    ``revisits`` written and of ``errors`` skipped. Use ``read_arc`` to inspect the errors.
    """
    metrics = Observation()
    records = mark_revisits(
        read_arc(spark, source), min_payload_bytes, order_by
    ).observe(
        metrics,
        expr("count_if(error IS NULL) AS records"),
        expr("count_if(record_type = 'revisit') AS revisits"),
        expr("count(error) AS errors"),
    )
    write_warc(records, target)
    return metrics.get


def _parse_arc_records(file: str, stream: BinaryIO) -> Iterator[WarcRecord]:
    header_pattern = _HEADER_LINES[b"1"]
    offset = 0
    is_resyncing = False
    try:
        while line := stream.readline():
            if line.startswith(_VERSION_BLOCK):
                header = _HEADER_LINES[b"2"].fullmatch(line) or _HEADER_LINES[
                    b"1"
                ].fullmatch(line)
            else:
                header = header_pattern.fullmatch(line)
            block = read_up_to(stream, int(header["length"])) if header else b""
            if header and line.startswith(_VERSION_BLOCK):
                header_pattern = _HEADER_LINES.get(block.partition(b" ")[0])
                if header_pattern is None:
                    yield WarcRecord(file, offset, "unknown_version")
                    return
            if header:
                yield _to_warc_record(file, offset, header, block)
                is_resyncing = False
            elif line.strip() and not is_resyncing:
                yield WarcRecord(file, offset, "bad_header")
                is_resyncing = True
            offset += len(line) + len(block)
    except CORRUPT_STREAM_ERRORS:
        yield WarcRecord(file, offset, "bad_compression")


def _to_warc_record(
    file: str, offset: int, header: re.Match, block: bytes
) -> WarcRecord:
    uri = quote_from_bytes(header["url"], _URI_PUNCTUATION)
    date = _to_iso_date(header["date"])
    if len(block) < int(header["length"]):
        return WarcRecord(file, offset, "truncated", payload=block, target_uri=uri)
    if date is None:
        return WarcRecord(file, offset, "bad_date", payload=block, target_uri=uri)

    record_id = f"<{uuid5(NAMESPACE_URL, f'{file}#{offset}').urn}>"
    content_type = header["type"].decode(errors="replace")
    if header["url"].startswith(_VERSION_BLOCK):
        metadata = {"record_id": record_id, "date": date, "content_type": content_type}
        return WarcRecord(file, offset, None, b"", block, "warcinfo", **metadata)

    if block.startswith(b"HTTP/"):
        record_type = "response"
        content_type = "application/http; msgtype=response"
        http_headers, payload = split_http_message(block)
    else:
        record_type = "response" if uri.startswith("dns:") else "resource"
        http_headers, payload = b"", block
    ip_address = header["ip"].decode(errors="replace")
    return WarcRecord(
        file,
        offset,
        http_headers=http_headers,
        payload=payload,
        record_type=record_type,
        record_id=record_id,
        date=date,
        target_uri=uri,
        ip_address=None if ip_address in ("-", "0", "0.0.0.0") else ip_address,
        content_type=(
            content_type if "/" in content_type else "application/octet-stream"
        ),
        payload_digest=compute_digest(payload),
    )


def _to_iso_date(digits: bytes) -> str | None:
    """Convert a GMT ``YYYYMMDDhhmmss`` timestamp to a WARC date, or return None if invalid."""
    timestamp = digits.decode().ljust(14, "0")
    try:
        return (
            datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:14]}").isoformat()
            + "Z"
        )
    except ValueError:
        return None
