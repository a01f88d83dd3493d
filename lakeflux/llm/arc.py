"""Reader for ARC, the web archive format that preceded WARC.

A file starts with a `filedesc://` record that declares its version. Each record consists of one header line,
whose fields depend on the version, followed by a content block of the declared length. Files may be gzipped,
either whole or per record, and may be concatenated.
"""

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeflux.llm.archive_stream import ArchiveStream, CorruptGzipMemberError
from lakeflux.llm.batches import MIB, Batches
from lakeflux.task_files import resolve_file_system

# Header line patterns by ARC version. Some crawlers wrote spaces in URLs and before content type parameters.
_CAPTURE = r"(?P<url>.*) (?P<ip_address>\S*) (?P<date>\d{8,17}) (?P<content_type>(?:\S|(?<=;) )*)"
_PLACEMENT = (
    r"(?P<result>\S*) (?P<checksum>\S*) (?P<location>\S*) (?P<offset>\S*) (?P<file>\S*)"
)
_LENGTH = r"(?P<length>\d{1,10})"
HEADER_PATTERNS = {
    1: re.compile(f"{_CAPTURE} {_LENGTH}", re.ASCII),
    2: re.compile(f"{_CAPTURE} {_PLACEMENT} {_LENGTH}", re.ASCII),
}

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "damage": pa.string(),
        "arc_version": pa.int32(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "ip_address": pa.string(),
        "content_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)

_FILE_HEADER = b"filedesc://"
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")


def format_sha1_digest(content: bytes) -> str:
    """Return the base32 SHA-1 digest in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload. Non-HTTP blocks are all payload."""
    end = _END_OF_HTTP_HEADERS.search(block).end() if block.startswith(b"HTTP/") else 0
    return block[:end], block[end:]


def to_record_batches(records: Iterable[dict], schema: pa.Schema) -> Batches:
    """Buffer records into Arrow batches of a few megabytes each."""
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record.get("payload", b"")) + 1024
        if buffered_bytes >= 4 * MIB:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _parse_header(line: bytes, version: int) -> dict | None:
    """Parse a header line into its fields, or return None if it is not a valid header."""
    match = HEADER_PATTERNS[version].fullmatch(
        line.rstrip(b"\r\n").decode(errors="replace")
    )
    if not match:
        return None
    digits = match["date"].ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
    except ValueError:
        return None
    return match.groupdict() | {
        "date": f"{date.isoformat()}Z",
        "length": int(match["length"]),
    }


def _detect_version(line: bytes, current_version: int) -> int:
    """Detect the ARC version from a file header line. Any other line keeps the current version."""
    if not line.startswith(_FILE_HEADER):
        return current_version
    return 2 if _parse_header(line, 2) else 1


def _detect_corruption(
    stream: ArchiveStream, header: dict | None, version: int
) -> str | None:
    """Validate the record whose header line was just consumed. Return an error message, or None if it is valid.

    Each block is followed by a line feed. Some writers include it in the length, so the next header follows directly.
    """
    if header is None:
        return f"not a version {version} header line"
    length = header["length"]
    if not stream.holds(length):
        return "the file ends before the declared length"
    next_line = stream.line_at(length)
    if not next_line.strip():
        return None
    at_line_start = not length or stream.line_at(length - 1) == b"\n"
    if at_line_start and _parse_header(next_line, _detect_version(next_line, version)):
        return None
    return "the record does not end at the declared length"


def _to_warc_fields(header: dict, block: bytes, origin: str) -> dict:
    """Convert an ARC record to the equivalent WARC fields, including its ID, date, type and digest."""
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", header["url"]
    )
    http_headers, payload = split_http(block)
    digest = format_sha1_digest(payload)
    non_http_type = "warcinfo" if url.encode().startswith(_FILE_HEADER) else "resource"
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{origin} {url} {header['date']} {digest}"
    )
    return {
        "record_id": f"<{record_uuid.urn}>",
        "record_type": "response" if http_headers else non_http_type,
        "date": header["date"],
        "target_uri": url,
        "ip_address": (
            None
            if header["ip_address"] in ("", "-", "0.0.0.0")
            else header["ip_address"]
        ),
        "content_type": (
            "application/http; msgtype=response"
            if http_headers
            else header["content_type"]
        ),
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "http_headers": http_headers,
        "payload": payload,
    }


def parse_arc(path: str | None, content: bytes | BinaryIO) -> Iterator[dict]:
    """Yield the records of one ARC file, plus one `damage` entry for each contiguous corrupt region."""
    stream = ArchiveStream(
        io.BytesIO(content) if isinstance(content, bytes) else content
    )
    filename = (path or "").rpartition("/")[2]
    version, in_corrupt_region = 1, False
    while True:
        location = {"path": path, "offset": stream.offset}
        try:
            line = stream.take_line()
            if not line:
                return
            if not line.strip():
                continue
            version = _detect_version(line, version)
            header = _parse_header(line, version)
            error = _detect_corruption(stream, header, version)
        except CorruptGzipMemberError:
            error = "the compressed data is broken"
        if not error:
            block = stream.take(header["length"])
            yield location | {"arc_version": version} | _to_warc_fields(
                header, block, f"{filename} {location['offset']}"
            )
        elif not in_corrupt_region:
            yield location | {"damage": error}
        in_corrupt_region = bool(error)


def _parse_files(files: Batches) -> Batches:
    for batch in files:
        for path, content in zip(batch["path"], batch["content"]):
            yield from to_record_batches(
                parse_arc(path.as_py(), content.as_py() or b""), RECORD_SCHEMA
            )


def _stream_files(files: Batches) -> Batches:
    for uri in (
        path for batch in files for path in batch["path"].drop_null().to_pylist()
    ):
        file_system, path = resolve_file_system(uri)
        with file_system.open_input_file(path) as stream:
            yield from to_record_batches(parse_arc(uri, stream), RECORD_SCHEMA)


def read_arc(files: DataFrame) -> DataFrame:
    """Parse ARC files into `RECORD_SCHEMA`, given `path` and `content` columns as in Spark's `binaryFile` source.

    If there is no `content` column, files are streamed from their fully qualified paths, about one per task. Only
    a few records are then in memory at a time, regardless of file size. Null paths are skipped, and a missing
    file raises an error.

    Dates and digests use the WARC format. `record_id` is derived from the file name and the record's offset and
    content, so it is stable across reruns. Null or empty content produces no rows. An unparseable header, a block
    that does not end at a line feed, or a corrupt gzip member produces a row with only `path`, `offset` and
    `damage` set. Parsing resumes at the next header, even if the corrupt record's declared length extends past it.
    """
    if "content" not in files.columns:
        paths_df = files.select("path").repartition(max(1, files.count()))
        return paths_df.mapInArrow(_stream_files, from_arrow_schema(RECORD_SCHEMA))
    contents_df = files.select(
        F.col("path").cast("string"), F.col("content").cast("binary")
    )
    return contents_df.mapInArrow(_parse_files, from_arrow_schema(RECORD_SCHEMA))
