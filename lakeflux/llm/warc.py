"""Convert legacy ARC archives to WARC 1.1 with payload deduplication, and read WARC files.

Each record is written as a separate gzip member, as replay tools expect.
"""

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeflux import storage
from lakeflux.llm.arc import read_arc, to_record_batches, format_sha1_digest, split_http
from lakeflux.llm.batches import MIB, Batches, split_batches_by_bytes
from lakeflux.operators.skew import salted_left_join
from lakeflux.task_files import create_file, open_file
from lakeflux.workspace import Workspace

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps column names to WARC header field names.
HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["path", *HEADER_NAMES], pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)
_GZIP_LEVEL = 4


@dataclass(frozen=True)
class ConversionResult:
    """The output WARC `files` (`path`, `n_records`, `n_bytes`) and the locations of corrupt ARC data (`damaged`)."""

    files: DataFrame
    damaged: DataFrame


def _serialise(record: dict) -> bytes:
    block = record["http_headers"] + record["payload"]
    fields = {
        name: record[column]
        for column, name in HEADER_NAMES.items()
        if record[column] is not None
    }
    if record["record_type"] == "warcinfo":
        del fields["WARC-Target-URI"], fields["WARC-Payload-Digest"]
    if record["record_type"] == "revisit":
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Truncated": "length"}
    fields |= {
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def _write_files(folder: str, file_bytes: int, batches: Batches) -> Batches:
    """Write a partition's records to WARC files. File names are deterministic, so a task retry overwrites them."""
    records = (
        record
        for batch in split_batches_by_bytes(batches, "payload", 4 * MIB)
        for record in batch.to_pylist()
    )
    record, file_index = next(records, None), 0
    while record:
        path = (
            f"{folder}/{TaskContext.get().partitionId():08d}-{file_index:05d}.warc.gz"
        )
        n_records = 0
        with create_file(path) as archive:
            while record and archive.tell() < file_bytes:
                archive.write(gzip.compress(_serialise(record), _GZIP_LEVEL, mtime=0))
                record, n_records = next(records, None), n_records + 1
            n_bytes = archive.tell()
        yield pa.record_batch(
            {"path": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
        )
        file_index += 1


def _deduplicate_payloads(
    records_df: DataFrame,
    first_by: Column,
    min_revisit_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Keep the first response for each payload digest and convert its duplicates to revisit records."""
    is_eligible = (F.col("record_type") == "response") & (
        F.col("payload_bytes") >= min_revisit_bytes
    )
    sort_key = F.struct(
        first_by.isNull().alias("unranked"),
        first_by.alias("rank"),
        "record_id",
        "target_uri",
        "date",
    )
    by_payload = records_df.where(is_eligible).groupBy("payload_digest")
    payloads_df = by_payload.agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    duplicates_df = workspace.materialize(
        payloads_df.where("copies > 1").drop("copies")
    )
    is_revisit = is_eligible & (F.col("first.record_id") != F.col("record_id"))
    return salted_left_join(records_df, duplicates_df, ["payload_digest"]).withColumns(
        {
            "refers_to": F.when(is_revisit, F.col("first.record_id")),
            "refers_to_uri": F.when(is_revisit, F.col("first.target_uri")),
            "refers_to_date": F.when(is_revisit, F.col("first.date")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
        }
    )


def convert_arc(
    files: DataFrame,
    folder: str,
    workspace: Workspace,
    first_by: Column | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> ConversionResult:
    """Convert ARC files, specified as for `read_arc`, to WARC files in a new folder, mapping records one-to-one.

    File headers become `warcinfo` records, HTTP captures become `response` and everything else becomes `resource`.
    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the first keeps the payload
    and the rest become `revisit` records that refer to it. A file listed twice is converted twice, with the same
    record ids. Null and empty files produce no records, and payloads may be empty or of any length. Other columns
    are ignored, and empty input produces an empty folder.

    Args:
        first_by: the sort expression for duplicate payloads, over the columns of `read_arc`; defaults to the date.
            Nulls sort last, and ties are broken by the lowest `record_id`.

    Raises:
        FileExistsError: if the folder already exists.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive.")
    root = storage.create_new_folder(files.sparkSession, folder)
    parsed_df = workspace.materialize(read_arc(files), bulky=True)
    valid_df = parsed_df.where(F.col("damage").isNull())
    records_df = _deduplicate_payloads(
        valid_df,
        F.col("date") if first_by is None else first_by,
        min_revisit_bytes,
        workspace,
    )
    sorted_df = records_df.sortWithinPartitions("path", "offset").select(
        *HEADER_NAMES, "http_headers", "payload"
    )
    written_df = sorted_df.mapInArrow(
        partial(_write_files, root, file_bytes),
        "path string, n_records long, n_bytes long",
    )
    corrupt_df = parsed_df.where(F.col("damage").isNotNull()).select(
        "path", "offset", "damage"
    )
    return ConversionResult(workspace.materialize(written_df), corrupt_df)


def parse_warc(path: str) -> Iterator[dict]:
    """Stream the records of an uncompressed or gzipped WARC file.

    Raises:
        ValueError: if a record is truncated, or does not match its content length or SHA-1 block digest.
    """
    with io.BufferedReader(open_file(path), MIB) as stream:
        while version := stream.readline():
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip(" \t")
            if (
                not version.startswith(b"WARC/")
                or not fields.get("content-length", "").isdecimal()
            ):
                raise ValueError(f"{path} holds something that is not a WARC record.")
            block = stream.read(int(fields["content-length"]))
            digest = fields.get("warc-block-digest", "")
            if stream.read(4) != b"\r\n\r\n" or (
                digest.startswith("sha1:") and digest != format_sha1_digest(block)
            ):
                raise ValueError(
                    f"The record {fields.get('warc-record-id')} of {path} is damaged."
                )
            http_headers, payload = split_http(block)
            columns = {
                column: fields.get(name.lower())
                for column, name in HEADER_NAMES.items()
            }
            yield {
                "path": path,
                **columns,
                "http_headers": http_headers,
                "payload": payload,
            }


def _parse_files(files: Batches) -> Batches:
    for path in (
        path for batch in files for path in batch["path"].drop_null().to_pylist()
    ):
        yield from to_record_batches(parse_warc(path), _RECORD_SCHEMA)


def read_warc(files: DataFrame) -> DataFrame:
    """Read the WARC file at each fully qualified `path`, roughly one per task. Null paths are skipped.

    Returns `path`, the `HEADER_NAMES` columns, `http_headers` and `payload`, which is empty for revisit records.
    """
    paths_df = files.select("path").repartition(max(1, files.count()))
    return paths_df.mapInArrow(_parse_files, from_arrow_schema(_RECORD_SCHEMA))


def with_originals(records_df: DataFrame) -> DataFrame:
    """Add an `original` struct column with the full row that a revisit refers to, or null for other records.

    `records_df` is scanned several times, so pass a materialized table with `record_id`, `refers_to` and any other
    columns you need.
    """
    originals_df = records_df.select(
        F.col("record_id").alias("refers_to"), F.struct("*").alias("original")
    )
    return salted_left_join(
        records_df,
        originals_df.dropna(subset="refers_to").dropDuplicates(["refers_to"]),
        ["refers_to"],
    )
