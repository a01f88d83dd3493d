"""Tests for ARC and WARC handling. All captures, addresses and corrupt data are synthetic."""

import gzip
import random
import zlib

import pytest
from pyspark.sql import functions as F

from lakeflux.llm.arc import parse_arc, read_arc
from lakeflux.llm.warc import convert_arc, parse_warc, read_warc, with_originals
from tests.helpers import local_path, collect_sorted

FILE_SCHEMA = "path string, content binary, payload string"
HTTP_OK_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def build_arc_record(version, url, block, date="19961104142103", kind="text/html"):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def build_arc_file_header(version):
    return build_arc_record(
        version,
        "filedesc://old.arc",
        b"%d 0 Example\nURL IP-address ...\n" % version,
        kind="text/plain",
    )


def parse_payloads_or_errors(content):
    return [
        record.get("damage") or record["payload"] for record in parse_arc("x", content)
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parses_v1_and_v2_records_by_declared_length(pack):
    payload_with_embedded_record = (
        b"\n" + build_arc_record(1, "http://inner.example/", b"x") + b"\xff\x00\r\n\r\n"
    )
    raw_records = [
        build_arc_file_header(1),
        build_arc_record(
            1,
            "http://a.example/with space",
            HTTP_OK_HEADERS + payload_with_embedded_record,
        ),
        build_arc_file_header(2),
        build_arc_record(
            2,
            "dns:b.example",
            b"b.example. IN A 192.0.2.9",
            date="200102030405",
            kind="text/dns",
        ),
        build_arc_record(2, "http://c.example/", b"HTTP/1.0 204 No Content\n\n"),
    ]
    records = list(parse_arc("file:/x/old.arc", b"".join(map(pack, raw_records))))
    assert [
        (record["arc_version"], record["record_type"], record["target_uri"])
        for record in records
    ] == [
        (1, "warcinfo", "filedesc://old.arc"),
        (1, "response", "http://a.example/with%20space"),
        (2, "warcinfo", "filedesc://old.arc"),
        (2, "resource", "dns:b.example"),
        (2, "response", "http://c.example/"),
    ]
    assert (records[1]["payload"], records[1]["offset"]) == (
        payload_with_embedded_record,
        len(raw_records[0]),
    )
    assert (records[3]["date"], records[3]["content_type"]) == (
        "2001-02-03T04:05:00Z",
        "text/dns",
    )
    assert records[4]["payload_digest"] == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    record_ids = [record["record_id"] for record in records]
    assert record_ids == [
        record["record_id"]
        for record in parse_arc("s3a://moved/old.arc", b"".join(raw_records))
    ]
    assert len(set(record_ids)) == len(records)


def test_reports_corrupt_records_and_continues_parsing():
    valid_record = build_arc_record(1, "http://a.example/", HTTP_OK_HEADERS)
    invalid_date_record = build_arc_record(
        1, "http://b.example/", b"two\nlines", date="19961399000000"
    )
    errors = [
        record.get("damage")
        for record in parse_arc(
            "x",
            build_arc_file_header(1)
            + invalid_date_record
            + valid_record
            + valid_record[:-9],
        )
    ]
    assert errors == [
        None,
        "not a version 1 header line",
        None,
        "the file ends before the declared length",
    ]
    assert (
        list(parse_arc("x", gzip.compress(valid_record * 9)[:-12]))[-1]["damage"]
        == "the compressed data is broken"
    )


@pytest.mark.parametrize("version", [1, 2])
def test_parses_content_type_with_parameters(version):
    capture = build_arc_record(
        version, "ftp://a.example/x; y", b"text", kind="text/plain; charset=utf-8"
    )
    _, record = parse_arc("x", build_arc_file_header(version) + capture)
    assert (record["target_uri"], record["content_type"]) == (
        "ftp://a.example/x;%20y",
        "text/plain; charset=utf-8",
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
@pytest.mark.parametrize(
    ("declared", "damage"),
    [
        (2, "the record does not end at the declared length"),
        (9, "the record does not end at the declared length"),
        (80, "the record does not end at the declared length"),
        (9_999_999_999, "the file ends before the declared length"),
    ],
)
def test_incorrect_length_does_not_affect_other_records(pack, declared, damage):
    corrupt_record = build_arc_record(1, "ftp://a.example/", b"first").replace(
        b" 5\n", b" %d\n" % declared
    )
    raw_records = [
        corrupt_record,
        build_arc_record(1, "ftp://b.example/", b"second"),
        build_arc_record(1, "ftp://c.example/", b"third"),
    ]
    assert parse_payloads_or_errors(b"".join(map(pack, raw_records))) == [
        damage,
        b"second",
        b"third",
    ]


def test_declared_length_may_include_record_separator():
    assert parse_payloads_or_errors(
        build_arc_record(1, "ftp://a.example/", b"a\n")[:-1]
        + build_arc_file_header(2)
        + build_arc_record(2, "dns:b", b"b")[:-1]
    ) == [
        b"a\n",
        b"2 0 Example\nURL IP-address ...\n",
        b"b",
    ]


@pytest.mark.parametrize("size", [40, 100_000])
def test_corrupt_gzip_member_does_not_affect_other_records(size):
    payload = random.Random(size).randbytes(size)
    first, middle, last = (
        gzip.compress(build_arc_record(1, "ftp://a.example/", block))
        for block in (b"a", payload, b"z")
    )
    expected = [b"a", "the compressed data is broken", b"z"]
    # Skip bytes 3 to 9 of the gzip member, which only hold header metadata.
    for offset in [0, 2, *range(10, len(middle), len(middle) // 40), len(middle) - 1]:
        corrupt_member = (
            middle[:offset] + bytes([middle[offset] ^ 0xFF]) + middle[offset + 1 :]
        )
        assert parse_payloads_or_errors(first + corrupt_member + last) == expected
    assert parse_payloads_or_errors(first + middle[:-3] + last) == expected
    assert parse_payloads_or_errors(first + bytes(7) + middle + last + bytes(512)) == [
        b"a",
        payload,
        b"z",
    ]


def test_recovers_complete_records_from_truncated_single_member_gzip():
    payloads = [random.Random(seed).randbytes(3000) for seed in range(20)]
    content = gzip.compress(
        b"".join(
            build_arc_record(1, "ftp://a.example/", payload) for payload in payloads
        )
    )
    assert parse_payloads_or_errors(content[:-100]) == [
        *payloads[:-1],
        "the compressed data is broken",
    ]


def test_conversion_deduplicates_payloads_and_round_trips(frame, workspace):
    large_payload = bytes(range(256)) * 30_000
    captures = {
        "http://late.example/": (b"same", "2003"),
        "http://early.example/": (b"same", "2001"),
        "http://tiny.example/1": (b"s", "2001"),
        "http://tiny.example/2": (b"s", "2001"),
        "http://large.example/": (large_payload, "2001"),
    }
    files = [
        (
            f"{index}.arc",
            build_arc_file_header(2)
            + build_arc_record(
                2, url, HTTP_OK_HEADERS + payload, date=f"{year}0101000000"
            ),
            "clashes",
        )
        for index, (url, (payload, year)) in enumerate(captures.items())
    ]
    edge_case_files = [
        (None, None, None),
        ("empty.arc", b"", None),
        ("junk.arc", b"junk", None),
        files[0],
    ]
    archives_df = frame(FILE_SCHEMA, *files, *edge_case_files)
    result = convert_arc(
        archives_df,
        workspace.path("warc"),
        workspace,
        min_revisit_bytes=2,
        file_bytes=900,
    )
    assert collect_sorted(result.damaged) == [
        ("junk.arc", 0, "not a version 1 header line")
    ]
    assert (
        result.files.count() > 2
        and result.files.agg(F.sum("n_records")).first()[0] == 12
    )

    records_df = with_originals(workspace.materialize(read_warc(result.files))).filter(
        "record_type != 'warcinfo'"
    )
    assert collect_sorted(
        records_df,
        "target_uri",
        "record_type",
        "http_headers",
        F.crc32("payload"),
        "original.target_uri",
    ) == [
        (
            "http://early.example/",
            "response",
            HTTP_OK_HEADERS,
            zlib.crc32(b"same"),
            None,
        ),
        (
            "http://large.example/",
            "response",
            HTTP_OK_HEADERS,
            zlib.crc32(large_payload),
            None,
        ),
        (
            "http://late.example/",
            "revisit",
            HTTP_OK_HEADERS,
            0,
            "http://early.example/",
        ),
        (
            "http://late.example/",
            "revisit",
            HTTP_OK_HEADERS,
            0,
            "http://early.example/",
        ),
        ("http://tiny.example/1", "response", HTTP_OK_HEADERS, zlib.crc32(b"s"), None),
        ("http://tiny.example/2", "response", HTTP_OK_HEADERS, zlib.crc32(b"s"), None),
    ]


def test_converting_files_from_disk_writes_one_gzip_member_per_record(
    spark, workspace, tmp_path
):
    duplicate_payload_records = build_arc_record(
        1, "http://a.example/", HTTP_OK_HEADERS
    ) + build_arc_record(1, "http://b.example/", HTTP_OK_HEADERS)
    (tmp_path / "old.arc.gz").write_bytes(
        gzip.compress(build_arc_file_header(1) + duplicate_payload_records)
    )
    result = convert_arc(
        spark.read.format("binaryFile").load(f"{tmp_path}/*.gz"),
        workspace.path("warc"),
        workspace,
    )
    [(path,)] = collect_sorted(result.files, "path")
    assert sorted(record["record_type"] for record in parse_warc(path)) == [
        "response",
        "revisit",
        "warcinfo",
    ]
    member = zlib.decompressobj(31).decompress(local_path(path).read_bytes())
    assert member.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    ) and member.endswith(b"...\n\r\n\r\n")

    (tmp_path / "bad.warc").write_bytes(member.replace(b"Example", b"Exemple"))
    with pytest.raises(ValueError, match="damaged"):
        list(parse_warc(f"file:{tmp_path}/bad.warc"))


def test_streaming_by_path_matches_reading_content_column(frame, tmp_path):
    captures = [
        build_arc_record(
            2, f"http://a.example/{index}", HTTP_OK_HEADERS + bytes([index]) * 100_000
        )
        for index in range(9)
    ]
    raw_records = [build_arc_file_header(2), *captures]
    members = b"".join(map(gzip.compress, raw_records))
    contents = {
        "a b.arc": b"".join(raw_records),
        "c.arc.gz": members,
        "misnamed.arc": members,
        "cut.gz": members[:-20],
    }
    rows = [
        (f"file:{tmp_path}/{name}", content, None)
        for name, content in {**contents, "empty.gz": b""}.items()
    ]
    for path, content, _ in rows:
        local_path(path).write_bytes(content)
    files_df = frame(FILE_SCHEMA, *rows, (None, None, None))
    columns = ["path", "offset", "damage", "record_id", F.crc32("payload")]
    streamed_rows = collect_sorted(read_arc(files_df.drop("content")), *columns)
    assert len(streamed_rows) == 40 and streamed_rows == collect_sorted(
        read_arc(files_df), *columns
    )


def test_conversion_handles_empty_input_and_rejects_existing_output_dir(
    frame, workspace
):
    assert read_warc(
        convert_arc(frame(FILE_SCHEMA), workspace.path("warc"), workspace).files
    ).isEmpty()
    with pytest.raises(FileExistsError):
        convert_arc(frame(FILE_SCHEMA), workspace.path("warc"), workspace)
