import gzip
import hashlib
import json
import time
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from lakeflux import storage
from lakeflux.errors import (
    ConcurrentWriteError,
    UnreadableCheckpointError,
    UnreadableFileError,
)
from lakeflux.functions.columns import ARRIVAL_COL
from lakeflux.session import session_settings
from lakeflux.sources import lines
from lakeflux.sources.archive import ARCHIVE_COLUMNS, RestoredFolder
from lakeflux.sources.checkpoint import SourceCheckpoint
from lakeflux.sources.incremental import IncrementalSource, Selection
from lakeflux.sources.lines import FileBatch, read_lines, split_lines
from lakeflux.sources.listing import inventory_lister, list_files
from tests.helpers import write_landing_file, collect_sorted
from tests.odd_tables import DST_GAP_TIMESTAMP


def _consume_keys(source: IncrementalSource) -> list[str]:
    with source.next_batch() as batch:
        keys = sorted(row.object_key for row in batch.files.listing.collect())
        source.commit(batch)
    return keys


def test_list_files_returns_each_visible_file_once(spark, tmp_path):
    visible_keys = ["empty.json", "m=1/a b%20.json", "m=1/d/e/f/g.json", "m=10/a.json"]
    for key in [
        *visible_keys,
        "_SUCCESS",
        "m=1/.crc",
        "_temporary/a.json",
        "m=1/d/e/_work/a.json",
    ]:
        write_landing_file(tmp_path, key, 60.25)
    last_modified = datetime(1970, 1, 1, 0, 1, 0, 250_000)
    assert collect_sorted(list_files(spark, str(tmp_path))) == [
        (key, last_modified, 0) for key in visible_keys
    ]
    assert list_files(spark, str(tmp_path / "missing")).isEmpty()


def test_read_lines_reads_only_listed_files(tmp_path, workspace):
    write_landing_file(tmp_path, "a.json", 1, "\ufeffone\r", " \t", "two\rstill two")
    write_landing_file(tmp_path, "unlisted.json", 1, "never")
    (tmp_path / "b.json.gz").write_bytes(gzip.compress(b"three"))
    assert collect_sorted(
        read_lines(str(tmp_path), ["a.json", "b.json.gz"], workspace),
        "object_key",
        "line_no",
        "line",
    ) == [
        ("a.json", 1, "one"),
        ("a.json", 3, "two\rstill two"),
        ("b.json.gz", 1, "three"),
    ]
    assert read_lines(str(tmp_path), [], workspace).isEmpty()
    with pytest.raises(PySparkException, match="missing.json"):
        read_lines(str(tmp_path), ["missing.json"], workspace)


def test_large_file_split_across_tasks_preserves_line_order(
    spark, tmp_path, workspace, monkeypatch
):
    monkeypatch.setattr(lines, "_PATHS_PER_SCAN", 50)
    folder = tmp_path / "a landing%20+"
    key = "x=1/big [1] é%41+.json"
    write_landing_file(
        folder, key, 5.5, *[f"{line_no}\r" for line_no in range(1, 3000)], ""
    )
    for file_index in range(120):
        write_landing_file(folder, f"{file_index}.json", 9, "last")
    batch = FileBatch.of(str(folder), list_files(spark, str(folder)), workspace)
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        rows = batch.lines().orderBy(ARRIVAL_COL).collect()
    assert [(row.line_no, row.line) for row in rows] == [
        *((n, str(n)) for n in range(1, 3000)),
        *[(1, "last")] * 120,
    ]
    assert {(row.object_key, row.last_modified) for row in rows} == set(
        collect_sorted(batch.listing.drop("size_bytes"))
    )


@pytest.mark.parametrize("padding", [30, 1024 * 1024], ids=["1 KiB", "33 MiB"])
def test_line_splitting_is_independent_of_file_size(
    frame, tmp_path, workspace, padding
):
    body = "\ufeffone\r\n" + (" " * padding + "\r\n") * 33 + "two\r\r\nthree"
    bodies = {
        "bare.json": f"{body}\r",
        "ended.json": f"{body}\r\n",
        "unmarked.json": f"{body[1:]}\r",
    }
    for key, text in {**bodies, "_hidden.json": body}.items():
        (tmp_path / key).write_bytes(text.encode())
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(f"{body}\r\n".encode(), 1))

    def build_expected_rows(*keys: str) -> list[tuple]:
        last_lines = {
            key: "three\r" if bodies.get(key, "").endswith("\r") else "three"
            for key in keys
        }
        return [
            (key, *line)
            for key in keys
            for line in [(1, "one"), (35, "two\r"), (36, last_lines[key])]
        ]

    columns = ("object_key", "line_no", "line")
    keys = sorted([*bodies, "packed.json.gz"])
    assert collect_sorted(
        read_lines(str(tmp_path), keys, workspace), *columns
    ) == build_expected_rows(*keys)
    with pytest.raises(UnreadableFileError):
        read_lines(str(tmp_path), ["bare.json", "_hidden.json"], workspace)
    unpadded_df = frame(
        "object_key string, body string",
        *[(key, text.replace(" ", "")) for key, text in bodies.items()],
    )
    assert collect_sorted(
        split_lines(unpadded_df, ["object_key"]), *columns
    ) == build_expected_rows(*bodies)


@pytest.mark.parametrize(
    ("selection", "tied"), [(Selection.NEWER, []), (Selection.UNREAD, ["tied.json"])]
)
def test_each_file_version_is_consumed_once(
    spark, tmp_path, workspace, selection, tied
):
    folder = tmp_path / "landing"
    source = IncrementalSource(
        spark, str(folder), workspace.path("checkpoints"), selection
    )
    write_landing_file(folder, "m=1/newest.json", 50.5)
    write_landing_file(folder, "m=10/older.json", 10)
    assert _consume_keys(source) == ["m=1/newest.json", "m=10/older.json"]
    write_landing_file(folder, "tied.json", 50.5)
    write_landing_file(folder, "too old.json", 49)
    write_landing_file(folder, "m=10/older.json", 51)
    assert _consume_keys(source) == ["m=10/older.json", *tied]
    assert _consume_keys(source) == []
    source.reset()
    assert len(_consume_keys(source)) == 4


def test_bounded_batches_resume_across_tied_modification_times(
    spark, tmp_path, workspace
):
    folder = tmp_path / "landing"
    for key, mtime in {"z": 1, "a": 2, "b": 2}.items():
        write_landing_file(folder, key, mtime)
    source = IncrementalSource(
        spark, str(folder), workspace.path("checkpoints"), max_files=2
    )
    assert [_consume_keys(source) for _ in range(3)] == [["a", "z"], ["b"], []]
    with pytest.raises(ValueError, match="unread"):
        IncrementalSource(
            spark,
            str(folder),
            workspace.path("checkpoints"),
            Selection.NEWER,
            max_files=2,
        )


def test_full_batch_is_replayed_after_checkpoint_save_failure(
    spark, tmp_path, workspace, monkeypatch
):
    def crash(*args):
        raise InterruptedError

    folder = tmp_path / "landing"
    write_landing_file(folder, "a", 1)
    write_landing_file(folder, "b", 2)
    failing_source, restarted_source = (
        IncrementalSource(spark, str(folder), workspace.path("checkpoints"))
        for _ in range(2)
    )
    monkeypatch.setattr(failing_source.checkpoint, "save", crash)
    with pytest.raises(InterruptedError):
        _consume_keys(failing_source)
    assert [_consume_keys(restarted_source) for _ in range(2)] == [["a", "b"], []]


def test_files_modified_within_settle_seconds_are_deferred(spark, tmp_path, workspace):
    folder = tmp_path / "landing"
    write_landing_file(folder, "fresh.json", time.time() - 60)
    write_landing_file(folder, "settled.json", time.time() - 1200)
    checkpoint_path = workspace.path("checkpoints")
    assert _consume_keys(
        IncrementalSource(spark, str(folder), checkpoint_path, settle_seconds=600)
    ) == ["settled.json"]
    write_landing_file(folder, "slow upload.json", time.time() - 300)
    assert (
        len(
            _consume_keys(
                IncrementalSource(spark, str(folder), checkpoint_path, settle_seconds=1)
            )
        )
        == 2
    )


def test_checkpoint_loads_unversioned_document_and_detects_concurrent_write(
    spark, frame, tmp_path
):
    source_id = hashlib.sha256(b"s3://bucket/raw/").hexdigest()
    (tmp_path / f"{source_id}.json").write_text(
        '{"last_processed_time_stamp_of_file": "2024-03-10 02:30:00+00:00"}'
    )
    checkpoint = SourceCheckpoint(spark, str(tmp_path), "s3://bucket/raw/")
    initial_state = checkpoint.read()
    assert initial_state.watermark == DST_GAP_TIMESTAMP
    checkpoint.save(initial_state, "m=1/a.json", datetime(2024, 4, 1))
    saved_document = json.loads((tmp_path / f"{source_id}.json").read_text())
    assert saved_document.pop("process_time")
    assert saved_document == {
        "last_processed_file_name": "m=1/a.json",
        "last_processed_time_stamp_of_file": "2024-04-01 00:00:00+00:00",
        "last_processed_file_path": "s3://bucket/raw/m=1/a.json",
        "last_processed_partition": "m=1",
    }
    with pytest.raises(ConcurrentWriteError):
        checkpoint.save(initial_state, "b.json", datetime(2024, 3, 11))
    assert (
        checkpoint.store.reset(
            frame("source_path string", ("s3://bucket/raw/",), ("s3://unknown/",))
        )
        == 1
    )
    assert checkpoint.read().watermark is None


# These checkpoint documents are intentionally malformed.
@pytest.mark.parametrize(
    "body",
    ["", '{"process_time": "20', "[]", '{"last_processed_time_stamp_of_file": null}'],
)
def test_corrupt_checkpoint_is_not_treated_as_first_run(spark, tmp_path, body):
    checkpoint = SourceCheckpoint(spark, str(tmp_path), "s3://bucket/raw/")
    (tmp_path / f"{checkpoint.source_id}.json").write_text(body)
    with pytest.raises(UnreadableCheckpointError):
        checkpoint.read()


def test_restored_folder_listing_matches_inventory(spark, frame, workspace):
    archived_files = [
        ("a/x.json", 1, DST_GAP_TIMESTAMP, "é"),
        ("ab/y.json", 1, DST_GAP_TIMESTAMP, ""),
        ("a/x.json", 4, datetime(2020, 1, 1), ""),
    ]
    folder = RestoredFolder(
        frame(ARCHIVE_COLUMNS, *archived_files), workspace.path("landing")
    )
    expected = {
        1: [("x.json", DST_GAP_TIMESTAMP, 2)],
        4: [("x.json", datetime(2020, 1, 1), 0)],
    }
    for delivery in folder.deliveries():
        for lister in (list_files, inventory_lister(folder.inventory())):
            assert (
                collect_sorted(lister(spark, f"{folder.path}/a")) == expected[delivery]
            )


def test_listing_uses_archived_timestamps_when_store_cannot_set_mtime(
    spark, frame, hadoop_store, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "set_modification_time", lambda *args: False)
    folder = RestoredFolder(
        frame(ARCHIVE_COLUMNS, ("a.json", 1, DST_GAP_TIMESTAMP, "x")),
        f"{hadoop_store}/landing",
    )
    folder.restore_latest()
    write_landing_file(tmp_path / "landing", "not archived.json", 60)
    expected = [
        ("a.json", DST_GAP_TIMESTAMP, 1),
        ("not archived.json", datetime(1970, 1, 1, 0, 1), 0),
    ]
    assert collect_sorted(folder.list_files(spark, folder.path)) == expected


def test_archive_restore_rejects_path_traversal(frame, workspace):
    folder = RestoredFolder(
        frame(ARCHIVE_COLUMNS, ("../x.json", 1, DST_GAP_TIMESTAMP, "")),
        workspace.path("landing"),
    )
    with pytest.raises(PySparkException, match="not a path below"):
        folder.restore_latest()
