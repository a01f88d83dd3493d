"""Tests for the overhead of listing and reading a landing folder with many small files."""

from datetime import timedelta

import pytest

from lakeflux import TableSpec, open_table, storage
from lakeflux.jobs.config import IngestConfig
from lakeflux.sources import lines
from lakeflux.sources.incremental import IncrementalSource
from lakeflux.sources.lines import read_lines
from lakeflux.sources.listing import list_files
from lakeflux.streaming.ingest import ingest_folder
from tests.helpers import (
    sort_rows,
    write_landing_file,
    rows_moved,
    collect_sorted,
    job_group_metrics,
)

OBJECT_KEYS = [f"{i}.json" for i in range(400)]


@pytest.fixture
def landing(tmp_path):
    for i, key in enumerate(OBJECT_KEYS):
        write_landing_file(tmp_path / "landing", key, 100 + i / 4, {"id": i})
    return str(tmp_path / "landing")


def test_tasks_do_not_return_per_file_status_to_driver(
    spark, workspace, landing, monkeypatch
):
    monkeypatch.setattr(lines, "_MIN_PATHS_PER_LOOKUP", 150, raising=False)
    with rows_moved(spark) as metrics:
        lines_df = read_lines(landing, OBJECT_KEYS, workspace)
    assert metrics["result_bytes"] < 100_000
    expected = [(key, 1, f'{{"id": {i}}}') for i, key in enumerate(OBJECT_KEYS)]
    assert collect_sorted(lines_df, "object_key", "line_no", "line") == sort_rows(
        expected
    )


def test_backlog_listing_excludes_files_older_than_checkpoint(
    spark, workspace, landing
):
    listings = []

    def list_files_spy(*args):
        listings.append(list_files(*args))
        return listings[-1]

    source = IncrementalSource(
        spark, landing, workspace.path("checkpoints"), lister=list_files_spy
    )
    watermark = storage.EPOCH + timedelta(seconds=100 + 397 / 4)
    source.checkpoint.save(source.checkpoint.read(), OBJECT_KEYS[397], watermark)
    assert collect_sorted(source.backlog(), "watermark", "pending_files") == [
        (watermark, 2)
    ]
    assert [listing_df.count() for listing_df in listings] == [3]
    assert (
        sorted(
            file.key
            for file in storage.walk(spark, landing, watermark + timedelta.resolution)
        )
        == OBJECT_KEYS[398:]
    )


def test_large_listing_is_not_inlined_in_query_plan(spark, tmp_path):
    keys = [f"{i:0200d}" for i in range(1500)]
    for key in keys:
        write_landing_file(tmp_path, key, 60.25)
    listing_df = list_files(spark, str(tmp_path))
    assert not listing_df.isLocal()
    assert collect_sorted(listing_df) == [
        (key, storage.EPOCH + timedelta(seconds=60.25), 0) for key in keys
    ]


def test_stream_does_not_launch_one_task_per_file(spark, workspace, landing):
    job_group_ids = []

    def list_files_spy(*args):
        job_group_ids.append(spark.sparkContext.getLocalProperty("spark.jobGroup.id"))
        return list_files(*args)

    config = IngestConfig(
        landing,
        TableSpec(workspace.path("table"), keys="id"),
        workspace.path("checkpoints"),
    )
    ingest_folder(spark, config, list_files_spy)
    assert 0 < job_group_metrics(spark, *job_group_ids)["tasks"] < 60
    assert collect_sorted(open_table(spark, config.table).read()) == sort_rows(
        (i,) for i in range(len(OBJECT_KEYS))
    )


def test_read_lines_does_not_make_one_py4j_call_per_file(
    spark, workspace, landing, monkeypatch
):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = client.send_command

    def send_command_spy(command, *args, **kwargs):
        calls.append(landing in command)
        return original_send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    assert read_lines(landing, OBJECT_KEYS, workspace).count() == len(OBJECT_KEYS)
    assert 0 < sum(calls) < 10
