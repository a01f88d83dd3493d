"""Tests for the generic ingest job in batch and streaming modes. Malformed lines are synthetic."""

from dataclasses import replace

import pytest

from lakeflux import IngestConfig, TableSpec, open_table
from lakeflux.sources.listing import list_files
from lakeflux.streaming.ingest import ingest_folder
from tests.helpers import data_files, write_landing_file, collect_sorted


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def config(landing, workspace):
    table_spec = TableSpec(
        workspace.path("items"), keys="id", name=workspace.table_name("items")
    )
    return IngestConfig(
        str(landing), table_spec, workspace.path("checkpoints"), selection="newer"
    )


def test_resumed_stream_ingests_late_files_and_skips_overwritten_files(
    spark, landing, config
):
    seconds_per_year = 365 * 24 * 3600
    write_landing_file(
        landing,
        "x=1/a.json",
        2 * seconds_per_year,
        {"id": 1, "v": "z"},
        {"id": 1, "v": "a"},
    )
    ingest_folder(spark, config)
    write_landing_file(
        landing, "x=1/a.json", 3 * seconds_per_year, {"id": 1, "v": "rewritten"}
    )
    write_landing_file(landing, "late.json", seconds_per_year, {"id": 2, "new": True})
    ingest_folder(spark, config)
    assert collect_sorted(open_table(spark, config.table).read()) == [
        (1, "a", None),
        (2, None, True),
    ]


def test_rejects_settings_incompatible_with_table_type(config):
    with pytest.raises(ValueError, match="history"):
        replace(config, keep_versions=3)
    with pytest.raises(ValueError, match="appended"):
        replace(
            config,
            table=replace(config.table, table_type="merge_on_read"),
            method="append",
        )
