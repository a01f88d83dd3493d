import json

import pytest
from pyspark.sql import SparkSession

from lakeflux.cli import main
from tests.helpers import write_landing_file, collect_sorted


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str, settings: dict, *flags: str) -> list[dict]:
        path = tmp_path / "settings.json"
        path.write_text(json.dumps(settings))
        main([command, str(path), *flags])
        return [
            json.loads(line)
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("{")
        ]

    return run_command


def test_pipeline_runs_end_to_end_from_landing_to_summary(
    spark, tmp_path, workspace, run
):
    write_landing_file(
        tmp_path / "landing",
        "a.json",
        1,
        {"id": 1, "shop": "x", "price": 2},
        {"id": 2, "shop": "x", "price": 3},
    )
    ingest_settings = {
        "source": str(tmp_path / "landing"),
        "checkpoint_location": workspace.path("checkpoints"),
        "table": {
            "location": workspace.path("sales"),
            "keys": ["id"],
            "partition_by": ["shop"],
        },
    }
    rollup_settings = {
        "source": {
            "name": workspace.table_name("sales"),
            "location": workspace.path("sales/data"),
            "columns": "price bigint, shop string",
            "partition_by": "shop",
        },
        "rollup": {"group_by": "shop", "measure": "price"},
        "summary_name": workspace.table_name("totals"),
    }
    assert run("backlog", ingest_settings)[0]["pending_files"] == 1
    assert [
        report["load"]["written"]["inserted"]
        for report in run("ingest", ingest_settings, "--drain")
    ] == [2]
    assert (
        run("ingest", ingest_settings, "--reload")[0]["load"]["written"]["updated"] == 2
    )
    assert run("backlog", ingest_settings)[0]["pending_files"] == 0
    main(["restore", workspace.table_name("restored"), workspace.path("sales")])
    assert spark.table(workspace.table_name("restored")).count() == 2
    run("rollup", rollup_settings)
    assert collect_sorted(spark.table(rollup_settings["summary_name"])) == [("x", 2, 5)]
    with pytest.raises(SystemExit, match="1"):
        run("rollup", rollup_settings)


@pytest.mark.parametrize(
    "settings", [{}, {"table": {"location": "t", "keys": "id", "colour": "red"}}]
)
def test_invalid_settings_exit_with_usage_error(run, settings):
    with pytest.raises(SystemExit, match="2"):
        run("ingest", settings)


def test_persistent_catalog_flag_enables_hive_support(monkeypatch):
    def fake_get_or_create(builder: SparkSession.Builder) -> None:
        raise InterruptedError(builder._options["spark.sql.catalogImplementation"])

    monkeypatch.setattr(SparkSession.Builder, "getOrCreate", fake_get_or_create)
    with pytest.raises(InterruptedError, match="hive"):
        main(["restore", "sales.orders", "anywhere", "--lasting-catalog"])
