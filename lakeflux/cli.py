"""Command-line interface: run an ingest or rollup job from a JSON config file, or a built-in job by name."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import SparkSession

from lakeflux.errors import LakefluxError
from lakeflux.jobs.config import IngestConfig
from lakeflux.jobs.ingest import IngestJob
from lakeflux.jobs.rollup import RollupJob
from lakeflux.plans.index import discover_jobs
from lakeflux.session import build_session
from lakeflux.streaming.ingest import ingest_folder
from lakeflux.tables.parquet import ParquetTable


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(lasting_catalog=arguments.lasting_catalog)


def _run_ingest(arguments: argparse.Namespace) -> None:
    job = IngestJob(_create_session(arguments), arguments.settings)
    if arguments.reload:
        job.source.reset()
    for report in job.drain() if arguments.drain else [job.run()]:
        print(json.dumps({"outcome": report.outcome, **asdict(report)}, default=str))


def _report_backlog(arguments: argparse.Namespace) -> None:
    report = (
        IngestJob(_create_session(arguments), arguments.settings)
        .source.backlog()
        .first()
    )
    print(json.dumps(report.asDict(), default=str))


def _restore_table(arguments: argparse.Namespace) -> None:
    table = ParquetTable.open(
        _create_session(arguments), arguments.location, arguments.name
    )
    table.sync_catalog()
    print(
        json.dumps(
            {
                "table": arguments.name,
                "columns": table.schema.names,
                "partition_by": table.partition_by,
            }
        )
    )


def _run_stream(arguments: argparse.Namespace) -> None:
    ingest_folder(_create_session(arguments), arguments.settings)


def _rollup(arguments: argparse.Namespace) -> None:
    summary_df = arguments.settings.run(
        _create_session(arguments), overwrite=arguments.overwrite
    )
    print(
        json.dumps(
            {"table": arguments.settings.summary_name, "rows": summary_df.count()}
        )
    )


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    result_df = discover_jobs()[arguments.job](
        _create_session(arguments), arguments.data_dir
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


def _make_settings_reader(
    from_dict: Callable[[dict], object],
) -> Callable[[str], object]:
    def read_settings(path: str) -> object:
        try:
            return from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
        except KeyError as error:
            raise argparse.ArgumentTypeError(
                f"{path} lacks the setting {error}"
            ) from error
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(f"{path}: {error}") from error

    return read_settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeflux", description="Incremental ingest and rollups on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], help_text: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(action=action)
        command.add_argument(
            "--lasting-catalog",
            action="store_true",
            help="use the cluster's Hive metastore",
        )
        return command

    ingest = add_command(
        "ingest", _run_ingest, "load the files that have landed since the last run"
    )
    ingest.add_argument(
        "settings",
        type=_make_settings_reader(IngestConfig.from_dict),
        help="a JSON file",
    )
    ingest.add_argument(
        "--drain", action="store_true", help="repeat until no file is pending"
    )
    ingest.add_argument(
        "--reload",
        action="store_true",
        help="delete the checkpoint first, and so read every file",
    )

    backlog = add_command(
        "backlog",
        _report_backlog,
        "show an ingest job's checkpoint and the files that are newer",
    )
    backlog.add_argument(
        "settings",
        type=_make_settings_reader(IngestConfig.from_dict),
        help="a JSON file",
    )

    restore = add_command(
        "restore",
        _restore_table,
        "register a stored table again, from its folder alone",
    )
    restore.add_argument("name", help="database.table")
    restore.add_argument("location", help="the table's folder")

    stream = add_command(
        "stream",
        _run_stream,
        "load unseen files through Structured Streaming, then stop",
    )
    stream.add_argument(
        "settings",
        type=_make_settings_reader(IngestConfig.from_dict),
        help="a JSON file",
    )

    rollup = add_command(
        "rollup",
        _rollup,
        "declare a table over partitioned files and store its summary",
    )
    rollup.add_argument(
        "settings", type=_make_settings_reader(RollupJob.from_dict), help="a JSON file"
    )
    rollup.add_argument(
        "--overwrite", action="store_true", help="replace an existing summary"
    )

    add_command("list", _list_jobs, "name the ready-made jobs and say what each does")

    run = add_command("run", _run_job, "run a ready-made job and show its first rows")
    run.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="a name from the list"
    )
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument(
        "--output", help="write the whole result as Parquet to this new folder instead"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with status 2 for invalid arguments or settings, and 1 if the job rejects its input."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakeflux").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (LakefluxError, FileNotFoundError) as error:
        parser.exit(1, f"lakeflux: {error}\n")
