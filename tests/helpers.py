"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from lakeflux.plans.datasets import COLUMNS


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.4f}" if isinstance(value, float) else "" for value in row
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows in a deterministic order, optionally selecting only `columns`."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal in any order, with a float tolerance for differences in summation order."""

    def with_tolerance(value: object) -> object:
        if not isinstance(value, float) or math.isinf(value):
            return value
        return pytest.approx(value, rel=1e-11, abs=1e-9, nan_ok=True)

    assert sort_rows(actual) == [
        tuple(map(with_tolerance, row)) for row in sort_rows(expected)
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def write_landing_file(
    landing_dir: Path, key: str, mtime: float, *lines: dict | str
) -> None:
    """Write a JSON Lines file and set its modification time to `mtime`, in Unix epoch seconds."""
    path = landing_dir / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        ).encode()
    )
    os.utime(path, (mtime, mtime))


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def data_files(location: str) -> set[str]:
    """List Parquet files recursively. Spark never reuses a file name, so equal sets mean no files changed."""
    root = local_path(location)
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def list_folders(location: str) -> set[str]:
    root = local_path(location)
    return {str(path.relative_to(root)) for path in root.rglob("*") if path.is_dir()}


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Capture this thread's Spark metrics for the block: `jobs`, rows `shuffled` and `written`, and `result_bytes`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    metrics.update(job_group_metrics(spark, job_group))


def job_group_metrics(spark: SparkSession, job_group: str) -> Counter:
    """Return a job group's totals for `jobs`, `tasks`, rows `shuffled` and `written`, and `result_bytes`."""
    sc, metrics = spark.sparkContext, Counter()
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    jobs = [
        sc.statusTracker().getJobInfo(job_id)
        for job_id in sc.statusTracker().getJobIdsForGroup(job_group)
    ]
    metrics["jobs"] = len(jobs)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )
        metrics.update(result_bytes=stage.resultSize(), tasks=stage.numCompleteTasks())
    return metrics


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
