import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from lakeflux import build_session
from lakeflux.operators.frames import create_local_df
from lakeflux.workspace import Workspace
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the JVM's C2 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        # Retain enough history that concurrent background jobs do not evict stage metrics.
        "spark.ui.retainedJobs": "50000",
        "spark.ui.retainedStages": "100000",
        "spark.default.parallelism": "2",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("lakeflux-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from a DDL schema and rows."""
    return lambda schema_ddl, *rows: create_local_df(spark, rows, schema_ddl)


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, "test", str(tmp_path / "a folder%20"))


@pytest.fixture
def hadoop_store(spark: SparkSession, tmp_path: Path) -> str:
    """Return `tmp_path` as a ViewFS URI, which only Hadoop can open."""
    mount = uuid.uuid4().hex
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount}.link./files", tmp_path.as_uri()
    )
    return f"viewfs://{mount}/files"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd_tables"))


@pytest.fixture(scope="session", autouse=True)
def job_results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Start each selected test's `job` on its `tables` in the background when the test session begins.

    The jobs mostly wait on tiny Spark stages, so they run well concurrently with each other and with other tests.
    A separate SparkSession isolates them from config changes made by those tests.
    """
    session = spark.newSession()

    def run_job(job: Callable, data_dir: str) -> tuple[list[str], list]:
        result_df = job(session, data_dir)
        return result_df.columns, result_df.collect()

    parameters = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    cases = [
        (case["job"], case["tables"])
        for case in parameters
        if case.keys() == {"job", "tables"}
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
            for job, tables in cases
        }
        pool.shutdown(cancel_futures=True)
