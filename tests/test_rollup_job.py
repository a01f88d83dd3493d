import pytest
from pyspark.errors import PySparkException

from lakeflux import ExternalTable, ParquetTable, Rollup, RollupJob
from lakeflux.errors import SummaryExistsError, TableConflictError
from lakeflux.jobs.rollup import create_table_as, refresh_summary
from tests.helpers import data_files, local_path, collect_sorted

SCHEMA = "amount double, month string, kind string"
ROLLUP = Rollup(["month"], "amount")


@pytest.fixture
def sales(spark, frame, workspace):
    table = ParquetTable(spark, workspace.path("sales"), ["month", "kind"])
    table.append(frame(SCHEMA, (1.5, "03", "a"), (2.0, "03", "b/c"), (None, "3", "a")))
    return table


def test_replacing_existing_summary_requires_overwrite(spark, frame, workspace, sales):
    source = ExternalTable(
        workspace.table_name("Sales"), sales.data_path, SCHEMA, sales.partition_by
    )
    job = RollupJob(source, ROLLUP, workspace.table_name("totals"))
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    files_before = data_files(sales.data_path)
    initial_summary = [("03", 2, 3.5), ("3", 1, None)]
    assert collect_sorted(job.run(spark)) == initial_summary
    assert spark.table(source.name.upper()).count() == 3
    assert data_files(sales.data_path) == files_before
    sales.append(frame(SCHEMA, (4.0, "3", "a"), (5.0, "", "a")))
    with pytest.raises(SummaryExistsError):
        job.run(spark)
    assert collect_sorted(spark.table(job.summary_name)) == initial_summary
    assert collect_sorted(job.run(spark, overwrite=True)) == [
        ("03", 2, 3.5),
        ("3", 2, 4.0),
        (None, 1, 5.0),
    ]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


def test_summary_missing_from_catalog_still_requires_overwrite(spark, workspace):
    table_name = workspace.table_name("Totals")
    with pytest.raises(PySparkException):
        create_table_as(
            spark.range(1).filter("assert_true(id < 0) IS NULL"), table_name
        )
    create_table_as(spark.range(1), table_name)
    assert data_files(workspace.path("warehouse/totals"))
    spark.sql(f"DROP TABLE {table_name}")
    with pytest.raises(SummaryExistsError):
        create_table_as(spark.range(2), table_name)
    assert create_table_as(spark.range(2), table_name, overwrite=True).count() == 2


def test_overwrite_rejects_table_created_outside_lakeflux(spark, workspace):
    table_name = workspace.table_name("theirs")
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(TableConflictError):
        create_table_as(spark.range(1), table_name, overwrite=True)
    assert spark.table(table_name).count() == 3


def test_refresh_does_not_read_files_of_unchanged_groups(
    spark, frame, workspace, sales
):
    summary = ParquetTable(spark, workspace.path("summary"))
    summary.append(ROLLUP.of(sales.read()))
    sales.append(frame(SCHEMA, (10.0, "03", "a")))
    for path in local_path(f"{sales.data_path}/month=3").rglob("*.parquet"):
        path.write_bytes(b"spoiled for this test, so that reading it would fail")
    refresh_summary(sales, ROLLUP, summary, changed=[("03", "a")])
    assert collect_sorted(summary.read()) == [("03", 3, 13.5), ("3", 1, None)]
