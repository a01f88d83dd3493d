from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakeflux import ParquetTable
from lakeflux.errors import ConcurrentWriteError, TableConflictError
from lakeflux.session import session_settings
from lakeflux.storage import VersionedDocument
from lakeflux.tables import catalog
from lakeflux.tables.compaction import compact
from lakeflux.tables.rewrites import (
    delete_matching,
    reassign_partitions,
    replace_matching,
)
from lakeflux.workspace import Workspace
from tests.helpers import (
    data_files,
    list_folders,
    sort_rows,
    local_path,
    collect_sorted,
)
from tests.odd_tables import PRIORITIES

SCHEMA = "k int, p string"


class SimulatedCrash(Exception):
    pass


def _list_catalog_partitions(table: ParquetTable) -> set[tuple]:
    return set(
        collect_sorted(
            catalog.list_partitions(table.spark, table.name, table.partition_by)
        )
    )


@pytest.fixture
def table(spark, frame, workspace):
    table = ParquetTable(
        spark, workspace.path("t"), ["p"], name=workspace.table_name("t")
    )
    table.append(frame(SCHEMA, (1, "a"), (2, "b"), (3, "c"), (4, None)))
    return table


def test_partition_values_round_trip_through_storage_and_catalog(
    spark, frame, workspace
):
    table = ParquetTable(
        spark,
        workspace.path("t"),
        ["p"],
        name=workspace.table_name("t"),
        compression="gzip",
    )
    table.append(frame(SCHEMA, (-1, "first")))
    assert table.append(frame(SCHEMA, *enumerate(PRIORITIES))) == len(PRIORITIES)
    expected = sort_rows(
        [(-1, "first"), *((key, value or None) for key, value in enumerate(PRIORITIES))]
    )
    assert (
        table.partitions()
        == _list_catalog_partitions(table)
        == {(value,) for _, value in expected}
    )
    assert (
        collect_sorted(table.read(table.partitions()))
        == collect_sorted(spark.table(table.name))
        == expected
    )
    assert all(name.endswith(".gz.parquet") for name in data_files(table.data_path))


def test_partition_column_types_are_preserved(spark, frame, workspace):
    table = ParquetTable(
        spark, workspace.path("t"), ["day", "n"], name=workspace.table_name("t")
    )
    schema = "day date, n int, k int"
    table.append(
        frame(
            schema,
            (date(2024, 3, 10), 7, 1),
            (None, None, 2),
            (date(2024, 3, 11), -1, 3),
        )
    )
    assert delete_matching(table, frame("k int", (2,), (3,)), ["k"]) == 2
    assert table.read().collect() == [(date(2024, 3, 10), 7, 1)]
    assert _list_catalog_partitions(table) == {("2024-03-10", "7")}


def test_rewrite_replaces_only_target_partitions_and_drops_empty_ones(spark, table):
    untouched_files = {
        name for name in data_files(table.data_path) if name.startswith("p=c/")
    }
    moved_df = table.read([("a",), (None,)]).withColumn("p", F.lit("new"))
    table.rewrite(moved_df, [("a",), ("b",), (None,), ("new",)])
    assert collect_sorted(spark.table(table.name)) == [(1, "new"), (3, "c"), (4, "new")]
    assert list_folders(table.data_path) == {"p=c", "p=new"}
    assert _list_catalog_partitions(table) == {("c",), ("new",)}
    assert untouched_files < data_files(table.data_path)
    assert not list_folders(f"{table.location}/staging")


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_delete_empties_nested_partitions_without_catalog(
    spark, frame, workspace, mode
):
    table = ParquetTable(spark, workspace.path("t[1]"), ["y", "m"])
    table.append(
        frame(
            "k int, y string, m string",
            (1, "a", "1"),
            (2, "a", "2"),
            (3, "b", "1"),
            (4, "b", None),
        )
    )
    with session_settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        delete_matching(table, frame("k int", (2,), (3,), (4,)), ["k"])
        assert table.read().collect() == [(1, "a", "1")]
        assert list_folders(table.data_path) == {"y=a", "y=a/m=1"}
        delete_matching(table, frame("k int", (1,)), ["k"])
    assert table.read().collect() == []


def test_rewrite_rejects_rows_outside_target_partitions(frame, table):
    files_before = data_files(table.location)
    with pytest.raises(ValueError, match="outside"):
        table.rewrite(frame(SCHEMA, (9, "b")), [("a",)])
    assert data_files(table.location) == files_before


@pytest.mark.parametrize(
    "failing_step", ["_move", "_retire", "_retire_partitions", "_sync", "_save"]
)
def test_interrupted_publish_keeps_reads_consistent_and_can_resume(
    spark, frame, table, monkeypatch, failing_step
):
    def crash(*args, **kwargs):
        raise SimulatedCrash

    table.stage(
        table.data_files([("a",), ("b",)]), frame(SCHEMA, (1, "b"), (2, "d"), (5, "e"))
    )
    table.publish_some(1)
    monkeypatch.setattr(table, failing_step, crash)
    with pytest.raises(SimulatedCrash):
        table.publish()
    expected = [(1, "b"), (2, "d"), (3, "c"), (4, None), (5, "e")]
    reopened_table = ParquetTable(spark, table.location, ["p"], name=table.name)
    assert collect_sorted(reopened_table.read()) == expected
    assert collect_sorted(reopened_table.read([("a",), ("b",), ("c",)])) == [
        (1, "b"),
        (3, "c"),
    ]
    reopened_table.publish()
    assert (
        collect_sorted(spark.read.parquet(table.data_path))
        == collect_sorted(spark.table(table.name))
        == expected
    )


def test_write_failure_during_rewrite_leaves_table_unchanged(spark, frame, workspace):
    table = ParquetTable(spark, workspace.path("t"))
    table.append(frame(SCHEMA, (1, "a")))
    files_before = data_files(table.location)
    with pytest.raises(PySparkException, match="lost executor"):
        table.rewrite(
            table.read().filter(F.assert_true(F.col("k") < 0, "lost executor").isNull())
        )
    assert data_files(table.location) == files_before


def test_next_write_publishes_staged_files_and_retains_replaced_files(
    spark, frame, workspace
):
    table = ParquetTable(spark, workspace.path("t"))
    table.append(frame(SCHEMA, (1, "a")))
    table.stage(table.data_files(), table.read().withColumn("k", F.col("k") + 1))
    staged_files = {
        name.rpartition("/")[2] for name in data_files(f"{table.location}/staging")
    }
    ParquetTable(spark, table.location).append(frame(SCHEMA, (3, "b")))
    assert set() < staged_files < data_files(table.data_path)
    assert collect_sorted(spark.read.parquet(table.data_path)) == [(2, "a"), (3, "b")]
    assert collect_sorted(spark.read.parquet(f"{table.location}/retired/*/data")) == [
        (1, "a")
    ]


def test_new_columns_and_nested_fields_are_synced_to_catalog(spark, frame, table):
    table.append(frame("k int, p string, s struct<a int>", (5, "a", {"a": 1})))
    table.append(frame("p string, s struct<b string>", ("z", {"b": "x"})))
    catalog_df = spark.table(table.name).filter("p IN ('a', 'z')")
    assert collect_sorted(catalog_df, "k", "s.a", "s.b") == [
        (1, None, None),
        (5, 1, None),
        (None, None, "x"),
    ]


def test_missing_catalog_entry_is_rebuilt_from_storage(spark, table):
    spark.sql(f"DROP TABLE {table.name}")
    for _ in range(2):
        ParquetTable.open(spark, table.location, table.name).sync_catalog()
        assert collect_sorted(spark.table(table.name)) == collect_sorted(table.read())


def test_rejects_conflicting_files_table_names_and_partitioning(
    spark, frame, workspace, table
):
    df = frame(SCHEMA, (1, "a"))
    unmanaged_file = local_path(workspace.path("other/data/precious.txt"))
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("not ours")
    with pytest.raises(TableConflictError):
        ParquetTable(spark, workspace.path("other")).rewrite(df)
    assert unmanaged_file.exists()
    with pytest.raises(TableConflictError):
        ParquetTable(spark, workspace.path("second"), name=table.name).append(df)
    with pytest.raises(TableConflictError):
        ParquetTable(spark, table.location, ["k"]).append(df)
    with pytest.raises(ValueError, match="exactly P"):
        ParquetTable(spark, workspace.path("third"), ["P"]).append(df)


def test_versioned_document_detects_concurrent_write(spark, workspace):
    writer_a, writer_b = (
        VersionedDocument(spark, workspace.path("document")) for _ in range(2)
    )
    assert writer_a.read() == writer_b.read() == (0, "")
    writer_a.write("é", after=0)
    with pytest.raises(ConcurrentWriteError):
        writer_b.write("late", after=0)
    assert writer_b.read() == (1, "é")


def test_nested_workspace_cleanup_preserves_parent_data(spark, workspace):
    parent_df = workspace.materialize(spark.range(2))
    with Workspace(spark, "scratch", workspace.path("")) as scratch:
        scratch.materialize(spark.range(1))
    assert not local_path(scratch.path("")).exists()
    assert parent_df.count() == 2


def test_replace_matching_keeps_duplicates_and_matches_null_keys(frame, table):
    table.append(frame(SCHEMA, (None, "a"), (None, "b")))
    assert replace_matching(
        table, frame(SCHEMA, (None, "a"), (None, "a"), (4, "")), ["k"]
    ) == {("a",), (None,)}
    assert collect_sorted(table.read()) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
        (4, None),
        (None, "a"),
        (None, "a"),
        (None, "b"),
    ]


def test_reassign_partitions_is_idempotent(table, workspace):
    partition_exprs = {"p": F.when(F.col("k") < 3, "b").otherwise(F.col("p"))}
    assert collect_sorted(reassign_partitions(table, partition_exprs, workspace))[
        :2
    ] == [("a", 1, 1, 0), ("b", 1, 0, 1)]
    files_before = data_files(table.data_path)
    assert (
        reassign_partitions(table, partition_exprs, workspace)
        .filter("moved_in > 0")
        .isEmpty()
    )
    assert data_files(table.data_path) == files_before
    assert ("a",) not in _list_catalog_partitions(table)


def test_append_splits_only_skewed_partitions_across_tasks(spark, workspace):
    table = ParquetTable(spark, workspace.path("t"), ["p"])
    partition_expr = F.when(F.col("id") % 3 > 0, (F.col("id") % 20).cast("string"))
    skewed_df = spark.range(180_000, numPartitions=4).select(
        F.lit(1).alias("k"), partition_expr.alias("p")
    )
    assert table.append(skewed_df) == 180_000
    rows_per_file_df = table.read().groupBy("p", F.input_file_name()).count()
    assert (
        collect_sorted(rows_per_file_df.filter("p IS NULL"), "count") == [(15_000,)] * 4
    )
    assert rows_per_file_df.count() == 24


@pytest.mark.parametrize(
    ("partition_by", "files_per_step"), [(["p"], 100), ([], 100), (["p"], 4)]
)
def test_compaction_preserves_rows_in_fewer_evenly_sized_files(
    spark, workspace, partition_by, files_per_step
):
    table = ParquetTable(spark, workspace.path("t"), partition_by, arrange=False)
    table.append(
        spark.range(6000, numPartitions=12).selectExpr(
            "sha2(string(id), 256) AS digest", "'a' AS p"
        )
    )
    rows_before = collect_sorted(table.read())
    report_df = compact(table, file_bytes=150_000, files_per_step=files_per_step)
    assert collect_sorted(report_df, "files_before", "files_after") == [(12, 3)]
    assert collect_sorted(table.read()) == rows_before
    assert all(
        110_000 < path.stat().st_size < 150_000
        for path in local_path(table.data_path).rglob("*.parquet")
    )
    compacted_files = data_files(table.data_path)
    compact(table, file_bytes=150_000)
    assert data_files(table.data_path) == compacted_files


def test_compaction_merges_small_files_without_rewriting_large_ones(spark, workspace):
    table = ParquetTable(spark, workspace.path("t"))
    table.append(
        spark.range(6000, numPartitions=10).selectExpr(
            "sha2(string(id), 256) AS digest"
        )
    )
    large_files = data_files(table.data_path)
    table.append(
        spark.range(200_000, numPartitions=2).selectExpr(
            "'compresses to nothing' AS digest"
        )
    )
    assert collect_sorted(compact(table, file_bytes=40_000)) == [(12, 11)]
    assert large_files < data_files(table.data_path)
    assert table.read().count() == 206_000
