import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from itertools import product

import pytest
from pyspark.errors import PySparkException

from lakeflux import (
    KeyScope,
    MaintainedSummary,
    OnMatch,
    Rollup,
    TableSpec,
    TableType,
    WriteMethod,
    WriteStats,
    open_table,
)
from lakeflux.errors import HistoryCleanedError, NullKeyError
from tests.helpers import (
    data_files,
    list_folders,
    sort_rows,
    rows_moved,
    collect_sorted,
)

SCHEMA = "k string, rev int, p string, v int"

WRITE_METHODS = [
    WriteMethod.UPSERT,
    *(method for method in WriteMethod if method is not WriteMethod.APPEND),
]
LAYOUTS = [
    {"key_scope": KeyScope.PARTITION},
    {"key_scope": KeyScope.GLOBAL},
    {"partition_by": ()},
]


def _generate_batch(rng: random.Random) -> list[tuple]:
    column_values = ("abcde", [None, 1, 2], ["x", "y", "z", "", None], range(10))
    return [tuple(map(rng.choice, column_values)) for _ in range(rng.randint(2, 7))]


def _nulls_first_sort_key(*values: object) -> list[tuple]:
    return [(value is not None, value) for value in values]


def _apply_reference_write(
    spec: TableSpec, table: dict, method: WriteMethod, batch: list[tuple]
) -> dict:
    """Return the result of applying a write to the reference model, a dict mapping record keys to rows."""
    if spec.partition_by:
        batch = [(k, rev, p or None, v) for k, rev, p, v in batch]
    rows = sorted(batch, key=lambda row: _nulls_first_sort_key(*row))
    if method is WriteMethod.INSERT_IF_ABSENT:
        rows.reverse()
    deduplicated = {
        (row[0], row[2] if "p" in spec.identity else None): row for row in rows
    }
    if method is WriteMethod.INSERT_IF_ABSENT:
        return deduplicated | table
    if method is WriteMethod.DELETE:
        return {key: row for key, row in table.items() if key not in deduplicated}
    if method is WriteMethod.OVERWRITE_TABLE:
        return deduplicated
    if method is WriteMethod.OVERWRITE_PARTITIONS:
        batch_partitions = {row[2] for row in deduplicated.values()}
        return {
            key: row
            for key, row in table.items()
            if spec.partition_by and row[2] not in batch_partitions
        } | deduplicated
    if spec.on_match is OnMatch.ORDERED:
        deduplicated = {
            key: row
            for key, row in deduplicated.items()
            if _nulls_first_sort_key(row[1])
            >= _nulls_first_sort_key(table.get(key, row)[1])
        }
    return table | deduplicated


@pytest.fixture
def spec(workspace):
    return TableSpec(workspace.path("t"), keys="k", order_by="rev", partition_by="p")


def test_all_table_configs_match_reference_model(spark, frame, workspace, spec):
    def assert_matches_model(
        seed: int, table_type: TableType, layout: dict, on_match: OnMatch
    ) -> None:
        rng = random.Random(seed)
        case_spec = replace(
            spec,
            location=workspace.path(f"t{seed}"),
            table_type=table_type,
            on_match=on_match,
            **layout,
        )
        table, model = open_table(spark, case_spec), {}
        writes = [
            (method, _generate_batch(rng))
            for method in rng.sample(WRITE_METHODS, len(WRITE_METHODS))
        ]
        # Finish by deleting all rows, writing a batch to the empty table and replaying that batch.
        all_key_rows = [
            (key, 1, partition, 0)
            for key in "abcde"
            for partition in ("x", "y", "z", None)
        ]
        writes += [
            (WriteMethod.DELETE, all_key_rows),
            *[(rng.choice(WRITE_METHODS), _generate_batch(rng))] * 2,
        ]
        for method, batch in writes:
            table.write(frame(SCHEMA, *batch), method)
            model = _apply_reference_write(case_spec, model, method, batch)
            assert collect_sorted(table.read_as(SCHEMA)) == sort_rows(model.values()), (
                case_spec,
                method,
            )

    configs = list(product(TableType, LAYOUTS, OnMatch))
    with ThreadPoolExecutor(len(configs)) as pool:
        for future in [
            pool.submit(assert_matches_model, seed, *config)
            for seed, config in enumerate(configs)
        ]:
            future.result()


def test_upsert_appends_new_keys_and_rewrites_only_updated_partition(
    spark, frame, spec
):
    table = open_table(spark, spec)
    table.upsert(frame(SCHEMA, ("a", 1, "x", 1), ("b", 1, "y", 1)))
    files_before = data_files(table.files.data_path)
    assert table.upsert(frame(SCHEMA, ("c", 1, "x", 1))) == WriteStats(inserted=1)
    assert files_before < data_files(table.files.data_path)
    assert table.upsert(frame(SCHEMA, ("a", 0, "x", None))) == WriteStats(updated=1)
    assert {path[:3] for path in files_before & data_files(table.files.data_path)} == {
        "p=y"
    }
    assert collect_sorted(table.read(), "k", "v") == [("a", None), ("b", 1), ("c", 1)]


def test_only_files_with_updated_rows_are_rewritten(spark, frame, workspace, spec):
    table = open_table(
        spark,
        replace(
            spec, partition_by=(), on_match="ordered", name=workspace.table_name("t")
        ),
    )
    for keys in ("ab", "cd", "ef"):
        table.upsert(frame(SCHEMA, *[(key, 5, None, 1) for key in keys]))
    files_before = data_files(table.files.data_path)
    batch_df = frame(SCHEMA, ("a", 4, None, 2), ("c", 6, None, 2), ("g", 1, None, 2))
    assert table.upsert(batch_df) == WriteStats(inserted=1, updated=1, ignored=1)
    assert collect_sorted(
        table.files.read_files(files_before & data_files(table.files.data_path)), "k"
    ) == list(zip("abef"))
    partly_changed_df = frame(SCHEMA, ("b", 5, None, 1), ("g", 2, None, 2))
    assert table.upsert(partly_changed_df, skip_unchanged=True) == WriteStats(
        updated=1, unchanged=1
    )
    assert table.count() == 7
    table.delete(frame("k string", ("e",), ("f",)))
    assert not list_folders(table.files.data_path)
    assert collect_sorted(spark.table(table.spec.name))[0] == ("a", 5, None, 1)


@pytest.mark.parametrize("partition_by", ["", "p"])
def test_sparse_updates_write_each_row_once_without_shuffling_unmatched_rows(
    spark, spec, partition_by
):
    table = open_table(
        spark, replace(spec, partition_by=partition_by, key_scope="global")
    )
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "string(id) k", "1 rev", "string(id % 3) p", "0 v"
    )
    table.start_from(df)
    with rows_moved(spark) as metrics:
        assert table.upsert(df.filter("k LIKE '%000'")).updated == 39
    assert 40_000 <= metrics["written"] < 40_100
    assert metrics["shuffled"] < 200


def test_registered_table_read_is_consistent_after_partial_publish(
    spark, frame, workspace, spec
):
    table = open_table(
        spark, replace(spec, key_scope="global", name=workspace.table_name("t"))
    )
    table.upsert(frame(SCHEMA, ("a", 1, "x", 1), ("b", 1, "y", 1)))
    swapped_rows = [("a", 2, "y", 2), ("b", 2, "x", 2)]
    table.stage_upsert(frame(SCHEMA, *swapped_rows))
    table.files.publish_some(1)
    assert collect_sorted(open_table(spark, table.spec).read_as(SCHEMA)) == swapped_rows
    assert table.files.unpublished() == 1


@pytest.mark.parametrize("on_match", OnMatch)
def test_merge_on_read_does_not_shuffle_base_rows(
    spark, frame, workspace, spec, on_match
):
    table_name = workspace.table_name("t")
    table = open_table(
        spark,
        replace(spec, table_type="merge_on_read", on_match=on_match, name=table_name),
    )
    df = spark.range(20_000).selectExpr("string(id) k", "1 rev", "'x' p", "0 v")

    def assert_minimal_read_shuffle(expected_count: int) -> None:
        for snapshot_df in (table.read(), spark.table(table_name)):
            with rows_moved(spark) as metrics:
                assert len(snapshot_df.collect()) == expected_count
            assert metrics["shuffled"] < 10

    table.upsert(df.filter("k < '5'"))
    table.upsert(frame(SCHEMA, ("1", 2, "x", 1)))
    assert_minimal_read_shuffle(14_445)
    table.upsert(df)
    table.upsert(frame(SCHEMA, ("new", 2, "x", 1)))
    table.retain_commits(1)
    assert_minimal_read_shuffle(20_001)


def test_replayed_batch_commit_or_overwrite_adds_no_versions(spark, frame, spec):
    table = open_table(
        spark, replace(spec, table_type="merge_on_read", key_scope="global")
    )
    for batch_id, key in (
        ("first", "a"),
        ("first", "a"),
        ("second", "b"),
        ("first", "a"),
    ):
        table.upsert(frame(SCHEMA, (key, 1, "x", 1)), batch_id)
    table.commit(1, frame(SCHEMA, ("b", 1, "y", 1)))
    assert collect_sorted(table.versions(), "k", "p", "commit_no") == [
        ("a", "x", 0),
        ("b", "y", 1),
    ]
    assert [
        table.overwrite_table(frame(SCHEMA, ("a", 2, "x", 1))).versions
        for _ in range(2)
    ] == [2, 0]


@pytest.mark.parametrize("clean", ["retain_versions", "retain_commits"])
def test_accessing_cleaned_commit_raises(spark, frame, spec, clean):
    table = open_table(spark, replace(spec, table_type="merge_on_read"))
    table.upsert(frame(SCHEMA, ("a", 1, "x", 1), ("b", 1, "x", 1)))
    table.delete(frame("k string", ("b",)))
    table.upsert(frame(SCHEMA, ("a", 2, "x", 2)))
    getattr(table, clean)(1)
    reopened = open_table(spark, table.spec)
    for operation in (
        reopened.read,
        reopened.changes,
        lambda commit_no: reopened.commit(commit_no, frame(SCHEMA)),
    ):
        with pytest.raises(HistoryCleanedError):
            operation(0)
    assert collect_sorted(reopened.read(as_of=2), "k", "v") == [("a", 2)]
    reopened.upsert(frame(SCHEMA, ("a", 3, "x", 3)))
    assert getattr(reopened, clean)(1) == 1


def test_stale_update_does_not_move_row_or_rewrite_its_partition(spark, frame, spec):
    table = open_table(spark, replace(spec, key_scope="global", on_match="ordered"))
    table.upsert(frame(SCHEMA, ("a", 5, "x", 1), ("b", 5, "y", 1)))
    files_before = data_files(table.files.data_path)
    assert table.upsert(
        frame(SCHEMA, ("a", 4, "z", 2), ("b", 5, "z", 2))
    ) == WriteStats(updated=1, ignored=1)
    assert collect_sorted(table.read()) == [("a", 5, "x", 1), ("b", 5, "z", 2)]
    assert list_folders(table.files.data_path) == {"p=x", "p=z"}
    assert len(files_before & data_files(table.files.data_path)) == 1


def test_noop_batches_write_no_files(spark, frame, spec):
    table = open_table(spark, spec)
    batch_df = frame(SCHEMA, ("a", None, None, None))
    assert not table.upsert(batch_df.limit(0)).wrote
    assert not table.files.exists()
    table.upsert(batch_df)
    files_before = data_files(spec.location)
    assert table.upsert(batch_df, skip_unchanged=True) == WriteStats(unchanged=1)
    assert table.insert_if_absent(batch_df) == WriteStats(ignored=1)
    assert table.delete(frame("k string", ("unknown",), (None,))) == WriteStats()
    assert table.append(batch_df.limit(0)) == WriteStats()
    assert data_files(spec.location) == files_before


@pytest.mark.parametrize("table_type", TableType)
def test_null_key_or_uncastable_value_fails_batch_without_modifying_table(
    spark, frame, spec, table_type
):
    table = open_table(spark, replace(spec, table_type=table_type))
    table.upsert(frame(SCHEMA, ("a", 1, "x", 1)))
    files_before = data_files(spec.location)
    with pytest.raises(NullKeyError):
        table.upsert(frame(SCHEMA, ("a", 2, "x", 2), (None, 1, "x", 1)))
    with pytest.raises(NullKeyError):
        table.upsert(frame("rev int, p string", (2, "x")))
    with pytest.raises(PySparkException, match="does not fit"):
        table.upsert(frame("k string, p string, v string", ("a", "x", "many")))
    assert data_files(spec.location) == files_before


@pytest.mark.parametrize("table_type", TableType)
def test_replayed_batch_does_not_duplicate_rejected_rows(
    spark, frame, workspace, spec, table_type
):
    table = open_table(
        spark,
        replace(
            spec, table_type=table_type, rejects_location=workspace.path("rejects")
        ),
    )
    for _ in range(2):
        assert (
            table.upsert(
                frame(SCHEMA, (None, 1, "x", 1), (None, 1, "x", 1)), batch_id="7"
            ).rejected
            == 2
        )
    assert table.rejects.table.read().count() == 2
    assert table.count() == 0


@pytest.mark.parametrize("table_type", TableType)
def test_delete_without_partition_columns_applies_to_all_partitions(
    spark, frame, spec, table_type
):
    table = open_table(spark, replace(spec, table_type=table_type))
    table.upsert(frame(SCHEMA, ("a", 1, "x", 1), ("a", 1, None, 1), ("b", 1, "x", 1)))
    assert table.delete(frame("K string, P string", ("a", "elsewhere"))).deleted == 0
    assert table.delete(frame("k string", ("a",))).deleted == 2
    assert collect_sorted(table.read(), "k") == [("b",)]


def test_ordering_column_is_cast_to_table_type_before_deduplication(spark, frame, spec):
    table = open_table(spark, spec)
    table.upsert(frame(SCHEMA, ("a", 1, "x", 1)))
    table.upsert(
        frame(
            "k string, rev string, p string, new boolean",
            ("a", "9", "x", False),
            ("a", "10", "x", True),
        )
    )
    assert table.read().collect() == [("a", 10, "x", None, True)]


def test_table_spec_validates_options():
    assert TableSpec("t", keys="a, b", table_type="MERGE_ON_READ").identity == (
        "a",
        "b",
    )
    for options in (
        {"keys": ""},
        {"keys": "a", "on_match": "ordered"},
        {"keys": "a", "key_scope": "everywhere"},
    ):
        with pytest.raises(ValueError):
            TableSpec("t", **options)


class TestHistory:
    @pytest.fixture(params=OnMatch)
    def table(self, request, spark, frame, workspace):
        spec = TableSpec(
            workspace.path("t"),
            keys="k",
            order_by="rev",
            table_type="merge_on_read",
            on_match=request.param,
            name=workspace.table_name("t"),
        )
        changes = [
            ("old", 1, 0),
            ("late", 9, 0),
            ("back", 9, 0),
            ("gone", 1, 0),
            ("late", 3, 1),
            ("back", 2, 2),
        ]
        changes += [("late", 2, 2), ("late", 1, 3)]
        table = open_table(spark, spec)
        table.commit_all(
            frame("k string, rev int, commit_no int", *changes),
            frame("k string, commit_no int", ("back", 1), ("gone", 1), (None, 1)),
        )
        return table

    def test_catalog_view_returns_current_snapshot(self, spark, table):
        expected_late_row = ("late", 9, 0) if table.spec.match_order else ("late", 1, 3)
        assert (
            collect_sorted(spark.table(table.spec.name))
            == collect_sorted(table.read())
            == [("back", 2, 2), expected_late_row, ("old", 1, 0)]
        )

    def test_commit_is_idempotent_and_preserves_earlier_commits(self, frame, table):
        files_before = data_files(table.files.data_path)
        version_count = table.versions().count()
        for _ in range(2):
            table.commit(4, frame("k string, rev int", ("new", 1), ("new", 2)))
        assert files_before < data_files(table.files.data_path)
        assert table.versions().count() == version_count + 1

    @pytest.mark.parametrize("clean", ["retain_versions", "retain_commits"])
    def test_cleaning_is_idempotent_and_preserves_current_snapshot(self, table, clean):
        snapshot = collect_sorted(table.read())
        version_count = table.versions().count()
        removed_count = getattr(table, clean)(1)
        assert 0 < removed_count == version_count - table.versions().count()
        assert collect_sorted(table.read()) == snapshot
        assert getattr(table, clean)(1) == 0
        assert table.commits()[-1] == 3

    def test_summary_refreshes_across_multiple_commits(self, frame, workspace, table):
        rollup = Rollup(["k"], "rev")
        summary = MaintainedSummary(table, rollup, workspace.path("summary"))
        summary.catch_up()
        table.commit(
            4,
            frame("k string, rev int", ("late", 4), ("brief", 1)),
            frame("k string", ("old",)),
        )
        table.commit(
            5, frame("k string, rev int", ("back", None)), frame("k string", ("brief",))
        )
        for _ in range(2):
            assert collect_sorted(summary.catch_up()) == collect_sorted(
                rollup.of(table.read())
            )
        table.delete(table.read())
        assert summary.catch_up().isEmpty()
        table.retain_versions(1)
        table.upsert(frame("k string, rev int", ("new", 7)))
        assert collect_sorted(summary.catch_up()) == [("new", 1, 7)]
