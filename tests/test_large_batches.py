"""Tests for writes with too many keys to broadcast."""

import pytest

from lakeflux import TableSpec, open_table
from lakeflux.plans import streams
from lakeflux.session import session_settings
from lakeflux.streaming.changes import upsert_with_history
from lakeflux.tables.batch_log import BatchLog
from lakeflux.tables.spec import WriteStats
from tests.helpers import rows_moved, collect_sorted

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def rows(spark):
    columns = (
        "sha2(string(id), 256) k",
        "id",
        "1 rev",
        "nullif(concat('a/ %', id % 3), 'a/ %0') p",
    )
    return spark.range(40_000, numPartitions=2).selectExpr(*columns)


def _table(workspace, initial_df, **options):
    table = open_table(
        workspace.spark,
        TableSpec(workspace.path("table"), keys="k", order_by="rev", **options),
    )
    table.start_from(initial_df)
    return table


def test_upsert_does_not_collect_large_batch_keys_to_driver(spark, workspace, rows):
    table = _table(workspace, rows.filter("id < 30000"))
    batch_df = rows.filter("id >= 10000").selectExpr(
        "k", "id", "2 rev", "p", "'new' added"
    )
    with rows_moved(spark) as metrics:
        assert table.upsert(batch_df) == WriteStats(inserted=10_000, updated=20_000)
    assert metrics["result_bytes"] < 1_000_000
    assert collect_sorted(table.read()) == collect_sorted(
        rows.filter("id < 10000").unionByName(batch_df, allowMissingColumns=True)
    )


def test_insert_if_absent_does_not_collect_large_batch_keys_to_driver(
    spark, workspace, rows
):
    table = _table(workspace, rows.filter("id % 4 = 0"))
    batch_df = rows.selectExpr("k", "id", "2 rev", "p")
    with rows_moved(spark) as metrics:
        assert table.insert_if_absent(batch_df) == WriteStats(
            inserted=30_000, ignored=10_000
        )
    assert metrics["result_bytes"] < 1_000_000
    assert collect_sorted(table.read()) == collect_sorted(
        rows.filter("id % 4 = 0").union(batch_df.filter("id % 4 != 0"))
    )


def test_upsert_with_partition_scoped_keys_does_not_shuffle_table(
    spark, workspace, rows
):
    table = _table(workspace, rows, partition_by="p")
    batch_df = rows.filter("id < 200").selectExpr(
        "k", "id", "0 rev", "if(id < 150, p, 'other') p"
    )
    with session_settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        assert table.upsert(batch_df) == WriteStats(inserted=50, updated=150)
    assert metrics["shuffled"] < 2000
    assert collect_sorted(table.read()) == collect_sorted(
        rows.filter("id >= 150").union(batch_df)
    )


def test_large_overwrite_and_delete_match_keys_across_partitions(
    spark, workspace, rows
):
    table = _table(workspace, rows, partition_by="p", key_scope="global")
    batch_df = rows.filter("id < 200").selectExpr("k", "id", "2 rev", "string(NULL) p")
    with session_settings(spark, NO_BROADCAST_CONF):
        table.overwrite_partitions(batch_df)
        assert (
            table.delete(rows.filter("id IN (0, 1, 202, 203, 204)").select("k")).deleted
            == 4
        )
    expected_df = (
        rows.filter("id >= 200 AND p IS NOT NULL")
        .union(batch_df)
        .filter("id NOT IN (0, 1, 202, 203)")
    )
    assert collect_sorted(table.read()) == collect_sorted(expected_df)


def test_stale_versions_are_ignored_without_shuffling_table(spark, workspace, rows):
    table = _table(workspace, rows.filter("id >= 4"), on_match="ordered")
    batch_df = rows.filter("id < 204").selectExpr(
        "k", "id", "array(NULL, 0, 1, 2)[id % 4] rev", "'new' p"
    )
    with session_settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        assert table.upsert(batch_df.filter("id < 6")) == WriteStats(
            inserted=4, ignored=2
        )
        assert table.upsert(batch_df) == WriteStats(updated=104, ignored=100)
    assert metrics["shuffled"] < 2000
    is_upserted = "id < 4 OR id < 204 AND id % 4 >= 2"
    assert collect_sorted(table.read()) == collect_sorted(
        rows.filter(f"NOT ({is_upserted})").union(batch_df.filter(is_upserted))
    )


def test_micro_batch_replay_is_idempotent_and_does_not_shuffle_table(
    spark, workspace, rows
):
    table = _table(workspace, rows, on_match="ordered")
    history = BatchLog(spark, workspace.path("history"))
    batch_df = rows.filter("id < 200").selectExpr(
        "k", "id", "if(id < 100, 2, 0) rev", "p"
    )
    with session_settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        for _ in ("start", "restart"):
            upsert_with_history(table, history)(batch_df, 0)
    assert metrics["shuffled"] < 4000
    assert history.table.read().count() == 200
    assert collect_sorted(table.read()) == collect_sorted(
        rows.filter("id >= 100").union(batch_df.filter("id < 100"))
    )


def test_counting_versions_does_not_shuffle_orders_without_history(
    spark, workspace, rows
):
    def make_orders(ts, *extra_exprs):
        base_exprs = (
            "k orderid",
            "p customer_id",
            f"'{ts}' ts",
            "string(id) order_value",
            "p priority",
        )
        return rows.selectExpr(*base_exprs, *extra_exprs)

    make_orders("2023").write.parquet(workspace.path("tables/stored_orders.parquet"))
    changes_df = make_orders("2024", "id", "explode(array(1, 2)) batch_no").filter(
        "id < 100 * batch_no"
    )
    changes_with_id_df = changes_df.selectExpr(
        "* EXCEPT (id)", "2 * id + batch_no AS change_id"
    )
    changes_with_id_df.write.parquet(workspace.path("tables/order_changes.parquet"))
    result_df = streams.stream_upsert_restart(spark, workspace.path("tables"))
    with session_settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        actual = collect_sorted(result_df)
    assert metrics["shuffled"] < 4000
    updated_df = make_orders("2024", "if(id < 100, 2, 1) versions").filter("id < 200")
    assert actual == collect_sorted(
        updated_df.union(make_orders("2023", "0 versions").filter("id >= 200"))
    )
