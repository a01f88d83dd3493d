"""Jobs on a merge-on-read orders table: history queries, retention and incremental aggregation.

`stored_orders` is commit 0. Commit n holds the `order_changes` and `order_deletes` of batch n.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.functions.text import iso_timestamp
from lakeflux.jobs.summary import MaintainedSummary
from lakeflux.jobs.timeline import Timeline
from lakeflux.operators.frames import iter_distinct_values, iter_batches
from lakeflux.operators.history import COMMIT_COL, TOMBSTONE_COL, VERSION_COL
from lakeflux.plans.datasets import ORDER_FIELDS, load
from lakeflux.plans.orders import (
    ORDERS_PER_MONTH,
    change_spec,
    with_month_and_amount,
    with_transient_change_id,
)
from lakeflux.tables.merge_on_read import MergeOnReadTable
from lakeflux.tables.spec import OnMatch, TableType
from lakeflux.workspace import Workspace


def _create_history_table(
    workspace: Workspace, on_match: OnMatch = OnMatch.REPLACE
) -> MergeOnReadTable:
    spec = change_spec(workspace, table_type=TableType.MERGE_ON_READ, on_match=on_match)
    return MergeOnReadTable(workspace.spark, spec)


def _load_changes_and_deletes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    changes_df = with_transient_change_id(load(spark, data_dir, "order_changes"))
    deletes_df = load(spark, data_dir, "order_deletes")
    return changes_df.withColumnRenamed(
        "batch_no", COMMIT_COL
    ), deletes_df.withColumnRenamed("batch_no", COMMIT_COL)


def _commits(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[int, DataFrame, DataFrame | None]]:
    yield 0, load(spark, data_dir, "stored_orders"), None
    changes_df, deletes_df = _load_changes_and_deletes(spark, data_dir)
    for commit_no in iter_distinct_values(
        changes_df.select(COMMIT_COL).union(deletes_df.select(COMMIT_COL)), COMMIT_COL
    ):
        in_commit = F.col(COMMIT_COL) == commit_no
        yield commit_no, changes_df.filter(in_commit).drop(
            COMMIT_COL
        ), deletes_df.filter(in_commit)


def _build_full_history(workspace: Workspace, data_dir: str) -> MergeOnReadTable:
    """Write all commits in a single pass."""
    table = _create_history_table(workspace)
    stored_df = load(workspace.spark, data_dir, "stored_orders").withColumn(
        COMMIT_COL, F.lit(0)
    )
    changes_df, deletes_df = _load_changes_and_deletes(workspace.spark, data_dir)
    table.commit_all(
        stored_df.unionByName(changes_df, allowMissingColumns=True), deletes_df
    )
    return table


def merge_on_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each commit, replay the last one to simulate a retry, and return the current orders."""
    table = _create_history_table(Workspace(spark, "merge_on_read"))
    commits = list(_commits(spark, data_dir))
    for commit in [*commits, commits[-1]]:
        table.commit(*commit)
    return table.read().select(*ORDER_FIELDS, COMMIT_COL)


def merge_on_read_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order by `ts`. A delete still supersedes all earlier commits."""
    table = _create_history_table(
        Workspace(spark, "merge_on_read_ordered"), OnMatch.ORDERED
    )
    for commit in _commits(spark, data_dir):
        table.commit(*commit)
    return table.read().select(*ORDER_FIELDS, COMMIT_COL)


def snapshot_as_of(spark: SparkSession, data_dir: str, commit_no: int = 3) -> DataFrame:
    """Return the orders as of `commit_no` without reading files from later commits."""
    return (
        _build_full_history(Workspace(spark, "snapshot_as_of"), data_dir)
        .read(commit_no)
        .select(*ORDER_FIELDS, COMMIT_COL)
    )


def change_feed(spark: SparkSession, data_dir: str, since: int = 2) -> DataFrame:
    """Return the net inserts, updates and deletes after `since`, the last commit a consumer processed."""
    changes_df = _build_full_history(Workspace(spark, "change_feed"), data_dir).changes(
        since
    )
    image_cols = [
        F.col(image)[name].alias(f"{image}_{name}")
        for image in ("old", "new")
        for name in ORDER_FIELDS[1:]
    ]
    return changes_df.select("orderid", "change_type", *image_cols)


def retain_versions(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Prune the history to the latest `keep` versions of each order and return the retained rows."""
    table = _build_full_history(Workspace(spark, "retain_versions"), data_dir)
    table.retain_versions(keep)
    return table.versions().select(
        *ORDER_FIELDS, COMMIT_COL, VERSION_COL, TOMBSTONE_COL
    )


def retain_commits(spark: SparkSession, data_dir: str, keep: int = 5) -> DataFrame:
    """Prune the history to the last `keep` commits plus all current rows and return the retained rows."""
    table = _build_full_history(Workspace(spark, "retain_commits"), data_dir)
    table.retain_commits(keep)
    return table.files.read().select(*ORDER_FIELDS, COMMIT_COL, TOMBSTONE_COL)


def orders_gold_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly summary incrementally from each commit's changes and return a snapshot per commit."""
    workspace = Workspace(spark, "orders_gold_maintenance")
    table = _create_history_table(workspace)
    summary = MaintainedSummary(
        table,
        ORDERS_PER_MONTH,
        workspace.path("orders_per_month"),
        with_month_and_amount,
    )
    for commit in _commits(spark, data_dir):
        table.commit(*commit)
        summary.catch_up()
    return summary.snapshots.read_as(
        "commit_no int, year string, month string, total_orders bigint, total_value bigint"
    )


def orders_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each order's validity periods (SCD Type 2), correcting them per batch for late-arriving versions.

    Rows with a null key or invalid timestamp are dropped. Duplicates on key and timestamp resolve to the
    last row to arrive.
    """
    location = Workspace(spark, "orders_timeline").path("timeline")
    tracked_cols = ["customer_id", "order_value", "priority"]
    timeline = Timeline(
        spark,
        location,
        ["orderid"],
        "ts",
        tracked_cols,
        order_by=["batch_no", "change_id"],
    )
    stored_df = load(spark, data_dir, "stored_orders").withColumn("batch_no", F.lit(0))
    versions_df = stored_df.unionByName(
        load(spark, data_dir, "order_changes"), allowMissingColumns=True
    )
    for batch_no, batch_df in iter_batches(versions_df, "batch_no"):
        parsed_df = batch_df.withColumn("ts", iso_timestamp(F.col("ts")))
        timeline.update(parsed_df.dropna(subset=["orderid", "ts"]), str(batch_no))
    return timeline.periods.read_as(
        "orderid string, valid_from timestamp_ntz, valid_to timestamp_ntz, customer_id string, order_value string,"
        " priority string"
    )
