"""Operational scenarios for the order ingest job.

`landing_files` is replayed into a landing folder one delivery at a time, and that folder is the job's only
input. Unless stated otherwise, each order is deduplicated to its latest record by file modification time,
file name and line number.
"""

import math
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.functions.paths import first_folder
from lakeflux.jobs.config import IngestConfig
from lakeflux.jobs.ingest import IngestJob, run_side_by_side
from lakeflux.jobs.rollup import create_table_as
from lakeflux.operators.frames import iter_distinct_values, create_local_df
from lakeflux.plans.datasets import ORDER_COLUMNS, load
from lakeflux.plans.orders import (
    OPTIONAL_FIELDS,
    ORDER_FEED,
    ORDERS_PER_MONTH,
    ingest_config,
    landing_folder,
    order_spec,
    stored_order_table,
    with_month_and_amount,
)
from lakeflux.sources.archive import RestoredFolder
from lakeflux.sources.json_feed import JsonFeed
from lakeflux.tables.spec import TableSpec, WriteMethod
from lakeflux.workspace import Workspace

ADD_ORDER_MONTH = """
    SELECT substring(ts, 1, 4) AS year, substring(ts, 6, 2) AS month,
           orderid, customer_id, ts, order_value, priority
    FROM temp
    WHERE ts RLIKE '^[0-9]{4}-[0-9]{2}'
"""

# A merge-on-read table partitioned by priority. Each order resolves to its latest `ts`, regardless of arrival order.
ORDER_HISTORY_OPTIONS = {
    "feed": {"fields": ORDER_COLUMNS, "required": "orderid", "keep_unfit": True},
    "selection": "unread",
    "method": "upsert",
    "keep_versions": 3,
    "table": {
        "keys": "orderid",
        "order_by": "ts",
        "partition_by": "priority",
        "table_type": "merge_on_read",
        "key_scope": "global",
        "on_match": "ordered",
    },
}


def _create_order_job(
    workspace: Workspace, landing: RestoredFolder, table: TableSpec, **options: Any
) -> IngestJob:
    return IngestJob(
        workspace.spark,
        ingest_config(workspace, landing.path, table, **options),
        landing.list_files,
    )


def _run_after_each_delivery(
    workspace: Workspace, data_dir: str, table: TableSpec, **options: Any
) -> IngestJob:
    landing = landing_folder(workspace, data_dir)
    job = _create_order_job(workspace, landing, table, **options)
    for _ in landing.deliveries():
        job.run()
    return job


def orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery's new files into the gzip-compressed catalog table `tbl_orders` and return its rows."""
    workspace = Workspace(spark, "orders_ingest")
    table = order_spec(
        workspace, compression="gzip", name=workspace.table_name("tbl_orders")
    )
    return _run_after_each_delivery(workspace, data_dir, table).table.read_as(
        ORDER_COLUMNS
    )


def orders_ingest_restart(
    spark: SparkSession, data_dir: str, stopped_run: int = 2
) -> DataFrame:
    """Simulate a failure between a run's write and its checkpoint commit, then restart before the next delivery.

    Each run uses a new job instance, so only persisted state carries over. Returns the orders with `run_no`,
    the run that last wrote each row. The restart rewrites all rows from the stopped run.
    """
    workspace = Workspace(spark, "orders_ingest_restart")
    landing = landing_folder(workspace, data_dir)
    table = order_spec(workspace)
    run_no = 0
    for _ in landing.deliveries():
        run_no += 1
        if run_no == stopped_run:
            _create_order_job(workspace, landing, table).run(
                stamp={"run_no": run_no}, commit=False
            )
            run_no += 1
        _create_order_job(workspace, landing, table).run(stamp={"run_no": run_no})
    return _create_order_job(workspace, landing, table).table.read_as(
        f"{ORDER_COLUMNS}, run_no int"
    )


def orders_ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run after each delivery and once more at the end, and return each run's metrics, checkpoint and outcome."""
    workspace = Workspace(spark, "orders_ingest_run_log")
    landing = landing_folder(workspace, data_dir)
    job = _create_order_job(workspace, landing, order_spec(workspace))

    def run_job() -> tuple:
        report = job.run()
        write_stats = report.load.written
        counts = (
            report.files_read,
            report.load.records,
            write_stats.inserted,
            write_stats.updated,
            job.table.count(),
        )
        return (*counts, report.checkpoint, report.outcome)

    run_log = [*(run_job() for _ in landing.deliveries()), run_job()]
    return create_local_df(
        spark,
        [(run_no, *entry) for run_no, entry in enumerate(run_log, 1)],
        "run_no int, files_read bigint, records bigint, inserted bigint, updated bigint, table_rows bigint,"
        " checkpoint timestamp_ntz, outcome string",
    )


def orders_ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the checkpoint after the regular runs and rerun to backfill late-arriving files.

    Returns the orders with a `reloaded` flag, which is false for orders no longer present in any source file.
    """
    workspace = Workspace(spark, "orders_ingest_backfill")
    job = _run_after_each_delivery(workspace, data_dir, order_spec(workspace))
    job.source.reset()
    job.run(stamp={"reloaded": True})
    return job.table.read_as(f"{ORDER_COLUMNS}, reloaded boolean").fillna(
        {"reloaded": False}
    )


def orders_ingest_partitioned(
    spark: SparkSession, data_dir: str, transform_sql: str = ADD_ORDER_MONTH
) -> DataFrame:
    """Ingest through a SQL transform into a catalog table partitioned by year and month.

    Each partition holds one row per order. Within a run, deduplication keeps the latest `ts` and breaks
    ties on the remaining fields in descending order.
    """
    workspace = Workspace(spark, "orders_ingest_partitioned")
    table = order_spec(
        workspace,
        order_by="ts, customer_id, order_value, priority",
        partition_by="year, month",
        name=workspace.table_name("tbl_orders"),
    )
    job = _run_after_each_delivery(
        workspace, data_dir, table, transform_sql=transform_sql
    )
    return job.table.read_as(f"year string, month string, {ORDER_COLUMNS}")


def orders_ingest_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a feed with an evolving schema and return the added fields per order, null for older rows."""
    workspace = Workspace(spark, "orders_ingest_schema_drift")
    table = order_spec(workspace, name=workspace.table_name("tbl_orders"))
    feed = replace(
        ORDER_FEED,
        fields="orderid string",
        optional_fields=f"{ORDER_COLUMNS}, {OPTIONAL_FIELDS}",
    )
    job = _run_after_each_delivery(workspace, data_dir, table, feed=feed)
    return job.table.read_as(
        f"orderid string, priority string, {OPTIONAL_FIELDS}"
    ).select(
        "orderid",
        "priority",
        "channel",
        "note",
        "discount",
        F.col("shipping.zone").alias("shipping_zone"),
        F.col("shipping.express").alias("shipping_express"),
        F.array_size("basket").alias("basket_size"),
    )


def orders_ingest_multi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the top-level folders concurrently, each with its own checkpoint and table, and return their totals."""
    workspace = Workspace(spark, "orders_ingest_multi_source")
    landing = landing_folder(workspace, data_dir)
    folders_df = load(spark, data_dir, "landing_files").select(
        first_folder(F.col("object_key")).alias("folder")
    )
    folders = list(iter_distinct_values(folders_df, "folder"))
    jobs = []
    for i, folder in enumerate(folders):
        config = ingest_config(
            workspace,
            f"{landing.path}/{folder}",
            TableSpec(workspace.path(f"orders_{i}"), keys="orderid"),
            quarantine_location=workspace.path(f"quarantine_{i}"),
        )
        jobs.append(IngestJob(spark, config, landing.list_files))
    reports_by_delivery = [run_side_by_side(jobs) for _ in landing.deliveries()]
    totals = [
        (
            folder,
            sum(report.files_read for report in job_reports),
            sum(report.load.records for report in job_reports),
            job.table.count(),
            job_reports[-1].checkpoint,
        )
        for folder, job, job_reports in zip(folders, jobs, zip(*reports_by_delivery))
    ]
    schema = "source_folder string, files_read bigint, records bigint, table_rows bigint, checkpoint timestamp_ntz"
    return create_local_df(spark, totals, schema)


def orders_ingest_drain(spark: SparkSession, data_dir: str, runs: int = 5) -> DataFrame:
    """Drain the backlog in at most `runs` fixed-size batches, oldest files first, and return metrics per run."""
    workspace = Workspace(spark, "orders_ingest_drain")
    landing = landing_folder(workspace, data_dir)
    files_per_run = max(math.ceil(landing.restore_latest() / runs), 1)
    job = _create_order_job(
        workspace,
        landing,
        order_spec(workspace),
        selection="unread",
        max_files=files_per_run,
    )
    run_log = [
        (
            run_no,
            report.files_read,
            report.load.records,
            job.table.count(),
            report.last_file,
        )
        for run_no, report in enumerate(job.drain(), 1)
    ]
    return create_local_df(
        spark,
        run_log,
        "run_no int, files_read bigint, records bigint, table_rows bigint, last_file string",
    )


def ingest_configured(
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, Any] = ORDER_HISTORY_OPTIONS,
) -> DataFrame:
    """Run the generic ingest job with the given settings after each delivery and return the current orders.

    `settings` follows the configuration file format (see `IngestConfig`). Omitted locations and the catalog
    table name default to the run's workspace.
    """
    workspace = Workspace(spark, "ingest_configured")
    landing = landing_folder(workspace, data_dir)
    default_locations = {
        "source": landing.path,
        "checkpoint_location": workspace.path("checkpoints"),
        "quarantine_location": workspace.path("quarantine"),
    }
    table = {
        "location": workspace.path("orders"),
        "name": workspace.table_name("orders"),
        **settings["table"],
    }
    job = IngestJob(
        spark,
        IngestConfig.from_dict({**default_locations, **settings, "table": table}),
        landing.list_files,
    )
    for _ in landing.deliveries():
        job.run()
    return job.table.read_as(ORDER_COLUMNS)


def ingest_delete_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the orders listed in each `delete_files` delivery from a catalog table seeded with `stored_orders`."""
    workspace = Workspace(spark, "ingest_delete_feed")
    table = stored_order_table(
        workspace, data_dir, name=workspace.table_name("tbl_orders")
    )
    landing = landing_folder(workspace, data_dir, "delete_files")
    delete_feed = JsonFeed(fields="orderid string", required=("orderid",), infer=False)
    job = _create_order_job(
        workspace, landing, table.spec, feed=delete_feed, method=WriteMethod.DELETE
    )
    for _ in landing.deliveries():
        job.run()
    return job.table.read_as(ORDER_COLUMNS)


def ingest_write_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one folder into three tables using append, insert-if-absent and overwrite.

    Each table has its own job and checkpoint. Returns the union of their rows, labeled by write `method`.
    """
    workspace = Workspace(spark, "ingest_write_methods")
    landing = landing_folder(workspace, data_dir)
    methods = {
        "append": WriteMethod.APPEND,
        "insert_if_absent": WriteMethod.INSERT_IF_ABSENT,
        "overwrite": WriteMethod.OVERWRITE_TABLE,
    }
    jobs = {
        label: _create_order_job(
            workspace,
            landing,
            TableSpec(
                workspace.path(f"{label}/orders"),
                keys="orderid",
                name=workspace.table_name(f"by_{label}"),
            ),
            method=method,
            checkpoint_location=workspace.path(f"{label}/checkpoints"),
            quarantine_location=workspace.path(f"{label}/quarantine"),
        )
        for label, method in methods.items()
    }
    for _ in landing.deliveries():
        run_side_by_side(list(jobs.values()))
    labeled_dfs = [
        job.table.read_as(ORDER_COLUMNS).select(F.lit(label).alias("method"), "*")
        for label, job in jobs.items()
    ]
    return reduce(DataFrame.union, labeled_dfs)


def ingest_backlog_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the ingest backlog across each delivery and run, then across a checkpoint reset and full reload.

    Returns the job's checkpoint position and backlog after each event.
    """
    workspace = Workspace(spark, "ingest_backlog_watch")
    landing = landing_folder(workspace, data_dir)
    job = _create_order_job(workspace, landing, order_spec(workspace))
    event_log = []

    def record_event(event: str, files_read: int = 0) -> None:
        backlog_df = job.source.backlog().select(
            "state", "watermark", "file_name", "pending_files", "pending_bytes"
        )
        event_log.append((len(event_log) + 1, event, *backlog_df.first(), files_read))

    for _ in landing.deliveries():
        record_event("landed")
        record_event("run", job.run().files_read)
    job.source.reset()
    record_event("reset")
    record_event("run", job.run().files_read)
    return create_local_df(
        spark,
        event_log,
        "event_no int, event string, state string, watermark timestamp_ntz, last_file string, pending_files bigint,"
        " pending_bytes bigint, files_read bigint",
    )


def orders_raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole landing folder into `tbl_orders`, then write monthly order counts and totals to a gold table."""
    workspace = Workspace(spark, "orders_raw_to_gold")
    landing = landing_folder(workspace, data_dir)
    landing.restore_latest()
    job = _create_order_job(
        workspace,
        landing,
        order_spec(workspace, name=workspace.table_name("tbl_orders")),
    )
    job.run()
    summary_df = ORDERS_PER_MONTH.of(
        with_month_and_amount(job.table.read_as(ORDER_COLUMNS))
    )
    return create_table_as(summary_df, workspace.table_name("gold_orders_per_month"))
