"""Streaming versions of the order and trip jobs. Each input table is staged in a folder that its stream reads."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux import storage
from lakeflux.functions.text import iso_hour, whole_number
from lakeflux.operators.bitmaps import split_by_keys
from lakeflux.operators.frames import iter_batches
from lakeflux.operators.rollup import Rollup
from lakeflux.plans.datasets import (
    CHANGE_COLUMNS,
    ORDER_COLUMNS,
    ORDER_FIELDS,
    TRIP_COLUMNS,
    load,
)
from lakeflux.plans.orders import (
    ORDER_FEED,
    ingest_config,
    landing_folder,
    order_spec,
    stored_order_table,
)
from lakeflux.plans.trips import RIDES_PER_MONTH
from lakeflux.streaming.changes import append_distinct, upsert_with_history
from lakeflux.streaming.ingest import ingest_archive, ingest_folder
from lakeflux.streaming.runner import (
    parquet_stream,
    run_available,
    stop_before_checkpoint,
)
from lakeflux.streaming.summaries import maintain_rollup
from lakeflux.tables.batch_log import BatchLog
from lakeflux.tables.factory import open_table
from lakeflux.tables.parquet import ParquetTable
from lakeflux.tables.spec import OnMatch
from lakeflux.workspace import Workspace

CHANGES_PER_HOUR = Rollup(
    ("hour_start", "priority"), "amount", count_as="changes", sum_as="total_value"
)

_STREAM_BATCHES = 3


def _change_stream(workspace: Workspace, data_dir: str) -> DataFrame:
    """Stage all changes as Parquet and stream them in about three micro-batches, regardless of file count."""
    spark = workspace.spark
    input_dir = workspace.path("inbox")
    changes = load(spark, data_dir, "order_changes")
    changes.withColumn("upload", F.col("batch_no")).write.parquet(
        input_dir, partitionBy="upload"
    )
    num_files = len(storage.glob(spark, input_dir, "upload=*/*.parquet"))
    return parquet_stream(
        spark,
        input_dir,
        CHANGE_COLUMNS,
        max_files=max(math.ceil(num_files / _STREAM_BATCHES), 1),
    )


def stream_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream after each delivery and return the orders in the registered table.

    Each row stores its arrival position and is only replaced by a later arrival, so late and rewritten files
    are included and the result is independent of batch order.
    """
    workspace = Workspace(spark, "stream_orders_ingest")
    config = ingest_config(
        workspace,
        workspace.path("inbox"),
        order_spec(
            workspace,
            order_by="landed",
            on_match=OnMatch.ORDERED,
            name=workspace.table_name("tbl_orders"),
        ),
        feed=replace(ORDER_FEED, infer=False),
        transform_sql="SELECT * EXCEPT (_arrival), _arrival AS landed FROM temp",
    )
    for _, files in iter_batches(load(spark, data_dir, "landing_files"), "delivery"):
        files.write.parquet(config.source, mode="append")
        ingest_archive(spark, config)
    return open_table(spark, config.table).read_as(ORDER_COLUMNS)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON files directly from the landing folder, running once after each delivery.

    The stream tracks file names instead of a modification-time watermark, so it picks up late-arriving files
    that the batch job misses but does not reprocess rewritten files.
    """
    workspace = Workspace(spark, "stream_landing_ingest")
    landing = landing_folder(workspace, data_dir)
    config = ingest_config(
        workspace,
        landing.path,
        order_spec(workspace, name=workspace.table_name("tbl_orders")),
    )
    for _ in landing.deliveries():
        ingest_folder(spark, config, landing.list_files)
    return open_table(spark, config.table).read_as(ORDER_COLUMNS)


def stream_upsert_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream changes into the order and history tables, restarting once between a write and its checkpoint.

    Returns the orders with `versions`, their row count in the history table. Pre-existing orders have no
    `batch_no`, so any change with the same `ts` takes precedence.
    """
    workspace = Workspace(spark, "stream_upsert_restart")
    table = stored_order_table(
        workspace,
        data_dir,
        order_by="ts, batch_no, change_id",
        on_match=OnMatch.ORDERED,
    )
    history = BatchLog(spark, workspace.path("history"))
    stream = _change_stream(workspace, data_dir)
    sink = upsert_with_history(table, history)
    stop_before_checkpoint(stream, sink, workspace.path("checkpoint"))
    run_available(stream, sink, workspace.path("checkpoint"))
    history_keys = history.table.read_as("orderid string")
    version_counts = history_keys.groupBy("orderid").agg(F.count("*").alias("versions"))
    # Orders with no history cannot match, so split them off before the join to avoid shuffling them.
    candidates, unmatched = split_by_keys(
        table.read_as(ORDER_COLUMNS), history_keys, ["orderid"], history_keys.count()
    )
    joined = candidates.join(version_counts, "orderid", "left")
    return joined.unionByName(unmatched, allowMissingColumns=True).fillna(
        {"versions": 0}
    )


def stream_distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of order versions, including across restarts and for arbitrarily late duplicates."""
    workspace = Workspace(spark, "stream_distinct_changes")
    versions = (
        _change_stream(workspace, data_dir)
        .filter(F.col("orderid").isNotNull())
        .select(*ORDER_FIELDS)
    )
    output = BatchLog(spark, workspace.path("versions"))
    for _ in ("start", "restart"):
        append_distinct(versions, output, workspace.path("checkpoint"))
    return output.table.read_as(ORDER_COLUMNS)


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a rollup of the change feed with the change count and total value by order hour and priority."""
    workspace = Workspace(spark, "stream_hourly_orders")
    changes = _change_stream(workspace, data_dir).withColumns(
        {
            "hour_start": iso_hour(F.col("ts")),
            "amount": whole_number(F.col("order_value")),
        }
    )
    summary = ParquetTable(spark, workspace.path("changes_per_hour"))
    timestamped_changes = changes.filter(F.col("hour_start").isNotNull())
    maintain_rollup(
        timestamped_changes, CHANGES_PER_HOUR, summary, workspace.path("checkpoint")
    )
    return summary.read_as(
        "hour_start timestamp_ntz, priority string, changes bigint, total_value bigint"
    )


def stream_trips_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a monthly rollup of rides and earnings, resuming the stream to process late-arriving trips."""
    workspace = Workspace(spark, "stream_trips_rollup")
    input_dir = workspace.path("inbox")
    summary = ParquetTable(spark, workspace.path("rides_per_month"))
    for dataset_name in ("taxi_trips", "late_trips"):
        load(spark, data_dir, dataset_name).write.parquet(input_dir, mode="append")
        trips = parquet_stream(spark, input_dir, TRIP_COLUMNS)
        maintain_rollup(trips, RIDES_PER_MONTH, summary, workspace.path("checkpoint"))
    return summary.read_as(
        "year string, month string, total_rides bigint, total_amount_earned double"
    )
