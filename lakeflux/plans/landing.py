"""Jobs that read and audit the order landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.functions.text import iso_timestamp, whole_number
from lakeflux.operators import deliveries
from lakeflux.operators.frames import cached
from lakeflux.operators.json_objects import profile_fields
from lakeflux.operators.quality import first_failed_check
from lakeflux.plans.datasets import ORDER_FIELDS, load
from lakeflux.plans.orders import ORDER_FEED, landing_folder
from lakeflux.sources.incremental import IncrementalSource, Selection
from lakeflux.sources.json_feed import MALFORMED
from lakeflux.sources.lines import read_lines, split_lines
from lakeflux.tables.batch_log import BatchLog
from lakeflux.tables.parquet import ParquetTable
from lakeflux.workspace import Workspace


def _with_record_counts(
    files: DataFrame, lines: DataFrame, join_keys: list[str]
) -> DataFrame:
    counts = (
        ORDER_FEED.text_records(lines)
        .groupBy(join_keys)
        .agg(F.count("*").alias("records"))
    )
    return files.join(counts, join_keys, "left").fillna({"records": 0})


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an explicit list of landing files as orders. Lines that are not JSON objects go in `corrupt_line`."""
    workspace = Workspace(spark, "json_scan")
    landing = landing_folder(workspace, data_dir)
    landing.restore_latest()
    object_keys = load(spark, data_dir, "landing_files").select("object_key").distinct()
    lines = ORDER_FEED.check(
        read_lines(landing.path, object_keys, workspace), ORDER_FIELDS
    )
    corrupt_line = F.when(F.col("reason") == MALFORMED, F.col("line"))
    return lines.select("object_key", *ORDER_FIELDS, corrupt_line.alias("corrupt_line"))


def json_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivery's top-level fields to detect new fields and mixed types before loading."""
    return profile_fields(
        split_lines(load(spark, data_dir, "landing_files")), F.col("line"), "delivery"
    )


def incremental_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each new or rewritten file once, including files at the checkpoint timestamp, and log every read."""
    workspace = Workspace(spark, "incremental_read")
    landing = landing_folder(workspace, data_dir)
    checkpoint_dir = workspace.path("checkpoints")
    source = IncrementalSource(
        spark, landing.path, checkpoint_dir, Selection.UNREAD, lister=landing.list_files
    )
    read_log = BatchLog(spark, workspace.path("files_read"))
    for delivery in landing.deliveries():
        with source.next_batch() as batch:
            record_counts = _with_record_counts(
                batch.files.listing, batch.files.lines(), ["object_key"]
            )
            seen_files = (
                source.files_read(batch.start)
                .select("object_key", F.lit(True).alias("reread"))
                .distinct()
            )
            entries = record_counts.join(seen_files, "object_key", "left").fillna(
                {"reread": False}
            )
            read_log.put(
                entries.withColumn("delivery", F.lit(delivery)), batch.batch_id
            )
            source.commit(batch)
    return read_log.table.read_as(
        "delivery int, object_key string, last_modified timestamp_ntz, records bigint, reread boolean"
    )


def missed_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that a modification-time checkpoint silently skips, with their record counts."""
    files = deliveries.with_checkpoint(load(spark, data_dir, "landing_files"))
    missed_files = deliveries.with_superseded(files.drop("body")).filter("missed")
    record_counts = _with_record_counts(
        missed_files, split_lines(files.filter("missed")), ["object_key", "delivery"]
    )
    return record_counts.select(
        "object_key",
        "delivery",
        "checkpoint",
        "seconds_behind",
        "records",
        "superseded",
    )


def orders_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that differ between an incremental load and a full load of the landing folder."""
    files = deliveries.with_replaced(
        deliveries.with_checkpoint(load(spark, data_dir, "landing_files"))
    )
    loaded_files = files.filter(~(F.col("missed") & F.col("replaced")))
    records = ORDER_FEED.text_records(split_lines(loaded_files), ORDER_FIELDS)
    return deliveries.compare_loads(records, ["orderid"], ORDER_FIELDS[1:])


def orders_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the lines of all deliveries, write the valid records, and quarantine and return the invalid ones."""
    workspace = Workspace(spark, "orders_ingest_quarantine")
    ts = F.col("ts")
    order_value = F.col("order_value")
    field_error = first_failed_check(
        {
            "bad_ts": ts.isNotNull() & iso_timestamp(ts).isNull(),
            "bad_value": order_value.isNotNull() & whole_number(order_value).isNull(),
        }
    )
    lines = ORDER_FEED.check(
        split_lines(load(spark, data_dir, "landing_files")), ORDER_FIELDS
    )
    lineage_cols = ["object_key", "delivery", "line_no"]
    is_rejected = F.col("reason").isNotNull()
    validated = lines.withColumn("reason", F.coalesce("reason", field_error)).select(
        *lineage_cols,
        *ORDER_FIELDS,
        "reason",
        F.when(is_rejected, F.col("line")).alias("raw_line")
    )
    quarantine = ParquetTable(spark, workspace.path("quarantine"))
    with cached(validated):
        ParquetTable(spark, workspace.path("accepted")).append(
            validated.filter(~is_rejected).select(*lineage_cols, *ORDER_FIELDS)
        )
        quarantine.append(
            validated.filter(is_rejected)
            .select(*lineage_cols, "reason", "raw_line")
            .hint("rebalance")
        )
    return quarantine.read()
