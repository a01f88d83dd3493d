"""Monthly rollup, catalog and maintenance jobs for the trip table, partitioned by `year=/month=/type=`.

Partition values are compared as strings, so '03' differs from '3'. Empty partition values are read back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.errors import SummaryExistsError
from lakeflux.functions.columns import is_finite
from lakeflux.functions.times import year_month_partitions
from lakeflux.jobs.rollup import (
    ExternalTable,
    RollupJob,
    create_table_as,
    refresh_summary,
)
from lakeflux.operators.frames import cached
from lakeflux.operators.merge import left_join, flag_matching_keys
from lakeflux.operators.quality import DUPLICATE, classify_rows
from lakeflux.operators.rollup import Rollup
from lakeflux.plans.datasets import TRIP_COLUMNS, TRIP_PARTITIONS, load
from lakeflux.tables import catalog, compaction
from lakeflux.tables.copy_on_write import CopyOnWriteTable
from lakeflux.tables.parquet import ParquetTable
from lakeflux.tables.rewrites import reassign_partitions, replace_matching
from lakeflux.tables.spec import TableSpec
from lakeflux.workspace import Workspace

RIDES_PER_MONTH = Rollup(
    ("year", "month"),
    "total_amount",
    count_as="total_rides",
    sum_as="total_amount_earned",
)
RIDES_PER_PARTITION = Rollup(
    TRIP_PARTITIONS,
    "total_amount",
    count_as="total_rides",
    sum_as="total_amount_earned",
)
FARES_PER_VENDOR = Rollup(
    ("vendorid", "year", "month"),
    "fare_amount",
    count_as="total_rides",
    sum_as="total_fare",
)

TRIP_KEY = ("vendorid", "pickup_datetime", "dropoff_datetime")


def _create_trip_table(
    workspace: Workspace, data_dir: str, name: str | None = None
) -> ParquetTable:
    trip_table = ParquetTable(
        workspace.spark, workspace.path("trips"), TRIP_PARTITIONS, name=name
    )
    trip_table.append(load(workspace.spark, data_dir, "taxi_trips"))
    return trip_table


def _external_table(workspace: Workspace, trip_table: ParquetTable) -> ExternalTable:
    return ExternalTable(
        workspace.table_name("taxiTrips"),
        trip_table.data_path,
        TRIP_COLUMNS,
        TRIP_PARTITIONS,
    )


def _monthly_job(workspace: Workspace, trip_table: ParquetTable) -> RollupJob:
    summary_name = workspace.table_name("gold_total_rides_amount")
    return RollupJob(
        _external_table(workspace, trip_table), RIDES_PER_MONTH, summary_name
    )


def _count_rows_per_partition(trips_df: DataFrame, name: str) -> DataFrame:
    return trips_df.groupBy(*TRIP_PARTITIONS).agg(F.count("*").alias(name))


def trips_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the external trip table, discover its partitions, and write monthly ride counts and earnings."""
    workspace = Workspace(spark, "trips_monthly_rollup")
    return _monthly_job(workspace, _create_trip_table(workspace, data_dir)).run(spark)


def trips_rollup_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rollup, append late-arriving trips, then rerun it first without and then with overwrite.

    Returns the stored summary after each run. The second run is rejected and leaves the summary unchanged.
    """
    workspace = Workspace(spark, "trips_rollup_rerun")
    trip_table = _create_trip_table(workspace, data_dir)
    job = _monthly_job(workspace, trip_table)
    run_log = ParquetTable(spark, workspace.path("summaries"))

    def run_and_log(run_no: int, overwrite: bool = False) -> None:
        outcome = (
            "replaced" if spark.catalog.tableExists(job.summary_name) else "created"
        )
        try:
            job.run(spark, overwrite=overwrite)
        except SummaryExistsError:
            outcome = "refused"
        run_log.append(
            spark.table(job.summary_name).withColumns(
                {"run_no": F.lit(run_no), "outcome": F.lit(outcome)}
            )
        )

    run_and_log(1)
    trip_table.append(load(spark, data_dir, "late_trips"))
    run_and_log(2)
    run_and_log(3, overwrite=True)
    return run_log.read().select(
        "run_no", "year", "month", "outcome", "total_rides", "total_amount_earned"
    )


def trips_rollup_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ride counts and total fares per vendor and month to a new table."""
    name = Workspace(spark, "trips_rollup_by_vendor").table_name("gold_vendor_fares")
    return create_table_as(
        FARES_PER_VENDOR.of(load(spark, data_dir, "taxi_trips")), name
    )


def trips_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving trips and recompute the rollup for the affected months only."""
    workspace = Workspace(spark, "trips_rollup_refresh")
    trip_table = _create_trip_table(workspace, data_dir)
    summary_table = ParquetTable(spark, workspace.path("rides_per_month"))
    summary_table.append(RIDES_PER_MONTH.of(trip_table.read()))
    late_df = trip_table.conform(load(spark, data_dir, "late_trips"))
    refresh_summary(
        trip_table,
        RIDES_PER_MONTH,
        summary_table,
        changed=replace_matching(trip_table, late_df, TRIP_KEY),
    )
    return flag_matching_keys(
        summary_table.read(), late_df, RIDES_PER_MONTH.group_by, "refreshed"
    )


def trips_validated_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine duplicate and invalid trips, and write the monthly rollup of the rest with reject counts by reason."""
    workspace = Workspace(spark, "trips_validated_rollup")
    amount = F.col("total_amount")
    reason = F.col("fault")
    checks = {
        "bad_time": F.coalesce(
            F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit(True)
        ),
        "bad_amount": ~is_finite(amount) | (amount < 0),
    }
    with cached(classify_rows(load(spark, data_dir, "taxi_trips"), checks)) as trips_df:
        ParquetTable(spark, workspace.path("quarantine"), ["fault"]).append(
            trips_df.filter(reason.isNotNull())
        )
        summary_df = trips_df.groupBy("year", "month").agg(
            F.count_if(reason.isNull()).alias("total_rides"),
            F.sum(F.when(reason.isNull(), amount)).alias("total_amount_earned"),
            *[
                F.sum(F.when(reason == name, F.col("copies")).otherwise(0)).alias(name)
                for name in (DUPLICATE, *checks)
            ],
        )
        return create_table_as(summary_df, workspace.table_name("gold_validated_rides"))


def table_scan_pruned(
    spark: SparkSession,
    data_dir: str,
    year: str = "2023",
    months: tuple[str, ...] = ("10", "11", "12"),
) -> DataFrame:
    """Read the given months from the external trip table through the catalog, using partition pruning."""
    workspace = Workspace(spark, "table_scan_pruned")
    external_table = _external_table(workspace, _create_trip_table(workspace, data_dir))
    external_table.set_up(spark)
    return external_table.read(spark).filter(
        (F.col("year") == year) & F.col("month").isin(*months)
    )


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run partition discovery, append late-arriving trips without updating the catalog, and rerun discovery.

    Returns each catalog partition, the run that discovered it, and its row count after each run.
    """
    workspace = Workspace(spark, "recover_partitions")
    trip_table = _create_trip_table(workspace, data_dir)
    external_table = _external_table(workspace, trip_table)

    def discover_partitions(count_as: str) -> DataFrame:
        external_table.set_up(spark)
        listed_df = catalog.list_partitions(spark, external_table.name, TRIP_PARTITIONS)
        return left_join(
            listed_df,
            _count_rows_per_partition(external_table.read(spark), count_as),
            TRIP_PARTITIONS,
        )

    first_run_df = workspace.materialize(
        discover_partitions("rows_first").withColumn("found_in", F.lit(1))
    )
    trip_table.append(load(spark, data_dir, "late_trips"))
    joined_df = left_join(
        discover_partitions("rows_second"), first_run_df, TRIP_PARTITIONS
    )
    filled_df = joined_df.fillna({"found_in": 2, "rows_first": 0, "rows_second": 0})
    return filled_df.select(*TRIP_PARTITIONS, "found_in", "rows_first", "rows_second")


def catalog_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the trip and order tables from the catalog, re-register them from storage, and profile their columns."""
    workspace = Workspace(spark, "catalog_restore")
    trips = _create_trip_table(workspace, data_dir, workspace.table_name("trips"))
    orders = ParquetTable(
        spark, workspace.path("orders"), name=workspace.table_name("tbl_orders")
    )
    orders.append(load(spark, data_dir, "stored_orders"))
    orders.append(
        load(spark, data_dir, "order_changes").filter(F.col("orderid").isNotNull())
    )

    def drop_and_restore(name: str, location: str) -> DataFrame:
        spark.sql(f"DROP TABLE {catalog.identifier(name)}")
        ParquetTable.open(spark, location, name).sync_catalog()
        return catalog.profile_columns(spark, name).select(
            F.lit(name.rpartition(".")[2]).alias("table_name"), "*"
        )

    return drop_and_restore(trips.name, trips.location).union(
        drop_and_restore(orders.name, orders.location)
    )


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the initial trips and then the late-arriving trips, keyed on vendor, pickup time and dropoff time.

    Each batch is deduplicated by keeping the trip with the highest `total_amount`.
    """
    workspace = Workspace(spark, "upsert_composite_key")
    spec = TableSpec(
        workspace.path("trips"),
        keys=TRIP_KEY,
        order_by="total_amount, fare_amount, trip_distance, ratecode, passenger_count, payment_type",
        partition_by=TRIP_PARTITIONS,
        rejects_location=workspace.path("rejected_rows"),
    )
    table = CopyOnWriteTable(spark, spec)
    for dataset in ("taxi_trips", "late_trips"):
        table.upsert(load(spark, data_dir, dataset), batch_id=dataset)
    return table.read_as(TRIP_COLUMNS)


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the affected partitions with the late-arriving trips, and return totals for every partition."""
    trip_table = _create_trip_table(Workspace(spark, "overwrite_partitions"), data_dir)
    late_df = trip_table.conform(load(spark, data_dir, "late_trips"))
    trip_table.overwrite_partitions(late_df)
    totals_df = flag_matching_keys(
        RIDES_PER_PARTITION.of(trip_table.read()),
        late_df,
        TRIP_PARTITIONS,
        "overwritten",
    )
    return totals_df.select(
        *TRIP_PARTITIONS, "overwritten", "total_rides", "total_amount_earned"
    )


def trips_repartition_misfiled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move trips to their pickup month's partition, and return before, moved and after row counts per partition."""
    workspace = Workspace(spark, "trips_repartition_misfiled")
    trip_table = _create_trip_table(workspace, data_dir, workspace.table_name("trips"))
    partition_exprs = {
        name: F.coalesce(expr, name)
        for name, expr in year_month_partitions(F.col("pickup_datetime")).items()
    }
    move_counts_df = reassign_partitions(trip_table, partition_exprs, workspace)
    final_counts_df = _count_rows_per_partition(
        spark.table(trip_table.name), "rows_after"
    )
    return left_join(move_counts_df, final_counts_df, TRIP_PARTITIONS).fillna(
        {"rows_after": 0}
    )


def trips_compact_files(
    spark: SparkSession, data_dir: str, file_bytes: int = 16 * 1024 * 1024
) -> DataFrame:
    """Append late-arriving trips, compact small files, and return totals and file counts per partition."""
    trip_table = _create_trip_table(Workspace(spark, "trips_compact_files"), data_dir)
    trip_table.append(load(spark, data_dir, "late_trips"))
    file_counts_df = compaction.compact(trip_table, file_bytes)
    return left_join(
        RIDES_PER_PARTITION.of(trip_table.read()), file_counts_df, TRIP_PARTITIONS
    )
