"""Input table schemas and loader for the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from lakeflux import storage
from lakeflux.sources.archive import ARCHIVE_COLUMNS

ORDER_FIELDS = ("orderid", "customer_id", "ts", "order_value", "priority")
ORDER_COLUMNS = ", ".join(f"{name} string" for name in ORDER_FIELDS)
CHANGE_COLUMNS = f"change_id bigint, batch_no int, {ORDER_COLUMNS}"

TRIP_PARTITIONS = ("year", "month", "type")
# The schema of the trip files, followed by their partition columns.
TRIP_COLUMNS = (
    "vendorid string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, ratecode int,"
    " passenger_count int, trip_distance double, fare_amount double, total_amount double, payment_type int,"
    " year string, month string, type string"
)

COLUMNS = {
    "landing_files": ARCHIVE_COLUMNS,
    "delete_files": ARCHIVE_COLUMNS,
    "stored_orders": ORDER_COLUMNS,
    "order_changes": CHANGE_COLUMNS,
    "order_deletes": "orderid string, batch_no int",
    "taxi_trips": TRIP_COLUMNS,
    "late_trips": TRIP_COLUMNS,
    "object_listing": "object_key string, bucket_name string, last_modified timestamp_ntz, size_bytes bigint",
    "ingest_sources": "source_path string, target_table string",
    "checkpoint_docs": "doc_name string, body string",
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, a file or directory, with its declared schema."""
    return spark.read.schema(COLUMNS[table_name]).parquet(
        storage.escape_glob(f"{data_dir}/{table_name}.parquet")
    )
