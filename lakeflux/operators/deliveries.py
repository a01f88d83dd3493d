"""Audit a file delivery log against a modification-time checkpoint (high-water mark).

The log has one row per `object_key` and `delivery`, with `last_modified`. Redelivering a key overwrites
its file, so the row count per key is bounded by the number of deliveries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeflux.functions.columns import ARRIVAL_COL, to_struct, quote
from lakeflux.functions.times import seconds_between
from lakeflux.operators.frames import iter_sorted_rows, create_local_df
from lakeflux.operators.skew import salted_left_join


def with_checkpoint(log_df: DataFrame) -> DataFrame:
    """Add the `checkpoint` in effect when each file arrives, assuming one run after each delivery.

    Also adds `missed` (the file is not newer than the checkpoint) and `seconds_behind` (its lag behind the checkpoint).
    """
    max_modified_df = log_df.groupBy("delivery").agg(
        F.max("last_modified").alias("newest")
    )
    deliveries = list(iter_sorted_rows(max_modified_df, "delivery"))
    high_water_marks = [None, *accumulate((row.newest for row in deliveries), max)]
    checkpoints_df = create_local_df(
        log_df.sparkSession,
        [
            (row.delivery, checkpoint)
            for row, checkpoint in zip(deliveries, high_water_marks)
        ],
        "delivery int, checkpoint timestamp_ntz",
    )
    is_missed = F.coalesce(F.col("last_modified") <= F.col("checkpoint"), F.lit(False))
    lag_seconds = seconds_between(F.col("last_modified"), F.col("checkpoint")).cast(
        "bigint"
    )
    return salted_left_join(log_df, checkpoints_df, ["delivery"]).withColumns(
        {"missed": is_missed, "seconds_behind": lag_seconds}
    )


def with_replaced(log_df: DataFrame) -> DataFrame:
    """Add a `replaced` flag for files that were overwritten by a later delivery."""
    last_delivery = F.max("delivery").over(Window.partitionBy("object_key"))
    return log_df.withColumn("replaced", F.col("delivery") < last_delivery)


def with_superseded(files_df: DataFrame) -> DataFrame:
    """Add a `superseded` flag to the output of `with_checkpoint`, set when a later version of the file is ingested."""
    last_ingested = F.max(F.when(~F.col("missed"), F.col("delivery"))).over(
        Window.partitionBy("object_key")
    )
    return files_df.withColumn(
        "superseded", F.coalesce(last_ingested > F.col("delivery"), F.lit(False))
    )


def compare_loads(
    records_df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the keys that differ between an incremental load and a full load, computing both in a single shuffle.

    `records_df` must include the source file's `object_key` and its `missed` and `replaced` flags. Returns the key
    columns, `finding` ('missing', 'orphaned' or 'different') and the source file of the latest record in each load.
    """
    version = F.struct(ARRIVAL_COL, "object_key", to_struct(fields).alias("fields"))
    latest_df = records_df.groupBy(*map(quote, keys)).agg(
        F.max(F.when(~F.col("missed"), version)).alias("incremental"),
        F.max(F.when(~F.col("replaced"), version)).alias("full"),
    )
    finding = (
        F.when(F.col("incremental").isNull(), "missing")
        .when(F.col("full").isNull(), "orphaned")
        .otherwise("different")
    )
    return latest_df.filter(
        ~F.col("incremental.fields").eqNullSafe(F.col("full.fields"))
    ).select(
        *map(quote, keys),
        finding.alias("finding"),
        F.col("incremental.object_key").alias("incremental_file"),
        F.col("full.object_key").alias("full_file"),
    )
