"""File listings as DataFrames: `object_key` relative to the listed folder, `last_modified` in UTC and `size_bytes`.

Empty files are included because they also advance the checkpoint.
"""

import re
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux import storage
from lakeflux.functions.paths import (
    HIDDEN_PATH_PATTERN,
    is_file,
    is_hidden,
    relative_path,
)
from lakeflux.functions.times import timestamp_ntz_literal
from lakeflux.operators.frames import create_local_df
from lakeflux.session import session_settings

LISTING_COLUMNS = "object_key string, last_modified timestamp_ntz, size_bytes bigint"

# The optimizer repeatedly traverses the rows of a local relation, so distribute larger listings across tasks.
_LOCAL_RELATION_SETTINGS = {
    "spark.sql.execution.arrow.localRelationThreshold": 256 * 1024
}

# Takes a session, a folder and the earliest modification time to include.
Lister = Callable[[SparkSession, str, datetime], DataFrame]


def list_files(
    spark: SparkSession, folder: str, since: datetime = datetime.min
) -> DataFrame:
    """Recursively list the non-hidden files in a folder on any file system that Spark can read.

    Files modified before `since` are filtered out during listing, before the DataFrame is built. Storage errors
    propagate. Spark's file index holds every path in the folder, so use `inventory_lister` for many millions of files.
    """
    visible = (
        file
        for file in storage.walk(spark, folder, since)
        if not re.search(HIDDEN_PATH_PATTERN, file.key)
    )
    with session_settings(spark, _LOCAL_RELATION_SETTINGS):
        return create_local_df(spark, visible, LISTING_COLUMNS)


def inventory_lister(inventory_df: DataFrame) -> Lister:
    """Return a `list_files` replacement backed by a storage inventory (`path`, `last_modified`, `size_bytes`)."""

    def list_from_inventory(
        spark: SparkSession, folder: str, since: datetime = datetime.min
    ) -> DataFrame:
        prefix = folder.rstrip("/") + "/"
        files_df = inventory_df.filter(
            F.col("path").startswith(prefix) & is_file(F.col("path"))
        )
        key = relative_path(F.col("path"), F.lit(prefix))
        recent_df = files_df.filter(
            ~is_hidden(key) & (F.col("last_modified") >= timestamp_ntz_literal(since))
        )
        return recent_df.select(
            key.alias("object_key"), "last_modified", "size_bytes"
        ).distinct()

    return list_from_inventory
