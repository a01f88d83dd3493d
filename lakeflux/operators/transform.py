"""User-supplied SQL transforms for a batch."""

import threading

from pyspark.sql import DataFrame

BATCH_VIEW = "temp"

_view_lock = threading.Lock()


def sql_transform(batch_df: DataFrame, query: str) -> DataFrame:
    """Register the batch as the temporary view `temp` and return the result of a Spark SQL query on it.

    The query may also use the session's tables and registered functions. The view is resolved eagerly
    under a lock, so concurrent jobs in one session do not see each other's rows.
    """
    with _view_lock:
        batch_df.createOrReplaceTempView(BATCH_VIEW)
        return batch_df.sparkSession.sql(query)
