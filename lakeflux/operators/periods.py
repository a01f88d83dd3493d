"""Building SCD Type 2 validity periods from versioned records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeflux.functions.columns import column, quote
from lakeflux.operators.merge import to_comparable_struct

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def _with_adjacent_value(
    df: DataFrame, keys: Sequence[str], time_col: str, value: Column, offset: int
) -> DataFrame:
    """Add `_neighbour`: the `value` of the key's next (`offset` 1) or previous (`offset` -1) row in time order.

    To avoid sending all rows of a hot key to one task, the window is first partitioned by key and hour. Only
    the first and last rows of each hour then share a window with those of the key's other hours.
    """
    key_cols = list(map(column, keys))
    hour_bucket = [column(time_col).cast("date"), F.hour(column(time_col))]
    hourly_window = Window.partitionBy(*key_cols, *hour_bucket).orderBy(
        column(time_col)
    )
    is_interior = F.lag(F.lit(True)).over(hourly_window) & F.lead(F.lit(True)).over(
        hourly_window
    )
    hourly = df.withColumns(
        {
            "_neighbour": F.lead(value, offset).over(hourly_window),
            "_is_inner": is_interior,
        }
    )
    cross_hour_window = Window.partitionBy(
        *key_cols, *[F.when(F.col("_is_inner"), part) for part in hour_bucket]
    )
    cross_hour_value = F.lead(value, offset).over(
        cross_hour_window.orderBy(column(time_col))
    )
    return hourly.withColumn(
        "_neighbour", F.coalesce("_neighbour", cross_hour_value)
    ).drop("_is_inner")


def periods(
    versions: DataFrame, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the keys, `valid_from`, `valid_to` and `tracked_cols` of each validity period.

    Expects one version per key and timestamp. A period starts at a key's first version and whenever
    `tracked_cols` change, using null-safe comparison. It ends where the next begins; the last is open-ended.
    """
    values = to_comparable_struct(versions, tracked_cols)
    period_starts = _with_adjacent_value(versions, keys, time_col, values, -1).filter(
        ~values.eqNullSafe(F.col("_neighbour"))
    )
    intervals = _with_adjacent_value(
        period_starts.drop("_neighbour"), keys, time_col, column(time_col), 1
    )
    bounds = [column(time_col).alias(VALID_FROM), F.col("_neighbour").alias(VALID_TO)]
    return intervals.select(*map(quote, keys), *bounds, *map(quote, tracked_cols))
