"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a naive datetime as a TIMESTAMP_NTZ literal; `lit` would interpret it as local time."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(instant),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two TIMESTAMP_NTZ values, as a decimal."""
    return (end - start).cast("decimal(24,6)")


def year_month_partitions(timestamp: Column) -> dict[str, Column]:
    """Return `year` and `month` partition columns for a timestamp, zero-padded to four and two digits."""
    year = F.year(timestamp).cast("string")
    month = F.month(timestamp).cast("string")
    return {
        "year": F.lpad(year, F.greatest(F.length(year), F.lit(4)), "0"),
        "month": F.lpad(month, 2, "0"),
    }
