"""Strict parsing of strings into timestamps and numbers.

Input is not trimmed and formats are not inferred: any other format yields null. Results are independent of the
session time zone and ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTIONAL_SECONDS_PATTERN = r"(\.[0-9]{1,6})?"


def iso_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss`, optionally with one to six fractional digits, as a TIMESTAMP_NTZ."""
    return F.when(
        text.rlike(
            rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_FRACTIONAL_SECONDS_PATTERN}\z"
        ),
        text.try_cast("timestamp_ntz"),
    )


def iso_hour(text: Column) -> Column:
    """Parse a string like `iso_timestamp` does, truncated to the hour.

    Truncates the string rather than the timestamp, because `date_trunc` depends on the session time zone.
    """
    hour_start = F.concat(F.substring(text, 1, 13), F.lit(":00:00"))
    return F.when(iso_timestamp(text).isNotNull(), hour_start.try_cast("timestamp_ntz"))


def utc_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss+00:00`, an object store modification time, as a TIMESTAMP_NTZ in UTC."""
    timestamp = F.substring_index(text, "+", 1).try_cast("timestamp_ntz")
    return F.when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\+00:00\z"), timestamp)


def whole_number(text: Column, max_digits: int = 9) -> Column:
    """Parse an optional minus sign and up to `max_digits` ASCII digits as a bigint."""
    return F.when(
        text.rlike(rf"\A-?[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint")
    )


def extract_year_month(text: Column) -> dict[str, Column]:
    """Extract `year` and `month` columns from a string that starts with `yyyy-MM`; otherwise both are null."""
    has_year_month = text.rlike(r"\A[0-9]{4}-[0-9]{2}")
    return {
        "year": F.when(has_year_month, F.substring(text, 1, 4)),
        "month": F.when(has_year_month, F.substring(text, 6, 2)),
    }
