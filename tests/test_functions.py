from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeflux.functions.columns import is_finite, sql_literal
from lakeflux.functions.paths import first_folder, is_hidden, percent_decode
from lakeflux.functions.text import (
    iso_hour,
    iso_timestamp,
    utc_timestamp,
    whole_number,
    extract_year_month,
)
from lakeflux.functions.times import year_month_partitions, to_utc_ntz, seconds_between
from lakeflux.session import session_settings
from tests.odd_tables import DST_GAP_TIMESTAMP

PARSING_CASES = {
    iso_timestamp: {
        "2024-03-10T02:30:00": DST_GAP_TIMESTAMP,
        "2024-02-29T23:59:59.25": datetime(2024, 2, 29, 23, 59, 59, 250_000),
        "2023-02-29T00:00:00": None,
        "0000-01-01T00:00:00": None,
        "2024-03-10T02:30:00.": None,
        "2024-03-10T02:30:00.1234567": None,
        "2024-03-10T02:30:00Z": None,
        "2024-03-10T02:30:00\n": None,
        "2024-03-10 02:30:00": None,
        None: None,
    },
    iso_hour: {
        "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2),
        "2024-03-10T02:61:00": None,
    },
    utc_timestamp: {
        "2024-03-10 02:30:00+00:00": DST_GAP_TIMESTAMP,
        "2024-03-10 02:30:00.5+00:00": None,
        "2024-03-10 02:30:00+01:00": None,
        "2024-03-10 02:30:00": None,
    },
    whole_number: {
        "-40": -40,
        "007": 7,
        "999999999": 999999999,
        "1000000000": None,
        " 5": None,
        "+5": None,
        "": None,
    },
    first_folder: {"a.json": None, "m=1/a/b.json": "m=1", "/a": ""},
    is_hidden: {"a/_b/c": True, ".a": True, "a_b/c.d": False},
    percent_decode: {"a+b%2Fc%25": "a+b/c%"},
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "function", PARSING_CASES, ids=lambda function: function.__name__
)
def test_strings_are_parsed_strictly(spark, frame, function, ansi):
    df = frame("text string", *[(text,) for text in PARSING_CASES[function]])
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(df.select("text", function(F.col("text"))).collect())
            == PARSING_CASES[function]
        )


def test_extract_year_month_requires_only_matching_prefix(frame):
    df = frame("ts string", ("2024-13 or so",), ("24-03-10",), (None,))
    year_month_df = df.withColumns(extract_year_month(F.col("ts"))).drop("ts")
    assert year_month_df.collect() == [("2024", "13"), (None, None), (None, None)]


def test_timestamp_ntz_arithmetic_ignores_dst(frame):
    df = frame(
        "start timestamp_ntz, stop timestamp_ntz",
        (DST_GAP_TIMESTAMP, datetime(2024, 3, 10, 3, 30)),
    )
    instant = F.timestamp_seconds(F.lit(1_710_037_800))
    row = df.select(
        seconds_between(F.col("start"), F.col("stop")), to_utc_ntz(instant)
    ).first()
    assert row == (3600, DST_GAP_TIMESTAMP)


def test_year_month_partitions_are_zero_padded(frame):
    df = frame("time timestamp_ntz", (datetime(987, 6, 5),), (None,))
    assert df.select(*year_month_partitions(F.col("time")).values()).collect() == [
        ("0987", "06"),
        (None, None),
    ]


def test_is_finite_excludes_null_nan_and_infinity(frame):
    df = frame(
        "x double", (-1.5,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),)
    )
    assert df.filter(is_finite(F.col("x"))).collect() == [(-1.5,)]


@pytest.mark.parametrize(
    "text", [None, "", "it's", "back\\slash\\", "${spark.master}", "100%_\n"]
)
def test_sql_literal_round_trip(spark, text):
    assert spark.sql(f"SELECT {sql_literal(text)}").first()[0] == text
