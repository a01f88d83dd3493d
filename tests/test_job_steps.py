"""Tests for the built-in jobs on small synthetic inputs, covering expected rows and side effects."""

import hashlib
from datetime import datetime, timedelta

import pytest

from lakeflux import ParquetTable, workspace
from lakeflux.plans import (
    ingest,
    inventory,
    landing,
    streams,
    transforms,
    trip_amounts,
    trips,
)
from lakeflux.sources.archive import RestoredFolder
from tests.helpers import collect_sorted
from tests.odd_tables import write_tables

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def tables(spark, tmp_path_factory):
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )


@pytest.fixture
def landed(tables):
    return lambda *lines: tables(landing_files=[("a.json", 1, NOON, "\n".join(lines))])


@pytest.fixture
def work_in(spark, monkeypatch):
    """Return a function that overrides the shared folder for jobs in this test's Spark session."""
    original_shared_folder = workspace.shared_folder
    return lambda folder: monkeypatch.setattr(
        workspace,
        "shared_folder",
        lambda session: folder if session is spark else original_shared_folder(session),
    )


@pytest.fixture
def left_behind(spark, tmp_path, work_in):
    """Return a function that reads a table from the job's workspace. Assumes the test ran exactly one job."""
    work_in(str(tmp_path))
    return lambda table_name: ParquetTable.open(
        spark, str(next(tmp_path.glob(f"*/{table_name}")))
    ).read()


def test_json_lines_are_parsed_independently(spark, landed):
    data_dir = landed(
        '{"orderid":"a","order_value":12.50}',
        '{"orderid":"b","refund":{"order_value":2}}',
        '{"orderid":"c","order_value":1e3,"refund":{"order_value":2.5}}',
    )
    expected = [("a", "12.50"), ("b", None), ("c", "1e3")]
    assert (
        collect_sorted(ingest.orders_ingest(spark, data_dir), "orderid", "order_value")
        == expected
    )


def test_duplicate_nested_key_does_not_drop_fields(spark, landed):
    data_dir = landed(
        '{"orderid":"b","channel":"web","discount":1.5,"shipping":{"zone":"x","zone":"x"}}'
    )
    assert collect_sorted(landing.json_schema_report(spark, data_dir)) == [
        (1, "channel", "string", 1, 0, True),
        (1, "discount", "double", 1, 0, True),
        (1, "orderid", "string", 1, 0, True),
        (1, "shipping", "struct", 1, 0, True),
    ]
    drifted_df = ingest.orders_ingest_schema_drift(spark, data_dir)
    assert collect_sorted(drifted_df) == [
        ("b", None, "web", None, 1.5, "x", None, None)
    ]


def test_objects_and_arrays_are_not_coerced_to_strings(spark, landed):
    data_dir = landed(
        '{"orderid":"a","priority":["LOW"],"channel":{"x":1},"note":[1,2],"discount":2}',
        '{"orderid":"b","priority":"LOW","channel":"{}","note":1.50,"shipping":{"zone":{}}}',
    )
    assert collect_sorted(ingest.orders_ingest_schema_drift(spark, data_dir)) == [
        ("a", None, None, None, 2.0, None, None, None),
        ("b", "LOW", "{}", "1.50", None, None, None, None),
    ]


def test_flatten_does_not_coerce_basket_item_types(spark, landed):
    data_dir = landed(
        r'{"orderid":"a","basket":[{"sku":{"a":1},"qty":2},"{\"sku\":\"s\",\"qty\":3}",{"sku":"t"}]}'
    )
    expected = [
        ("a", 1, None, 2, None),
        ("a", 2, None, None, None),
        ("a", 3, "t", None, None),
    ]
    assert collect_sorted(transforms.sql_transform_flatten(spark, data_dir)) == expected


def test_accepted_lines_are_stored_and_byte_order_mark_is_ignored(
    spark, landed, left_behind
):
    data_dir = landed('\ufeff{"orderid":"a"}', '{"orderid":"b","ts":"soon"}')
    assert collect_sorted(
        landing.orders_ingest_quarantine(spark, data_dir), "line_no", "reason"
    ) == [(2, "bad_ts")]
    assert collect_sorted(left_behind("accepted"), "line_no", "orderid") == [(1, "a")]
    assert collect_sorted(landing.json_scan(spark, data_dir), "orderid") == [
        ("a",),
        ("b",),
    ]


@pytest.mark.parametrize(
    "ingest_orders", [ingest.orders_ingest, streams.stream_landing_ingest]
)
def test_file_modification_times_are_preserved_on_hadoop_only_store(
    spark, tables, hadoop_store, work_in, monkeypatch, ingest_orders
):
    work_in(hadoop_store)
    monkeypatch.delattr(RestoredFolder, "inventory")
    files = [
        (f"{n}.json", 1, NOON - timedelta(seconds=n), f'{{"orderid":"a","ts":"{n}"}}')
        for n in range(6)
    ]
    data_dir = tables(
        landing_files=[
            *files,
            ("later.json", 2, NOON + timedelta(days=1), '{"orderid":"b"}'),
        ]
    )
    assert collect_sorted(ingest_orders(spark, data_dir), "orderid", "ts") == [
        ("a", "0"),
        ("b", None),
    ]


def test_every_unreadable_checkpoint_is_logged(spark, tables, caplog):
    paths = [f"s3://warned/{i}/" for i in range(10_001)]
    corrupt_checkpoints = [
        (f"{hashlib.sha256(path.encode()).hexdigest()}.json", "cut off")
        for path in paths
    ]
    sources = [(path, "t") for path in [*paths, "s3://warned/new/"]]
    inventory.modified_after(
        spark, tables(ingest_sources=sources, checkpoint_docs=corrupt_checkpoints)
    )
    assert {
        record.args[0]
        for record in caplog.records
        if "s3://warned/" in record.getMessage()
    } == set(paths)


def _make_trip(year: str, duration_minutes: int, amount: float) -> tuple:
    return (
        "V",
        NOON,
        NOON + timedelta(minutes=duration_minutes),
        1,
        1,
        2.0,
        amount,
        amount,
        2,
        year,
        "03",
        "metered",
    )


def test_invalid_and_duplicate_trips_are_quarantined(spark, tables, left_behind):
    trip_rows = [
        _make_trip("2023", 5, 9.0),
        _make_trip("2023", 5, 9.0),
        _make_trip("2023", -5, 8.0),
        _make_trip("2023", 5, -7.0),
    ]
    trips.trips_validated_rollup(spark, tables(taxi_trips=trip_rows))
    expected = [("bad_amount", -7.0), ("bad_time", 8.0), ("repeated", 9.0)]
    assert (
        collect_sorted(left_behind("quarantine"), "fault", "total_amount") == expected
    )


def test_amount_model_reports_mean_absolute_error(spark, tables):
    trip_rows = [
        _make_trip("2022", 5, 10.0),
        _make_trip("2022", 6, 10.0),
        _make_trip("2023", 5, 12.0),
        _make_trip("2023", 6, 6.0),
    ]
    predictions_df = trip_amounts.trips_amount_model(
        spark, tables(taxi_trips=trip_rows)
    )
    assert predictions_df.schema["predicted_amount"].metadata[
        "mean_absolute_error"
    ] == pytest.approx(3.0)
