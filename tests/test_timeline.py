import random
from datetime import datetime, timedelta
from itertools import groupby

from lakeflux import Timeline
from lakeflux.session import session_settings
from tests.helpers import data_files, sort_rows, rows_moved, collect_sorted
from tests.odd_tables import DST_GAP_TIMESTAMP

SCHEMA = "k string, at timestamp_ntz, v string, arrival int"


def _compute_expected_intervals(versions: list[tuple]) -> list[tuple]:
    latest_values = {
        (key, ts): value
        for key, ts, value, _ in sorted(versions, key=lambda version: version[3])
    }
    runs = groupby(
        sorted(latest_values), key=lambda key_ts: (key_ts[0], latest_values[key_ts])
    )
    interval_starts = [next(run) for _, run in runs]
    return [
        (
            key,
            ts,
            next_start[1] if next_start[0] == key else None,
            latest_values[key, ts],
        )
        for (key, ts), next_start in zip(
            interval_starts, [*interval_starts[1:], (None, None)]
        )
    ]


def test_incremental_updates_with_late_and_corrected_versions_match_full_load(
    spark, frame, workspace
):
    rng = random.Random(5)
    timestamps = [
        DST_GAP_TIMESTAMP + timedelta(minutes=minutes)
        for minutes in range(-200, 2000, 13)
    ]
    versions = [
        (rng.choice("aaab"), rng.choice(timestamps), rng.choice([None, "", "x"]), n)
        for n in range(300)
    ]
    timeline = Timeline(
        spark, workspace.path("timeline"), ["k"], "at", ["v"], ["arrival"]
    )
    # Disable broadcast joins to exercise the salted join path used for large tables.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for start in (0, 150, 150):
            timeline.update(frame(SCHEMA, *versions[start : start + 150]), str(start))
    assert collect_sorted(timeline.periods.read()) == sort_rows(
        _compute_expected_intervals(versions)
    )


def test_late_change_between_unchanged_versions_splits_interval(
    spark, frame, workspace
):
    jan_1, jan_2, jan_3 = (datetime(2024, 1, day) for day in (1, 2, 3))
    timeline = Timeline(
        spark, workspace.path("timeline"), ["k"], "at", ["v"], ["arrival"]
    )
    timeline.update(frame(SCHEMA, ("other", jan_1, "x", 0)), "0")
    untouched_files = data_files(timeline.periods.data_path)
    timeline.update(frame(SCHEMA, ("a", jan_1, "x", 1), ("a", jan_3, "x", 2)), "1")
    timeline.update(frame(SCHEMA), "2")
    timeline.update(frame(SCHEMA, ("a", jan_2, "y", 3)), "3")
    expected = [(jan_1, jan_2, "x"), (jan_2, jan_3, "y"), (jan_3, None, "x")]
    assert (
        collect_sorted(timeline.periods.read().filter("k = 'a'").drop("k")) == expected
    )
    assert untouched_files < data_files(timeline.periods.data_path)


def test_update_does_not_shuffle_history_or_intervals_of_unaffected_keys(
    spark, frame, workspace
):
    existing_versions = [(str(key), DST_GAP_TIMESTAMP, "x", 0) for key in range(20_000)]
    late_versions = [
        (str(key), DST_GAP_TIMESTAMP - timedelta(days=1), "y", 1)
        for key in range(0, 20_000, 200)
    ]
    timeline = Timeline(
        spark, workspace.path("timeline"), ["k"], "at", ["v"], ["arrival"]
    )
    timeline.update(frame(SCHEMA, *existing_versions), "0")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), rows_moved(spark) as row_metrics:
        timeline.update(frame(SCHEMA, *late_versions), "1")
    assert row_metrics["shuffled"] < 2000
    assert collect_sorted(timeline.periods.read()) == sort_rows(
        _compute_expected_intervals(existing_versions + late_versions)
    )


def test_intervals_are_correct_with_skewed_keys(spark, frame, workspace):
    rng = random.Random(7)
    keys = ["hot"] * 20 + ["a", "b"]
    versions = [
        (
            rng.choice(keys),
            DST_GAP_TIMESTAMP + timedelta(minutes=rng.randrange(9000)),
            rng.choice("xy"),
            n,
        )
        for n in range(3000)
    ]
    timeline = Timeline(
        spark, workspace.path("timeline"), ["k"], "at", ["v"], ["arrival"]
    )
    for start in (0, 1500):
        timeline.update(frame(SCHEMA, *versions[start : start + 1500]), str(start))
    assert collect_sorted(timeline.periods.read()) == sort_rows(
        _compute_expected_intervals(versions)
    )
