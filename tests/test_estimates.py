"""Validate the built-in jobs that have no exact expected output against exact counts and held-out rows."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest

from lakeflux.operators.sketches import frequent_values
from lakeflux.plans import estimates, trips, trips_sql
from lakeflux.plans.common_sql import FIELDS, YEAR_AND_MONTH
from lakeflux.plans.trip_amounts import trips_amount_model
from tests.helpers import assert_same_rows, run_sql
from tests.odd_tables import DST_GAP_TIMESTAMP, write_tables


@pytest.fixture(params=["large_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, rows = run_sql(
        data_dir,
        f"""SELECT {YEAR_AND_MONTH}, count(*), count(DISTINCT customer_id), count(DISTINCT orderid)
            FROM (FROM stored_orders UNION ALL SELECT {FIELDS} FROM order_changes) GROUP BY ALL""",
    )
    expected = {
        row[:2]: (row[2], *(pytest.approx(count, rel=0.05) for count in row[3:]))
        for row in rows
    }
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_monthly_customers(spark, data_dir).collect()
    } == expected


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    _, rows = run_sql(
        data_dir, "SELECT year, month, list(total_amount) FROM taxi_trips GROUP BY ALL"
    )
    amounts_by_month = {
        row[:2]: sorted(x for x in row[2] if x is not None and math.isfinite(x))
        for row in rows
    }
    quantiles_by_month = {
        row[:2]: row
        for row in estimates.approx_amount_quantiles(spark, data_dir).collect()
    }
    assert quantiles_by_month.keys() == amounts_by_month.keys()
    for month, values in amounts_by_month.items():
        row, rank_tolerance = quantiles_by_month[month], 0.001 * len(values) + 1
        assert row.priced_rides == len(values)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            if not values:
                assert estimate is None
                continue
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def _assert_frequent_item_estimates(
    estimated_counts: dict, exact_counts: Counter, row_count: int
) -> None:
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * row_count
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.008 * row_count
        assert abs(estimate - exact_counts[key]) <= 0.001 * row_count


def test_finds_all_hot_keys_with_counts_within_tolerance(spark, data_dir):
    column_names, rows = run_sql(
        data_dir, "SELECT orderid, customer_id, priority FROM order_changes"
    )
    exact_counts = Counter(pair for row in rows for pair in zip(column_names, row))
    estimated_counts = {
        row[:2]: row.estimated_rows
        for row in estimates.approx_hot_keys(spark, data_dir).collect()
    }
    _assert_frequent_item_estimates(estimated_counts, exact_counts, len(rows))


def test_frequent_values_finds_value_at_threshold_in_long_tailed_data(frame):
    values = (
        [None] * 1000
        + ["edge"] * 1000
        + ["below"] * 790
        + [str(number) for number in range(97_210)]
    )
    df = frame("v string", *[(value,) for value in values]).repartition(3)
    estimated_counts = {
        row.field_value: row.estimated_rows
        for row in frequent_values(df, ["v"], 0.01).collect()
    }
    _assert_frequent_item_estimates(estimated_counts, Counter(values), len(values))


def test_compaction_writes_one_file_per_small_partition_and_preserves_rows(
    spark, odd_tables
):
    rows = trips.trips_compact_files(spark, odd_tables).collect()
    assert_same_rows(
        [row[:5] for row in rows], run_sql(odd_tables, trips_sql.PARTITION_TOTALS)[1]
    )
    assert {row.files_before for row in rows} == {1, 2}
    assert {row.files_after for row in rows} == {1}


def test_amount_model_outperforms_mean_baseline_on_held_out_year(spark, small_tables):
    valid_trips_sql = """
        FROM taxi_trips WHERE trip_distance > 0 AND trip_distance <= 100
        AND dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 6 HOUR
    """
    has_valid_label = "total_amount > 0 AND total_amount <= 400"
    [(train_mean,)] = run_sql(
        small_tables,
        f"SELECT avg(total_amount) {valid_trips_sql} AND year = '2022' AND {has_valid_label}",
    )[1]
    predictions_df = trips_amount_model(spark, small_tables)
    assert_same_rows(
        predictions_df.drop("predicted_amount").collect(),
        run_sql(small_tables, f"{valid_trips_sql} AND year = '2023'")[1],
    )
    held_out_rows = predictions_df.filter(has_valid_label).collect()
    model_mae = statistics.fmean(
        abs(row.predicted_amount - row.total_amount) for row in held_out_rows
    )
    assert model_mae < 0.25 * statistics.fmean(
        abs(train_mean - row.total_amount) for row in held_out_rows
    )


@pytest.mark.parametrize("examples", [0, 1, 40])
def test_amount_model_ignores_fares_and_handles_nulls_and_small_training_sets(
    spark, tmp_path, examples
):
    def make_trip(
        year: str,
        miles: float,
        minutes: float,
        amount: float | None,
        ratecode: int | None = 1,
    ) -> tuple:
        dropoff = DST_GAP_TIMESTAMP + timedelta(minutes=minutes)
        return (
            None,
            DST_GAP_TIMESTAMP,
            dropoff,
            ratecode,
            None,
            miles,
            amount,
            amount,
            None,
            year,
            None,
            None,
        )

    rng = random.Random(5)
    training_trips = [
        make_trip("2022", miles, rng.uniform(5, 50), 3.0 + 2 * miles)
        for miles in range(1, examples + 1)
    ]
    same_feature_trips = [
        make_trip("2023", 10, 360, amount, None) for amount in (None, 5.0, float("nan"))
    ]
    invalid_trips = [
        make_trip("2023", float("nan"), 5, 1.0),
        make_trip("2023", 1, 0, 1.0),
        make_trip("2023", 1, 360.001, 1.0),
    ]
    data_dir = write_tables(
        tmp_path, {"taxi_trips": training_trips + same_feature_trips + invalid_trips}
    )
    predictions = [
        row.predicted_amount for row in trips_amount_model(spark, data_dir).collect()
    ]
    assert (
        predictions
        == [pytest.approx({0: 0.0, 1: 5.0, 40: 23.0}[examples], abs=0.1)] * 3
    )
    assert len(set(predictions)) == 1
