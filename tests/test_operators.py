import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeflux import Rollup
from lakeflux.errors import TooManyValuesError
from lakeflux.operators import merge
from lakeflux.operators.deliveries import with_checkpoint
from lakeflux.operators.frames import (
    iter_distinct_values,
    collect_bounded,
    iter_sorted_rows,
)
from lakeflux.operators.quality import classify_rows
from lakeflux.operators.ranking import add_row_number
from lakeflux.operators.schema import (
    cast_or_null,
    conform,
    merge_types,
    first_uncastable_column,
)
from lakeflux.operators.skew import salted_left_join, salted_anti_join
from lakeflux.operators.transform import sql_transform
from lakeflux.session import session_settings
from tests.helpers import collect_sorted

# Disable automatic broadcast joins and AQE partition coalescing so small inputs shuffle like large tables.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.mark.parametrize("tasks", [1, 5])
def test_precombine_selects_same_row_regardless_of_partitioning(frame, tasks):
    df = frame(
        "k string, rev int, a string, b string",
        ("x", None, "z", "z"),
        ("x", 1, None, "a"),
        ("x", 1, "a", None),
        ("y", None, None, None),
    ).repartition(tasks)
    assert collect_sorted(merge.precombine(df, ["k"], ["rev"])) == [
        ("x", 1, "a", None),
        ("y", None, None, None),
    ]
    assert collect_sorted(merge.precombine(df, ["k"], ["rev"], lowest=True))[0] == (
        "x",
        None,
        "z",
        "z",
    )


def test_precombine_supports_ordering_by_key_and_unorderable_columns(frame):
    df = frame("k string, `a.b` map<string,int>", ("x", {"m": 1}), ("x", {"m": 2}))
    assert merge.precombine(df, ["k"], ["k"]).collect() == [("x", {"m": 2})]
    assert merge.precombine(df.select("k"), ["k"], ["k"]).collect() == [("x",)]


def test_upsert_key_matching_is_null_safe(frame):
    target_df = frame("k string, p string, v int", ("a", None, 1), ("a", "x", 1))
    merged_df = merge.upsert(
        target_df, frame("k string, p string, v int", ("a", None, None)), ["k", "p"]
    )
    assert collect_sorted(merged_df) == [("a", "x", 1), ("a", None, None)]


def test_salted_join_spreads_hot_key_across_partitions_without_losing_rows(spark):
    skewed_df = spark.range(9000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("k")
    )
    lookup_df = spark.range(6000).select(
        F.nullif("id", F.lit(0)).alias("k"), (-F.col("id")).alias("v")
    )
    with session_settings(spark, LARGE_INPUT_CONF):
        joined_rows = (
            salted_left_join(skewed_df, lookup_df, ["k"])
            .select("id", "k", "v", F.spark_partition_id())
            .collect()
        )
        unmatched_rows = collect_sorted(
            salted_anti_join(skewed_df, lookup_df, ["k"]), "id"
        )
    assert sorted(row.id for row in joined_rows) == list(range(9000))
    assert all(
        row.v == (-(row.k or 0) if (row.k or 0) < 6000 else None) for row in joined_rows
    )
    assert (
        len({partition_id for _, key, _, partition_id in joined_rows if key is None})
        > 1
    )
    assert unmatched_rows == [(i,) for i in range(6000, 9000) if i % 3]


def test_add_row_number_handles_skewed_group_across_partitions(spark, frame, workspace):
    rng = random.Random(1)
    rows = [(rng.choice("hhhhabc"), rng.randrange(5), row_id) for row_id in range(2000)]
    with session_settings(spark, LARGE_INPUT_CONF):
        numbered_df = add_row_number(
            frame("g string, t int, name int", *rows),
            ["g"],
            [F.desc("t"), "name"],
            "n",
            workspace,
        )
    group_counts, expected = Counter(), set()
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        group_counts[row[0]] += 1
        expected.add((*row, group_counts[row[0]]))
    assert set(collect_sorted(numbered_df)) == expected


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(TooManyValuesError):
        collect_bounded(spark.range(4), 3, "numbers")


def test_schema_evolution_adds_fields_at_any_depth_and_preserves_existing_types(frame):
    target_schema = StructType.fromDDL(
        "ID bigint, gone string, items array<struct<a int>>"
    )
    row = ("7", [{"b": "x", "a": 1}, None], 0.5)
    df = frame("id string, items array<struct<b string, a bigint>>, new double", row)
    merged_schema = merge_types(target_schema, df.schema)
    assert (
        merged_schema.simpleString()
        == "struct<ID:bigint,gone:string,items:array<struct<a:int,b:string>>,new:double>"
    )
    assert conform(df, merged_schema).collect() == [(7, None, [(1, "x"), None], 0.5)]


@pytest.mark.parametrize(
    ("source", "value", "target"),
    [
        ("double", 1.5, "int"),
        ("bigint", 2**40, "int"),
        ("string", " 1", "int"),
        ("string", "1.239", "decimal(10,2)"),
        ("string", "2024-01-01T23:59:00", "date"),
    ],
)
def test_lossy_cast_raises_returns_null_or_reports_column(frame, source, value, target):
    df = frame(f"n {source}", (value,))
    schema = StructType.fromDDL(f"n {target}")
    with pytest.raises(PySparkException, match="does not fit"):
        conform(df, schema).collect()
    assert cast_or_null(df, schema).collect() == [(None,)]
    assert df.select(first_uncastable_column(df, schema)).collect() == [("n",)]


def test_conform_applies_lossless_casts(frame):
    df = frame(
        "a string, b string, c map<string,double>", ("-1.230", "2024-01-01", {"k": 2.0})
    )
    schema = StructType.fromDDL("a decimal(10,2), b date, c map<string,int>")
    assert conform(df, schema).collect() == [
        (Decimal("-1.23"), date(2024, 1, 1), {"k": 2})
    ]


def test_classify_rows_aggregates_duplicates_after_first_occurrence(frame):
    df = frame("x int", (None,), (None,), (None,), (-1,), (2,))
    classified_df = classify_rows(
        df, {"missing": F.col("x").isNull(), "negative": F.col("x") < 0}
    )
    assert collect_sorted(classified_df) == [
        (-1, "negative", 1),
        (2, None, 1),
        (None, "missing", 1),
        (None, "repeated", 2),
    ]


def test_rollup_retraction_nulls_sum_and_drops_empty_group(frame):
    rollup = Rollup(["g"], "x")
    schema = "g string, x bigint, sign int"
    initial_df = rollup.advance(
        None, frame(schema, ("a", 5, 1), ("a", None, 1), (None, 2, 1))
    )
    updated_df = rollup.advance(initial_df, frame(schema, ("a", 5, -1), (None, 2, -1)))
    assert collect_sorted(updated_df, "g", "row_count", "total") == [("a", 1, None)]


def test_concurrent_sql_transforms_are_isolated(spark):
    with ThreadPoolExecutor(4) as pool:
        result_dfs = list(
            pool.map(
                lambda size: sql_transform(
                    spark.range(size), "SELECT count(*) FROM temp"
                ),
                range(8),
            )
        )
    assert [df.first()[0] for df in result_dfs] == list(range(8))


def test_iter_distinct_values_handles_high_cardinality(spark):
    batches_df = spark.range(50_000).select(
        F.nullif(F.col("id") % 25_000, F.lit(7)).alias("batch.no")
    )
    assert list(iter_distinct_values(batches_df, "batch.no")) == [
        i for i in range(25_000) if i != 7
    ]


@pytest.mark.parametrize("page_size", [1, 2, 3, 4])
def test_iter_sorted_rows_is_ordered_for_any_page_size(frame, page_size):
    df = frame("name string, size int", ("b", 2), (None, 0), ("c", 3), ("a", 1))
    assert list(iter_sorted_rows(df, "name", page_size)) == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
    ]
    assert not list(iter_sorted_rows(df.limit(0), "name", page_size))


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONF])
def test_late_arriving_file_is_detected_in_large_delivery_log(spark, settings):
    seconds_expr = "if(id = 11000, 10000, id)"
    last_modified_expr = f"timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, {seconds_expr}) AS last_modified"
    deliveries_df = spark.range(12_000).selectExpr(
        "CAST(id AS INT) AS delivery", last_modified_expr
    )
    with session_settings(spark, settings):
        assert collect_sorted(
            with_checkpoint(deliveries_df).filter("missed"),
            "delivery",
            "seconds_behind",
        ) == [(11_000, 999)]
