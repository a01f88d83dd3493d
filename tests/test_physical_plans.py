"""Test physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest

from lakeflux.operators import merge
from lakeflux.plans import history, inventory, landing, transforms, trips
from lakeflux.plans.datasets import load
from tests.helpers import physical_plan


def test_json_is_parsed_once_for_validation_and_field_extraction(spark, small_tables):
    assert (
        physical_plan(landing.orders_reconcile(spark, small_tables)).count("from_json(")
        == 1
    )


@pytest.mark.parametrize(
    ("job", "reduction"), [(transforms.batch_preview, "WindowGroupLimit")]
)
def test_skewed_groups_are_reduced_before_single_shuffle(
    spark, small_tables, job, reduction
):
    _, pre_shuffle_plan = physical_plan(job(spark, small_tables)).split("Exchange")
    assert reduction in pre_shuffle_plan


def test_small_batch_upsert_does_not_shuffle_target_table(
    spark, small_tables, workspace
):
    target_df = load(spark, small_tables, "stored_orders")
    deduplicated_df = workspace.materialize(
        merge.precombine(load(spark, small_tables, "order_changes"), ["orderid"])
    )
    assert "Exchange hashpartitioning" not in physical_plan(
        merge.upsert(target_df, deduplicated_df, ["orderid"])
    )
    effects_df = merge.classify_upsert_effects(
        target_df, deduplicated_df, ["orderid"]
    ).select(merge.EFFECT_COL)
    assert (
        re.findall(r"ReadSchema: (\S+)", physical_plan(effects_df))
        == ["struct<orderid:string>"] * 2
    )


def test_rollup_reads_only_grouping_and_measure_columns(spark, small_tables):
    plan = physical_plan(
        trips.RIDES_PER_MONTH.of(load(spark, small_tables, "taxi_trips"))
    )
    assert "ReadSchema: struct<total_amount:double,year:string,month:string>" in plan


@pytest.mark.parametrize(
    ("job", "column"),
    [(trips.table_scan_pruned, "year"), (history.snapshot_as_of, "commit_no")],
)
def test_filters_prune_partitions(spark, odd_tables, job, column):
    assert re.search(
        rf"PartitionFilters: \[[^\]]*{column}", physical_plan(job(spark, odd_tables))
    )
