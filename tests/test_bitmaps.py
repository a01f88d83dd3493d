import pytest

from lakeflux.operators import bitmaps
from tests.helpers import sort_rows, collect_sorted


@pytest.mark.parametrize("blocks", [1, 100], ids=["shuffled", "broadcast"])
def test_excludes_exactly_the_given_sequence_numbers_per_group(
    spark, monkeypatch, blocks
):
    monkeypatch.setattr(bitmaps, "_BLOCKS_PER_BROADCAST", blocks)
    df = spark.range(70_000).selectExpr("explode(array(97, 101)) AS step", "id")
    remaining_df = bitmaps.exclude_sequence_numbers(
        df, df.filter("id % step != 0"), "id", ["step"]
    )
    assert collect_sorted(remaining_df) == sort_rows(
        (step, number) for step in (97, 101) for number in range(0, 70_000, step)
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id", "nullif(string(id), '0') AS `a.key`")
    candidate_ids = {
        row.id
        for row in bitmaps.prefilter_by_keys(
            df, df.filter("id < 3000"), ["a.key"], 3000
        ).collect()
    }
    assert candidate_ids >= set(range(3000))
    assert len(candidate_ids) < 5000


@pytest.mark.parametrize("count", [0, 300])
def test_split_by_keys_preserves_rows_and_has_no_false_negatives(spark, count):
    df = spark.range(5000).selectExpr("id", "nullif(string(id div 2), '0') AS `a.key`")
    candidates_df, unmatched_df = bitmaps.split_by_keys(
        df, df.filter(f"id < {count}"), ["a.key"], count
    )
    assert collect_sorted(candidates_df.union(unmatched_df)) == collect_sorted(df)
    assert unmatched_df.filter(f"id < {count}").isEmpty()
