"""Single-pass approximate aggregations with fixed memory per group. Only sketches are shuffled, not rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflux.functions.columns import column, is_finite, quote

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
_MERGE_GROUPS = 64


def estimated_distinct(col: Column) -> Column:
    """Estimate the distinct non-null count. Values are hashed first because the HLL sketch ignores empty strings."""
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.when(col.isNotNull(), F.xxhash64(col)), _HLL_BITS)
    )


def quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    relative_error: float = 0.0002,
) -> DataFrame:
    """Return each group's count of finite values (`measured_rows`) and one column per named quantile.

    Each quantile is an input value whose rank error is at most `relative_error` times that count.
    """
    finite_value = F.when(is_finite(column(value_col)), column(value_col))
    group_cols = [quote(name) for name in group_by]
    estimates_df = df.groupBy(group_cols).agg(
        F.count(finite_value).alias("measured_rows"),
        F.percentile_approx(
            finite_value, list(probabilities.values()), math.ceil(1 / relative_error)
        ).alias("_found"),
    )
    quantile_cols = [
        F.col("_found")[i].alias(name) for i, name in enumerate(probabilities)
    ]
    return estimates_df.select(*group_cols, "measured_rows", *quantile_cols)


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values in each column, including null, that occur in at least `min_share` of the rows.

    Returns `field_name`, `field_value` and `estimated_rows`. The count error is under `0.1 * min_share` of
    the rows, so no frequent value is missed and no value with a frequency below `0.8 * min_share` is reported.
    """
    max_items_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(2 / min_share)
    unpivoted_df = df.unpivot(
        [], [quote(name) for name in columns], "field_name", "field_value"
    )
    # Merge in two stages so that no single task receives every partial sketch.
    partial_df = (
        unpivoted_df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field_name", "_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(field_value, {max_items_tracked})").alias(
                "_sketch"
            ),
            F.count("*").alias("_rows"),
        )
    )
    merged_df = partial_df.groupBy("field_name").agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_items_tracked}), {top_k})"
        ).alias("_top"),
        F.sum("_rows").alias("_rows"),
    )
    candidates_df = merged_df.select(
        "field_name", "_rows", F.inline("_top").alias("field_value", "estimated_rows")
    )
    return candidates_df.filter(
        F.col("estimated_rows") >= F.col("_rows") * (0.9 * min_share)
    ).drop("_rows")
