"""Labelling rows with the first data quality check they fail."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflux.functions.columns import quote

DUPLICATE = "repeated"


def first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check whose failure condition is true, or null if all pass."""
    return F.coalesce(
        *[F.when(failed, name) for name, failed in checks.items()],
        F.lit(None).cast("string")
    )


def classify_rows(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return the distinct rows with a `fault` (null if valid) and `copies`, the number of input rows represented.

    Each distinct row is validated once. Its duplicates are collapsed into a single row with the fault
    'repeated', so the cost of validation does not grow with the number of duplicates.
    """
    cols = [quote(name) for name in df.columns]
    row_counts = df.groupBy(cols).agg(F.count("*").alias("_rows"))
    check_results = F.array(
        F.struct(
            first_failed_check(checks).alias("fault"),
            F.lit(1).cast("bigint").alias("copies"),
        ),
        F.struct(F.lit(DUPLICATE).alias("fault"), (F.col("_rows") - 1).alias("copies")),
    )
    return row_counts.select(*cols, F.inline(check_results)).filter(F.col("copies") > 0)
