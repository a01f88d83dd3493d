"""Row numbering within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeflux.workspace import Workspace


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered as `row_no`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, 1,000 by default, Spark applies the
    limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("row_no", row_number).filter(F.col("row_no") <= n)


def add_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    workspace: Workspace,
) -> DataFrame:
    """Add a bigint `row_number` within each group, without shuffling an entire group to one task.

    Rows are range-partitioned, then sorted and numbered within each partition. An offset table with one row
    per partition and group supplies the number of preceding rows. The partitions are materialised in
    `workspace` because range boundaries are sampled and must stay fixed. `group_by` columns must be non-null.
    """
    partitioned = workspace.materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_row_count = F.sum("_rows").over(
        Window.partitionBy(*group_by).orderBy("_slice")
    ) - F.col("_rows")
    offsets = workspace.materialize(
        partitioned.groupBy("_slice", *group_by)
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first"))
        .select(
            "_slice",
            *group_by,
            (preceding_row_count + 1 - F.col("_first")).alias("_offset")
        )
    )
    return partitioned.join(offsets, ["_slice", *group_by]).select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias(output_col)
    )
