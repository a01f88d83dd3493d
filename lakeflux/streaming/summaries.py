"""Incrementally maintain a rollup table from a stream."""

from pyspark.sql import DataFrame

from lakeflux.operators.merge import upsert
from lakeflux.operators.rollup import Rollup
from lakeflux.streaming.runner import run_available
from lakeflux.tables.parquet import ParquetTable
from lakeflux.workspace import Workspace


def maintain_rollup(
    stream: DataFrame,
    rollup: Rollup,
    summary: ParquetTable,
    checkpoint_location: str,
    state_partitions: int | None = None,
) -> None:
    """Add a stream's available rows to the running totals and upsert the changed groups into `summary`.

    There is no watermark, so late rows are never dropped. The state store has one row per group and only receives
    partial aggregates, so size `state_partitions` by the number of groups rather than the input volume. It
    defaults to one partition per core.
    """

    def upsert_totals(updates_df: DataFrame, batch_id: int) -> None:
        with Workspace(summary.spark, f"totals_{batch_id}") as workspace:
            totals_df = workspace.materialize(updates_df)
            summary.rewrite(
                upsert(summary.read(), totals_df, rollup.group_by)
                if summary.exists()
                else totals_df
            )

    settings = {
        "spark.sql.shuffle.partitions": state_partitions
        or summary.spark.sparkContext.defaultParallelism
    }
    run_available(
        rollup.of(stream), upsert_totals, checkpoint_location, "update", settings
    )
