"""Load one batch of JSON lines into a keyed table. Shared by batch and streaming ingestion."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.errors import BadLineError
from lakeflux.functions.columns import ARRIVAL_COL
from lakeflux.jobs.config import IngestConfig
from lakeflux.operators.frames import cached
from lakeflux.operators.transform import sql_transform
from lakeflux.tables.batch_log import BatchLog
from lakeflux.tables.factory import open_table
from lakeflux.tables.spec import WriteMethod, WriteStats


@dataclass(frozen=True)
class LoadReport:
    """Record count, skipped non-blank line count and write statistics for a batch."""

    records: int = 0
    skipped_lines: int = 0
    written: WriteStats = WriteStats()


class BatchLoader:
    """Validates, parses, transforms and writes lines according to an `IngestConfig`."""

    def __init__(self, spark: SparkSession, config: IngestConfig):
        self.config = config
        self.table = open_table(spark, config.table)
        self.quarantine = (
            BatchLog(spark, config.quarantine_location)
            if config.quarantine_location
            else None
        )

    def load(
        self,
        lines_df: DataFrame,
        batch_id: str,
        constant_columns: Mapping[str, object] | None = None,
    ) -> LoadReport:
        """Load a batch, adding `constant_columns` to each row. A batch with no records leaves the table unchanged."""
        feed = self.config.feed
        with cached(feed.check_for_loading(lines_df)) as checked_df:
            batch_stats = feed.census(checked_df)
            # With a transform, the table schema does not describe the feed schema.
            table_schema = (
                None if self.config.transform_sql else self.table.files.schema
            )
            schema = feed.schema(batch_stats.inferred, table_schema)
            bad_lines_df = feed.bad_lines(checked_df, schema, batch_stats)
            if bad_lines_df is not None:
                self._set_aside(bad_lines_df, batch_id)
            if not batch_stats.records:
                return LoadReport(skipped_lines=batch_stats.skipped_lines)
            write_stats = self._write(
                self._prepare(
                    feed.records(checked_df, schema, batch_stats),
                    constant_columns or {},
                ),
                batch_id,
            )
        return LoadReport(batch_stats.records, batch_stats.skipped_lines, write_stats)

    def _set_aside(self, bad_lines_df: DataFrame, batch_id: str) -> None:
        if self.quarantine is None:
            example = bad_lines_df.first()
            raise BadLineError(
                f"{example.object_key} has a line that cannot be loaded: {example.reason}."
            )
        self.quarantine.put(bad_lines_df.hint("rebalance"), batch_id)

    def _prepare(
        self, df: DataFrame, constant_columns: Mapping[str, object]
    ) -> DataFrame:
        if self.config.transform_sql:
            self.table.register()
            df = sql_transform(df, self.config.transform_sql)
        df = df.withColumns(
            {name: F.lit(value) for name, value in constant_columns.items()}
        )
        if self.config.preview_rows:
            df.drop(ARRIVAL_COL).printSchema()
            df.drop(ARRIVAL_COL).show(self.config.preview_rows, truncate=False)
        return df

    def _write(self, batch_df: DataFrame, batch_id: str) -> WriteStats:
        # A transform may filter out every row. Only a full overwrite would then change the table.
        if self.config.method is WriteMethod.OVERWRITE_TABLE and batch_df.isEmpty():
            return WriteStats()
        write_stats = self.table.write(batch_df, self.config.method, batch_id)
        if write_stats.wrote and self.config.keep_versions is not None:
            self.table.retain_versions(self.config.keep_versions)
        if write_stats.wrote and self.config.keep_commits is not None:
            self.table.retain_commits(self.config.keep_commits)
        return write_stats
