"""Maintain a table of validity periods per key (SCD Type 2), handling late-arriving and corrected versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.functions.columns import any_null, quote
from lakeflux.operators.bitmaps import prefilter_by_keys
from lakeflux.operators.merge import precombine, semi_join
from lakeflux.operators.periods import periods
from lakeflux.operators.skew import is_hot_key
from lakeflux.tables.batch_log import BatchLog
from lakeflux.tables.parquet import ParquetTable
from lakeflux.tables.rewrites import replace_matching
from lakeflux.workspace import Workspace


class Timeline:
    """Maintains the `periods` table: the result of `operators.periods` over all versions received so far.

    The versions are stored too: one that changed nothing on arrival may start a period once a late-arriving
    version precedes it. Among versions with the same key and timestamp, the greatest by `order_by` is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        time_col: str,
        fields: Sequence[str],
        order_by: Sequence[str] = (),
    ):
        self.periods = ParquetTable(spark, f"{location}/periods")
        self._versions = BatchLog(spark, f"{location}/versions")
        self._keys = keys
        self._time = time_col
        self._fields = fields
        self._order_by = order_by

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        """Ingest versions and rebuild the periods of the affected keys only. Keys and timestamps must be non-null.

        Updates are idempotent: a failed or repeated update can safely be rerun with the same `batch_id`.
        """
        dedup_keys = [*self._keys, self._time]
        columns = map(
            quote, dict.fromkeys([*dedup_keys, *self._fields, *self._order_by])
        )
        row_count = self._versions.put(
            precombine(batch_df.select(*columns), dedup_keys, self._order_by), batch_id
        )
        if not row_count:
            return
        regular_df, hot_df = (
            periods(
                precombine(versions_df, dedup_keys, self._order_by),
                self._keys,
                self._time,
                self._fields,
            )
            for versions_df in self._touched(batch_id, row_count)
        )
        with Workspace(self.periods.spark, "periods") as workspace:
            replace_matching(
                self.periods,
                workspace.materialize(regular_df.union(hot_df)),
                self._keys,
            )

    def _touched(self, batch_id: str, row_count: int) -> tuple[DataFrame, DataFrame]:
        """Return all versions of the keys in a logged batch of `row_count` rows, split into regular and hot keys.

        Regular-key rows are partitioned by key, so one shuffle serves the join and all downstream steps. Hot-key
        rows are not shuffled here, so that `periods` can distribute them by hour.
        """
        history = self._versions.table
        keys_df = history.read([(batch_id,)]).select(*map(quote, self._keys))
        candidates_df = prefilter_by_keys(
            history.read(), keys_df, self._keys, row_count
        )
        # Only a plain equi-join propagates its partitioning downstream, and it would drop null keys.
        is_hot_or_null = is_hot_key(candidates_df, self._keys) | any_null(self._keys)
        return (
            candidates_df.filter(~is_hot_or_null).join(
                keys_df.filter(~is_hot_or_null).distinct().hint("merge"),
                list(self._keys),
                "left_semi",
            ),
            semi_join(
                history.read().filter(is_hot_or_null),
                F.broadcast(keys_df.filter(is_hot_or_null).distinct()),
                self._keys,
            ),
        )
