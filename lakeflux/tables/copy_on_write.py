"""Copy-on-write keyed table whose data files always contain exactly the current snapshot."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.errors import TableConflictError
from lakeflux.functions.columns import (
    ARRIVAL_COL,
    FILE_COL,
    ROW_INDEX_COL,
    WINNER_NUMBER_COL,
    any_null,
    quote,
)
from lakeflux.operators import merge
from lakeflux.operators.bitmaps import prefilter_by_keys
from lakeflux.operators.schema import conform, merge_types
from lakeflux.tables.keyed import KeyedTable, DeduplicatedBatch
from lakeflux.tables.parquet import ParquetTable, count_by_file
from lakeflux.tables.partitions import repartition_for_write
from lakeflux.tables.rewrites import delete_matching, read_files_excluding_rows
from lakeflux.tables.spec import KeyScope, TableSpec, WriteStats

# Callback (incoming, existing) -> revised incoming rows. `existing` is a superset of the rows being replaced.
Revision = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class _UpsertPlan:
    """The expected write statistics of an upsert and the data files it must rewrite.

    For a large batch, `places` holds the file and row index of each matched existing row, along with the
    sequence number of the matching incoming row and its upsert effect.
    """

    stats: WriteStats = WriteStats()
    files: frozenset[str] = frozenset()
    places: DataFrame | None = None


class CopyOnWriteTable(KeyedTable):
    """A keyed table that merges on every write.

    A write first scans only the key columns to find the files containing rows to replace. Only those files
    are rewritten, once each, and a batch of new keys is simply appended. Retained rows are not shuffled: they
    are filtered using broadcast keys for a small batch, or a bitmap of replaced rows for a large one.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec):
        files = ParquetTable(
            spark,
            spec.location,
            spec.partition_by,
            name=spec.name,
            compression=spec.compression,
        )
        super().__init__(spark, spec, files)

    def read(self) -> DataFrame:
        return self.files.read()

    def start_from(self, df: DataFrame) -> None:
        """Create the table from a possibly empty DataFrame. Keys must be non-null and unique; this is not validated."""
        if self.files.exists():
            raise TableConflictError(
                f"The table at {self.spec.location} has already been written."
            )
        self.files.append(df)

    def upsert(
        self,
        batch: DataFrame,
        batch_id: str | None = None,
        *,
        skip_unchanged: bool = False,
        revise: Revision | None = None,
    ) -> WriteStats:
        """Upsert a batch.

        Args:
            skip_unchanged: compare full rows first and skip the write if nothing has changed.
            revise: callback that carries values over from the rows being replaced.
        """
        with self._winners(batch, batch_id) as deduped:
            plan = self._match(deduped, self.spec.match_order, skip_unchanged)
            if plan.stats.wrote:
                self.files.replace_files(
                    plan.files, self._merged(deduped, plan, revise)
                )
            elif plan.stats.unchanged:
                # This may be a retry of a write that failed before syncing the catalog.
                self.sync_catalog()
            return plan.stats

    def stage_upsert(self, batch: DataFrame, batch_id: str | None = None) -> WriteStats:
        """Stage an upsert without replacing existing files. Call `files.publish` to complete it."""
        with self._winners(batch, batch_id) as deduped:
            plan = self._match(deduped, self.spec.match_order)
            if plan.stats.wrote:
                self.files.stage(plan.files, self._merged(deduped, plan))
            return plan.stats

    def insert_if_absent(
        self, batch: DataFrame, batch_id: str | None = None
    ) -> WriteStats:
        with self._winners(batch, batch_id, lowest=True) as deduped:
            plan = self._match(deduped)
            stats, inserts_df = plan.stats, deduped.rows
            if stats.updated and plan.places is not None:
                inserts_df = deduped.without(plan.places)
            elif stats.updated:
                inserts_df = merge.filter_new_keys(
                    inserts_df, self._rivals(deduped), self.spec.identity
                )
            if stats.inserted:
                self.files.append(inserts_df)
            elif stats.updated:
                self.sync_catalog()
            return WriteStats(
                inserted=stats.inserted,
                ignored=stats.updated,
                rejected=deduped.rejected,
            )

    def append(self, batch: DataFrame, batch_id: str | None = None) -> WriteStats:
        has_null_key = any_null(self.spec.keys)
        total_count, rejected_count = batch.agg(
            F.count("*"), F.count_if(has_null_key)
        ).first()
        if rejected_count:
            self._reject(batch.filter(has_null_key), batch_id)
        if total_count > rejected_count:
            self.files.append(batch.filter(~has_null_key).drop(ARRIVAL_COL))
        return WriteStats(
            inserted=total_count - rejected_count, rejected=rejected_count
        )

    def delete(self, batch: DataFrame, batch_id: str | None = None) -> WriteStats:
        return WriteStats(
            deleted=delete_matching(self.files, batch, self._delete_columns(batch))
        )

    def overwrite_partitions(
        self, batch: DataFrame, batch_id: str | None = None
    ) -> WriteStats:
        with self._winners(batch, batch_id) as deduped:
            if deduped.count:
                replaced_files, plan = (
                    set(self.files.data_files(deduped.partitions)),
                    _UpsertPlan(),
                )
                if self.spec.key_scope is KeyScope.GLOBAL and self.spec.partition_by:
                    # A globally unique key must also be removed from any other partition that contains it.
                    plan = self._match(deduped)
                other_partitions_plan = replace(plan, files=plan.files - replaced_files)
                self.files.replace_files(
                    replaced_files | other_partitions_plan.files,
                    self._merged(deduped, other_partitions_plan),
                )
            return WriteStats(inserted=deduped.count, rejected=deduped.rejected)

    def overwrite_table(
        self, batch: DataFrame, batch_id: str | None = None
    ) -> WriteStats:
        valid_df, rejected_count = self.screen(self._conform(batch), batch_id)
        deduped_df = merge.precombine(
            valid_df, self.spec.identity, self._batch_order(valid_df)
        ).drop(ARRIVAL_COL)
        return WriteStats(
            inserted=self.files.rewrite(deduped_df), rejected=rejected_count
        )

    def _rivals(self, deduped: DeduplicatedBatch) -> DataFrame:
        """Return the existing rows that could match an incoming key, with their file locations."""
        existing_df = self.files.located(
            None if self.spec.key_scope is KeyScope.GLOBAL else deduped.partitions
        )
        return conform(
            existing_df, merge_types(existing_df.schema, deduped.rows.schema)
        )

    def _match(
        self,
        deduped: DeduplicatedBatch,
        order_by: Sequence[str] = (),
        compare_rows: bool = False,
    ) -> _UpsertPlan:
        """Plan an upsert by matching the batch against existing rows and collecting the files to rewrite."""
        effect_counts = Counter()
        files = set()
        locations_df = None
        if deduped.count and self.files.exists():
            candidates_df = self._rivals(deduped)
            keys = self.spec.identity
            compare_columns = deduped.rows.columns if compare_rows else ()
            if self._are_few(deduped):
                matches_df = merge.classify_upsert_effects(
                    candidates_df, deduped.rows, keys, order_by, compare_columns
                )
            else:
                prefiltered_df = prefilter_by_keys(
                    candidates_df, deduped.rows, keys, deduped.count
                )
                effects_df = merge.classify_upsert_effects(
                    prefiltered_df,
                    deduped.numbered.hint("merge"),
                    keys,
                    order_by,
                    compare_columns,
                    [WINNER_NUMBER_COL],
                )
                matches_df = locations_df = deduped.scratch.materialize(
                    effects_df.select(
                        FILE_COL, ROW_INDEX_COL, WINNER_NUMBER_COL, merge.EFFECT_COL
                    )
                )
            for (file, effect), count in count_by_file(
                matches_df, merge.EFFECT_COL
            ).items():
                effect_counts[effect] += count
                if effect != merge.STALE:
                    files.add(file)
        stats = WriteStats(
            inserted=deduped.count - effect_counts.total(),
            updated=effect_counts[merge.UPDATED],
            unchanged=effect_counts[merge.UNCHANGED],
            ignored=effect_counts[merge.STALE],
            rejected=deduped.rejected,
        )
        return _UpsertPlan(stats, frozenset(files), locations_df)

    def _merged(
        self,
        deduped: DeduplicatedBatch,
        plan: _UpsertPlan,
        revise: Revision | None = None,
    ) -> DataFrame:
        """Return the replacement data for the plan's files: their retained rows plus the accepted incoming rows."""
        spec = self.spec
        incoming_df = deduped.rows
        files = plan.files
        existing_df = (
            conform(self.files.read_files(files), incoming_df.schema)
            if files
            else incoming_df.limit(0)
        )
        keys_df = incoming_df.select(
            *map(quote, dict.fromkeys([*spec.identity, *spec.match_order]))
        )
        if plan.places is not None:
            is_stale = F.col(merge.EFFECT_COL) == merge.STALE
            retained_df = conform(
                read_files_excluding_rows(
                    self.files, files, plan.places.filter(~is_stale)
                ),
                incoming_df.schema,
            )
            if plan.stats.ignored:
                incoming_df = deduped.without(plan.places.filter(is_stale))
        elif plan.stats.ignored:
            retained_df = merge.filter_newer_rows(
                existing_df, keys_df, spec.identity, spec.order_by, wins_ties=False
            )
            matched_df = merge.semi_join(self._rivals(deduped), keys_df, spec.identity)
            incoming_df = merge.filter_newer_rows(
                incoming_df, matched_df, spec.identity, spec.order_by, wins_ties=True
            )
        else:
            retained_df = merge.anti_join(existing_df, keys_df, spec.identity)
        if revise:
            incoming_df = revise(incoming_df, existing_df)
        repartitioned_df = repartition_for_write(
            incoming_df, spec.partition_by, deduped.partitions
        )
        return retained_df.unionByName(repartitioned_df)
