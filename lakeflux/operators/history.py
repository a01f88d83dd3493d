"""Snapshot resolution and cleanup for history tables, which hold one version or tombstone per key and commit.

A key has at most one version per commit, regardless of how often it occurred in the feed, so window and
group sizes are bounded by the number of commits rather than by data volume.

Without `order_by`, a key's current version is the one from the latest commit. With it, the current version is
the highest-ranked one since the key's latest tombstone, with ties broken in favour of the later commit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeflux.functions.columns import to_struct, quote, quote_identifiers
from lakeflux.operators.merge import (
    to_comparable_struct,
    precombine,
    semi_join,
    anti_join,
)

COMMIT_COL = "commit_no"
TOMBSTONE_COL = "tombstone"
VERSION_COL = "version_no"
UNUSED_FROM_COL = "_unused_from"


def deduplicate_per_commit(
    changes: DataFrame,
    deletes: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Deduplicate changes and deletes to one version per key and `commit_no`. Deletes take precedence."""
    versions = changes.withColumn(TOMBSTONE_COL, F.lit(False))
    if deletes is not None:
        tombstones = deletes.select(
            *map(quote, keys), COMMIT_COL, F.lit(True).alias(TOMBSTONE_COL)
        )
        versions = versions.unionByName(tombstones, allowMissingColumns=True)
    return precombine(versions, [*keys, COMMIT_COL], [TOMBSTONE_COL, *order_by])


def _precedence_sql(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Return a SQL sort expression that is highest for a key's current version."""
    if not order_by:
        return COMMIT_COL
    running_delete_count = f"count_if({TOMBSTONE_COL}) OVER (PARTITION BY {quote_identifiers(keys)} ORDER BY {COMMIT_COL})"
    return f"struct({running_delete_count}, NOT {TOMBSTONE_COL}, {quote_identifiers(order_by)}, {COMMIT_COL})"


def _with_precedence(
    history: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return history.withColumn("_precedence", F.expr(_precedence_sql(keys, order_by)))


def rank_versions(
    history: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Add `version_no`, ranking each key's versions by precedence, starting at 1 for the current version."""
    precedence_window = Window.partitionBy(*map(quote, keys)).orderBy(
        F.desc("_precedence")
    )
    ranked = _with_precedence(history, keys, order_by).withColumn(
        VERSION_COL, F.row_number().over(precedence_window)
    )
    return ranked.drop("_precedence")


def resolve_snapshot(
    history: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the current row for each non-deleted key, with the `commit_no` that wrote it."""
    latest = rank_versions(history, keys, order_by).filter(F.col(VERSION_COL) == 1)
    return latest.filter(~F.col(TOMBSTONE_COL)).drop(VERSION_COL, TOMBSTONE_COL)


def resolve_snapshot_from_base(
    base: DataFrame,
    deltas: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Resolve a snapshot from `base`, the oldest commits, and the later `deltas`. Keys must be unique in `base`.

    Only keys present in `deltas` are resolved. The base is just joined against those keys, so it is neither
    sorted nor shuffled as long as they are small enough for Spark to broadcast.
    """
    unchanged = anti_join(base.filter(~F.col(TOMBSTONE_COL)), deltas, keys).drop(
        TOMBSTONE_COL
    )
    candidates = (
        deltas.unionByName(semi_join(base, deltas, keys)) if order_by else deltas
    )
    return unchanged.unionByName(resolve_snapshot(candidates, keys, order_by))


def build_snapshot_sql(
    history_table: str, base_end: int, keys: Sequence[str], order_by: Sequence[str] = ()
) -> str:
    """Return view SQL equivalent to `resolve_snapshot_from_base`, for a base that ends at commit `base_end`."""
    join_clause = "JOIN later ON " + " AND ".join(
        f"base.{quote(key)} <=> later.{quote(key)}" for key in keys
    )
    candidates_sql = (
        f"(TABLE later UNION ALL SELECT * FROM base SEMI {join_clause})"
        if order_by
        else "later"
    )
    return f"""
        WITH base AS (SELECT * FROM {history_table} WHERE {COMMIT_COL} <= {base_end}),
             later AS (SELECT * FROM {history_table} WHERE {COMMIT_COL} > {base_end})
        SELECT * EXCEPT ({TOMBSTONE_COL}) FROM base ANTI {join_clause} WHERE NOT {TOMBSTONE_COL}
        UNION ALL
        SELECT * EXCEPT (_precedence, {VERSION_COL}, {TOMBSTONE_COL})
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {quote_identifiers(keys)} ORDER BY _precedence DESC) AS {VERSION_COL}
            FROM (SELECT *, {_precedence_sql(keys, order_by)} AS _precedence FROM {candidates_sql})
        )
        WHERE {VERSION_COL} = 1 AND NOT {TOMBSTONE_COL}
    """


def _with_version_expiry(
    history: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `version_no` and `_unused_from`, the commit from which snapshots no longer need the version."""
    higher_ranked_window = (
        Window.partitionBy(*map(quote, keys))
        .orderBy(VERSION_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unused_from = F.coalesce(F.min(COMMIT_COL).over(higher_ranked_window), COMMIT_COL)
    return rank_versions(history, keys, order_by).withColumn(
        UNUSED_FROM_COL, unused_from
    )


def beyond_latest_versions(
    history: DataFrame, keys: Sequence[str], keep: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the versions that expire when only the latest `keep` versions of each key are retained."""
    return _with_version_expiry(history, keys, order_by).filter(
        F.col(VERSION_COL) > keep
    )


def superseded_before(
    history: DataFrame,
    keys: Sequence[str],
    commit_no: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the versions that expire when commits before `commit_no` retain only current rows."""
    is_obsolete = (F.col(VERSION_COL) > 1) | F.col(TOMBSTONE_COL)
    return _with_version_expiry(history, keys, order_by).filter(
        (F.col(COMMIT_COL) < commit_no) & is_obsolete
    )


def compute_net_changes(
    history: DataFrame,
    keys: Sequence[str],
    since_commit: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Compare each key's state as of `since_commit` with its latest state.

    Returns the keys, `change_type` ('insert', 'update' or 'delete') and the structs `old` and `new`, which
    are null where the key is absent. Keys with no net change are omitted.
    """
    excluded_cols = {name.lower() for name in (*keys, COMMIT_COL, TOMBSTONE_COL)}
    value_cols = [name for name in history.columns if name.lower() not in excluded_cols]
    state = F.when(~F.col(TOMBSTONE_COL), to_struct(value_cols))
    precedence = F.col("_precedence")
    states = (
        _with_precedence(history, keys, order_by)
        .groupBy(*map(quote, keys))
        .agg(
            F.max_by(
                state, F.when(F.col(COMMIT_COL) <= since_commit, precedence)
            ).alias("old"),
            F.max_by(state, precedence).alias("new"),
        )
    )
    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    changed = states.filter(
        to_comparable_struct(states, ["old"]) != to_comparable_struct(states, ["new"])
    )
    return changed.select(
        *map(quote, keys), change_type.alias("change_type"), "old", "new"
    )
