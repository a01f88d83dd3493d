"""Key-based operations: batch deduplication, joins, upserts and change classification.

Keys are compared with exact, null-safe equality, so a partition column can be part of a key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from lakeflux.functions.columns import column, to_struct, quote

EFFECT_COL = "_effect"
UPDATED = "updated"
UNCHANGED = "unchanged"
STALE = "stale"


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _unorderable_columns(df: DataFrame) -> set[str]:
    return {field.name for field in df.schema if not _is_orderable(field.dataType)}


def to_comparable_struct(df: DataFrame, names: Sequence[str]) -> Column:
    """Return columns as a comparable struct, serialising maps and variants to JSON strings."""
    unorderable_cols = _unorderable_columns(df)
    return F.struct(
        *[
            F.to_json(column(name)) if name in unorderable_cols else column(name)
            for name in names
        ]
    )


def precombine(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    lowest: bool = False,
) -> DataFrame:
    """Deduplicate to one complete row per key: the highest by `order_by`, or the lowest if `lowest` is set.

    Nulls rank lowest. The remaining columns break ties, so the result never depends on partitioning.
    This is an aggregation, so each task shuffles only one row per key, even for hot keys.
    """
    cols_by_lower_name = {name.lower(): name for name in [*order_by, *df.columns]}
    sort_cols = [
        name
        for lower_name, name in cols_by_lower_name.items()
        if lower_name not in map(str.lower, keys)
    ]
    if not sort_cols:
        return df.distinct()
    if _unorderable_columns(df):
        selected_row = (F.min_by if lowest else F.max_by)(
            to_struct(sort_cols), to_comparable_struct(df, sort_cols)
        )
    else:
        selected_row = (F.min if lowest else F.max)(to_struct(sort_cols))
    key_cols = [quote(key) for key in keys]
    deduplicated = df.groupBy(key_cols).agg(selected_row.alias("_winner"))
    return deduplicated.selectExpr(*key_cols, "_winner.*").selectExpr(
        *map(quote, df.columns)
    )


def _project_join_side(
    df: DataFrame, keys: Sequence[str], extra_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Project the right side of a join to its keys and `extra_cols`, aliased to avoid name collisions."""
    aliased_keys = [
        F.expr(f"{quote(key)} AS _key_{index}") for index, key in enumerate(keys)
    ]
    return df.select(
        *aliased_keys,
        *[value.alias(name) for name, value in (extra_cols or {}).items()],
    )


def _key_join_condition(keys: Sequence[str]) -> Column:
    return F.expr(
        " AND ".join(f"{quote(key)} <=> _key_{index}" for index, key in enumerate(keys))
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`."""
    return left.join(
        _project_join_side(right, keys), _key_join_condition(keys), "left_semi"
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not exist in `right`."""
    return left.join(
        _project_join_side(right, keys), _key_join_condition(keys), "left_anti"
    )


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on `keys`, adding the non-key columns of `right`, which are null for unmatched rows."""
    extra_cols = {name: column(name) for name in right.columns if name not in keys}
    joined = left.join(
        _project_join_side(right, keys, extra_cols), _key_join_condition(keys), "left"
    )
    return joined.select(*map(quote, [*left.columns, *extra_cols]))


def flag_matching_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column to `left` indicating whether each row's key exists in `right`."""
    right_keys = (
        right.select(*map(quote, keys)).distinct().withColumn(flag_col, F.lit(True))
    )
    return left_join(left, right_keys, keys).fillna({flag_col: False})


def count_partition_moves(
    updates: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    partition_by: Sequence[str],
    counter_col: str,
) -> DataFrame:
    """Copy `counter_col` from the matching target row to each update, incrementing it if the partition changes."""
    matched = semi_join(target, updates, keys)
    previous = _project_join_side(
        matched,
        keys,
        {"_place": to_struct(partition_by), "_moves": column(counter_col)},
    )
    increment = F.when(F.col("_place") != to_struct(partition_by), 1).otherwise(0)
    joined = updates.join(previous, _key_join_condition(keys), "left")
    counted = joined.withColumn(counter_col, F.coalesce("_moves", F.lit(0)) + increment)
    return counted.select(*map(quote, dict.fromkeys([*updates.columns, counter_col])))


def filter_new_keys(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in `target`, which is filtered to the batch's keys before the join."""
    return anti_join(batch, semi_join(target, batch, keys), keys)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `target`, replacing matched rows in full and inserting the rest.

    The target is joined only against the update keys, so it is not shuffled when those are small enough
    for Spark to broadcast.
    """
    return anti_join(target, updates, keys).unionByName(
        updates, allowMissingColumns=True
    )


def filter_newer_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    wins_ties: bool,
) -> DataFrame:
    """Return the rows of `left` that rank above the matching row of `right` by `order_by`, or have no match."""
    left_order = to_struct(order_by)
    right_order = F.col("_order")
    is_stale = left_order < right_order if wins_ties else left_order <= right_order
    return left.join(
        _project_join_side(right, keys, {"_order": to_struct(order_by)}),
        _key_join_condition(keys) & is_stale,
        "left_anti",
    )


def classify_upsert_effects(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    compare: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the target rows that match an update, each with the `_effect` that an upsert would have.

    The effect is 'stale' if the update ranks lower by `order_by`, 'unchanged' if all `compare` columns are
    equal, and 'updated' otherwise. `passthrough_cols`, which exist only in `updates`, are also included.
    """
    effect = F.lit(UPDATED)
    extra_cols = {name: column(name) for name in passthrough_cols}
    if compare:
        extra_cols["_values"] = to_comparable_struct(updates, compare)
        effect = F.when(
            F.col("_values") == to_comparable_struct(target, compare), UNCHANGED
        ).otherwise(effect)
    if order_by:
        extra_cols["_order"] = to_struct(order_by)
        effect = F.when(F.col("_order") < to_struct(order_by), STALE).otherwise(effect)
    matched = target.join(
        _project_join_side(updates, keys, extra_cols), _key_join_condition(keys)
    )
    return matched.select(
        *map(quote, [*target.columns, *passthrough_cols]), effect.alias(EFFECT_COL)
    )


def find_cross_partition_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in multiple partitions, with a `copies` count and a `newest` flag.

    Keys in `df` must be unique within each partition, which bounds the size of each window.
    """
    key_window = Window.partitionBy(*map(quote, keys))
    return df.withColumns(
        {
            "copies": F.count("*").over(key_window).cast("int"),
            "newest": F.row_number().over(
                key_window.orderBy(to_struct(order_by).desc())
            )
            == 1,
        }
    ).filter(F.col("copies") > 1)
