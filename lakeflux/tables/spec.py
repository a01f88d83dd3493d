"""Configuration and write statistics for keyed tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from lakeflux.functions.columns import parse_column_names


class TableType(StrEnum):
    """Whether changes are merged at write time, or appended and merged at read time."""

    COPY_ON_WRITE = "copy_on_write"
    MERGE_ON_READ = "merge_on_read"


class KeyScope(StrEnum):
    """The scope of key uniqueness. With global scope, a row moves when its partition value changes."""

    PARTITION = "partition"
    GLOBAL = "global"


class OnMatch(StrEnum):
    """Whether an incoming row always replaces the existing row, or only if it ranks at least as high."""

    REPLACE = "replace"
    ORDERED = "ordered"


class WriteMethod(StrEnum):
    UPSERT = "upsert"
    INSERT_IF_ABSENT = "insert_if_absent"
    APPEND = "append"
    DELETE = "delete"
    OVERWRITE_PARTITIONS = "overwrite_partitions"
    OVERWRITE_TABLE = "overwrite_table"


@dataclass(frozen=True)
class TableSpec:
    """The location and merge configuration of a keyed table.

    Attributes:
        keys: the record key.
        order_by: ordering columns for deduplication; the highest-ranked row per key is kept. Nulls rank lowest.
        tie_break: breaks `order_by` ties within a batch; never used to compare against existing rows.
        name: `database.table` to keep registered in the catalog, or None.
        rejects_location: quarantine location for rows with a null key. If unset, such rows fail the batch.
    """

    location: str
    keys: Sequence[str]
    order_by: Sequence[str] = ()
    tie_break: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    table_type: TableType = TableType.COPY_ON_WRITE
    key_scope: KeyScope = KeyScope.PARTITION
    on_match: OnMatch = OnMatch.REPLACE
    compression: str = "snappy"
    name: str | None = None
    rejects_location: str | None = None

    def __post_init__(self) -> None:
        for field in ("keys", "order_by", "tie_break", "partition_by"):
            object.__setattr__(self, field, parse_column_names(getattr(self, field)))
        for field, enum_cls in (
            ("table_type", TableType),
            ("key_scope", KeyScope),
            ("on_match", OnMatch),
        ):
            object.__setattr__(self, field, enum_cls(getattr(self, field).lower()))
        if not self.keys:
            raise ValueError("A keyed table needs at least one key column.")
        if self.on_match is OnMatch.ORDERED and not self.order_by:
            raise ValueError("Ordered matching needs order_by.")

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a current row."""
        partition_cols = (
            self.partition_by if self.key_scope is KeyScope.PARTITION else ()
        )
        return tuple(dict.fromkeys((*self.keys, *partition_cols)))

    @property
    def match_order(self) -> Sequence[str]:
        """The ordering columns used to compare an incoming row with an existing row."""
        return self.order_by if self.on_match is OnMatch.ORDERED else ()


@dataclass(frozen=True)
class WriteStats:
    """Row counts for a write operation.

    Attributes:
        unchanged: incoming rows identical to the existing row, if they were compared.
        ignored: incoming rows skipped because the existing row took precedence.
        versions: rows appended to a merge-on-read history without checking whether their keys exist.
        rejected: rows quarantined because of a null key.
    """

    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    ignored: int = 0
    deleted: int = 0
    versions: int = 0
    rejected: int = 0

    @property
    def wrote(self) -> bool:
        return bool(self.inserted or self.updated or self.deleted or self.versions)
