"""Persisted table metadata: the schema, partitioning and any pending rewrite."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql.types import StructType

from lakeflux.tables.partitions import Partition, of_file


@dataclass(frozen=True)
class PendingRewrite:
    """A rewrite whose files are fully written to `staged_at` but not yet all published.

    Attributes:
        added, superseded: the files to add and remove, as paths relative to the data directory.
        emptied: the partitions left with no files.
        published: the number of partitions in `filled` that are confirmed as published.
    """

    staged_at: str
    added: Sequence[str]
    superseded: Sequence[str]
    emptied: tuple[Partition, ...] = ()
    published: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(self, "emptied", tuple(map(tuple, self.emptied)))

    @property
    def filled(self) -> list[Partition]:
        """The partitions that receive new files."""
        return list(dict.fromkeys(map(of_file, self.added)))


@dataclass(frozen=True)
class TableState:
    """A snapshot of table metadata. `version` is the version of the state document it was read from."""

    schema: StructType
    partition_by: tuple[str, ...]
    pending: PendingRewrite | None = None
    version: int = 0

    @classmethod
    def from_json(cls, text: str, version: int) -> Self:
        payload = json.loads(text)
        pending = payload["pending"] and PendingRewrite(**payload["pending"])
        return cls(
            StructType.fromJson(payload["schema"]),
            tuple(payload["partition_by"]),
            pending,
            version,
        )

    def to_json(self) -> str:
        pending = self.pending and asdict(self.pending)
        return json.dumps(
            {
                "schema": self.schema.jsonValue(),
                "partition_by": self.partition_by,
                "pending": pending,
            }
        )
