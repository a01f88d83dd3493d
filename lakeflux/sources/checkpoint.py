"""Source checkpoints: one document per source, shared by ingest jobs, backlog reports and resets."""

import hashlib
import json
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux import storage
from lakeflux.errors import ConcurrentWriteError, UnreadableCheckpointError
from lakeflux.functions.paths import checkpoint_name
from lakeflux.operators.frames import create_local_df
from lakeflux.operators.progress import (
    FILE_NAME,
    FILE_PATH,
    FOLDER,
    MICROSECOND,
    POSITION,
    PROCESS_TIME,
)


def source_key(source_path: str) -> str:
    """Return the SHA-256 hex digest of the source path, normalized to one trailing slash."""
    return hashlib.sha256(f"{source_path.rstrip('/')}/".encode()).hexdigest()


class CheckpointStore:
    """A directory with one small JSON document per source, `<SHA-256 of its path>.json`; see `operators.progress`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = storage.qualify(spark, location)

    def get(self, doc_name: str) -> str | None:
        """Return a document's contents, or None if it does not exist."""
        path = self._path(doc_name)
        return (
            storage.read_text(self.spark, path)
            if storage.exists(self.spark, path)
            else None
        )

    def put(self, doc_name: str, body: str) -> None:
        """Write a document atomically, so readers never see a partial write."""
        storage.replace_text(self.spark, self._path(doc_name), body)

    def documents(self) -> DataFrame:
        """Return a snapshot of all documents with columns `doc_name` and `body`."""
        names = map(unquote, storage.glob(self.spark, self.location, "*.json"))
        return create_local_df(
            self.spark,
            [(name, self.get(name)) for name in names],
            "doc_name string, body string",
        )

    def save(self, documents_df: DataFrame) -> None:
        """Save documents, overwriting any with the same name."""
        for doc_name, body in documents_df.select("doc_name", "body").toLocalIterator():
            self.put(doc_name, body)

    def reset(self, sources_df: DataFrame) -> int:
        """Delete the checkpoint of each `source_path`, even if unreadable, and return the number deleted.

        This is a soft delete: documents are moved to the `deleted` subdirectory as an audit trail.
        """
        names = (
            sources_df.select(checkpoint_name(F.col("source_path")))
            .distinct()
            .toLocalIterator()
        )
        existing_names = [
            name for (name,) in names if storage.exists(self.spark, self._path(name))
        ]
        for name in existing_names:
            storage.move(
                self.spark,
                self._path(name),
                f"{self.location}/deleted/{name}.{uuid.uuid4().hex}",
            )
        return len(existing_names)

    def _path(self, doc_name: str) -> str:
        return f"{self.location}/{quote(doc_name, safe='')}"


@dataclass(frozen=True)
class CheckpointPosition:
    """A snapshot of a checkpoint at read time.

    `version` is the number of saves by the job. `watermark` is in UTC, or None if the source has no checkpoint.
    """

    version: int
    watermark: datetime | None


class SourceCheckpoint:
    """An ingest job's interface to one source's checkpoint in a `CheckpointStore`.

    Each save is first appended to a journal in `folder`, which versions the runs and detects concurrent writers.
    """

    def __init__(self, spark: SparkSession, location: str, source_path: str):
        self.store = CheckpointStore(spark, location)
        self.source_id = source_key(source_path)
        self.folder = f"{self.store.location}/{self.source_id}"
        self._source_path = source_path
        self._journal = storage.VersionedDocument(spark, self.folder)

    def read(self) -> CheckpointPosition:
        """Return the saved position.

        Raises:
            UnreadableCheckpointError: if the document exists but contains no valid position.
        """
        version = self._journal.read()[0]
        body = self.store.get(f"{self.source_id}.json")
        if body is None:
            return CheckpointPosition(version, None)
        try:
            document = json.loads(body)
            ts = datetime.fromisoformat(document[POSITION]) + timedelta(
                microseconds=document.get(MICROSECOND, 0)
            )
        except (ValueError, KeyError, TypeError) as error:
            raise UnreadableCheckpointError(
                f"The checkpoint of {self._source_path} states no position."
            ) from error
        return CheckpointPosition(
            version, ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts
        )

    def save(
        self, start: CheckpointPosition, object_key: str, last_modified: datetime
    ) -> None:
        """Advance the checkpoint from the run's start position to the latest file it read.

        Raises:
            ConcurrentWriteError: if the checkpoint was updated or reset after the run started.
        """
        if self.read() != start:
            raise ConcurrentWriteError(
                f"The checkpoint of {self._source_path} has changed during this run."
            )
        folder, separator, _ = object_key.partition("/")
        document = {
            PROCESS_TIME: str(datetime.now(UTC).replace(tzinfo=None)),
            FILE_NAME: object_key,
            POSITION: str(last_modified.replace(microsecond=0, tzinfo=UTC)),
            FILE_PATH: self._source_path + object_key,
            FOLDER: folder if separator else None,
        }
        if last_modified.microsecond:
            document[MICROSECOND] = last_modified.microsecond
        self._journal.write(json.dumps(document), after=start.version)
        self.store.put(f"{self.source_id}.json", json.dumps(document))
