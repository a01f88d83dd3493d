"""Exceptions raised by lakeflux."""


class LakefluxError(Exception):
    """Base class for all lakeflux exceptions."""


class NullKeyError(LakefluxError):
    """A batch contains rows with a null record key, and the table has no quarantine configured."""


class BadLineError(LakefluxError):
    """A feed contains lines that cannot be loaded, and the job has no quarantine configured."""


class UnreadableFileError(LakefluxError):
    """A file listed for reading would be silently skipped by Spark's readers."""


class UnreadableCheckpointError(LakefluxError):
    """A source's checkpoint has no valid position. A full reload must be requested explicitly."""


class TableConflictError(LakefluxError):
    """A location or catalog name is already used by something other than the target table."""


class ConcurrentWriteError(LakefluxError):
    """Another job is writing to the same table or checkpoint."""


class HistoryCleanedError(LakefluxError):
    """A commit depends on versions that retention cleanup has already removed."""


class SummaryExistsError(LakefluxError):
    """The summary table already exists, and overwrite was not requested."""


class TooManyValuesError(LakefluxError):
    """A list of job metadata, such as partitions or batches, is too large to hold in memory."""
