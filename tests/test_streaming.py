import pytest

from lakeflux import ParquetTable, Rollup, TableSpec, open_table
from lakeflux.streaming.changes import append_distinct, upsert_with_history
from lakeflux.streaming.runner import (
    parquet_stream,
    run_available,
    stop_before_checkpoint,
)
from lakeflux.streaming.summaries import maintain_rollup
from lakeflux.tables.batch_log import LOG_BATCH, BatchLog
from tests.helpers import collect_sorted

SCHEMA = "k string, v bigint"


class ParquetStreamSource:
    def __init__(self, frame, workspace):
        self._frame, self._workspace = frame, workspace
        self.checkpoint = workspace.path("checkpoint")

    def send(self, *rows):
        self._frame(SCHEMA, *rows).write.parquet(
            self._workspace.path("inbox"), mode="append"
        )
        return parquet_stream(
            self._workspace.spark, self._workspace.path("inbox"), SCHEMA
        )


class FailOnceLog(BatchLog):
    """A batch log that simulates a job failure immediately after the first write of batch 1."""

    failed = False

    def put(self, rows, batch_id=None):
        result = super().put(rows, batch_id)
        if batch_id == "1" and not self.failed:
            self.failed = True
            raise InterruptedError("lost the job")
        return result


@pytest.fixture
def inbox(frame, workspace):
    return ParquetStreamSource(frame, workspace)


def test_append_distinct_deduplicates_across_restarts(spark, workspace, inbox):
    output_log = FailOnceLog(spark, workspace.path("output"))
    append_distinct(
        inbox.send(("a", None), ("a", None), (None, None)), output_log, inbox.checkpoint
    )
    stream_df = inbox.send(("a", None), ("b", 1))
    with pytest.raises(Exception, match="lost the job"):
        append_distinct(stream_df, output_log, inbox.checkpoint)
    append_distinct(stream_df, output_log, inbox.checkpoint)
    assert collect_sorted(output_log.table.read(), "k", LOG_BATCH) == [
        ("a", "0"),
        ("b", "1"),
        (None, "0"),
    ]


def test_replaying_uncheckpointed_batch_is_idempotent(spark, workspace, inbox):
    table = open_table(
        spark,
        TableSpec(workspace.path("table"), keys="k", order_by="v", on_match="ordered"),
    )
    history = BatchLog(spark, workspace.path("history"))
    sink = upsert_with_history(table, history)
    run_available(inbox.send(("a", 5)), sink, inbox.checkpoint)
    stream_df = inbox.send(("a", 4), ("b", 1))
    stop_before_checkpoint(stream_df, sink, inbox.checkpoint)
    assert history.table.read().count() == 3
    batch_ids = []
    run_available(
        stream_df,
        lambda df, batch_id: (batch_ids.append(batch_id), sink(df, batch_id)),
        inbox.checkpoint,
    )
    assert batch_ids == [1]
    assert history.table.read().count() == 3
    assert collect_sorted(table.read()) == [("a", 5), ("b", 1)]


def test_streaming_rollup_updates_only_changed_groups(spark, workspace, inbox):
    summary = ParquetTable(spark, workspace.path("summary"))
    rollup = Rollup(["k"], "v")
    maintain_rollup(
        inbox.send((None, None), ("", 1), ("a", 2)),
        rollup,
        summary,
        inbox.checkpoint,
        2,
    )
    maintain_rollup(
        inbox.send((None, 3), ("", None)), rollup, summary, inbox.checkpoint, 2
    )
    assert collect_sorted(summary.read()) == [("", 2, 1), ("a", 1, 2), (None, 2, 3)]
