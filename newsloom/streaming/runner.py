"""Helpers for running checkpointed streaming queries."""

import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from newsloom.operators.stages import cached
from newsloom.storage.batch_folder import BatchFolder
from newsloom.storage.keyed_table import KeyedTable
from newsloom.storage.scratch import scratch_scope

log = logging.getLogger(__name__)

# Pass as ``poll_seconds`` to process all available input and then stop.
TRIGGER_AVAILABLE_NOW = None
# Pass as ``poll_seconds`` to start the next batch as soon as input is available.
POLL_CONTINUOUSLY = 0

_LINE_BREAK_ESCAPES = str.maketrans({"\n": r"\n", "\r": r"\r"})


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its ``label`` is unique to the batch and stable across replays."""

    rows: DataFrame
    number: int
    label: str

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession


def start(
    writer: DataStreamWriter, checkpoint: str, poll_seconds: int | None
) -> StreamingQuery:
    """Start a query that triggers every ``poll_seconds``, or uses ``availableNow`` if None."""
    if poll_seconds is TRIGGER_AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    return writer.option("checkpointLocation", checkpoint).start()


def await_queries(query_or_queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for queries to terminate. If one fails, stop the others and raise its error."""
    queries = (
        [query_or_queries]
        if isinstance(query_or_queries, StreamingQuery)
        else query_or_queries
    )
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[Batch], object],
    checkpoint: str,
    poll_seconds: int | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch. Failed batches replay on restart.

    Aggregation batches are fully evaluated first to commit their state, because a ``handler`` that
    finds a replayed batch already written would not read any of its rows. Scratch tables created
    by ``handler`` are cleaned up when the batch ends.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint produces new labels.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(batch_df, batch_id, f"{query_id}.{batch_id}")
        with scratch_scope(batch.spark):
            if output_mode == "append":
                handler(batch)
                return
            with cached(batch_df):
                batch_df.write.format("noop").mode("overwrite").save()
                handler(batch)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    return start(writer, checkpoint, poll_seconds)


def upsert_each_batch(
    aggregated_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    poll_seconds: int | None,
) -> StreamingQuery:
    """Start a streaming aggregation whose changed rows are upserted into a table."""
    return for_each_batch(
        aggregated_df,
        lambda batch: table.upsert(batch.rows, batch.label),
        checkpoint,
        poll_seconds,
        output_mode="update",
    )


def write_to_files(
    stream_df: DataFrame,
    file_format: str,
    output: str,
    checkpoint: str,
    poll_seconds: int | None,
) -> StreamingQuery:
    """Start a query that appends to a file sink with exactly-once semantics."""
    _validate_checkpoint_path(output, checkpoint)
    writer = stream_df.writeStream.format(file_format).option("path", output)
    return start(writer, checkpoint, poll_seconds)


def append_each_batch(
    stream_df: DataFrame,
    folder: BatchFolder,
    checkpoint: str,
    poll_seconds: int | None,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Like ``write_to_files``, but first apply a ``transform`` that needs a whole micro-batch."""
    _validate_checkpoint_path(folder.path, checkpoint)

    def append_batch(batch: Batch) -> None:
        folder.append(transform(batch.rows), batch.label)

    return for_each_batch(stream_df, append_batch, checkpoint, poll_seconds)


def write_to_console(
    stream_df: DataFrame,
    checkpoint: str,
    poll_seconds: int | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a query that prints every row of each batch without truncation.

    Rows are fetched one partition at a time. Spark's console sink would collect the whole batch.
    """

    def print_batch(batch: Batch) -> None:
        df = transform(batch.rows)
        # Use one write per line so that concurrent queries do not interleave output mid-line.
        sys.stdout.write(f"Batch {batch.number}: {'|'.join(df.columns)}\n")
        for row in df.toLocalIterator():
            sys.stdout.write(
                "|".join(map(str, row)).translate(_LINE_BREAK_ESCAPES) + "\n"
            )
        sys.stdout.flush()

    return for_each_batch(stream_df, print_batch, checkpoint, poll_seconds)


def _validate_checkpoint_path(output: str, checkpoint: str) -> None:
    output_dir, checkpoint_dir = (
        path.rstrip("/") + "/" for path in (output, checkpoint)
    )
    if output_dir.startswith(checkpoint_dir) or checkpoint_dir.startswith(output_dir):
        raise ValueError("keep the checkpoint apart from the output folder")


class ProgressLoggingListener(StreamingQueryListener):
    """Logs query start, progress and termination. Register with ``spark.streams.addListener``."""

    def onQueryStarted(self, event) -> None:
        log.info("query %s started", event.id)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        log.info(
            "query %s, batch %d: %d rows in %d ms",
            progress.id,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
        )

    def onQueryTerminated(self, event) -> None:
        if event.exception:
            log.error("query %s failed: %s", event.id, event.exception)
        else:
            log.info("query %s stopped", event.id)
