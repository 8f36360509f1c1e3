"""Streaming jobs that keep search indexes and their aggregates in sync with incoming exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from newsloom.jobs.indexing import (
    as_writes,
    document_index,
    export_folder,
    load_exports,
)
from newsloom.operators import live_counts
from newsloom.operators.documents import (
    NEWS,
    PAYLOAD_KEYS,
    DocumentKind,
    fill_missing_report_groups,
)
from newsloom.operators.skew import broadcast_if_small
from newsloom.operators.stages import cached
from newsloom.sources.collections import Collection
from newsloom.sources.dumps import as_exports
from newsloom.storage.batch_folder import BatchFolder
from newsloom.storage.keyed_table import KeyedTable
from newsloom.streaming.runner import Batch, for_each_batch

POLL_SECONDS = 10

_COUNT_COLUMNS = ["doc_id", "export_id", "writes", "sentiment", *live_counts.GROUP]


def class_counts(output: str) -> BatchFolder:
    """Return the folder of per-batch count snapshots by source and class; the latest is current."""
    return BatchFolder(f"{output}/class_counts", live_counts.SCHEMA)


def sync_index(
    spark: SparkSession,
    exports: str,
    kind: DocumentKind,
    output: str,
    checkpoint: str,
    plain_dumps: bool = False,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Upsert exported documents into their index as the export files land."""

    def process_batch(batch: Batch) -> None:
        load_exports(
            as_exports(batch.rows), kind, output, f"{output}/set_aside", batch.label
        )

    lines_df = export_folder(exports, plain_dumps).stream(spark)
    return for_each_batch(lines_df, process_batch, checkpoint, poll_seconds)


def forward_index(
    spark: SparkSession,
    indexes: str,
    kind: DocumentKind,
    target: Collection,
    checkpoint: str,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Replicate changed documents from a stored index to a search service, keyed by ``_id``.

    The current version is sent rather than the change record, so a late-arriving stale export
    cannot overwrite newer data.
    """
    index = document_index(indexes, kind)

    def process_batch(batch: Batch) -> None:
        current_df = index.fetch(batch.rows.distinct()).drop("export_id", "writes")
        target.insert(
            current_df.withColumnsRenamed({"doc_id": "_id", **PAYLOAD_KEYS}),
            batch.label,
        )

    changed_ids_df = index.changes.stream(spark).select("doc_id")
    return for_each_batch(changed_ids_df, process_batch, checkpoint, poll_seconds)


def count_indexed_news(
    spark: SparkSession,
    exports: str,
    output: str,
    checkpoint: str,
    plain_dumps: bool = False,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Update the news index and its counts by source and class as exports land.

    Counts are updated incrementally from each batch's inserts and overwrites. They are written
    before the index upsert, while the index still returns the versions that the batch replaces.
    """
    index = document_index(output, NEWS)
    counts_folder = class_counts(output)

    def process_batch(batch: Batch) -> None:
        writes_df = as_writes(NEWS.versions(NEWS.check(as_exports(batch.rows))))
        with cached(index.merge(writes_df)) as incoming_df:
            if not counts_folder.has(batch.spark, batch.label):
                _adjust_counts(
                    counts_folder,
                    index,
                    incoming_df.select(*_COUNT_COLUMNS),
                    batch.label,
                )
            index.upsert(incoming_df, batch.label)

    lines_df = export_folder(exports, plain_dumps).stream(spark)
    return for_each_batch(lines_df, process_batch, checkpoint, poll_seconds)


def _adjust_counts(
    counts_folder: BatchFolder, index: KeyedTable, incoming_df: DataFrame, label: str
) -> None:
    spark = incoming_df.sparkSession
    stored_df = index.lookup(incoming_df.select("doc_id"), _COUNT_COLUMNS)
    with cached(
        live_counts.update_counts(
            counts_folder.read_newest(spark), stored_df, incoming_df
        )
    ) as groups_df:
        counts_df = groups_df.filter(~col("unsure")).drop("unsure")
        dirty_groups_df = groups_df.filter("unsure").select(*live_counts.GROUP)
        if not dirty_groups_df.isEmpty():
            dirty_groups_df = broadcast_if_small(dirty_groups_df)
            versions_df = (
                index.versions(spark).select(*_COUNT_COLUMNS).unionByName(incoming_df)
            )
            candidates_df = fill_missing_report_groups(versions_df).join(
                dirty_groups_df, live_counts.GROUP, "left_semi"
            )
            candidate_ids_df = broadcast_if_small(candidates_df.select("doc_id"))
            current_df = index.merge(
                versions_df.join(candidate_ids_df, "doc_id", "left_semi")
            )
            recomputed_df = live_counts.compute_counts(current_df).join(
                dirty_groups_df, live_counts.GROUP, "left_semi"
            )
            counts_df = counts_df.unionByName(recomputed_df)
        counts_folder.append(counts_df, label)
