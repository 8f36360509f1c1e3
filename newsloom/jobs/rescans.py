"""Keep an index in sync with a live collection that has no change feed."""

import itertools
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from newsloom.functions.ids import digest
from newsloom.operators.documents import UNCHANGED
from newsloom.operators.ranking import last_per_key
from newsloom.sources.collections import Collection
from newsloom.storage.batch_folder import sequence_of
from newsloom.storage.keyed_table import KeyedTable
from newsloom.storage.scratch import materialize, scratch_scope
from newsloom.storage.set_aside import accepted, rejected, quarantine_folder

log = logging.getLogger(__name__)


def scan_index_table(output: str) -> KeyedTable:
    """Return the table of latest document versions with first-seen and last-changed scans."""
    return KeyedTable(
        f"{output}/{UNCHANGED.index_name}",
        "doc_id string, export_id bigint, doc string, first_scan int, changed_scan int, "
        "versions int, state binary, scan_no int",
        lambda df: last_per_key(df, ["doc_id"], "scan_no"),
    )


def sync_by_rescans(
    spark: SparkSession,
    collection: Collection,
    output: str,
    pause_seconds: int = 10,
    scans: int = 0,
) -> None:
    """Sync the index by scanning the full collection ``scans`` times, or indefinitely if 0."""
    for completed_scans in range(scans) if scans else itertools.count():
        time.sleep(pause_seconds if completed_scans else 0)
        upsert_scan(collection.read(spark), output)


def upsert_scan(documents: DataFrame, output: str) -> int:
    """Upsert one scan by ``_id`` and return its number, one more than the last stored scan's.

    Documents are either full rows or JSON strings in ``doc`` with an ``export_id``. Only those that
    differ from the index are written, and source deletes are not propagated. The upsert is the last
    write, so an interrupted scan is never committed and its retry reuses the scan number.
    """
    spark = documents.sparkSession
    index = scan_index_table(output)
    scan_no = max(map(sequence_of, index.changes.batches(spark)), default=-1) + 2
    batch_label = f"scan{scan_no}"
    current_scan = lit(scan_no)
    existing_df = index.merge(index.versions(spark).drop("doc"))
    previous_df = existing_df.select("doc_id", struct("*").alias("before"))
    content_changed = ~col("state").eqNullSafe(col("before.state"))
    history_columns = {
        "first_scan": coalesce("before.first_scan", current_scan),
        "changed_scan": when(content_changed, current_scan).otherwise(
            col("before.changed_scan")
        ),
        "versions": coalesce("before.versions", lit(0)) + content_changed.cast("int"),
        "scan_no": current_scan,
    }
    with scratch_scope(spark):
        # The collection is live, so materialize a snapshot to read it only once.
        snapshot_df = materialize(
            UNCHANGED.check(_to_json_documents(documents)).drop("fields"), "scan"
        )
        rejected_df = rejected(snapshot_df, "export_id", col("doc"))
        quarantine_folder(f"{output}/set_aside").append(rejected_df, batch_label)
        latest_df = last_per_key(
            accepted(snapshot_df), ["doc_id"], struct("export_id", digest("doc"))
        )
        joined_df = latest_df.withColumn("state", digest("doc")).join(
            previous_df, "doc_id", "left"
        )
        export_id_changed = ~col("export_id").eqNullSafe(col("before.export_id"))
        index.upsert(
            joined_df.filter(content_changed | export_id_changed)
            .withColumns(history_columns)
            .drop("before"),
            batch_label,
        )
    log.info("finished scan %d", scan_no)
    return scan_no


def _to_json_documents(documents: DataFrame) -> DataFrame:
    if {"export_id", "doc"} <= set(documents.columns):
        return documents.select("export_id", "doc")
    doc_json = to_json(struct("*")).alias("doc")
    return documents.select(lit(None).cast("long").alias("export_id"), doc_json)
