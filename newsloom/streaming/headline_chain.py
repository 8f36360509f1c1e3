"""End-to-end pipeline from headline polls to a collection of scored headlines.

    polls + page texts -> headline topic -> sentiment -> document collection

Each stage has its own checkpoint and writes batches idempotently, so the pipeline can be stopped
at any point and restarted with the same result.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsloom.operators.sentiment import Lexicon
from newsloom.sources.collections import FolderCollection
from newsloom.sources.topics import FolderTopic, header
from newsloom.storage.set_aside import quarantine_folder
from newsloom.streaming.headline_sentiment import SCORED_SCHEMA, scored_documents
from newsloom.streaming.polls import publish_headlines
from newsloom.streaming.runner import (
    TRIGGER_AVAILABLE_NOW,
    Batch,
    await_queries,
    for_each_batch,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HeadlinePipeline:
    """The headline scoring pipeline, with its topic and collection under ``output``."""

    output: str

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(f"{self.output}/topics/headlines")

    @property
    def collection(self) -> FolderCollection:
        return FolderCollection(self.output, "collections", "headlines")

    def start(
        self,
        spark: SparkSession,
        polls: str,
        pages: str,
        lexicon: Lexicon,
        checkpoint: str,
        poll_seconds: int | None,
    ) -> list[StreamingQuery]:
        """Start both stages: sequentially with the available-now trigger, otherwise concurrently."""

        def store_batch(batch: Batch) -> None:
            lineage = header("poll_id", "long"), header("entry_no", "int")
            self.collection.insert(
                scored_documents(batch.rows, lexicon, *lineage), batch.label
            )

        publish_query = publish_headlines(
            spark,
            polls,
            pages,
            self.topic,
            self.output,
            f"{checkpoint}/publish",
            poll_seconds,
        )
        if poll_seconds is TRIGGER_AVAILABLE_NOW:
            await_queries(publish_query)
        messages = self.topic.subscribe(spark, f"{checkpoint}/store")
        return [
            publish_query,
            for_each_batch(messages, store_batch, f"{checkpoint}/store", poll_seconds),
        ]

    def documents(self, spark: SparkSession) -> DataFrame:
        schema = f"_id string, {SCORED_SCHEMA}, poll_id bigint, entry_no int"
        return self.collection.read(spark, schema)

    def row_counts(self, spark: SparkSession) -> dict[str, int]:
        """Log and return the row count for each stage."""
        stages = {
            "set_aside": quarantine_folder(f"{self.output}/set_aside").read(spark),
            "headline_topic": self.topic.read(spark),
            "collection": self.documents(spark),
        }
        counts = {stage: df.count() for stage, df in stages.items()}
        log.info("rows per stage: %s", counts)
        return counts


def polls_to_store(
    spark: SparkSession,
    polls: str,
    pages: str,
    lexicon: Lexicon,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = TRIGGER_AVAILABLE_NOW,
) -> dict[str, int]:
    """Ingest landed polls into a collection of scored headlines and return row counts per stage.

    ``pages`` is the table of page texts maintained by ``follow_page_fetches``.
    """
    pipeline = HeadlinePipeline(output)
    await_queries(
        pipeline.start(spark, polls, pages, lexicon, checkpoint, poll_seconds)
    )
    return pipeline.row_counts(spark)
