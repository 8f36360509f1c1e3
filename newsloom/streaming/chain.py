"""End-to-end pipeline from search responses to the news index, without sampling.

    responses -> article topic -> scored topic -> document collection -> news index

Every stage has its own checkpoint and writes batches idempotently, so the pipeline can be stopped
at any point and restarted with the same result.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.ids import hex_id
from newsloom.jobs.publishing import (
    IDENTIFIED_SEARCHES,
    LINEAGE_HEADERS,
    publish_search_results,
)
from newsloom.operators.ranking import last_per_key
from newsloom.operators.scored_articles import SCORED, scored_articles
from newsloom.operators.sentiment import Lexicon
from newsloom.sources.collections import Collection, FolderCollection
from newsloom.sources.landed import LandingFolder
from newsloom.sources.topics import FolderTopic, Topic, header
from newsloom.storage.keyed_table import KeyedTable
from newsloom.storage.set_aside import quarantine_folder
from newsloom.streaming.runner import (
    POLL_CONTINUOUSLY,
    TRIGGER_AVAILABLE_NOW,
    Batch,
    await_queries,
    for_each_batch,
)

log = logging.getLogger(__name__)

_SCORED_FIELDS = (
    "source string, title string, content string, sentiment double, sentiment_feedback string, "
    "response_id bigint, entry_no int"
)
_DOCUMENT_SCHEMA = f"_id string, articleID string, {_SCORED_FIELDS}"


def score_articles(
    spark: SparkSession,
    source: Topic,
    lexicon: Lexicon,
    target: Topic,
    checkpoint: str,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Score each article's sentiment and publish it with the original key and headers."""

    def process_batch(batch: Batch) -> None:
        value = SCORED.encode().cast("binary").alias("msg_value")
        scored = scored_articles(batch.rows, lexicon)
        target.publish(scored.select("msg_key", value, "headers"), batch.label)

    return for_each_batch(
        source.subscribe(spark, checkpoint), process_batch, checkpoint, poll_seconds
    )


def store_articles(
    spark: SparkSession,
    source: Topic,
    collection: Collection,
    checkpoint: str,
    poll_seconds: int | None = POLL_CONTINUOUSLY,
) -> StreamingQuery:
    """Store every scored article message as a document.

    The document id is derived from the lineage headers, so a message redelivered by the broker
    gets the same id. Messages without headers fall back to the message id.
    """
    scored = SCORED.decode(source.subscribe(spark, checkpoint))
    lineage = when(size("headers") > 0, to_json("headers"))
    documents = scored.withColumn(
        "sentiment", col("sentiment").try_cast("double")
    ).select(
        hex_id(24, "news", coalesce(lineage, col("message_id").cast("string"))).alias(
            "_id"
        ),
        *[col(column).alias(key) for column, key in SCORED.keys.items()],
        header("response_id", "long"),
        header("entry_no", "int"),
    )

    def process_batch(batch: Batch) -> None:
        collection.insert(batch.rows, batch.label)

    return for_each_batch(documents, process_batch, checkpoint, poll_seconds)


@dataclass(frozen=True)
class SearchPipeline:
    """The search-to-index pipeline, with its topics, collection and index under ``output``."""

    spark: SparkSession
    output: str
    checkpoint: str
    poll_seconds: int | None = TRIGGER_AVAILABLE_NOW

    @property
    def article_topic(self) -> FolderTopic:
        return FolderTopic(f"{self.output}/topics/articles")

    @property
    def scored_topic(self) -> FolderTopic:
        return FolderTopic(f"{self.output}/topics/scored")

    @property
    def collection(self) -> FolderCollection:
        return FolderCollection(self.output, "collections", "news")

    @property
    def index(self) -> KeyedTable:
        schema = f"doc_id string, {_SCORED_FIELDS}, deliveries bigint"
        return KeyedTable(f"{self.output}/indexes/news", schema, _latest_deliveries)

    def start(self, responses: str, lexicon: Lexicon) -> list[StreamingQuery]:
        """Start all stages: sequentially with the available-now trigger, otherwise concurrently."""
        articles = self.article_topic
        scored = self.scored_topic
        stages = [
            partial(self.publish_articles, responses),
            partial(
                score_articles,
                self.spark,
                articles,
                lexicon,
                scored,
                **self._pace("score"),
            ),
            partial(
                store_articles,
                self.spark,
                scored,
                self.collection,
                **self._pace("store"),
            ),
            self.index_documents,
        ]
        queries = []
        for stage in stages:
            if self.poll_seconds is TRIGGER_AVAILABLE_NOW:
                await_queries(queries)
            queries.append(stage())
        return queries

    def publish_articles(self, responses: str) -> StreamingQuery:
        def process_batch(batch: Batch) -> None:
            publish_search_results(
                batch.rows,
                IDENTIFIED_SEARCHES,
                [self.article_topic],
                self._set_aside,
                batch.label,
            )

        response_stream = LandingFolder(responses, "search_responses").stream(
            self.spark
        )
        return for_each_batch(response_stream, process_batch, **self._pace("publish"))

    def index_documents(self) -> StreamingQuery:
        documents = self.collection.folder(_DOCUMENT_SCHEMA).stream(self.spark)
        writes = documents.drop("_id").withColumnRenamed("articleID", "doc_id")
        return for_each_batch(
            writes.withColumn("deliveries", lit(1)),
            lambda batch: self.index.upsert(batch.rows, batch.label),
            **self._pace("index"),
        )

    def row_counts(self) -> dict[str, int]:
        """Return the row count for each stage."""
        stages = {
            "set_aside": quarantine_folder(self._set_aside).read(self.spark),
            "article_topic": self.article_topic.read(self.spark),
            "scored_topic": self.scored_topic.read(self.spark),
            "collection": self.collection.read(self.spark, _DOCUMENT_SCHEMA),
            "index": self.index.read(self.spark),
        }
        return {stage: df.count() for stage, df in stages.items()}

    @property
    def _set_aside(self) -> str:
        return f"{self.output}/set_aside"

    def _pace(self, stage: str) -> dict:
        return {
            "checkpoint": f"{self.checkpoint}/{stage}",
            "poll_seconds": self.poll_seconds,
        }


def search_to_index(
    spark: SparkSession,
    responses: str,
    lexicon: Lexicon,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = TRIGGER_AVAILABLE_NOW,
) -> dict[str, int]:
    """Ingest landed search responses into the news index and return row counts per stage."""
    pipeline = SearchPipeline(spark, output, checkpoint, poll_seconds)
    await_queries(pipeline.start(responses, lexicon))
    counts = pipeline.row_counts()
    log.info("rows per stage: %s", counts)
    return counts


def _latest_deliveries(writes: DataFrame) -> DataFrame:
    return last_per_key(
        writes, ["doc_id"], struct(*LINEAGE_HEADERS), deliveries=F.sum("deliveries")
    )
