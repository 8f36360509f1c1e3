"""Publish article records to topics and split topic messages into usable and quarantined rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, lit, octet_length, when

from newsloom.operators import messages as decoding
from newsloom.operators import responses as answers
from newsloom.operators.messages import ARTICLES, MessageFormat
from newsloom.operators.stages import cached
from newsloom.sources.landed import LandingFolder
from newsloom.sources.topics import Topic, to_messages
from newsloom.storage.scratch import write_table
from newsloom.storage.set_aside import accepted, rejected, quarantine_folder

log = logging.getLogger(__name__)

LINEAGE_HEADERS = ("response_id", "entry_no")


@dataclass(frozen=True)
class SearchIngestConfig:
    """Validation rules and output columns for a search ingestion job."""

    columns: Sequence[str]
    required: Sequence[str]
    filled: Sequence[str] = ()
    any_status: bool = False


TOPIC_SEARCHES = SearchIngestConfig(list(ARTICLES.keys), required=("title", "url"))
WEEKLY_SEARCHES = SearchIngestConfig(
    list(answers.SEARCH_KEYS),
    required=list(answers.SEARCH_KEYS.values()),
    any_status=True,
)
IDENTIFIED_SEARCHES = SearchIngestConfig(
    list(ARTICLES.keys), required=("title", "url"), filled=("articleId",)
)


@dataclass(frozen=True)
class IngestReport:
    """Counts of published articles and quarantined rows, plus the first two articles.

    If every topic already contains the load, ``skipped`` is true and nothing is published.
    """

    published: int
    set_aside: int
    first_two: list[Row]
    skipped: bool = False


def ingest_topic_searches(
    spark: SparkSession,
    responses: str,
    requests: DataFrame,
    target: Topic,
    set_aside: str,
    load_id: str,
) -> IngestReport:
    """Publish articles from landed topic search responses as seven-field records."""
    landed_df = LandingFolder(responses, "search_responses").read(spark)
    responses_df = answers.responses_for_job(landed_df, requests, "topic")
    return publish_search_results(
        responses_df, TOPIC_SEARCHES, [target], set_aside, load_id
    )


def fan_out_weekly_searches(
    spark: SparkSession,
    responses: str,
    requests: DataFrame,
    sampling: Topic,
    hashing: Topic,
    set_aside: str,
    load_id: str,
) -> IngestReport:
    """Publish complete records from landed weekly search responses to both topics."""
    landed_df = LandingFolder(responses, "search_responses").read(spark)
    responses_df = answers.responses_for_job(landed_df, requests, "weekly")
    return publish_search_results(
        responses_df, WEEKLY_SEARCHES, [sampling, hashing], set_aside, load_id
    )


def publish_search_results(
    responses: DataFrame,
    config: SearchIngestConfig,
    topics: Sequence[Topic],
    set_aside: str,
    load_id: str,
) -> IngestReport:
    """Publish each valid entry to every topic as a keyless message and quarantine the rest.

    The ``response_id`` and ``entry_no`` headers record each message's lineage.
    """
    if all(load_id in topic.labels(responses.sparkSession) for topic in topics):
        log.info("skipped the load %s, which was published before", load_id)
        return IngestReport(0, 0, [], skipped=True)
    validated_df = answers.validate_entries(
        responses, config.required, config.filled, config.any_status
    )
    flat_df = validated_df.withColumns(answers.article_columns())
    with cached(
        flat_df.select(*LINEAGE_HEADERS, "reason", "raw", *config.columns)
    ) as records_df:
        rejected_df = rejected(records_df, "response_id", col("raw"), "entry_no")
        quarantine_folder(set_aside).append(rejected_df, load_id)
        articles = accepted(records_df).drop("raw")
        messages = to_messages(
            articles, ARTICLES.encode(*config.columns), headers=LINEAGE_HEADERS
        )
        for topic in topics:
            topic.publish(messages, load_id)
        total_count, rejected_count = records_df.agg(
            count("*"), count("reason")
        ).first()
        report = IngestReport(
            total_count - rejected_count,
            rejected_count,
            articles.orderBy(*LINEAGE_HEADERS).take(2),
        )
    log.info(
        "collected %d articles, set aside %d rows", report.published, report.set_aside
    )
    log.info("first articles: %s", report.first_two)
    return report


def replay_archive(articles: DataFrame, target: Topic, load_id: str) -> None:
    """Publish every archived record as a seven-field message with a ``record_id`` header."""
    target.publish(
        to_messages(articles, ARTICLES.encode(), headers=["record_id"]), load_id
    )


def quarantine_messages(
    topics: Sequence[tuple[DataFrame, MessageFormat]], output: str
) -> Mapping[str, DataFrame]:
    """Write decoded valid messages to the 'usable' table and raw invalid ones to 'quarantine'."""

    def validate_messages(
        messages: DataFrame, message_format: MessageFormat
    ) -> DataFrame:
        return decoding.with_verdict(messages, message_format).select(
            lit(message_format.topic).alias("topic"),
            "message_id",
            "verdict",
            octet_length("msg_value").alias("value_bytes"),
            *decoding.unified_columns(message_format),
            "msg_key",
            when(col("verdict") != "ok", col("msg_value")).alias("msg_value"),
        )

    with cached(
        reduce(DataFrame.union, (validate_messages(*topic) for topic in topics))
    ) as validated_df:
        is_valid = col("verdict") == "ok"
        tables = {
            "usable": validated_df.filter(is_valid).drop("msg_key", "msg_value"),
            "quarantine": validated_df.filter(~is_valid).drop(
                *decoding.UNIFIED_COLUMNS
            ),
        }
        return {
            name: write_table(df, f"{output}/{name}") for name, df in tables.items()
        }
