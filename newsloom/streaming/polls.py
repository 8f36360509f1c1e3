"""Streaming jobs for top-headline polls, which land in one folder per country."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    upper,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.columns import or_default
from newsloom.functions.ids import hex_id
from newsloom.functions.text import NO_OUTLET
from newsloom.operators import pages as page_text
from newsloom.operators import responses
from newsloom.operators.messages import ARTICLES, HEADLINES
from newsloom.operators.polls import (
    FETCH_DEADLINE_SECONDS,
    deadline_bucket,
    fetches_within_deadline,
)
from newsloom.operators.ranking import last_per_key
from newsloom.operators.stages import cached
from newsloom.sources.landed import LandingFolder
from newsloom.sources.topics import Topic, to_messages
from newsloom.storage.batch_folder import BatchFolder
from newsloom.storage.keyed_table import KeyedTable
from newsloom.storage.scratch import materialize
from newsloom.storage.set_aside import accepted, rejected, quarantine_folder
from newsloom.streaming import delivery
from newsloom.streaming.runner import Batch, for_each_batch, upsert_each_batch

log = logging.getLogger(__name__)

POLL_SECONDS = 60
ORIGIN = ("poll_id", "entry_no")


def listed_headlines(output: str) -> BatchFolder:
    return BatchFolder(
        f"{output}/headlines",
        "poll_id bigint, entry_no int, country string, polled_at timestamp_ntz, headline string, "
        "description string, content string",
    )


def failed_polls(output: str) -> BatchFolder:
    return BatchFolder(
        f"{output}/failed_polls",
        "poll_id bigint, country string, http_status int, reason string",
    )


def delivery_reports(output: str) -> BatchFolder:
    """Return the folder of per-batch delivery reports.

    Each report counts delivered messages, quarantined rows, cumulative deliveries and failed sends.
    """
    return BatchFolder(
        f"{output}/deliveries",
        "batch_no bigint, delivered bigint, set_aside bigint, total bigint, failed bigint",
    )


def get_page_table(path: str) -> KeyedTable:
    """Return the table of page text from the latest fetch of each URL."""
    return KeyedTable(
        path,
        "url string, fetch_id bigint, content string",
        lambda df: last_per_key(
            df.select("url", "fetch_id", "content"), ["url"], "fetch_id"
        ),
        looked_up_by=["url"],
    )


def country_totals(output: str) -> KeyedTable:
    return KeyedTable(
        f"{output}/country_totals",
        "country string, polls bigint, failed bigint, articles bigint, "
        "last_success_at timestamp_ntz",
        lambda df: last_per_key(df, ["country"], "polls"),
    )


def fetch_matches(output: str) -> KeyedTable:
    """Return the table of polled entries and their fetches within the deadline.

    An entry's fetch count never decreases, so the row with the highest count is kept.
    """
    return KeyedTable(
        f"{output}/fetch_matches",
        "poll_id bigint, entry_no int, url string, fetches bigint, fetch_id bigint, "
        "fetch_status int",
        lambda df: last_per_key(df, ORIGIN, "fetches"),
    )


def list_headlines(
    spark: SparkSession,
    polls: str,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Write every polled headline with its description and content, and report failed polls."""
    entry = col("entry")
    text_cols = {
        "headline": entry["title"],
        "description": entry["description"],
        "content": entry["content"],
    }
    reason = responses.failure_reason()

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as responses_df:
            failures_df = responses_df.filter(col("entries").isNull()).withColumn(
                "reason", reason
            )
            failed_polls(output).append(failures_df, batch.label)
            headlines_df = responses.explode_entries(responses_df).withColumns(
                text_cols
            )
            listed_headlines(output).append(headlines_df, batch.label)

    responses_df = responses.with_entry_list(_read_poll_stream(spark, polls))
    return for_each_batch(responses_df, process_batch, checkpoint, poll_seconds)


def upsert_page_text(fetches: DataFrame, pages: str, label: str) -> None:
    """Extract text from fetched pages and upsert it into the publishing jobs' page lookup table.

    Only the latest fetch of each URL is parsed.
    """
    latest_ids_df = (
        fetches.groupBy("url")
        .agg(F.max("fetch_id").alias("fetch_id"))
        .select("fetch_id")
    )
    latest_fetches_df = fetches.join(latest_ids_df, "fetch_id", "left_semi")
    get_page_table(pages).upsert(page_text.extract_text(latest_fetches_df), label)


def follow_page_fetches(
    spark: SparkSession,
    fetches: str,
    pages: str,
    checkpoint: str,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Update the page table as fetched pages land."""
    return for_each_batch(
        LandingFolder(fetches, "page_fetches").stream(spark),
        lambda batch: upsert_page_text(batch.rows, pages, batch.label),
        checkpoint,
        poll_seconds,
    )


def publish_headlines(
    spark: SparkSession,
    polls: str,
    pages: str,
    target: Topic,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Publish each polled headline with its page text, keyed by outlet ID."""

    def build_messages(entries_df: DataFrame) -> DataFrame:
        headlines_df = entries_df.withColumnsRenamed(
            {"source": "id", "title": "headline"}
        )
        return to_messages(
            headlines_df, HEADLINES.encode(), or_default("id", NO_OUTLET), ORIGIN
        )

    validated_df = _read_validated_entries(
        spark, polls, responses.source_field("id", default=None)
    )
    process_batch = _make_scrape_and_publish_handler(
        build_messages, pages, target, output
    )
    return for_each_batch(validated_df, process_batch, checkpoint, poll_seconds)


def publish_scraped_articles(
    spark: SparkSession,
    polls: str,
    pages: str,
    target: Topic,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Publish each polled headline as an article with its page text and a unique ID.

    The ID is derived from the poll ID and entry position, so an entry always gets the same ID.
    """

    def build_messages(entries_df: DataFrame) -> DataFrame:
        articles_df = entries_df.withColumns(
            {
                "article_id": hex_id(32, "scraped", *ORIGIN),
                "source_domain": col("source"),
            }
        )
        value = ARTICLES.encode(
            "article_id", "source_domain", "title", "url", "content"
        )
        return to_messages(articles_df, value, headers=ORIGIN)

    validated_df = _read_validated_entries(spark, polls, responses.source_field("name"))
    process_batch = _make_scrape_and_publish_handler(
        build_messages, pages, target, output
    )
    return for_each_batch(validated_df, process_batch, checkpoint, poll_seconds)


def count_by_country(
    spark: SparkSession,
    polls: str,
    output: str,
    checkpoint: str,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Maintain running counts of polls, failures and headlines per country."""
    polls_df = responses.with_entry_list(_read_poll_stream(spark, polls)).withColumn(
        "articles", responses.entry_count()
    )
    totals_df = polls_df.groupBy("country").agg(
        count("*").alias("polls"),
        count_if(~responses.is_successful()).alias("failed"),
        F.sum("articles").alias("articles"),
        F.max(when(col("articles") > 0, col("polled_at"))).alias("last_success_at"),
    )
    return upsert_each_batch(
        totals_df, country_totals(output), checkpoint, poll_seconds
    )


def match_fetches(
    spark: SparkSession,
    polls: str,
    fetches: str,
    output: str,
    checkpoint: str,
    deadline_seconds: int = FETCH_DEADLINE_SECONDS,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Join polled headlines to their page fetches that met the deadline.

    A watermark would drop rows that arrive days late. Instead, the required columns of both streams
    go to an event log, and each batch reads and recomputes only the affected time buckets and URLs.
    """
    poll_events_df = responses.entries(_read_poll_stream(spark, polls)).select(
        *ORIGIN, col("entry")["url"].alias("url"), col("polled_at").alias("at")
    )
    fetch_events_df = LandingFolder(fetches, "page_fetches").stream(spark)
    fetch_events_df = fetch_events_df.select(
        "fetch_id", "http_status", "url", col("fetched_at").alias("at")
    )
    events_df = (
        poll_events_df.filter(col("url").isNotNull())
        .unionByName(fetch_events_df, allowMissingColumns=True)
        .withColumn("period", deadline_bucket(col("at"), deadline_seconds))
        .withColumn("is_fetch", col("fetch_id").isNotNull())
    )
    event_log = KeyedTable(
        f"{output}/events",
        events_df.schema,
        lambda df: df.distinct(),
        looked_up_by=["period"],
    )

    def process_batch(batch: Batch) -> None:
        event_log.upsert(batch.rows, batch.label)
        new_events_df = event_log.changes.read_newest(batch.spark)
        affected_df = materialize(
            event_log.lookup(_get_affected_keys(new_events_df)), "events"
        )
        entries_df = affected_df.filter(~col("is_fetch")).withColumnRenamed(
            "at", "polled_at"
        )
        fetches_df = affected_df.filter("is_fetch").withColumnRenamed(
            "at", "fetched_at"
        )
        matches_df = fetches_within_deadline(entries_df, fetches_df, deadline_seconds)
        fetch_matches(output).upsert(matches_df, batch.label)

    return for_each_batch(events_df, process_batch, checkpoint, poll_seconds)


def _read_poll_stream(spark: SparkSession, polls: str) -> DataFrame:
    stream_df = LandingFolder(polls, "headline_polls").stream(spark)
    return stream_df.withColumn("country", upper("country"))


def _read_validated_entries(
    spark: SparkSession, polls: str, source_col: Column
) -> DataFrame:
    entry = col("entry")
    validated_df = responses.validate_entries(
        _read_poll_stream(spark, polls), ["title"], filled=["url"]
    )
    entry_cols = {"source": source_col, "title": entry["title"], "url": entry["url"]}
    return validated_df.withColumns(entry_cols).select(
        *ORIGIN, "reason", "raw", *entry_cols
    )


def _make_scrape_and_publish_handler(
    build_messages: Callable[[DataFrame], DataFrame],
    pages: str,
    target: Topic,
    output: str,
) -> Callable[[Batch], None]:
    quarantine = quarantine_folder(f"{output}/set_aside")

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as validated_df:
            rejected_df = rejected(validated_df, "poll_id", col("raw"), "entry_no")
            rejected_df = quarantine.read(
                batch.spark, [quarantine.append(rejected_df, batch.label)]
            )
            entries_df = accepted(validated_df)
            with cached(
                get_page_table(pages).fetch(entries_df.select("url").distinct())
            ) as pages_df:
                scraped_df = page_text.with_page_text(
                    entries_df, pages_df, struct(*ORIGIN)
                )
                receipts_df = delivery.send(
                    build_messages(scraped_df), target, output, batch.label
                )
            _report_delivery(receipts_df, rejected_df, batch, delivery_reports(output))

    return process_batch


def _report_delivery(
    receipts_df: DataFrame,
    rejected_df: DataFrame,
    batch: Batch,
    reports_folder: BatchFolder,
) -> None:
    delivered_count = count_if(col("error").isNull())
    previous_total = (
        reports_folder.read_newest(batch.spark)
        .agg(coalesce(F.max("total"), lit(0)))
        .scalar()
    )
    counts_df = receipts_df.agg(
        delivered_count.alias("delivered"), count("error").alias("failed")
    )
    report_cols = {
        "batch_no": lit(batch.number).cast("long"),
        "set_aside": rejected_df.agg(count("*")).scalar(),
        "total": previous_total + col("delivered"),
    }
    reports_folder.append(counts_df.withColumns(report_cols), batch.label)
    if log.isEnabledFor(logging.INFO):
        log.info("delivery report: %s", reports_folder.read_newest(batch.spark).first())


def _get_affected_keys(new_events_df: DataFrame) -> DataFrame:
    """Return lookup keys for the entries that new events can affect, and for all their fetches."""
    bucket_offsets = [(False, -1), (False, 0), (True, -1), (True, 0), (True, 1)]
    key_structs = [
        struct(
            lit(is_fetch).alias("is_fetch"), (col("period") + offset).alias("period")
        )
        for is_fetch, offset in bucket_offsets
    ]
    return new_events_df.select("url", inline(array(*key_structs))).distinct()
