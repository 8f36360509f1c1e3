"""Queries over top-headline polls and their scraped article pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsloom.operators import pages
from newsloom.operators import polls as poll_history
from newsloom.operators.messages import ARTICLES, HEADLINES
from newsloom.plans.inputs import load_lexicon, replay_job
from newsloom.sources.tables import read_table, read_texts
from newsloom.sources.topics import FolderTopic, header
from newsloom.storage.scratch import new_output_folder
from newsloom.streaming import polls
from newsloom.streaming.headline_chain import HeadlinePipeline
from newsloom.streaming.replay import ReplayFeed, create_file_feed


def headline_poll_listing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all polled headlines with their description and content.

    The result has one row per poll and headline. Failed polls are recorded in a separate table
    alongside the listing.
    """
    output = new_output_folder(spark, output, "listing")
    feed = _poll_feed(spark, data_dir)
    replay_job(polls.list_headlines, feed, polls=feed.source.path, output=output)
    return polls.listed_headlines(output).read(spark)


def headline_scrape_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each polled headline with its page text and return the keyed messages.

    Messages are keyed by source ID, or 'None' if missing, to preserve per-source ordering. The text
    comes from the latest page fetch, with a placeholder when no text is available.
    """
    messages = _scraped_messages(polls.publish_headlines, spark, data_dir, output)
    key = col("msg_key").cast("string")
    return HEADLINES.decode(messages).select(*polls.ORIGIN, key, *HEADLINES.keys)


def scraped_article_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return a five-field article for each polled headline and its page text.

    This feeds headlines into the article topic. The API provides no article ID, so one is derived
    from the poll ID and the headline's position in the poll.
    """
    messages = _scraped_messages(
        polls.publish_scraped_articles, spark, data_dir, output
    )
    columns = ["article_id", "source_domain", "title", "url", "content"]
    return ARTICLES.decode(messages, *columns).select(*polls.ORIGIN, *columns)


def poll_to_store_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all polls through the headline pipeline and return the scored documents.

    Each headline is enriched with its page text, published as a message keyed by source, scored,
    and stored as a separate document. The sign of the score determines its sentiment class.
    """
    pipeline = HeadlinePipeline(new_output_folder(spark, output, "chain"))
    feed = _poll_feed(spark, data_dir)
    pages_path = f"{pipeline.output}/pages"
    polls.upsert_page_text(
        read_texts(spark, data_dir, "page_fetches"), pages_path, "backfill"
    )
    lexicon = load_lexicon(spark, data_dir)
    replay_job(
        pipeline.start, feed, polls=feed.source.path, pages=pages_path, lexicon=lexicon
    )
    pipeline.row_counts(spark)
    columns = ["headline", "url", "content", "sentiment_score", "sentiment_category"]
    return pipeline.documents(spark).select(*polls.ORIGIN, *columns)


def stream_country_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the running totals per country after all polls are processed.

    The totals summarise feed health: poll, failure and headline counts, and the time of the latest
    poll that returned headlines.
    """
    output = new_output_folder(spark, output, "totals")
    feed = _poll_feed(spark, data_dir)
    replay_job(polls.count_by_country, feed, polls=feed.source.path, output=output)
    return polls.country_totals(output).read(spark)


def stream_poll_fetch_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each polled headline to the fetches of its page in the ten minutes after the poll.

    Zero ``fetches`` means the scraper missed the page or fetched it too late. Matched rows include
    the earliest fetch and its status.
    """
    output = new_output_folder(spark, output, "matches")
    poll_feed = _poll_feed(spark, data_dir)
    fetches = read_table(spark, data_dir, "page_fetches").drop("html", "error_text")
    fetch_feed = create_file_feed(fetches, "page_fetches")
    paths = {
        "polls": poll_feed.source.path,
        "fetches": fetch_feed.source.path,
        "output": output,
    }
    replay_job(polls.match_fetches, poll_feed, fetch_feed, **paths)
    return polls.fetch_matches(output).read(spark)


def headline_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline's lifetime, best rank and number of runs of consecutive polls.

    The result has one row per country and URL. Failed polls carry no headline data, so they neither
    count as appearances nor end a run counted in ``spells``.
    """
    return poll_history.headline_lifetimes(
        read_texts(spark, data_dir, "headline_polls")
    )


def headline_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline propagation counts and mean delays between countries.

    A URL's origin is the first country to list it. The result has one row per origin and follower.
    """
    return poll_history.country_propagation(
        read_texts(spark, data_dir, "headline_polls")
    )


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country and run of consecutive failed polls.

    A poll succeeds only with HTTP 200 and an articles array. Headlines may be missed in an outage.
    """
    return poll_history.outages(read_texts(spark, data_dir, "headline_polls"))


def page_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched page's article text, or a placeholder explaining why it is missing.

    The text is the paragraphs of the first ``article`` element, joined by spaces. ``outcome`` is
    'ok', 'no_article' or 'failed'.
    """
    return pages.extract_page_texts(read_texts(spark, data_dir, "page_fetches"))


def scrape_outcomes_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scrape outcomes by host, including failed fetches and missing article elements.

    A low ``success_rate`` indicates that the host blocks the scraper or needs a custom selector.
    """
    return pages.outcomes_by_host(read_texts(spark, data_dir, "page_fetches"))


def _poll_feed(spark: SparkSession, data_dir: str) -> ReplayFeed:
    polls_df = read_table(spark, data_dir, "headline_polls")
    return create_file_feed(polls_df, "headline_polls", folder_per="country")


def _scraped_messages(
    job: Callable, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    output = new_output_folder(spark, output, "scraping")
    feed = _poll_feed(spark, data_dir)
    pages_path = f"{output}/pages"
    topic = FolderTopic(f"{output}/topic")
    polls.upsert_page_text(
        read_texts(spark, data_dir, "page_fetches"), pages_path, "backfill"
    )
    replay_job(
        job, feed, polls=feed.source.path, pages=pages_path, target=topic, output=output
    )
    return topic.read(spark).select(
        "*", header("poll_id", "long"), header("entry_no", "int")
    )
