"""Input loading and stream replay helpers shared by the query modules."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from newsloom.functions.text import NOT_AVAILABLE
from newsloom.operators.documents import NEWS
from newsloom.operators.sentiment import Lexicon
from newsloom.operators.stages import repartition_small_scan
from newsloom.sources.landed import LandingFolder
from newsloom.sources.tables import read_table, read_texts
from newsloom.storage.scratch import scratch_folder
from newsloom.streaming.replay import ReplayFeed, replay, create_topic_feed
from newsloom.streaming.runner import TRIGGER_AVAILABLE_NOW


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon(read_table(spark, data_dir, "polarity_words"))


def read_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "articles")


def with_report_columns(articles: DataFrame) -> DataFrame:
    """Add ``source`` and ``ingest_day``, and fill null ``source`` and ``category`` with 'N/A'."""
    report_columns = {
        "source": col("source_domain"),
        "ingest_day": to_date("ingested_at"),
    }
    return articles.withColumns(report_columns).fillna(
        NOT_AVAILABLE, ["source", "category"]
    )


def indexed_news(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the latest version of each news index document with the given payload columns."""
    return NEWS.current(read_texts(spark, data_dir, "news_docs"), *columns)


def landed(spark: SparkSession, data_dir: str, table: str) -> LandingFolder:
    """Write a stored table to a landing folder as raw JSON files and return the folder."""
    folder = LandingFolder(f"{scratch_folder(spark, 'landed')}/{table}", table)
    return folder.land(repartition_small_scan(read_table(spark, data_dir, table)))


def replay_job(job: Callable, *feeds: ReplayFeed, **arguments) -> None:
    """Run a streaming job with a fresh checkpoint until all feeds are fully processed."""
    spark = feeds[0].spark
    checkpoint = scratch_folder(spark, "progress")
    replay(
        lambda: job(
            spark,
            checkpoint=checkpoint,
            poll_seconds=TRIGGER_AVAILABLE_NOW,
            **arguments,
        ),
        *feeds,
    )


def replay_topic(
    job: Callable, spark: SparkSession, data_dir: str, table: str, **arguments
):
    """Run a streaming job with a stored message log as its ``source`` topic."""
    feed = create_topic_feed(read_table(spark, data_dir, table))
    replay_job(job, feed, source=feed.source, **arguments)
